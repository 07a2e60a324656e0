"""Size of the batches in which texts travel between Spark and Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of about 4 MB, unless the session names a size itself.

    Spark's own limit is 64 MB. Each task holds a batch several times over, in
    Spark's native memory and in Python, and that memory is seldom given back.
    A single text larger than the limit still travels whole.
    """
    if SETTING not in spark.conf.getAll:
        spark.conf.set(SETTING, BATCH_BYTES)
