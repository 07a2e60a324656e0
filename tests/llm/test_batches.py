"""Size of the batches that reach Python."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from spendcast.llm.batches import BATCH_BYTES, SETTING, limit_batches


def test_batches_are_small_and_a_size_set_before_stays(spark):
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 400).alias("text"))
    session = spark.newSession()
    session.conf.set(SETTING, 123_456)
    limit_batches(session)
    assert session.conf.get(SETTING).startswith("123456")
    limit_batches(spark)
    sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [p["text"].str.len().sum()]}) for p in batches), "n long").collect()
    assert sum(r["n"] for r in sizes) == 9000 * 2000
    assert max(r["n"] for r in sizes) < 2 * BATCH_BYTES
