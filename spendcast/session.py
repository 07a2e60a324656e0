"""Spark session settings suited to these jobs, and the shared work folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_run_tables: ContextVar[str | None] = ContextVar("run_tables", default=None)


def build_session(master: str | None = None, app_name: str = "spendcast", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with AQE, UTC dates and the web UI off.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (AQE coalesces small partitions and splits skewed joins at run time).
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local session uses a folder under
    ``spark.sql.warehouse.dir``. On a cluster that may be a disk of the driver
    alone, to which executors cannot write, so an error is raised instead.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a driver-side context (Spark Connect)
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/spendcast-checkpoints"
    if sc is None:
        return configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_warehouse(spark: SparkSession, label: str = "run") -> str:
    """A new, empty warehouse folder under the checkpoint folder for a one-off run."""
    return f"{checkpoint_root(spark).rstrip('/')}/warehouse/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def run_tables(spark: SparkSession) -> Iterator[None]:
    """Keep the tables that a run materialises in a folder of its own and remove it when the run ends.

    Only for runs whose result does not read those tables. Inside another such
    run, the outer one keeps and removes them.
    """
    if _run_tables.get():
        yield
        return
    folder = f"{checkpoint_root(spark).rstrip('/')}/tables/run-{uuid.uuid4().hex}"
    token = _run_tables.set(folder)
    try:
        yield
    finally:
        _run_tables.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut lineage by writing a Parquet table in the shared checkpoint folder.

    Used for the small reduced aggregates that several branches of a report
    read: without it each branch would re-shuffle the facts. Writing a table
    computes the input exactly once (an eager ``checkpoint()`` of an
    unpersisted frame computes it twice), and the files outlive any executor.
    """
    spark = df.sparkSession
    path = f"{_run_tables.get() or checkpoint_root(spark).rstrip('/') + '/tables'}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


# Input files behind one shuffle partition. Compressed rows take up to some 60 times this in memory.
PARTITION_BYTES = 8 << 20


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; 0 if it reads none."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal keys together in partitions that do not grow with the input.

    Windows and the removal of repeats hold a whole partition, and the
    session's number of partitions is fixed. Spark also joins small partitions
    until few more than its cores are left. Where the input needs more of them
    than that, rows are shuffled by ``keys`` here; otherwise Spark does it as usual.
    """
    needed = -(-input_bytes(df) // PARTITION_BYTES)
    spark = df.sparkSession
    kept = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(needed, *keys) if needed > kept else df
