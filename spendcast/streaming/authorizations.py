"""Keep staged outpatient facts and their daily totals current from a stream of extract batches.

Each micro-batch is appended to a log of lines in a folder named for its
number, so it writes its own rows and nothing else. The latest version of
each line is found on reading, by the same rule as the batch "current lines"
operator: the result does not depend on how the extract is split into
micro-batches, and a revised line replaces its earlier version however late
it comes. ``compact`` folds the log into one table now and then, which keeps
reads cheap.

Daily totals are kept as changes: what a micro-batch takes away from the days
of its lines' earlier versions and adds to those of the new ones. Only earlier
rows of the lines in the micro-batch are looked up; the compacted table is
sorted by line id, so Parquet statistics skip what lies outside their range.

Both folders of a micro-batch depend on its rows and on earlier micro-batches
alone. One that is replayed after a stop writes the same folders again, so
nothing is lost or counted twice. The warehouse and the stream's checkpoint
belong together: a new checkpoint numbers micro-batches from 0 again and needs
a new ``name``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.operators import facts
from spendcast.operators.recurring import split_by_keys
from spendcast.session import run_tables
from spendcast.sinks import store

FAR_FUTURE = dt.date(9999, 12, 31)
SERIES = ("process_date", "source_category", "source_subcategory")


class AuthorizationStreamSink:
    """``foreachBatch`` handler that logs extract batches and, given ``code_maps``, changes of daily totals."""

    def __init__(self, warehouse: str, name: str = "outpatient_stream", code_maps: DataFrame | None = None):
        folder = f"{warehouse.rstrip('/')}/staged/{name}"
        self.log_path, self.compacted_path, self.changes_path = f"{folder}/log", f"{folder}/compacted", f"{folder}/changes"
        self.code_maps = code_maps

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"{self.log_path}/micro_batch={batch_id}"
        batch.write.mode("overwrite").parquet(own)
        if self.code_maps is not None:
            with run_tables(spark):
                self._write_changes(spark.read.schema(batch.schema).parquet(own), batch_id)

    def _write_changes(self, incoming: DataFrame, batch_id: int) -> None:
        """Write the lines and quantity that a micro-batch adds to or takes from each day and source series."""
        spark = incoming.sparkSession
        after, earlier = incoming, self._logged(spark, batch_id)
        if earlier is not None:
            low, high = incoming.agg(F.min("line_id"), F.max("line_id")).first()
            ids = incoming.select(F.col("line_id").alias("incoming_id")).distinct()
            near = earlier.where(F.col("line_id").isNull() | F.col("line_id").between(low, high))
            incoming_again = F.col("line_id").eqNullSafe(F.col("incoming_id"))
            known = near.select("line_id").join(ids, incoming_again, "left_semi")  # ids alone, then the few rows
            found = split_by_keys(near, known, ["line_id"])[0].join(ids, incoming_again, "left_semi")
            before = store.materialize(facts.current_lines(store.materialize(found), FAR_FUTURE))
            after = before.unionByName(incoming)
        signed = facts.current_lines(after, FAR_FUTURE).select(*SERIES, "qty", F.lit(1).alias("sign"))
        if earlier is not None:
            signed = signed.unionByName(before.select(*SERIES, "qty", F.lit(-1).alias("sign")))
        changes = signed.groupBy(*SERIES).agg(
            F.sum("sign").alias("lines"), F.sum(F.col("sign") * F.coalesce("qty", F.lit(0.0))).alias("qty")
        )
        changes.where("lines != 0 or qty != 0").write.mode("overwrite").parquet(f"{self.changes_path}/micro_batch={batch_id}")

    def _compacted(self, spark: SparkSession) -> list[int]:
        """Numbers of the micro-batches up to which a complete compacted table exists."""
        if not store._path_exists(spark, self.compacted_path):
            return []
        root = spark._jvm.org.apache.hadoop.fs.Path(self.compacted_path)
        folders = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
        names = [f.getPath().getName() for f in folders]
        return [int(n.split("=")[1]) for n in names if store._path_exists(spark, f"{self.compacted_path}/{n}/_SUCCESS")]

    def _logged(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Rows of all micro-batches, or of those numbered below ``before``; None if there are none."""
        log = store._read_parquet(spark, self.log_path)
        if log is None or before == 0:
            return None
        if before is not None:
            log = log.where(F.col("micro_batch") < before)
        usable = [n for n in self._compacted(spark) if before is None or n < before]
        if not usable:
            return log.drop("micro_batch")
        newer = log.where(F.col("micro_batch") > max(usable)).drop("micro_batch")
        return spark.read.parquet(f"{self.compacted_path}/upto={max(usable)}").unionByName(newer)

    def compact(self, spark: SparkSession) -> None:
        """Write the current lines as one table, sorted by line id, that later reads start from.

        Run it on a schedule, between runs of the stream. Folders that it makes
        unnecessary stay until they are cleared by the warehouse's own rules.
        """
        log = store._read_parquet(spark, self.log_path)
        last = log.agg(F.max("micro_batch")).first()[0] if log is not None else None
        if last is not None and last not in self._compacted(spark):
            lines = facts.current_lines(self._logged(spark, last + 1), FAR_FUTURE)
            lines.repartitionByRange("line_id").sortWithinPartitions("line_id").write.mode("overwrite").parquet(f"{self.compacted_path}/upto={last}")

    def staged(self, spark: SparkSession) -> DataFrame:
        """The current lines over everything that has arrived."""
        lines = self._logged(spark)
        if lines is None:
            raise store.StageNotLoadedError(f"no data has arrived yet in {self.log_path}")
        return facts.current_lines(lines, FAR_FUTURE)

    def daily_totals(self, spark: SparkSession) -> DataFrame:
        """Quantity per date, category and subcategory over the current lines."""
        changes = store._read_parquet(spark, self.changes_path)
        if changes is None:
            return spark.createDataFrame([], "date date, category string, subcategory string, qty double")
        series = changes.groupBy(*SERIES).agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty")).where("lines > 0")
        unused = {c: F.lit(None).cast("string") for c in ("line_id", "batch_date", "period", "zone", "subzone")}
        mapped = facts.map_taxonomy(series.withColumns(unused), self.code_maps)
        keys = [F.col("process_date").alias("date"), "category", "subcategory"]
        return mapped.dropna(subset=["process_date", "category", "subcategory"]).groupBy(*keys).agg(F.sum("qty").alias("qty"))


def start(stream: DataFrame, sink: AuthorizationStreamSink, checkpoint_location: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the merge stream; ``available_now`` drains what has arrived, then stops."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
