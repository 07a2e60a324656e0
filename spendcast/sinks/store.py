"""Staged tables, snapshots, histories and exports on plain Parquet / CSV.

Everything lives under one warehouse folder passed in by the caller:

* ``staged/<name>/``            staged extracts, in parts by month or billing period
* ``snapshots/<report>/``       every load date of a report, a part each
* ``history/<name>/``           accumulating histories, a part per run day
* ``exports/text/<report>/``    presentation CSV
* ``exports/typed/<report>/``   typed Parquet for BI tools
* ``published/<name>/``         targets of keyed merges
* ``records/``                  which of the stored versions are current

New data is always written beside the data in use, and a small record then
switches readers over in one step (:mod:`spendcast.sinks.parts`,
:mod:`spendcast.sinks.records`). A write that stops half-way leaves everything
as it was; a report's text, snapshot and typed export appear together. The
place that held the version before is written over by the next one, so a
reader has until then to finish. Re-running any write with the same inputs
leaves the same state.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from spendcast.functions.columns import add_months, trim_ws
from spendcast.session import materialize
from spendcast.sinks.parts import SchemaMismatchError, member, part_values, read_parts, write_parts
from spendcast.sinks.records import read_record, write_record

log = logging.getLogger(__name__)

REFRESH_MONTHS = 6


class StageNotLoadedError(LookupError):
    """A staged table was read before it was ever loaded."""


def _path(warehouse: str, *parts: str) -> str:
    return "/".join([warehouse.rstrip("/"), *parts])


def _path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, via the Hadoop file system; None when that cannot be asked."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(conf).exists(p))
    except Exception:
        return None


def _read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    if _path_exists(spark, path) is False:
        return None
    try:
        reader = spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return None
        raise


# -- staging ------------------------------------------------------------------

WHOLE = "whole"  # the one part of a table without partitions


def _record(warehouse: str, kind: str, name: str) -> str:
    return _path(warehouse, "records", kind, name)


def stage_replace(df: DataFrame, warehouse: str, name: str, partition_col: str | None = "period",
                  part_name: str = "part_period") -> tuple[DataFrame, int]:
    """Replace a staged table with a full extract, partitioned by its trimmed billing period.

    Returns the staged table as read back (original columns, in order) and its row count.
    """
    _stage(df.withColumn(part_name, trim_ws(partition_col) if partition_col else F.lit(WHOLE)), warehouse, name, part_name)
    back = stage_read(df.sparkSession, warehouse, name, columns=df.columns)
    return back, back.count()


def _stage(rows: DataFrame, warehouse: str, name: str, part: str, keep: Sequence[str | None] = ()) -> None:
    """Write parts of a staged table and switch to them; of its other parts only those in ``keep`` stay."""
    spark, record = rows.sparkSession, _record(warehouse, "staged", name)
    table = read_record(spark, record)
    if table and table["column"] != part:
        table = None  # partitioned anew, so no part of before stays
    write_record(spark, record, write_parts(rows, _path(warehouse, "staged", name, part), part, table, keep))


def _staged(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """A staged table with its part column; None if no load of it was ever completed."""
    table = read_record(spark, _record(warehouse, "staged", name))
    return table and read_parts(spark, _path(warehouse, "staged", name, table["column"]), table)


def stage_read(spark: SparkSession, warehouse: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a staged table; a table never loaded is an error, not an empty result."""
    df = _staged(spark, warehouse, name)
    if df is None:
        raise StageNotLoadedError(
            f"staged table '{name}' has not been loaded: stage it (stage_replace) before reading it"
        )
    if columns is None:
        columns = [c for c in df.columns if not c.startswith("part_")]
    return df.select(*columns)


def stage_refresh_window(batch: DataFrame, warehouse: str, name: str, as_of: dt.date,
                         date_col: str = "process_date") -> dict:
    """Keep staged rows dated before ``as_of`` minus six months and append the whole new batch.

    The staged table must exist. Only the months from the cut-off month on are
    written; months the refresh empties, and stored rows with a null date, go.
    Returns counts: batch rows written with the stored rows kept in rewritten
    months, and stored rows dropped for a null date.
    """
    spark = batch.sparkSession
    stored = stage_read(spark, warehouse, name, columns=[*batch.columns, "part_month"])
    cutoff = add_months(as_of, -REFRESH_MONTHS)
    cutoff_month = f"{cutoff.year:04d}{cutoff.month:02d}"
    d = F.col(date_col)
    kept = stored.filter((F.col("part_month") >= F.lit(cutoff_month)) & (d < F.lit(cutoff)))
    fresh = batch.filter(d >= F.lit(cutoff)).withColumn("part_month", F.date_format(d, "yyyyMM"))
    rows = materialize(kept.unionByName(fresh))
    dropped = stored.filter(F.col("part_month").isNull() & d.isNull()).count()
    older = [m for m in part_values(read_record(spark, _record(warehouse, "staged", name))) if m is not None and m < cutoff_month]
    _stage(rows, warehouse, name, "part_month", keep=older)
    return {"batch_rows": rows.count(), "null_date_rows_dropped": dropped}


def stage_initial(df: DataFrame, warehouse: str, name: str, date_col: str = "process_date") -> int:
    """First load of a staged fact table, partitioned by the month of its date.

    ``df`` is read twice, so rows that take work to compute should be materialised.
    """
    _stage(df.withColumn("part_month", F.date_format(F.col(date_col), "yyyyMM")), warehouse, name, "part_month")
    return stage_read(df.sparkSession, warehouse, name).count()


def stage_exists(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Whether a first load of the staged table was completed."""
    return read_record(spark, _record(warehouse, "staged", name)) is not None


def stage_period_range(batch: DataFrame, warehouse: str, name: str, lo: str, hi: str,
                       date_col: str = "process_date") -> DataFrame:
    """Replace the staged rows of billing periods ``lo``..``hi`` with ``batch`` (already limited to them).

    Works on the staged table that the daily refresh keeps. Only partitions
    that hold rows of those periods, before or after, are rewritten; rows of
    other periods stay. Without a staged table the batch becomes its first load.
    """
    spark = batch.sparkSession
    stored = _staged(spark, warehouse, name)
    by_period = stored is not None and "part_period" in stored.columns
    part = "part_period" if by_period else "part_month"
    fresh = materialize(batch.withColumn(part, trim_ws("period") if by_period else F.date_format(F.col(date_col), "yyyyMM")))
    if stored is None:
        _stage(fresh, warehouse, name, part)
        return fresh.drop(part)
    in_range = F.coalesce(trim_ws("period").between(lo, hi), F.lit(False))
    touched = {r[0] for r in stored.filter(in_range).select(part).union(fresh.select(part)).distinct().collect()}
    rows = materialize(stored.filter(member(part, touched) & ~in_range).unionByName(fresh))
    others = part_values(read_record(spark, _record(warehouse, "staged", name))) - touched
    _stage(rows, warehouse, name, part, keep=others)
    return fresh.drop(part)


# -- snapshots and histories ------------------------------------------------

def _report(spark: SparkSession, warehouse: str, report: str) -> dict:
    """What is current of a report: its snapshots and the places of its text and typed exports."""
    return read_record(spark, _record(warehouse, "reports", report)) or {"snapshots": None, "text": None, "typed": None}


def _dated(df: DataFrame, path: str, column: str, day: dt.date, table: dict | None) -> dict:
    """Write ``df``, a stored table, as the part of one day (an empty one clears it); all other days stay."""
    value = day.isoformat()
    return write_parts(df.drop(column).withColumn(column, F.lit(value)), path, column, table, keep=part_values(table) - {value})


def _read_dated(spark: SparkSession, path: str, table: dict | None) -> DataFrame | None:
    if table is None:
        return None
    df, column = read_parts(spark, path, table), table["column"]
    return df.select(F.col(column).cast("date").alias(column), *[c for c in df.columns if c != column])


def snapshot_write(df: DataFrame, warehouse: str, report: str, load_date: dt.date) -> None:
    """Replace one load date's snapshot of a report (an empty result clears it)."""
    spark = df.sparkSession
    current = _report(spark, warehouse, report)
    snapshots = _dated(materialize(df), _path(warehouse, "snapshots", report), "load_date", load_date, current["snapshots"])
    write_record(spark, _record(warehouse, "reports", report), current | {"snapshots": snapshots})


def snapshot_read(spark: SparkSession, warehouse: str, report: str) -> DataFrame | None:
    """All snapshots of a report; columns are the union of every load (absent ones null).

    The columns are on record, so no file is opened to find them.
    """
    return _read_dated(spark, _path(warehouse, "snapshots", report), _report(spark, warehouse, report)["snapshots"])


def history_upsert(incoming: DataFrame, warehouse: str, name: str, key_col: str, key_value: dt.date) -> None:
    """Replace the rows of ``key_value`` in an accumulating history, keeping other keys.

    If the history already holds rows and lacks a column of the incoming
    rows, nothing is written and :class:`SchemaMismatchError` is raised.
    Incoming rows lacking a history column read back as null there.
    """
    spark, record, path = incoming.sparkSession, _record(warehouse, "history", name), _path(warehouse, "history", name)
    table = read_record(spark, record)
    if table and not read_parts(spark, path, table).isEmpty():
        known = {f["name"] for f in table["fields"]["fields"]}
        missing = [c for c in incoming.columns if c != key_col and c not in known]
        if missing:
            raise SchemaMismatchError(f"history {name} has no column(s) {missing}; refusing to write")
    write_record(spark, record, _dated(incoming, path, key_col, key_value, table))


def history_read(spark: SparkSession, warehouse: str, name: str, key_col: str) -> DataFrame | None:
    return _read_dated(spark, _path(warehouse, "history", name), read_record(spark, _record(warehouse, "history", name)))


# -- exports ------------------------------------------------------------------

def _as_text(c: str, dtype) -> Column:
    col = F.col(c)
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def text_payload(df: DataFrame) -> DataFrame:
    """Every column as text: ISO dates, numbers that parse back to the same value."""
    return df.select(*[_as_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def export_path(spark: SparkSession, warehouse: str, kind: str, report: str) -> str | None:
    """Folder of the current ``text`` or ``typed`` export of a report; None if there is none."""
    place = _report(spark, warehouse, report)[kind]
    return place and _path(warehouse, "exports", kind, report, place)


def _other_place(current: str | None) -> str:
    return "b" if current == "a" else "a"


def _write_text(df: DataFrame, path: str, header: bool) -> None:
    """Write a presentation CSV, once all of its values are known to be sound.

    The first part file holds the header line alone, so the part files in
    order make one text with one header.
    """
    payload = materialize(text_payload(df))
    if header:
        names = df.sparkSession.range(1).coalesce(1).select(*[F.lit(c).alias(c) for c in payload.columns])
        payload = names.union(payload)
    (payload.write.mode("overwrite").option("header", False).option("nullValue", "").option("emptyValue", '""')
     .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def export_text(df: DataFrame, warehouse: str, report: str, header: bool = True) -> str:
    """Write a presentation CSV and return its folder; the export before stays current until the new one is complete."""
    spark = df.sparkSession
    current = _report(spark, warehouse, report)
    place = _other_place(current["text"])
    path = _path(warehouse, "exports", "text", report, place)
    _write_text(df, path, header)
    write_record(spark, _record(warehouse, "reports", report), current | {"text": place})
    return path


def read_text_export(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The rows of a text export, every value as text; columns are named by its header line, if it has one."""
    reader = (
        spark.read.option("header", False).option("inferSchema", False).option("multiLine", True)
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    rows = reader.csv(path)
    if not header:
        return rows
    names = list(reader.csv(f"{path}/part-00000-*").first())
    return rows.filter(~F.col("_metadata.file_name").startswith("part-00000-")).toDF(*names)


def typed_frame(df: DataFrame) -> DataFrame:
    """Stable BI types: period as text, non-boolean numbers as double, dates as timestamps."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == "period":
            c = c.cast("string")
        elif isinstance(f.dataType, DateType):
            c = c.cast("timestamp")
        elif isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_typed(df: DataFrame, warehouse: str, report: str) -> str:
    """Write the typed export of a report and return its folder; the one before stays current until then."""
    spark = df.sparkSession
    current = _report(spark, warehouse, report)
    place = _other_place(current["typed"])
    path = _path(warehouse, "exports", "typed", report, place)
    typed_frame(df).write.mode("overwrite").parquet(path)
    write_record(spark, _record(warehouse, "reports", report), current | {"typed": place})
    return path


# -- keyed merge -----------------------------------------------------------------

POLICIES = ("replace", "add", "update", "upsert")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(right[k])
        cond = e if cond is None else cond & e
    return cond


def merge_by_policy(old: DataFrame | None, new: DataFrame, keys: Sequence[str], policy: str) -> DataFrame:
    """Target rows after writing ``new`` into ``old`` under a policy (keys compared null-safe)."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    if old is None or policy == "replace":
        return new
    old_only = old.join(new, _null_safe_on(old, new, keys), "left_anti")
    if policy == "add":
        return old.unionByName(new.join(old, _null_safe_on(new, old, keys), "left_anti"))
    if policy == "update":
        return old_only.unionByName(new.join(old, _null_safe_on(new, old, keys), "left_semi"))
    return old_only.unionByName(new)


def publish_merge(new: DataFrame, warehouse: str, name: str, keys: Sequence[str], policy: str) -> DataFrame:
    """Write ``new`` into the target table by policy and return the target as rewritten."""
    spark, record, path = new.sparkSession, _record(warehouse, "published", name), _path(warehouse, "published", name)
    table = read_record(spark, record)
    old = table and read_parts(spark, path, table).drop("part_table")
    result = materialize(merge_by_policy(old, new, keys, policy)).withColumn("part_table", F.lit(WHOLE))
    table = write_parts(result, path, "part_table", table, keep=())
    write_record(spark, record, table)
    return read_parts(spark, path, table).drop("part_table")


def publish_report(df: DataFrame, warehouse: str, report: str, load_date: dt.date,
                   withheld: Sequence[str] = ()) -> DataFrame:
    """Text export, snapshot and typed export of one report; returns (report, row_count, typed_ok).

    The report is materialised once and every sink reads that copy. All three
    become current together, so no reader sees outputs of two runs. A failed
    typed export only logs a warning, and the report then has none; columns in
    ``withheld`` are left out of both exports but kept in the snapshot.
    """
    spark = df.sparkSession
    current = _report(spark, warehouse, report)
    data = materialize(df)
    shown = data.drop(*withheld)
    text, typed = _other_place(current["text"]), _other_place(current["typed"])
    _write_text(shown, _path(warehouse, "exports", "text", report, text), header=True)
    snapshots = _dated(data, _path(warehouse, "snapshots", report), "load_date", load_date, current["snapshots"])
    try:
        typed_frame(shown).write.mode("overwrite").parquet(_path(warehouse, "exports", "typed", report, typed))
    except Exception as e:  # a BI export failure must not stop the run
        typed = None
        log.warning("typed export of %s failed: %s", report, e)
    write_record(spark, _record(warehouse, "reports", report), {"text": text, "typed": typed, "snapshots": snapshots})
    return spark.createDataFrame(
        [(report, data.count(), typed is not None)], "report string, row_count bigint, typed_ok boolean"
    )
