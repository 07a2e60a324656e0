"""Declared schemas of the raw inputs and the readers that enforce them.

Facts arrive as warehouse extracts and hand-kept sheets arrive as text; each
is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading with the
declared schema makes a renamed or retyped column an error instead of a
silent null, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.functions.columns import add_months, trim_ws

MONEY = "decimal(18,2)"

SCHEMAS: dict[str, str] = {
    "outpatient_auth": (
        "line_id bigint, batch_date date, process_date date, period string, "
        "source_category string, source_subcategory string, zone string, subzone string, "
        "item_id string, item_desc string, qty double"
    ),
    "pharmacy_auth": (
        "line_id bigint, batch_date date, process_date date, period string, feed string, "
        "category string, subcategory string, zone string, subzone string, qty double, "
        f"amount {MONEY}"
    ),
    "supply_auth": (
        "line_id bigint, process_date date, period string, supply_type string, origin string, "
        f"creditor_id string, creditor_desc string, qty double, amount {MONEY}"
    ),
    "credit_notes": (
        "note_id bigint, period string, received_date date, creditor_id string, "
        f"creditor_desc string, document_no string, amount {MONEY}"
    ),
    "benefit_orders": (
        "order_id bigint, benefit_line string, period string, zone string, subzone string, "
        "origin string, order_type double, item_id string, item_desc string, qty double, "
        f"amount {MONEY}"
    ),
    "budget_sheet": (
        "row_no bigint, sheet string, category string, subcategory string, zone string, "
        "subzone string, period string, supply_class string, origin string, value_text string"
    ),
    "rate_factors": (
        "kind string, category string, subcategory string, zone string, subzone string, "
        "period string, value_text string"
    ),
    "special_days": "date_text string, day_name string, day_type string",
    "code_maps": (
        "row_no bigint, map_kind string, source_key string, category string, "
        "subcategory string, item_desc string"
    ),
    "inpatient_monthly": (
        "period bigint, series string, bed_days double, admissions double, "
        "expected_bed_days double, expected_admissions double, events double, "
        "valued_amount double, expected_events double, budget_amount double"
    ),
    "process_control": "process_id string, process string, last_update string",
}

# The wide rate sheet has one text column per period; only its key columns
# are declared, the period columns are discovered from the file.
WIDE_KEYS = "sheet string, category string, subcategory string, zone string, subzone string"

# Column holding the business date of each fact table, used by recent scans.
DATE_COLUMN = {
    "outpatient_auth": "process_date",
    "pharmacy_auth": "process_date",
    "supply_auth": "process_date",
    "credit_notes": "received_date",
    "benefit_orders": "period",
}

REFRESH_MONTHS = 6


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema, failing on a missing or retyped column."""
    path = table_path(tables_dir, name)
    if name == "rate_sheets_wide":
        return _read_wide(spark, path)
    declared = schema_of(name)
    df = spark.read.parquet(path)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"table {name} at {path} does not match its schema: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def _read_wide(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    keys = StructType.fromDDL(WIDE_KEYS)
    names = set(df.columns)
    missing = [f.name for f in keys.fields if f.name not in names]
    if missing:
        raise ValueError(f"rate sheet at {path} lacks key columns {missing}")
    return df


class Tables:
    """Lazily read inputs of one data folder, each at most once per instance."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


def scan_extract(
    spark: SparkSession,
    tables_dir: str,
    name: str = "outpatient_auth",
    mode: str = "complete",
    as_of: dt.date = dt.date(2026, 9, 15),
) -> DataFrame:
    """Load a named fact extract with its declared schema.

    ``complete`` returns every row; ``recent`` keeps rows delivered by the
    as-of date whose business date lies in the last six calendar months
    (rows with a null date are left out). Both filters reach the Parquet scan.
    """
    if name not in DATE_COLUMN:
        raise ValueError(f"unknown extract {name}; expected one of {sorted(DATE_COLUMN)}")
    df = read_table(spark, tables_dir, name)
    if mode == "complete":
        return df
    if mode != "recent":
        raise ValueError(f"mode must be 'complete' or 'recent', not {mode!r}")
    cutoff = add_months(as_of, -REFRESH_MONTHS)
    if "batch_date" in df.columns:
        df = df.filter(F.col("batch_date") <= F.lit(as_of))
    date_col = DATE_COLUMN[name]
    if date_col == "period":
        start = f"{cutoff.year:04d}{cutoff.month:02d}"
        return df.filter(trim_ws("period") >= F.lit(start))
    return df.filter(F.col(date_col) >= F.lit(cutoff))


def read_header_table(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text whose first line names the columns; every value stays text.

    An empty file, or one holding only a header, gives an empty table.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def scan_period_range(spark: SparkSession, tables_dir: str, name: str, lo: str, hi: str) -> DataFrame:
    """Rows of an extract whose trimmed billing period lies in ``[lo, hi]`` (text order), in one scan.

    ``lo == hi`` loads one period; ``lo > hi`` loads nothing; null periods are never loaded.
    """
    df = read_table(spark, tables_dir, name)
    period = trim_ws("period")
    return df.filter((period >= F.lit(lo)) & (period <= F.lit(hi)))
