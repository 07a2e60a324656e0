"""Write small input folders with the declared schemas, for end-to-end tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from spendcast.sources.tables import SCHEMAS, schema_of


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each named table (rows in declared column order); unnamed inputs are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
