"""Tasks that make lines current keep their size when the extract grows."""

from __future__ import annotations

import datetime as dt

from spendcast import session
from spendcast.operators import facts


def test_larger_extracts_are_made_current_in_more_partitions(spark, tmp_path, monkeypatch):
    day = dt.date(2026, 9, 1)
    rows = [(i, day + dt.timedelta(days=d), float(d)) for i in range(300) for d in (0, 1, 1)]
    path = str(tmp_path / "lines with space")
    spark.createDataFrame(rows, "line_id bigint, batch_date date, qty double").write.parquet(path)
    lines = spark.read.parquet(path)
    assert session.input_bytes(lines) == sum(f.stat().st_size for f in (tmp_path / "lines with space").glob("*.parquet"))

    monkeypatch.setattr(session, "PARTITION_BYTES", session.input_bytes(lines) // 20)
    current = facts.current_lines(lines, day + dt.timedelta(days=1))
    assert current.rdd.getNumPartitions() >= 20
    assert sorted(map(tuple, current.collect())) == [(i, day + dt.timedelta(days=1), 1.0) for i in range(300)]


def test_partitions_of_larger_extracts_are_not_joined_again(spark, tmp_path, monkeypatch):
    day = dt.date(2026, 9, 1)
    path = str(tmp_path / "lines")
    spark.range(3000).selectExpr("id % 1000 AS line_id", "DATE'2026-09-01' AS batch_date", "1.0D AS qty").write.parquet(path)
    lines = spark.read.parquet(path)
    monkeypatch.setattr(session, "PARTITION_BYTES", session.input_bytes(lines) // 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        current = facts.current_lines(lines, day)
        assert 20 <= current.rdd.getNumPartitions() < 30
        assert current.count() == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
