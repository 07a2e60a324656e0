"""Small records that switch stored data from one state to the next in a single step.

A record is a JSON value kept in a folder of numbered files, the newest of
which counts. A new state is written beside the data in use; the record that
names it appears whole or not at all, so whatever fails, readers find either
the old state or the new one. Each record has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _newest(fs: Any, path: Any) -> int:
    """Number of the newest record in a folder; 0 without any."""
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)


def read_record(spark: SparkSession, folder: str) -> Any | None:
    """The newest record of a folder, or None if there is none."""
    fs, path = _folder(spark, folder)
    newest = _newest(fs, path)
    if not newest:
        return None
    stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(path, f"{newest:012d}.json"))
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_record(spark: SparkSession, folder: str, value: Any) -> None:
    """Make ``value`` the newest record of a folder."""
    fs, path = _folder(spark, folder)
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(path, f"unfinished-{uuid.uuid4().hex}")
    stream = fs.create(unfinished)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    target = spark._jvm.org.apache.hadoop.fs.Path(path, f"{_newest(fs, path) + 1:012d}.json")
    if not fs.rename(unfinished, target):
        raise OSError(f"could not write the record {target}; does another run write it too?")
