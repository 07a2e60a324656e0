"""Sums of long numeric vectors over all partitions of a DataFrame."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 256


def partition_sum(df: DataFrame, add: Callable[[np.ndarray, pd.DataFrame], None], size: int, slices: int = 1) -> np.ndarray:
    """Sum over all rows of what ``add`` puts into a float64 vector of ``size`` numbers.

    Each task sums its own rows, then the vectors are added up in two levels of
    at most ``FAN_IN`` per group below the second, cut into ``slices`` so that
    the groups work side by side. Only the final sum reaches the driver.
    An empty DataFrame gives zeros.
    """
    width = -(-size // slices)

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width * slices)
        for pdf in batches:
            add(total[:size], pdf)
        part = TaskContext.get().partitionId()
        data = [zlib.compress(x.tobytes(), 1) for x in total.reshape(slices, width)]
        yield pd.DataFrame({"slice": range(slices), "part": part // FAN_IN, "data": data})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width)
        for x in pdf["data"]:
            total += np.frombuffer(zlib.decompress(x))
        return pd.DataFrame({"slice": pdf["slice"][:1], "part": 0, "data": [zlib.compress(total.tobytes(), 1)]})

    schema = "slice int, part int, data binary"
    sums = df.mapInPandas(local, schema)
    sums = sums.groupBy("slice", "part").applyInPandas(merge, schema)
    sums = sums.groupBy("slice").applyInPandas(merge, schema)
    out = np.zeros((slices, width))
    for row in sums.select(F.col("slice"), F.col("data")).collect():
        out[row["slice"]] = np.frombuffer(zlib.decompress(row["data"]))
    return out.ravel()[:size]
