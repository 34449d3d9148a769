"""Partition-wise NumPy statistics summed across the cluster.

Iterative fitting of many small models at once (all CV folds and all
candidates of a search) needs, per pass over the data, a fixed-size array
of sums per model: gradients, class histograms, correct counts. Each task
computes its partition's array with NumPy on Arrow batches
(``mapInPandas``); the arrays are then added up in levels
(``groupBy(...).applyInPandas``), so neither a task nor the driver holds more
than a few of them; their size depends on the models, never on rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "blob binary, n long"

MOST_TASK_ROWS = 500_000
LEAST_TASK_ROWS = 10_000

# Bytes of partial arrays that one task, or the driver, adds up at once.
MERGE_BYTES = 100_000_000


def _pack(arr: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"blob": [np.ascontiguousarray(arr, dtype="float64").tobytes()],
                         "n": [arr.size]})


def partition_sum(df: DataFrame, fn: Callable[[pd.DataFrame | pa.RecordBatch], np.ndarray],
                  shape: tuple[int, ...], arrow: bool = False) -> np.ndarray:
    """Sum of ``fn(batch)`` over all Arrow batches of ``df``, as an array of ``shape``.

    ``fn`` gets pandas frames or, with ``arrow``, the record batches themselves.
    """
    size = int(np.prod(shape))

    def per_partition(batches):
        acc = np.zeros(size)
        for batch in batches:
            if len(batch):
                acc += np.asarray(fn(batch), dtype="float64").reshape(-1)
        yield pa.RecordBatch.from_pandas(_pack(acc), preserve_index=False) if arrow else _pack(acc)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(size)
        for blob in group["blob"]:
            total += np.frombuffer(blob, dtype="float64")
        return _pack(total)

    # Arrays are added up in levels, so that neither a task nor the driver
    # ever holds more than MERGE_BYTES of them (or four, if they are larger).
    reduced = (df.mapInArrow if arrow else df.mapInPandas)(per_partition, _SCHEMA)
    n_parts, at_once = df.rdd.getNumPartitions(), max(4, MERGE_BYTES // (8 * size))
    while n_parts > at_once:
        groups = math.ceil(n_parts / at_once)
        reduced = (reduced.withColumn("_g", F.spark_partition_id() % groups).repartition(groups, "_g")
                   .groupBy("_g").applyInPandas(merge, _SCHEMA))
        n_parts = groups
    total = np.zeros(size)
    for row in reduced.collect():
        total += np.frombuffer(row["blob"], dtype="float64")
    return total.reshape(shape)


def dealt(rows: DataFrame, count: int, most: int = MOST_TASK_ROWS) -> DataFrame:
    """The ``count`` rows in few and full tasks, but no task with more than about ``most`` of them.

    Stored tables are read in parts of equal bytes. Repetitive posts compress well, so such a part may
    hold any number of them.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(count / most), min(math.ceil(count / LEAST_TASK_ROWS), cores), 1))


def stack(series: pd.Series) -> np.ndarray:
    """Rows of an array column as a 2-D float matrix."""
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack(series.to_numpy()).astype("float64")
