"""Giving the entries of many small dictionaries their values for the whole corpus.

A shard holds a bounded piece of the corpus together with a dictionary of what
occurs in it, and refers to those entries by their place. So only one row per
shard and entry is shuffled, however often the entry occurs in the shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text in one shard; a single longer text has a shard of its own.
SHARD_BYTES = 1 << 24


def shard_number(count: int) -> int:
    """The number of a task's ``count``-th shard, unique among all tasks of a job."""
    return (TaskContext.get().partitionId() << 32) + count


def lists(values: pa.Array | np.ndarray) -> pa.ListArray:
    """A column of one row that holds all ``values``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def entries(shards: DataFrame, *columns: str) -> DataFrame:
    """One row for each dictionary entry of each shard: ``shard``, ``place`` and the entry's value in each array column."""
    zipped = F.arrays_zip(*columns) if len(columns) > 1 else F.col(columns[0])
    rows = shards.select("shard", F.posexplode(zipped).alias("place", "entry"))
    return rows.select("shard", "place", *([F.col("entry")[name].alias(name) for name in columns] if len(columns) > 1 else [F.col("entry").alias(columns[0])]))


def with_values(shards: DataFrame, values: DataFrame, apply: Callable[[dict, dict[str, np.ndarray]], pa.Table], schema: T.StructType | str) -> DataFrame:
    """``apply(shard, values)`` for each shard, with one array per column of ``values``, ordered by ``place``.

    ``values`` has ``shard``, ``place`` and one row for each entry of the shard's dictionary.
    """

    def joined(shard: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["place"].to_numpy())
        arrays = {name: found[name].to_numpy()[order] for name in found.column_names if name not in ("of_shard", "place")}
        return apply({name: shard[name].combine_chunks() for name in shard.column_names}, arrays)

    values = values.withColumnRenamed("shard", "of_shard")
    return shards.groupBy("shard").cogroup(values.groupBy("of_shard")).applyInArrow(joined, schema)
