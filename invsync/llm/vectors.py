"""Embedding columns as arrays of doubles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """``id, vector, ...`` of one row per id whose vector is neither null nor zero and has only finite components.

    Of several rows with the same id, that with the smallest values counts;
    rows without an id are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    one = table.filter(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(F.struct(*[F.col(name).alias(f"c{i}") for i, name in enumerate(others)], vector.alias("vector"), finite.alias("finite"))).alias("row")
    )
    return one.filter("row.finite AND exists(row.vector, x -> x != 0)").select(
        "id", "row.vector", *[F.col(f"row.c{i}").alias(name) for i, name in enumerate(others)]
    )


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column, all of one length, as rows of doubles."""
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.zeros((0, 0))
