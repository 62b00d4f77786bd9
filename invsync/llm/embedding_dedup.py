"""Near-duplicate embeddings by int8 products with error bounds.

Vectors of one label are cut into blocks, and each pair of blocks is one task.
There, unit vectors are rounded to int8, and one product of the rounded blocks
gives every cosine up to an error that the rounding errors of the two vectors
bound. Only pairs whose upper bound reaches the threshold are computed again in
double precision. Equal vectors are compared once and counted as often as they
occur. Work grows with the square of a label's distinct vectors, spread over
tasks of equal size; a task returns one row for each linked vector, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.llm.components import connected_components
from invsync.llm.minhash import local_roots
from invsync.llm.vectors import matrix, usable_vectors
from invsync.session import stored

COSINE = 0.98
#: Vectors in a block.
BLOCK = 1024


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 rows, their scales, and the length of what rounding took from each row."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    rounded = np.rint(units / scale).astype(np.int8)
    return rounded, scale[:, 0], np.linalg.norm(units - rounded * scale, axis=1)


def upper_bounds(units: np.ndarray, others: np.ndarray) -> np.ndarray:
    """No cosine of two unit rows is above its bound."""
    (a, scale_a, error_a), (b, scale_b, error_b) = quantised(units), quantised(others)
    # Sums of int8 products are whole numbers that single precision holds exactly up to 1,000 components;
    # beyond that, doubles do.
    kind = np.float32 if units.shape[1] <= 1000 else np.float64
    products = (a.astype(kind) @ b.astype(kind).T).astype(np.float64) * scale_a[:, None] * scale_b[None, :]
    error = (1 + error_a[:, None]) * (1 + error_b[None, :]) - 1 + error_a[:, None] * error_b[None, :]
    return products + error + 1e-12


def linked_pairs(units: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of unit rows have a cosine of ``threshold`` or more."""
    one, other = np.nonzero(upper_bounds(units, others) >= threshold)
    linked = np.zeros((len(units), len(others)), bool)
    for first in range(0, len(one), 1 << 16):
        i, j = one[first : first + (1 << 16)], other[first : first + (1 << 16)]
        linked[i, j] = (units[i] * others[j]).sum(axis=1) >= threshold
    return linked


def _compare(threshold: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = matrix(rows["vector"])
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = np.zeros((len(rows), len(rows)), bool)
        if key[-2] == key[-1]:
            linked = linked_pairs(units, units, threshold)
            np.fill_diagonal(linked, False)
        else:
            low = rows["block"].to_numpy() == key[-2]
            linked[np.ix_(low, ~low)] = linked_pairs(units[low], units[~low], threshold)
        linked |= linked.T
        ids, some = rows["id"].to_numpy(), linked.any(axis=1)
        counts = linked.astype(np.float64) @ rows["copies"].to_numpy(np.float64)
        return pd.DataFrame({"id": ids[some], "others": counts[some].astype("int64"), "root": ids[local_roots(linked)][some]})

    return compare


def near_duplicate_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", threshold: float = COSINE
) -> DataFrame:
    """One row per id: ``id, n_links, component, kept``.

    Vectors are linked if their labels are equal and not null, they have as
    many components, and their cosine is at least ``threshold``. ``n_links``
    counts the vectors linked directly, ``component`` is the smallest id
    reachable, and ``kept`` marks the vector that has it. Null or zero vectors
    and vectors with null or non-finite components link with nothing. Rows
    with the same id count as one (that with the smallest values); rows without
    an id are returned unlinked, each kept.
    """
    usable = usable_vectors(table, id_column, vector_column, label_column).filter(F.col(label_column).isNotNull())
    vectors = stored(usable.select("id", F.col(label_column).alias("label"), F.size("vector").alias("length"), "vector"), "vectors")
    same = ["label", "length", "vector"]
    copies = stored(vectors.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "copies")
    sizes = copies.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    tiles = (
        copies.join(sizes, ["label", "length"])
        .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "label", "length", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
            F.col("first").alias("id"), "block", "copies", "vector",
        )
    )
    found = stored(tiles.groupBy("label", "length", "low", "high").applyInPandas(_compare(threshold), "id long, others long, root long"), "links")
    components = connected_components(found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("others").alias("others"))
    firsts = (
        copies.withColumn("id", F.col("first")).join(counts, "id", "left").join(components, "id", "left")
        .select(*same, "first", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    )
    linked = vectors.join(firsts, same).select("id", "n_links", "component")
    ids = table.select(F.col(id_column).cast("long").alias("id"))
    rows = ids.filter("id IS NOT NULL").distinct().join(linked, "id", "left")
    rows = rows.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    unnamed = ids.filter("id IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return rows.unionByName(unnamed).withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``embeddings`` table."""
    found = near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
