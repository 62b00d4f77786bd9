"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree fitted on a bounded sample sends every vector to one leaf. A query walks
the tree best bin first: a priority queue holds the branches not taken, by the
inner product of the query with their centres, and gives up leaves in order of
promise. How many leaves a query visits is calibrated: the true neighbours of a
few queries, found by comparing them with all rows, tell how many leaves must be
opened for the wanted share of neighbours.

Leaves and the queries that visit them are cut into blocks of bounded size, so
a leaf with a third of all vectors is many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invsync.llm.vectors import matrix, usable_vectors
from invsync.session import stored

#: Vectors that the tree is fitted on, branches of a node, and sampled vectors in a leaf.
SAMPLE, BRANCHES, LEAF_SAMPLE = 20_000, 8, 160
#: Queries compared with all rows to calibrate the visits, and the share of their neighbours to reach.
CALIBRATION_QUERIES, RECALL = 200, 0.97
#: Most vectors, and most queries, that meet in one task.
BLOCK = 2048


class KMeansTree:
    """Nodes in breadth-first order; ``leaf`` numbers those without children."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centres, self.children, self.leaf, members = [sample.mean(axis=0)], [[]], [0], [np.arange(len(sample))]
        node = leaves = 0
        while node < len(members):
            rows = members[node]
            parts = self._split(sample[rows], rng) if len(rows) > LEAF_SAMPLE else []
            for part in parts:
                self.children[node].append(len(members))
                self.centres.append(sample[rows[part]].mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
                members.append(rows[part])
            if not parts:
                self.leaf[node], leaves = leaves, leaves + 1
            else:
                self.leaf[node] = -1
            node += 1
        self.centres, self.leaves = np.array(self.centres), leaves

    @staticmethod
    def _split(rows: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(8):
            nearest = (2 * rows @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
            centres = np.array([rows[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
        parts = [np.flatnonzero(nearest == k) for k in range(BRANCHES)]
        parts = [part for part in parts if len(part)]
        return parts if len(parts) > 1 else []

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            nearest = (2 * vectors[rows] @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
            waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return out

    def best_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves of a best-bin-first walk."""
        promise = -(self.centres @ query)
        queue, found = [(promise[0], 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (promise[child], child))
            else:
                found.append(self.leaf[node])
        return found


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of every query with other rows; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # Rounding keeps equal vectors equal whatever order the product was summed in.
    products = np.round(queries @ vectors.T, 12)
    own = query_ids[:, None] == ids[None, :]
    products[own] = -np.inf
    best = np.argsort(-products, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(queries)), best.shape[1])
    best = best.ravel()
    there = ~own[row, best]
    row, best = row[there], best[there]
    score = (queries[row] * vectors[best]).sum(axis=1)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[best], "score": score})


def _top(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _calibrated_visits(indexed: DataFrame, queries: DataFrame, tree: KMeansTree, k: int) -> int:
    """The fewest leaves that hold the wanted share of the true neighbours of some queries."""
    some = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).select("id", "vector").toArrow().to_pandas()
    if some.empty:
        return 1
    vectors, ids = matrix(some["vector"]), some["id"].to_numpy()

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for rows in batches:
            for first in range(0, len(rows), BLOCK):
                part = rows.iloc[first : first + BLOCK]
                found = nearest_rows(vectors, ids, matrix(part["vector"]), part["id"].to_numpy(), k)
                found = found.merge(part[["id", "leaf"]].rename(columns={"id": "vec_id"}), on="vec_id")
                best = found if best is None else pd.concat([best, found])
                best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
        if best is not None:
            yield best

    true = _top(indexed.select("id", "leaf", "vector").mapInPandas(compared, "query_id long, vec_id long, score double, leaf long"), k).toArrow().to_pandas()
    if true.empty:
        return 1
    place = {}
    for query_id, vector in zip(ids, vectors):
        for at, leaf in enumerate(tree.best_leaves(vector, tree.leaves), 1):
            place[query_id, leaf] = at
    needed = np.sort([place[pair] for pair in zip(true["query_id"], true["leaf"])])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1])


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``table``: ``query_id, rank, vec_id, score``.

    Nearness is the inner product in double precision; ties go to the smaller
    id, and a row is no neighbour of its own id. ``queries`` has the columns of
    ``table``. Null or zero vectors and those with null or non-finite components
    take no part, nor do vectors whose length differs from the most frequent one.
    Of several rows with the same id one counts. Queries get fewer than ``k``
    rows only if there are fewer candidates in the leaves they visit.
    """
    spark = table.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = stored(usable_vectors(table, id_column, vector_column), "vectors")
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return empty
    vectors = vectors.filter(F.size("vector") == length[0])
    asked = usable_vectors(queries, id_column, vector_column).filter(F.size("vector") == length[0])
    tree = KMeansTree(matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().to_pandas()["vector"]))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(leaf=tree.leaf_of(matrix(rows["vector"])))

    indexed = stored(vectors.mapInPandas(placed, "id long, vector array<double>, leaf long"), "indexed")
    visits = _calibrated_visits(indexed, asked, tree, k)

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            leaves = [tree.best_leaves(vector, visits) for vector in matrix(rows["vector"])]
            yield rows.assign(leaves=leaves)

    walks = stored(asked.select("id", "vector").mapInPandas(visited, "id long, vector array<double>, leaves array<long>"), "walks")
    visiting = walks.select("id", "vector", F.explode("leaves").alias("leaf"))
    # One row for each leaf of the tree, so never more than the sample has vectors.
    sizes = indexed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).join(
        visiting.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks")), "leaf"
    )
    sizes = F.broadcast(stored(sizes, "leaves"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    part = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    candidates = indexed.join(sizes, "leaf").select("leaf", part("blocks").alias("block"), each("query_blocks").alias("query_block"), "id", "vector")
    asking = visiting.join(sizes, "leaf").select("leaf", each("blocks").alias("block"), part("query_blocks").alias("query_block"), "id", "vector")
    keys = ["leaf", "block", "query_block"]

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return nearest_rows(matrix(left["vector"]), left["id"].to_numpy(), matrix(right["vector"]), right["id"].to_numpy(), k)

    found = asking.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(compared, "query_id long, vec_id long, score double")
    return _top(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth id of the ``embeddings`` table."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(table, table.filter(F.col("vec_id") % 20 == 0))
