"""Connected components of links held in a DataFrame.

Every node takes the smallest id among its neighbours, first over the larger
neighbours and then over the smaller ones, until each component is a star
around its smallest id. Groupings are plain minima (combined before the
shuffle) and joins, so a node with a third of all links is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invsync.session import stored


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("root"))
    moved = both.join(least, both["high"] == least["node"]).filter(F.col("low") > F.col("high"))
    return moved.select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    moved = edges.join(least, edges["high"] == least["node"]).select(F.col("low").alias("high"), F.col("root").alias("low"))
    own = least.select(F.col("node").alias("high"), F.col("root").alias("low"))
    return moved.filter(F.col("high") > F.col("low")).unionByName(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of ids; returns ``id, component`` for each linked id but the smallest of a component.

    ``component`` is the smallest id that links reach. Repeated links, links to
    oneself and links with a null end change nothing.
    """
    one, other = (F.col(name) for name in links.columns)
    edges = stored(
        links.filter(one != other).select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct(), "links"
    )
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")))
    before = edges.select(state).first()
    while before[0][0]:
        edges = stored(_to_smaller(_to_larger(edges)), "links")
        now = edges.select(state).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
