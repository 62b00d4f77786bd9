"""Top-k per group that stays balanced when one group is huge.

A plain ``row_number`` window sends every row of a group to one task. Here
each group is first cut to its top k inside ``buckets`` hash buckets of the
row key, in parallel; only k × buckets candidates per group reach the final
ranking window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, row_key: Sequence[str], buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` with a ``rank`` column (int).

    ``order`` must be a total order within a group (add a tie-breaker).
    """
    group = list(group)
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*row_key), F.lit(buckets)))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    return cut.withColumn("rank", F.row_number().over(final).cast("int")).filter(F.col("rank") <= k)
