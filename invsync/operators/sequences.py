"""Per-key scans over arrival order that stay balanced when one key is huge.

A window partitioned by key alone puts every version of a key into one task.
Here arrival order (``_seq``) is cut into fixed-width blocks: the running part
of a scan is done inside (key, block) windows, at most ``width`` rows each,
and what a block needs from earlier blocks comes from a small per-block
summary table (one row per key and block) scanned with its own window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20
"""Arrival ids per block: bounds the rows of one key in one window partition."""


def _blocked(df: DataFrame, keys: Sequence[str], order: str, width: int) -> DataFrame:
    return df.withColumns({"_k": F.struct(*keys), "_block": F.floor(F.col(order) / F.lit(width))})


def earlier_max(df: DataFrame, keys: Sequence[str], value: str, out: str, order: str = "_seq", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among rows of the same key with a smaller ``order``.

    ``order`` must be unique within a key. Null key parts match each other.
    """
    b = _blocked(df, keys, order, width)
    inside = Window.partitionBy("_k", "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max(value).over(inside))
    blocks = b.groupBy("_k", "_block").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy("_k").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(before)).drop("_bmax")
    joined = b.join(blocks, ["_k", "_block"])
    return joined.withColumn(out, F.greatest("_in", "_before")).drop("_k", "_block", "_in", "_before")


def change_periods(
    df: DataFrame, keys: Sequence[str], value: str, at: str, order: str = "_seq", width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Validity periods of ``value`` per key, in ``order``.

    A period starts at a key's first row and wherever ``value`` differs from
    the previous row's (null equals null, NaN equals NaN). Returns the start
    rows with ``valid_from`` (their ``at``) and ``valid_to`` (the next start's
    ``at``, null for the last).
    """
    b = _blocked(df, keys, order, width)
    inside = Window.partitionBy("_k", "_block").orderBy(order)
    b = b.withColumns({"_prev_in": F.lag(value).over(inside), "_first_in": F.row_number().over(inside) == 1})
    last = b.groupBy("_k", "_block").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    by_block = Window.partitionBy("_k").orderBy("_block")
    last = last.select(
        "_k", "_block", F.lag("_last").over(by_block).alias("_prev_block"), (F.lag("_block").over(by_block).isNull()).alias("_no_block_before")
    )
    b = b.join(last, ["_k", "_block"])
    prev = F.when(F.col("_first_in"), F.col("_prev_block")).otherwise(F.col("_prev_in"))
    first_overall = F.col("_first_in") & F.col("_no_block_before")
    starts = b.filter(first_overall | ~F.col(value).eqNullSafe(prev))
    starts = starts.withColumn("_next_in", F.lead(at).over(Window.partitionBy("_k", "_block").orderBy(order)))
    firsts = starts.groupBy("_k", "_block").agg(F.min_by(F.col(at), F.col(order)).alias("_first_start"))
    firsts = firsts.select("_k", "_block", F.lead("_first_start").over(by_block).alias("_next_block_start"))
    out = starts.join(firsts, ["_k", "_block"])
    return out.select(
        *[c for c in df.columns],
        F.col(at).alias("valid_from"),
        F.coalesce("_next_in", "_next_block_start").alias("valid_to"),
    )
