"""Current versions and first-occurrence picks.

Both are written as aggregations (``max_by``/``min_by`` over a struct of the
row) rather than ``row_number`` windows: an aggregation combines map-side, so
a key that holds a large share of all versions is reduced inside each input
partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_row"


def _pick(df: DataFrame, keys: Sequence[str], order: Column | str, how: str, extra: Sequence[Column] = ()) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    pick = F.max_by(row, order) if how == "max" else F.min_by(row, order)
    out = df.groupBy(*keys).agg(pick.alias(_ROW), *extra)
    extra_names = [c for c in out.columns if c not in keys and c != _ROW]
    return out.select(*keys, *[F.col(f"{_ROW}.`{c}`").alias(c) for c in rest], *extra_names)


def latest_versions(df: DataFrame, keys: Sequence[str], order: str = "_seq", count_versions: bool = False) -> DataFrame:
    """The row with the greatest ``order`` per key; whole rows are kept.

    With ``count_versions`` a ``versions`` column counts the distinct ``order``
    values seen for the key (exact repeats count once).
    """
    extra = [F.count_distinct(order).alias("versions")] if count_versions else []
    return _pick(df, keys, F.col(order), "max", extra)


def first_by(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """The row with the smallest ``order`` per key (first occurrence)."""
    return _pick(df, keys, F.col(order) if isinstance(order, str) else order, "min")


def distinct_copies(df: DataFrame, id_col: str = "_seq") -> DataFrame:
    """One row per arrival id: landed copies that repeat a row exactly collapse."""
    return df.dropDuplicates([id_col])
