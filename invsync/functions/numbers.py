"""Numeric cleaning: Python-compatible rounding, truncation and money bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_MAX = 9_999_999.99
"""Largest amount the target accepts; anything above becomes 0, not the bound."""


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def num(col: Column | str) -> Column:
    """Lenient double: text or number in, junk out as null."""
    return _c(col).try_cast("double")


def round2(col: Column | str) -> Column:
    """Round to 2 decimals from the exact binary value, half to even.

    ``format_number`` renders through Java's DecimalFormat, which rounds the
    exact binary value, so 2.675 (stored as 2.67499…) gives 2.67 as Python's
    ``round`` does; Spark's ``round``/``bround`` would give 2.68. Adding 0.0
    turns -0.0 into 0.0. NaN stays NaN, infinities become null.
    """
    return _round2(_c(col))


def _round2(col: Column) -> Column:
    text = F.call_function("format_number", col, F.lit("0.00"))
    return text.try_cast("double") + F.lit(0.0)


def trunc_long(col: Column | str) -> Column:
    """Truncate toward zero to a long; null, NaN, infinities and junk give null."""
    return num(col).try_cast("long")


def clamp_money(col: Column | str, floor_zero: bool = True) -> Column:
    """Money as the target takes it.

    Null, NaN, infinities and values above 9,999,999.99 give 0; negatives give 0
    when ``floor_zero``; the rest is rounded with :func:`round2`.
    """
    x = num(col)
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | (x > F.lit(MONEY_MAX))
    out = F.when(bad, F.lit(0.0))
    if floor_zero:
        out = out.when(x < 0, F.lit(0.0))
    return out.otherwise(_round2(x))


def lead_days(hours: Column) -> Column:
    """Hours to whole days, half to even; null unless hours > 0."""
    return F.when(hours > 0, F.rint(hours / F.lit(24.0)).try_cast("long"))


def net_price(price: Column | str, vat: Column | str) -> Column:
    """Price without VAT: p / (1 + v/100) when v > 0, else p; nulls count 0."""
    p = F.coalesce(num(price), F.lit(0.0))
    v = F.coalesce(num(vat), F.lit(0.0))
    return F.when(v > 0, p / (F.lit(1.0) + v / F.lit(100.0))).otherwise(p)
