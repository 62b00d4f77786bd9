"""Text cleaning for names, codes and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_KEYS = ("", "nan")
"""Key texts that mean 'no key' besides null."""


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_key(col: Column | str) -> Column:
    """True when a key is usable: not null, not '' and not 'nan' (exact text)."""
    c = _c(col)
    return c.isNotNull() & ~c.isin(*INVALID_KEYS)


def blank_to_null(col: Column | str) -> Column:
    """Null for text that is empty or white space only; other text unchanged."""
    c = _c(col)
    return F.when(F.trim(c, F.lit(" \t\r\n\f\u000b")) != "", c)


def cut(col: Column | str, length: int) -> Column:
    """First ``length`` characters."""
    return F.substring(_c(col), 1, length)


def clean_name(col: Column | str, length: int = 255) -> Column:
    """Name without carriage returns, cut to ``length`` characters."""
    return cut(F.regexp_replace(_c(col), "\r", ""), length)


def int_text(col: Column | str, default: str | None = None) -> Column:
    """Integer-valued number as text without '.0'; ``default`` when missing."""
    text = _c(col).try_cast("double").try_cast("long").cast("string")
    return F.coalesce(text, F.lit(default)) if default is not None else text
