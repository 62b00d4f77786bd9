"""Boolean spellings found in landed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENABLED_TRUE = ("true", "1", "yes")
"""Lower-cased spellings of an enabled product."""
KNOWN_FLAGS = ("true", "1", "yes", "false", "0", "no")
"""Lower-cased spellings the product flag is expected to use."""


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truthy(col: Column | str, spellings: tuple[str, ...] = ENABLED_TRUE) -> Column:
    """True when the lower-cased text is one of ``spellings``; never null."""
    return F.coalesce(F.lower(_c(col).cast("string")).isin(*spellings), F.lit(False))


def is_true_text(col: Column | str) -> Column:
    """True only for the text 'true' in any case; never null."""
    return truthy(col, ("true",))
