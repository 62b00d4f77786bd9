"""ISO-8601 instants: parsing dirty text to UTC and rendering for the target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR, MAX_YEAR = 1678, 2261
"""Years a nanosecond timestamp can hold; instants outside count as invalid."""


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(col: Column | str) -> Column:
    """ISO text with offset (or ``Z``; none means UTC) to a UTC timestamp.

    Unparsable text, text without a full date, impossible dates and years outside 1678-2261 give null.
    Requires the session time zone to be UTC.
    """
    text = _c(col)
    # A time of day or a year alone would be completed with today's date or 1 January.
    ts = F.when(text.cast("string").rlike(r"^\s*[+]?[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"), F.try_to_timestamp(text))
    year = F.year(ts)
    return F.when((year >= MIN_YEAR) & (year <= MAX_YEAR), ts)


def valid_instant_text(col: Column | str) -> Column:
    """True when the text parses as an instant under :func:`parse_instant`."""
    return parse_instant(col).isNotNull()


def iso_z(col: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whole seconds."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss'Z'")
