"""Nested documents held as JSON text (order rows, stock rows, page bodies).

Landed text is dirty: a lone object instead of an array, single quotes, bare
numbers among the objects, broken text or null. ``from_json`` with an
``array<string>`` schema reads any array and keeps each element's raw JSON, so
non-object elements can be dropped one by one instead of nulling the whole
array; each object element is then parsed against the declared schema.
Numeric leaves are declared as strings and cast afterwards, because a quoted
number read straight into a double is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_JSON_OPTS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_objects(col: Column | str) -> Column:
    """``array<string>`` of the object elements, as JSON text, in array order.

    An array keeps its object elements; a lone object is one element; junk,
    scalars and null give an empty array.
    """
    text = _c(col)
    as_array = F.from_json(text, "array<string>", _JSON_OPTS)
    as_single = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON_OPTS)
    elems = F.coalesce(as_array, as_single, F.array().cast("array<string>"))
    return F.filter(elems, lambda e: e.startswith("{"))


def parse_nested(col: Column | str, schema: DataType | str) -> Column:
    """Array of structs read with ``schema`` from the object elements of the text."""
    return F.transform(json_objects(col), lambda e: F.from_json(e, schema, _JSON_OPTS))


def readable_nested(col: Column | str) -> Column:
    """True when text is a JSON array or object (single quotes accepted)."""
    text = _c(col)
    return (
        F.from_json(text, "array<string>", _JSON_OPTS).isNotNull()
        | F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON_OPTS).isNotNull()
        & F.ltrim(text).startswith("{")
    )
