"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none is a Python UDF.
"""

from invsync.functions.nested import json_objects, parse_nested
from invsync.functions.numbers import (
    clamp_money,
    lead_days,
    net_price,
    num,
    round2,
    trunc_long,
)
from invsync.functions.text import blank_to_null, clean_name, cut, int_text, valid_key
from invsync.functions.time import iso_z, parse_instant, valid_instant_text
from invsync.functions.flags import is_true_text, truthy

__all__ = [
    "blank_to_null",
    "clamp_money",
    "clean_name",
    "cut",
    "int_text",
    "is_true_text",
    "iso_z",
    "json_objects",
    "lead_days",
    "net_price",
    "num",
    "parse_instant",
    "parse_nested",
    "round2",
    "trunc_long",
    "truthy",
    "valid_instant_text",
    "valid_key",
]
