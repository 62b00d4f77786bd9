"""Shared pieces of the DuckDB statements that restate the jobs' rules in SQL."""

from __future__ import annotations


def instant(col: str) -> str:
    """ISO text to an instant; unparsable or outside years 1678-2261 gives NULL."""
    return f"(CASE WHEN year(TRY_CAST({col} AS TIMESTAMPTZ)) BETWEEN 1678 AND 2261 THEN TRY_CAST({col} AS TIMESTAMPTZ) END)"


def round2(expr: str) -> str:
    """Two decimals from the exact binary value."""
    return f"(CAST(printf('%.2f', {expr}) AS DOUBLE) + 0.0)"


def valid_key(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ('', 'nan'))"


def _json_text(col: str) -> str:
    return f"(CASE WHEN json_valid({col}) THEN {col} WHEN json_valid(replace({col}, '''', '\"')) THEN replace({col}, '''', '\"') END)"


def json_objects(col: str) -> str:
    """VARCHAR[] of the object elements of a JSON array (a lone object is one element)."""
    j = _json_text(col)
    arr = f"(CASE json_type({j}) WHEN 'ARRAY' THEN {j} WHEN 'OBJECT' THEN '[' || {j} || ']' END)"
    return f"list_filter(coalesce(CAST(json_extract({arr}, '$[*]') AS VARCHAR[]), []), lambda e: json_type(e) = 'OBJECT')"


def readable(col: str) -> str:
    """True when text is a JSON array or object."""
    return f"coalesce(json_type({_json_text(col)}) IN ('ARRAY', 'OBJECT'), false)"


def field(elem: str, path: str) -> str:
    return f"json_extract_string({elem}, '$.{path}')"


def num(elem: str, path: str) -> str:
    return f"TRY_CAST({field(elem, path)} AS DOUBLE)"


def trunc_long(expr: str) -> str:
    return f"CAST(trunc({expr}) AS BIGINT)"


def position(elem: str) -> str:
    """Integer text of a row position; missing gives '0'."""
    return f"coalesce(CAST({trunc_long(num(elem, 'position'))} AS VARCHAR), '0')"


def current(table: str, key: str, extra_where: str = "TRUE") -> str:
    return f"""SELECT * FROM {table} WHERE {valid_key(key)} AND {extra_where}
QUALIFY row_number() OVER (PARTITION BY tenant_id, {key} ORDER BY _seq DESC) = 1"""


def not_echo(*cols: str) -> str:
    return " AND ".join(f"NOT coalesce(contains(lower({c}), 'replenix'), false)" for c in cols)


def stripped(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
