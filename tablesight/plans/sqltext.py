"""Building blocks of the DuckDB reference SQL that states what the landed-row jobs
return: the same cleaning, typing and date rules written as SQL text, so the Spark jobs
can be checked against an independent engine on the same tables.
"""

from __future__ import annotations

from tablesight.functions import types as ty
from tablesight.functions.text import NULL_TOKENS, WHITESPACE
from tablesight.sources.landing import TEXT_COLUMNS


def sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKENS_SQL = ", ".join(sql_str(t) for t in NULL_TOKENS)
WHITESPACE_SQL = sql_str(WHITESPACE)


def clean(c: str) -> str:
    t = f"trim({c}, {WHITESPACE_SQL})"
    return f"CASE WHEN {t} IN ({TOKENS_SQL}) THEN NULL ELSE {t} END"


def rank(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN regexp_matches({v}, {sql_str(ty.INT_PATTERN)}) AND (length({v}) <= 18 OR TRY_CAST({v} AS BIGINT) IS NOT NULL) THEN 0 "
        f"WHEN regexp_matches({v}, {sql_str(ty.NUMBER_PATTERN)}) THEN 1 "
        f"WHEN regexp_matches({v}, {sql_str(ty.DATE_PATTERN)}) THEN 2 ELSE 3 END"
    )


TYPE_NAME = "['integer', 'float', 'datetime', 'string'][coalesce({r}, 0) + 1]"


def finite(v: str, r: str) -> str:
    d = f"TRY_CAST({v} AS DOUBLE)"
    return f"CASE WHEN {r} <= 1 AND NOT isnan({d}) AND NOT isinf({d}) THEN {d} END"


def layout(v: str) -> str:
    parts = [f"WHEN regexp_matches({v}, {sql_str(ty.DATE_LAYOUTS[-1][1])}) THEN {len(ty.DATE_LAYOUTS)}"]
    for i, (_, shape, _, _, _) in enumerate(ty.DATE_LAYOUTS[:-1], start=1):
        parts.append(f"WHEN regexp_matches({v}, {sql_str(shape)}) THEN {i}")
    return "CASE " + " ".join(parts) + " END"


# DuckDB strptime layouts of the six date layouts, in the same order
STRPTIME = ["%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y %I:%M:%S %p"]


def parsed(v: str, lay: str) -> str:
    parts = []
    for i, (_, _, _, width, _) in enumerate(ty.DATE_LAYOUTS, start=1):
        text = f"substr({v}, 1, {width})" if width else v
        parts.append(f"WHEN {lay} = {i} THEN try_strptime({text}, {sql_str(STRPTIME[i - 1])})")
    return "CASE " + " ".join(parts) + " END"


COLS = ", ".join(TEXT_COLUMNS)
POSITION = "list_position([" + ", ".join(sql_str(c) for c in TEXT_COLUMNS) + "], column_name)"

# distinct lines of landing_rows with cleaned cells
CLEAN_LINES = (
    "lines AS (SELECT src_file, line_no, landed_at, "
    + ", ".join(f"{clean(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM landing_rows QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY landed_at) = 1)"
)
CLEAN_ROWS = (
    "rows_clean AS (SELECT src_file, line_no, landed_at, "
    + ", ".join(f"{clean(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM landing_rows)"
)


def cells(source: str, ids: str = "") -> str:
    """cells CTE: one row per (line, column) with the cleaned value, nulls included."""
    keep = f"{ids}, " if ids else ""
    return (
        f"cells AS (SELECT {keep}column_name, value, {POSITION} AS position FROM "
        f"(SELECT {keep}{COLS} FROM {source}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({COLS})))"
    )
