"""SQL fragments shared by the SQL statements of the jobs' results (DuckDB dialect)."""

from __future__ import annotations

_SEP = {"\t": "chr(9)", ",": "','", " ": "' '"}


def fields_sql(col: str, sep: str) -> str:
    """Line split with trailing empty fields dropped; ``['']`` for an empty line."""
    s = _SEP[sep]
    return (
        f"(CASE WHEN {col} = '' THEN ['']::VARCHAR[] "
        f"WHEN rtrim({col}, {s}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, {s}), {s}) END)"
    )


def strict_int_sql(col: str, bits: int = 32) -> str:
    """Sign-and-ASCII-digits text as an integer, NULL otherwise or on overflow."""
    t = "INTEGER" if bits == 32 else "BIGINT"
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS {t}) END)"
