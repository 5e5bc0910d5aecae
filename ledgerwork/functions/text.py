"""Text splitting with the line-oriented semantics of delimited exports.

Delimited lines are split on every occurrence of a single separator
character with these rules (the rules of ``java.lang.String.split``):

* leading and inner empty fields are kept,
* trailing empty fields are dropped,
* an empty line yields one empty field,
* a line made only of separators yields no fields,
* quotes are ordinary characters.

Spark's ``split`` keeps trailing empty fields, so the separator run at the
end of the line is trimmed first. Everything stays a JVM expression, inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str, limit: int | None = None) -> Column:
    """Split ``line`` on the one-character ``sep`` into ``array<string>``.

    ``limit`` (optional) stops splitting after that many fields; the last
    field then holds the rest of the line. It is only an optimisation for
    callers that read the first ``limit - 1`` fields, whose values it does
    not change.
    """
    if len(sep) != 1:
        raise ValueError("separator must be exactly one character")
    v = _col(line)
    trimmed = F.rtrim(v, F.lit(sep))
    pattern = re.escape(sep)
    parts = F.split(trimmed, pattern, limit if limit else -1)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(parts)
    )


def field(fields: Column, index: int) -> Column:
    """Zero-based element of a field array, NULL when the line is too short."""
    return F.get(fields, index)


def first_char(text: Column | str) -> Column:
    """First code point of ``text``: ``""`` for an empty string, NULL for NULL."""
    return F.substring(_col(text), 1, 1)
