"""Strict integer parsing of text fields.

A value is an integer when it is an optional ``+`` or ``-`` followed by
ASCII digits only: no spaces, thousands separators or decimal point.
Spark's cast alone is too lenient (it trims spaces), so a full-match regex
gates the cast, and ``try_cast`` turns overflow into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when ``c`` is sign-and-ASCII-digits text (NULL stays NULL)."""
    return _col(c).rlike(INTEGER_TEXT)


def strict_int(c: Column | str) -> Column:
    """Parse as a 32-bit integer; NULL when not integer text or out of range."""
    v = _col(c)
    return F.when(is_integer_text(v), v.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """Parse as a 64-bit integer; NULL when not integer text or out of range."""
    v = _col(c)
    return F.when(is_integer_text(v), v.try_cast("bigint"))


def int_or_zero(c: Column | str) -> Column:
    """Clean a dirty integer column: any parse failure (or NULL) gives 0."""
    return F.coalesce(strict_int(c), F.lit(0))
