"""Row-key derivation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(*parts: Column | str, sep: str) -> Column:
    """Join key parts with ``sep``; NULL when any part is NULL.

    ``concat`` is used rather than ``concat_ws``, which would silently skip
    NULL parts and make different records collide. The separator is a
    required argument: with ``""`` the pairs ("A1", "10") and ("A11", "0")
    give the same key, which callers must opt into knowingly.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            pieces.append(F.lit(sep))
        pieces.append(c)
    return F.concat(*pieces)
