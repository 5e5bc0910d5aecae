"""Big-endian two's-complement byte codecs for binary cell dumps.

Integers are stored the way wide-column stores write them: 4 bytes for a
32-bit int, 8 bytes for a 64-bit long, most significant byte first.
Values of the wrong width decode to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_long_be(c: Column | str) -> Column:
    """64-bit integer to 8 big-endian bytes (hex of a negative long is its two's complement)."""
    v = _col(c).cast("bigint")
    return F.unhex(F.lpad(F.hex(v), 16, "0"))


def encode_int_be(c: Column | str) -> Column:
    """32-bit integer to 4 big-endian bytes; NULL when outside the 32-bit range."""
    v = _col(c).cast("bigint")
    masked = v.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.when(
        v.between(_INT_MIN, _INT_MAX), F.unhex(F.lpad(F.hex(masked), 8, "0"))
    )


def decode_long_be(c: Column | str) -> Column:
    """8 big-endian bytes to a signed 64-bit integer; NULL for any other width."""
    b = _col(c)
    return F.when(
        F.length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint")
    )


def decode_int_be(c: Column | str) -> Column:
    """4 big-endian bytes to a signed 32-bit integer; NULL for any other width."""
    b = _col(c)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned)
    return F.when(F.length(b) == 4, signed.cast("int"))
