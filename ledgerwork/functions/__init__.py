"""Column-level helpers built only from Spark's own expressions."""

from ledgerwork.functions.text import field, split_fields, first_char
from ledgerwork.functions.numbers import int_or_zero, strict_int, strict_long, is_integer_text
from ledgerwork.functions.binary import (
    encode_int_be,
    encode_long_be,
    decode_int_be,
    decode_long_be,
)
from ledgerwork.functions.keys import composite_key

__all__ = [
    "field",
    "split_fields",
    "first_char",
    "int_or_zero",
    "strict_int",
    "strict_long",
    "is_integer_text",
    "encode_int_be",
    "encode_long_be",
    "decode_int_be",
    "decode_long_be",
    "composite_key",
]
