"""Property tests of the column functions against plain-Python statements of their rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwork.functions.binary import decode_int_be, decode_long_be, encode_int_be, encode_long_be
from ledgerwork.functions.keys import composite_key
from ledgerwork.functions.numbers import strict_int, strict_long
from ledgerwork.functions.text import first_char, split_fields

SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
LINE_CHARS = st.sampled_from(list("ab ,\t\r\"'xé7ß") + [" ", "\U0001F600"])
LINES = st.lists(st.text(LINE_CHARS, max_size=12), min_size=20, max_size=80)


def split_rule(line: str, sep: str) -> list[str]:
    """Split on every separator; an empty line is one empty field; trailing empty fields dropped."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(lines=LINES, sep=st.sampled_from([" ", ",", "\t"]))
def test_split_fields_rule(spark, lines, sep):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, v string")
    got = {r.i: r.f for r in df.select("i", split_fields("v", sep).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == split_rule(line, sep), repr(line)
    limited = {r.i: r.f for r in df.select("i", split_fields("v", sep, limit=3).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert limited[i][:2] == split_rule(line, sep)[:2]


NUMBERS = st.lists(
    st.one_of(
        st.integers(-(2**70), 2**70).map(str),
        st.integers(-(2**40), 2**40).map(lambda n: ("+" if n >= 0 else "") + str(n)),
        st.text(st.sampled_from(list("0123456789+- .,eNA١")), max_size=8),
        st.none(),
    ),
    min_size=20,
    max_size=80,
)


def int_rule(text, bits):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


@SETTINGS
@given(values=NUMBERS)
def test_strict_integer_rule(spark, values):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(values)], "i int, v string")
    rows = df.select("i", strict_int("v").alias("a"), strict_long("v").alias("b")).collect()
    for r in rows:
        assert r.a == int_rule(values[r.i], 32), values[r.i]
        assert r.b == int_rule(values[r.i], 64), values[r.i]


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), st.integers(-(2**63), 2**63 - 1)), min_size=10, max_size=60))
def test_codec_round_trip_and_bytes(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    enc = df.select("a", "b", encode_int_be("a").alias("k"), encode_long_be("b").alias("v"))
    for r in enc.select("a", "b", "k", "v", decode_int_be("k").alias("a2"), decode_long_be("v").alias("b2")).collect():
        assert bytes(r.k) == r.a.to_bytes(4, "big", signed=True)
        assert bytes(r.v) == r.b.to_bytes(8, "big", signed=True)
        assert (r.a2, r.b2) == (r.a, r.b)


@SETTINGS
@given(blobs=st.lists(st.one_of(st.binary(max_size=10), st.none()), min_size=10, max_size=60))
def test_decode_rejects_wrong_widths(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    for r in df.select("i", decode_int_be("b").alias("x"), decode_long_be("b").alias("y")).collect():
        blob = blobs[r.i]
        assert r.x == (int.from_bytes(blob, "big", signed=True) if blob is not None and len(blob) == 4 else None)
        assert r.y == (int.from_bytes(blob, "big", signed=True) if blob is not None and len(blob) == 8 else None)


@SETTINGS
@given(names=st.lists(st.one_of(st.text(LINE_CHARS, max_size=5), st.none()), min_size=10, max_size=40))
def test_first_char_and_keys(spark, names):
    df = spark.createDataFrame([(i, n, n) for i, n in enumerate(names)], "i int, a string, b string")
    rows = df.select(
        "i", first_char("a").alias("c"), composite_key("a", "b", sep=":").alias("k"), F.upper("a").alias("u")
    ).collect()
    for r in rows:
        n = names[r.i]
        assert r.c == (None if n is None else n[:1])
        assert r.k == (None if n is None else f"{n}:{n}")
