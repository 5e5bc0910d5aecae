"""SimHash near-duplicates, linked through deletion variants of fingerprint segments.

A 64-bit fingerprint is cut into two halves. Of two fingerprints that differ
in at most three bits, one half differs in at most one. Each half is
therefore indexed as it is and once per bit with that bit left out, and an
equality join on these variants brings every such pair together; the full
distance is then checked. Variants shared by very many fingerprints would make
the join quadratic, so these are told apart by deletion variants of the other
half's two quarters as well, of which again one differs in at most one bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import slices, stored
from ledgerwork.operators.graph import connected_components

SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles (ASCII case and white space ignored)."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(tokens), SEED)).view(np.int64))
    count = len(tokens) - words + 1
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, "int64")
    for start in range(0, count, _BLOCK):
        block = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, fingerprint`` of every row; a text without words has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [fingerprint(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id)


def _halves(prints: DataFrame) -> DataFrame:
    halves = prints.select("f", F.explode(F.expr("sequence(0, 1)")).alias("half"))
    return halves.withColumn("v", F.expr("shiftrightunsigned(f, half * 32) & 4294967295L"))


def _variants(halves: DataFrame) -> DataFrame:
    """Every half as it is (side 2) and with each bit left out (side: that bit's value)."""
    bits = halves.withColumn("bit", F.explode(F.expr("sequence(-1, 31)")))
    return bits.select(
        "f",
        F.expr("if(bit < 0, 2, cast(shiftright(v, bit) & 1 as int))").alias("side"),
        F.expr(
            "if(bit < 0, v, v & ~shiftleft(1L, bit)) | shiftleft(cast(bit + 1 as long), 32)"
            " | shiftleft(cast(half as long), 40)"
        ).alias("key"),
    )


def _divided(rows: DataFrame, busy: DataFrame) -> DataFrame:
    """``rows`` with ``part``: 0, or for ``busy`` keys each deletion variant of the other half's quarters."""
    other = F.expr("shiftrightunsigned(f, if(shiftright(key, 40) = 0, 32, 0)) & 4294967295L")
    marked = rows.join(busy.withColumn("full", F.lit(True)), "key", "left").withColumn("other", other)
    places = F.expr("if(full, sequence(0, 31), array(0))")
    quarter = "shiftright(other, if(at < 16, 0, 16)) & 65535L"
    part = F.expr(f"if(full, ({quarter}) & ~shiftleft(1L, at % 16) | shiftleft(cast(at + 1 as long), 16), 0L)")
    return marked.withColumn("at", F.explode(places)).withColumn("part", F.coalesce(part, F.lit(0).cast("long"))).select(
        "f", "side", "key", "part"
    )


def close_pairs(prints: DataFrame, max_bits: int = 2, crowd: int = 4096) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``f``) at most ``max_bits`` (up to 3) apart.

    A pair may come more than once. ``crowd`` is the number of fingerprints
    with one half from which its variants are divided further; it decides the
    cost, never the result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    halves = _halves(prints)
    full = halves.groupBy("half", "v").agg(F.count(F.lit(1)).alias("n"), F.min("f").alias("f")).where(F.col("n") > crowd)
    variants = _divided(_variants(halves), stored(_variants(full).select("key").distinct(), "simhash_busy"))
    left = variants.where("side != 1").withColumnRenamed("f", "a")
    right = variants.where("side != 0").select(F.col("f").alias("b"), "key", "part")
    # Size estimates leave out that each fingerprint became many rows, so a broadcast must be ruled out.
    return left.join(right.hint("merge"), ["key", "part"]).where(
        (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        & ((F.col("side") == 0) | (F.col("a") < F.col("b")))
    ).select("a", "b")


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 2, crowd: int = 4096, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint every document and group those linked by close fingerprints.

    Returns ``id, fingerprint (long), component_id``: the smallest id
    reachable over links, the row's own included. Equal fingerprints always
    link, also those of texts without words or null texts (fingerprint 0).
    Rows repeating an id are kept, and link whatever their texts link; a null id takes the component of its
    fingerprint; other columns are ignored; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, words, id, text), "simhash")
    distinct = stored(
        prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min(id).alias("node")), "simhash_distinct"
    )
    pairs = close_pairs(distinct.select("f"), max_bits, crowd)
    names = distinct.where("node is not null")
    # All these tables grow with the corpus, so none of them may be gathered for a broadcast.
    edges = pairs.join(names.select(F.col("f").alias("a"), F.col("node").alias("src")).hint("merge"), "a").join(
        names.select(F.col("f").alias("b"), F.col("node").alias("dst")).hint("merge"), "b"
    )
    groups = connected_components(names.select("node").distinct(), edges, "src", "dst")
    labels = distinct.join(groups.hint("merge"), "node", "left").select(
        F.col("f").alias("fingerprint"), F.col("component").alias("component_id")
    )
    return prints.join(labels.hint("merge"), "fingerprint").select(id, "fingerprint", "component_id")
