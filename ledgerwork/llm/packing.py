"""Concatenate-and-cut packing of tokenised documents into fixed windows.

The documents are tokenised once and written with their token ids, each
partition keeping a running token count. The partition totals (one row per
partition) are prefix-summed into global offsets, and a second pass over the
ids cuts the endless stream at every multiple of the window length. Only the
last window can need padding.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwork.llm.common import slices, stored

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON text, with its added tokens."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    symbols = _byte_symbols()
    ranks = {
        bytes(symbols[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The same vocabulary in the slower library, which no run of white space is too long for."""
    return Tokenizer.from_str(vocabulary)


def token_ids(vocabulary: str, text: str) -> list[int]:
    """The ids of ``text``. A run of about a million blanks or more is beyond the fast encoder's stack."""
    try:
        return load_encoder(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def _tokenise(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(path, encoding="utf-8") as file:
            vocabulary = file.read()
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [
                np.array([*token_ids(vocabulary, text or ""), end_id], "<u4")
                for text in batch.column(1).to_pylist()
            ]
            sizes = np.array([len(x) for x in ids], "int64")
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            narrow = "<u2" if max(int(x.max()) for x in ids) < 1 << 16 else "<u4"
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ids), part, "int32")),
                    pa.array(starts),
                    pa.array(sizes),
                    pa.array([x.astype(narrow).tobytes() for x in ids], pa.binary()),
                ],
                ["id", "part", "before", "tokens", "ids"],
            )

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, found = [], []
            for row, (at, size, packed) in enumerate(
                zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)
            ):
                ids = np.frombuffer(packed, f"<u{len(packed) // size}").astype("<u4")
                start = 0
                while start < size:
                    length = min(size - start, window - (at + start) % window)
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append(row)
                    found.append((start, length, crc, size, *divmod(at + start, window)))
                    start += length
            columns = np.array(found, "int64").reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), *map(pa.array, columns)],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def pack(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack every document into windows of ``window`` tokens; one row per piece.

    ``tokenizer`` is the path of a byte-level BPE in the ``tokenizers`` JSON
    format, readable on every worker. A document's ids are those of its text,
    in which an added token written out is that token, followed by ``end_id``; a null text counts as empty. Repeated rows are
    packed as often as they occur, a null id stays null, other columns are
    ignored, and an empty table gives an empty result. Returns ``id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset``: the piece is ids
    ``start`` to ``start + length`` of its document and lies at ``offset`` in
    its sequence; the checksum is over the ids as little-endian 32-bit words.
    """
    kind = docs.schema[id].dataType.simpleString()
    tokens = stored(
        docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
            _tokenise(tokenizer, end_id), f"id {kind}, part int, before long, tokens long, ids binary"
        ),
        "packing",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tokens.groupBy("part")
        .agg(F.sum("tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    )
    # One row per partition, whatever the number of documents.
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "id", (F.col("first") + F.col("before")).alias("at"), "tokens", "ids"
    )
    return placed.mapInArrow(
        _cut(window),
        f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id)
