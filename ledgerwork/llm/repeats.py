"""Passages that several documents share, found with a sparse suffix array.

Suffixes of the documents are kept only where the hash of the next few words
is the least of its surroundings, so equal passages keep the same suffixes.
Sorting them brings equal beginnings together, and neighbours of different
documents show what is shared. From there matches are extended to the left up
to the previous shared suffix, word by word, by a second sorted comparison of
whole passages, and to the right by the suffixes that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import slices, stored

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPAN = 16  # kept suffixes are at most so many words apart
_GRAM = 3


class _Words:
    """Word hashes of a column of texts, and hashes of any run of words."""

    def __init__(self, texts: pa.Array):
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        values, sizes = words.flatten(), pc.list_value_length(words).to_numpy()
        filled = pc.not_equal(values, "")  # white space at either end gives an empty word
        if not pc.all(filled).as_py():
            rows = np.repeat(np.arange(len(sizes)), sizes)[filled.to_numpy(zero_copy_only=False)]
            values, sizes = values.filter(filled), np.bincount(rows, minlength=len(sizes))
        coded = values.dictionary_encode()
        known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), "u8", len(coded.dictionary))
        hashes = known[coded.indices.to_numpy()] if len(known) else known
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        n = len(hashes)
        with np.errstate(over="ignore"):
            self.unshift = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _INVERSE))])
            powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _BASE))])[:n]
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers)])
        self.doc = np.repeat(np.arange(len(sizes)), sizes)

    def run(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` words from each position."""
        with np.errstate(over="ignore"):
            h = (self.sums[at + length] - self.sums[at]) * self.unshift[at]
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            return h ^ (h >> np.uint64(32))

    def kept(self) -> np.ndarray:
        """Positions whose next words have the least hash of some stretch of ``_SPAN`` positions."""
        n = len(self.doc)
        value = np.zeros(n, "u8")
        left = self.ends[self.doc] - np.arange(n)
        value[left >= _GRAM] = self.run(np.flatnonzero(left >= _GRAM), _GRAM) | np.uint64(1)
        least = value.copy()
        for step in (1, 2, 4, 8):
            least[:-step] = np.minimum(least[:-step], least[step:])
        least[left < _SPAN - 1 + _GRAM] = 0
        for step in (1, 2, 4, 8):
            least[step:] = np.maximum(least[step:], least[:-step].copy())
        return np.flatnonzero((value == least) & (value > 0))


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """The rows ``key, id, at`` whose key also occurs with another id.

    The rows are sorted over all partitions, so the rows of a frequent key
    are spread over many tasks. Each task compares neighbours; what it cannot
    tell about its first and last key is settled from those few rows.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "id", "at"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = least = most = np.zeros((3, 0), "i8")  # least, most: rows with the known key's first and last id
        known, first = None, True  # known: a key already seen with two ids; first: no key has ended yet

        def out(columns: np.ndarray, state: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(np.full(columns.shape[1], state, "i4"))], [*order, "state"]
            )

        for batch in batches:
            new = np.stack([c.to_numpy() for c in batch.columns])
            if not new.shape[1]:
                continue
            held = np.concatenate([held, new], axis=1)
            key, id = held[0], held[1]
            starts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
            ends = np.append(starts[1:], len(key))
            several = (id[starts] != id[ends - 1]) | (key[starts] == known if known is not None else False)
            if first and several[0]:
                yield out(held[:, [0, ends[0] - 1]], 2)  # two ids show the partition before that this key is shared
            if first and not several[0] and len(starts) > 1:
                yield out(held[:, : ends[0]], 1)
            if len(starts) > 1 or several[0]:
                first = False
            if several.any():
                yield out(held[:, np.repeat(several, ends - starts)], 0)
            if several[-1]:
                least = least if key[-1] == known else held[:, starts[-1] : starts[-1] + 1]
                most = held[:, -1:]
            known = key[-1] if several[-1] else None
            held = held[:, len(key) :] if several[-1] else held[:, starts[-1] :]
        if held.shape[1]:
            yield out(held, 1)
        elif known is not None:
            yield out(np.concatenate([least, most], axis=1), 2)

    dealt = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(*order)
    found = stored(dealt.mapInArrow(compare, "key long, id long, at long, state int"), name)
    edges = found.where("state > 0")
    settled = edges.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    late = edges.where("state = 1").join(settled, "key", "left_semi")
    return found.where("state = 0").unionByName(late).select("id", "at")


def repeated_passages(docs: DataFrame, words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``words`` or more words that also occur in another document.

    Returns ``id, start, end``: the stretches of a document, in words, every
    word of which lies in a passage of at least ``words`` words that a document
    with another id contains too, word for word. Words are parted by ASCII
    white space. Repeats inside one document, and rows repeating an id, do
    not count; null texts and ids and shorter texts have no passages.
    """
    if words < 2 * _SPAN + _GRAM:
        raise ValueError(f"words must be at least {2 * _SPAN + _GRAM}")
    begin = words - _SPAN + 1  # a shared passage holds a kept suffix with at least so many of its words

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _Words(batch.column(1))
            at = w.kept()
            at = at[at + begin <= w.ends[w.doc[at]]]
            rows = w.doc[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(w.run(at, begin).view("i8")), batch.column(0).take(pa.array(rows)), pa.array(at - w.starts[rows])],
                ["key", "id", "at"],
            )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _Words(batch.column(1))
            marks = batch.column(2)
            rows = np.repeat(np.arange(len(marks)), pc.list_value_length(marks).to_numpy())
            at = np.sort(marks.flatten().to_numpy() + w.starts[rows])  # documents stay in order
            # All starts after the shared suffix before, up to this one.
            before = np.concatenate([[-1], at])[: len(at)]
            low = np.maximum(np.maximum(before + 1, w.starts[rows]), at - _SPAN + 1)
            counts = at - low + 1
            starts = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            starts = starts[starts + words <= w.ends[w.doc[starts]]]
            rows = w.doc[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(w.run(starts, words).view("i8")), batch.column(0).take(pa.array(rows)), pa.array(starts - w.starts[rows])],
                ["key", "id", "at"],
            )

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, at in enumerate(batch.column(1)):
                at = np.sort(at.values.to_numpy())
                cuts = np.flatnonzero(at[1:] > at[:-1] + words) + 1
                for part in np.split(at, cuts):
                    rows.append(row)
                    found.append((part[0], part[-1] + words))
            start, end = np.array(found, "i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(start), pa.array(end)], ["id", "start", "end"]
            )

    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "key long, id long, at long"
    common = _shared(texts.mapInArrow(suffixes, schema), "repeats_suffixes")
    marks = common.groupBy("id").agg(F.collect_set("at").alias("marks"))
    whole = _shared(texts.join(marks, "id").mapInArrow(passages, schema), "repeats_passages")
    places = whole.groupBy("id").agg(F.collect_set("at").alias("places"))
    return places.mapInArrow(spans, "id long, start long, end long").withColumnRenamed("id", id)
