"""Phrase collocations from one FM-index per shard and language, over word ids.

A shard keeps the Burrows-Wheeler transform of its words, sorted as deep as the
longest phrase asked for. A phrase is an interval of that order; extending all
intervals to the left through the transform, one word at a time, enumerates
every phrase with its count. A phrase is only frequent over all shards
together, so each shard first sends the hashes of its phrases, counted in bins
whose number grows with the text, and learns which of them can be frequent at
all. Those are then sent as text, and their counts are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.llm.common import slices, stored

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b"." * len(_BREAKS) + bytes(range(97, 123)))
_STRETCH = 4 << 20
_CELL_BITS = 22
_LOAD = 1 << 20  # phrases a bin of 2**22 cells is meant for
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers for words in the order of their first use; a break between phrases is number 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _stretches(text: bytes) -> Iterator[bytes]:
    """``text`` in small letters with a full stop for every break, in parts that end at breaks."""
    text, start = text.translate(_FOLD), 0
    while start < len(text):
        end = text.find(b".", start + _STRETCH) + 1 or len(text)
        yield text[start:end]
        start = end


def _transform(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The symbol before each suffix, suffixes sorted by their first ``depth`` symbols."""
    rank, span, order = symbols.astype("int64"), 1, np.argsort(symbols) if depth == 1 else symbols
    while span < depth:
        step = min(span, depth - span)
        later = np.concatenate([rank[step:], np.zeros(step, "int64")])
        key = rank * (int(rank.max()) + 1) + later
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        span += step
    return symbols[order - 1]


def _build(longest: int, size: int):
    """Index rows ``shard, lang, size, words, bwt`` of the texts of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
        held, made = 0, TaskContext.get().partitionId() << 32

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal made
            for lang, (numbers, parts) in waiting.items():
                symbols = np.concatenate(parts)
                symbols = symbols[(symbols > 0) | (np.concatenate([[1], symbols[:-1]]) > 0)]
                row = [made, lang, int((symbols > 0).sum()), b" ".join(numbers), _transform(symbols, longest).tobytes()]
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], k) for v, k in zip(row, kinds, strict=True)], ["shard", "lang", "size", "words", "bwt"]
                )
                made += 1
            waiting.clear()

        for batch in slices(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part in _stretches(text or b""):
                    numbers, parts = waiting.setdefault(lang, (_Numbers({b".": 0}), [np.zeros(1, "int32")]))
                    words = part.replace(b".", b" . ").split()
                    parts.append(np.fromiter(map(numbers.__getitem__, words), "int32", len(words)))
                    parts.append(np.zeros(1, "int32"))
                    held += len(words)
                    if held >= size:
                        yield from flush()
                        held = 0
        yield from flush()

    return run


class _Phrases:
    """All phrases of up to ``longest`` words in one index, by length: first word, the rest's place, and count."""

    def __init__(self, lang: str, words: bytes, bwt: bytes, longest: int):
        self.words = words.split(b" ")
        symbols = np.frombuffer(bwt, "int32")
        order = np.argsort(symbols, kind="stable")
        first = symbols[order]
        seed = xxhash.xxh32_intdigest(lang)
        names = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words), "uint64", len(self.words))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        hashes: list[np.ndarray] = []
        group, rest = None, np.zeros(len(first), "int64")
        for _ in range(longest):
            # Going one word to the left keeps the suffixes of one phrase next to each other.
            rest = rest if group is None else group[order]
            alive = (first > 0) & (rest >= 0)
            new = alive.copy()
            new[1:] &= (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
            group = np.where(alive, np.cumsum(new) - 1, -1)
            heads, tails = first[new], rest[new]
            self.levels.append((heads, tails, np.bincount(group[alive], minlength=len(heads))))
            before = hashes[-1][tails] if hashes else np.zeros(1, "uint64")
            mixed = before * _MIX + names[heads]
            hashes.append((mixed ^ (mixed >> np.uint64(29))) * _MIX)
        self.hashes, self.counts = np.concatenate(hashes), np.concatenate([c for _, _, c in self.levels])

    def cells(self, bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The occupied cells in order, where each bin's start, and the place of every phrase's cell among them."""
        cell = self.hashes >> np.uint64(64 - _CELL_BITS - (bins.bit_length() - 1))
        found, place = np.unique(cell, return_inverse=True)
        return found, np.searchsorted(found, np.arange(bins + 1, dtype="uint64") << np.uint64(_CELL_BITS)), place

    def texts(self, chosen: np.ndarray) -> list[str]:
        """The texts of the ``chosen`` phrases, in the order of ``hashes``."""
        words, start, out = np.array([w.decode("utf-8", "replace") for w in self.words], object), 0, []
        for length, (heads, _, _) in enumerate(self.levels, 1):
            columns, place = [], np.flatnonzero(chosen[start : start + len(heads)])
            for heads_, tails_, _ in self.levels[length - 1 :: -1]:
                columns.append(words[heads_[place]])
                place = tails_[place]
            out += map(" ".join, zip(*columns, strict=True))
            start += len(heads)
        return out


def _packed(cells: np.ndarray) -> bytes:
    """Sorted cells of a bin, byte by byte of all of them, which compresses well."""
    return (cells & np.uint64((1 << _CELL_BITS) - 1)).astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def _unpacked(cells: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(cells, "u1").reshape(4, -1).T).view("<u4").ravel()


def _hashed(longest: int, bins: int, minimum: int):
    """``bin, shard, cells, counts`` of every shard's phrases; counts matter up to ``minimum`` only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, lang, words, bwt = (batch.column(c)[i].as_py() for c in ("shard", "lang", "words", "bwt"))
                phrases = _Phrases(lang, words, bwt, longest)
                cells, starts, place = phrases.cells(bins)
                sums = np.minimum(np.bincount(place, phrases.counts, len(cells)), minimum).astype("<u4")
                some = np.flatnonzero(np.diff(starts))
                spans = [slice(starts[b], starts[b + 1]) for b in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some.astype("int64")), pa.array(np.full(len(some), shard)),
                     pa.array([_packed(cells[s]) for s in spans], pa.binary()), pa.array([sums[s].tobytes() for s in spans], pa.binary())],
                    ["bin", "shard", "cells", "counts"],
                )

    return run


def _answers(minimum: int):
    """``shard, bin, frequent``: which of a shard's cells hold ``minimum`` phrases over all shards, as bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, sums = None, [], np.zeros(1 << _CELL_BITS, "int64")

        def answer() -> pa.RecordBatch:
            found = [(shard, np.packbits(sums[cells] >= minimum).tobytes()) for shard, cells in rows]
            found = [(shard, bits) for shard, bits in found if any(bits)]
            for _, cells in rows:
                sums[cells] = 0
            return pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in found], pa.int64()), pa.array([current] * len(found), pa.int64()), pa.array([b for _, b in found], pa.binary())],
                ["shard", "bin", "frequent"],
            )

        for batch in batches:
            for i in range(batch.num_rows):
                at, shard, cells, counts = (c[i].as_py() for c in batch.columns)
                if at != current:
                    yield answer()
                    current, rows = at, []
                places = _unpacked(cells)
                sums[places] += np.frombuffer(counts, "<u4")
                rows.append((shard, places))
        yield answer()

    return run


def _frequent(longest: int, bins: int):
    """``part, lang, phrases, counts`` of the phrases that the answers leave in the running, 16 bins to a part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, words, bwt, answers = (batch.column(c)[i].as_py() for c in ("lang", "words", "bwt", "answers"))
                phrases = _Phrases(lang, words, bwt, longest)
                cells, starts, place = phrases.cells(bins)
                alive = np.zeros(len(cells), bool)
                for a in answers:
                    span = slice(starts[a["bin"]], starts[a["bin"] + 1])
                    alive[span] = np.unpackbits(np.frombuffer(a["frequent"], "u1"), count=span.stop - span.start)
                chosen = alive[place]
                part = (cells[place[chosen]] >> np.uint64(_CELL_BITS + 4)).astype("int64")
                order = np.argsort(part, kind="stable")
                found, first = np.unique(part[order], return_index=True)
                offsets = pa.array([*first, len(order)], pa.int32())
                texts = pa.array(phrases.texts(chosen), pa.string()).take(pa.array(order))
                counts = pa.array(phrases.counts[chosen][order].astype("int64"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array([lang] * len(found), pa.string()), *(pa.ListArray.from_arrays(offsets, v) for v in (texts, counts))],
                    ["part", "lang", "phrases", "counts"],
                )

    return run


def _summed(minimum: int):
    """``lang, phrase, count`` over all shards, for the phrases that reach ``minimum``; rows come in the order of their parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, []

        def total() -> Iterator[pa.RecordBatch]:
            if waiting:
                sums = pa.concat_tables(waiting).group_by(["lang", "phrase"]).aggregate([("count", "sum")])
                sums = sums.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"])
                yield from sums.filter(pc.greater_equal(sums["count"], minimum)).combine_chunks().to_batches()

        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column(0)[i].as_py() != current:
                    yield from total()
                    current, waiting = batch.column(0)[i].as_py(), []
                phrases, counts = (batch.column(c)[i].values for c in ("phrases", "counts"))
                langs = pa.repeat(batch.column("lang")[i], len(phrases))
                waiting.append(pa.table([langs, phrases, counts], ["lang", "phrase", "count"]))
        yield from total()

    return run


def phrase_counts(
    docs: DataFrame, minimum: int = 100, longest: int = 5, shard: int = 1 << 21, text: str = "text", lang: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of 1 to ``longest`` words that occur ``minimum`` times in a language, and all its words.

    Returns ``lang, phrase, count, words`` and ``lang, n``. A shard holds about
    ``shard`` words; a longer stretch of text without any break is kept whole.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    index = stored(
        rows.mapInArrow(_build(longest, shard), "shard long, lang string, size long, words binary, bwt binary"), "phrase_index"
    )
    totals = index.groupBy("lang").agg(F.sum("size").alias("n"))
    size = (index.agg(F.sum("size")).first()[0] or 0) * longest
    bins = 1 << max(6, (size // _LOAD).bit_length())
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), bins // 64)
    sent = index.mapInArrow(_hashed(longest, bins, minimum), "bin long, shard long, cells binary, counts binary")
    answers = sent.repartition(parts, "bin").sortWithinPartitions("bin").mapInArrow(
        _answers(minimum), "shard long, bin long, frequent binary"
    )
    asked = answers.groupBy("shard").agg(F.collect_list(F.struct("bin", "frequent")).alias("answers"))
    found = index.select("shard", "lang", "words", "bwt").join(asked, "shard").mapInArrow(
        _frequent(longest, bins), "part long, lang string, phrases array<string>, counts array<long>"
    )
    summed = found.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(
        _summed(minimum), "lang string, phrase string, count long"
    )
    words = F.char_length("phrase") - F.char_length(F.replace("phrase", F.lit(" "))) + 1
    return stored(summed.withColumn("words", words), "phrase_counts"), totals


def collocations(
    docs: DataFrame, minimum: int = 100, longest: int = 5, first: int = 2000, contained: int = 100, shard: int = 1 << 21,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``first`` strongest collocations of every language: phrases whose parts meet far oftener than by chance.

    Words stand between blanks and are compared in small ASCII letters; a
    phrase does not reach over ``. , ; : ! ?`` or a line break. Its score is
    1000 times the count expected of its weakest cut in two, as a factor and
    rounded down: ``1000 * a * n / (l * r)`` for ``a`` occurrences of the
    phrase, ``l`` and ``r`` of its parts and ``n`` words in the language. Ties
    between cuts go to the earliest. A phrase is dropped where a longer one that
    contains it makes up ``contained`` per cent of its occurrences. Returns
    ``lang, rank, phrase, a, l, r, n, score``, best first, then by ``a`` and
    the phrase's bytes. A null language is ``und``; null and empty texts hold
    no word; repeated rows count as often as they occur; other columns are
    ignored, and an empty table gives an empty result.
    """
    counts, totals = phrase_counts(docs, minimum, longest, shard, text, lang)
    whole = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = whole.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)")
    ).withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
        cuts = cuts.join(parts, ["lang", side])
    # One row for each language.
    cuts = cuts.join(F.broadcast(totals), "lang")
    exact = "cast(cast(1000 as decimal(38, 0)) * a * n div (cast(l as decimal(38, 0)) * r) as long)"
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))
    # Every phrase is the right extension of its beginning and the left extension of its end.
    beginning, end = "substring_index(phrase, ' ', words - 1)", "substring(phrase, instr(phrase, ' ') + 1)"
    longer = whole.where("words > 2").select("lang", F.explode(F.expr(f"array({beginning}, {end})")).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("extended"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("extended").isNull() | (F.col("extended") * 100 < F.col("a") * contained)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
