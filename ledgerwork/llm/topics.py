"""Topics for texts that carry none, learned from the words that go together.

Every text is turned into a bag of hashed words, in which words that most texts
share count little. All different bags are grouped by spherical k-means, each
language for itself, as otherwise the topics would be the languages. Every text
then takes the topic whose centre its own bag is nearest to. Topics are numbered
by size, so that the first is each language's commonest.

Each round of k-means is one pass of Spark over the bags: tasks add up the bags
nearest to each centre, and only these sums, a few for each language, are gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerwork.llm.common import slices, stored

_BUCKETS = 1024
_OTHER = "none"
_SCALE = 1 << 20  # vectors are summed as whole numbers, so that the order of the rows never matters


class Bags:
    """Hashed word counts of texts: for every text its buckets in order, and how often each occurs."""

    def __init__(self, sizes: np.ndarray, buckets: np.ndarray, counts: np.ndarray):
        self.sizes, self.buckets, self.counts = sizes, buckets, counts
        self.rows = np.repeat(np.arange(len(sizes)), sizes)

    @staticmethod
    def of_texts(texts: list[bytes | None]) -> Bags:
        """ASCII case is ignored."""
        words = [(t or b"").lower().split() for t in texts]
        cells = np.repeat(np.arange(len(texts)) * _BUCKETS, [len(w) for w in words])
        cells += np.fromiter(map(zlib.crc32, chain.from_iterable(words)), "int64", len(cells)) % _BUCKETS
        counts = np.bincount(cells, minlength=len(texts) * _BUCKETS)
        used = np.flatnonzero(counts)
        return Bags(np.bincount(used // _BUCKETS, minlength=len(texts)), used % _BUCKETS, counts[used])

    @staticmethod
    def of_column(column: pa.Array) -> Bags:
        ends = np.frombuffer(column.buffers()[1], "int32")[column.offset : column.offset + len(column) + 1].astype("int64")
        pairs = np.frombuffer(column.buffers()[2] or b"", "uint8")[ends[0] : ends[-1]].view("<i4").reshape(-1, 2)
        return Bags(np.diff(ends) // 8, pairs[:, 0].astype("int64"), pairs[:, 1].astype("int64"))

    def column(self) -> pa.Array:
        """The bags as binary values, which Spark moves much faster than nested arrays: pairs of bucket and count."""
        pairs = np.stack([self.buckets, self.counts], axis=1).astype("<i4")
        ends = np.append(0, np.cumsum(self.sizes) * 8).astype("int32")
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), [None, pa.py_buffer(ends), pa.py_buffer(pairs)])

    def words(self) -> np.ndarray:
        return np.bincount(self.rows, self.counts, len(self.sizes)).astype("int64")


def _bags(column: pa.Array) -> Bags:
    return Bags.of_column(column) if pa.types.is_binary(column.type) else Bags.of_texts(column.cast(pa.binary()).to_pylist())


class TopicModel:
    """For each language the weights of its words and the centres of its topics."""

    def __init__(self, weights: dict[str | None, np.ndarray], centres: dict[str | None, np.ndarray]):
        self.at = {name: i for i, name in enumerate(weights)}
        self.weights = np.stack(list(weights.values())) if weights else np.zeros((1, _BUCKETS))
        self.centres = np.stack([centres[name] for name in weights]) if weights else np.zeros((1, 1, _BUCKETS))

    def vectors(self, bags: Bags, langs: np.ndarray) -> np.ndarray:
        """The entries of the texts' vectors of length 1; ``langs`` numbers their languages."""
        x = np.log1p(bags.counts) * self.weights[langs[bags.rows], bags.buckets]
        return x / np.maximum(np.sqrt(np.bincount(bags.rows, x * x, len(langs))), 1e-12)[bags.rows]

    def nearest(self, bags: Bags, langs: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Each text's topic."""
        cells, centres = (langs % len(self.weights))[bags.rows] * _BUCKETS + bags.buckets, self.centres.swapaxes(0, 1)
        return np.argmax([np.bincount(bags.rows, x * c.reshape(-1)[cells], len(langs)) for c in centres], axis=0)


def with_bags(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the bag of each whole text in the place of the text; a null text has an empty one."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            yield batch.set_column(at, text, Bags.of_texts(batch.column(at).cast(pa.binary()).to_pylist()).column())

    return docs.mapInArrow(run, StructType([StructField(text, BinaryType()) if f.name == text else f for f in docs.schema.fields]))


def _sums(bags: DataFrame, names: list[str | None], values: Callable[[Bags, np.ndarray], tuple[np.ndarray, np.ndarray]], topics: int) -> np.ndarray:
    """By language and topic the sum of the bags' entries by bucket, and in a last column the number of bags.

    ``values`` gives each bag's topic and its entries, which must be whole numbers.
    """
    at, width = {name: i for i, name in enumerate(names)}, _BUCKETS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, langs = Bags.of_column(batch.column(1)), np.array([at[x] for x in batch.column(0).to_pylist()], "int64")
            groups, entries = values(found, langs)
            place = (langs * topics + groups) * width
            sums = np.bincount(place[found.rows] + found.buckets, entries, len(names) * topics * width)
            sums += np.bincount(place + _BUCKETS, minlength=len(sums))
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used].astype("int64"))], ["cell", "total"])

    total = np.zeros(len(names) * topics * width)
    found = bags.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total[found["cell"].to_numpy()] = found["total"].to_numpy()
    return total.reshape(len(names), topics, width)


def learn_topics(
    docs: DataFrame, topics: int = 4, rounds: int = 20, tolerance: float = 1e-3, text: str = "text", lang: str = "lang"
) -> TopicModel:
    """Learn each language's topics from all its whole texts; those with equal bags count once.

    ``text`` holds texts, or the bags that ``with_bags`` makes of them. K-means
    starts from the texts with the least hashes, one for each topic, and ends
    when no centre moves further than ``tolerance``, or after ``rounds``.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("bag"))
    if docs.schema[text].dataType != BinaryType():
        rows = with_bags(rows, "bag")
    bags = stored(rows.where(F.length("bag") > 0).distinct(), "topic_bags")
    hashed = F.xxhash64("bag")
    starts = bags.groupBy("lang", F.pmod(hashed, F.lit(topics)).alias("slot")).agg(F.min_by("bag", hashed).alias("bag"))
    first = starts.orderBy("lang", "slot").select("lang", "bag").toArrow()
    names = list(dict.fromkeys(first["lang"].to_pylist()))
    if not names:
        return TopicModel({}, {})
    seen = _sums(bags, names, lambda found, langs: (np.zeros(len(langs), "int64"), np.ones(len(found.rows))), 1)[:, 0]
    weights = {name: np.log((row[-1] + 1) / (row[:-1] + 1)) for name, row in zip(names, seen, strict=True)}
    model = TopicModel(weights, {name: np.zeros((topics, _BUCKETS)) for name in names})

    chosen, langs = Bags.of_column(pa.concat_arrays(first["bag"].chunks).cast(pa.binary())), np.array([model.at[x] for x in first["lang"].to_pylist()])
    dense = np.zeros((len(langs), _BUCKETS))
    dense[chosen.rows, chosen.buckets] = model.vectors(chosen, langs)
    for i in range(len(names)):
        model.centres[i] = np.resize(dense[langs == i], (topics, _BUCKETS))  # too few texts are taken again

    def values(found: Bags, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = model.vectors(found, langs)
        return model.nearest(found, langs, x), np.rint(x * _SCALE)

    for _ in range(rounds):
        sums = _sums(bags, names, values, topics)
        norms = np.linalg.norm(sums[:, :, :-1], axis=2, keepdims=True)
        centres = np.where(norms > 0, sums[:, :, :-1] / np.maximum(norms, 1), model.centres)
        moved = np.linalg.norm(centres - model.centres, axis=2).max()
        model.centres = centres
        if moved <= tolerance:
            break
    order = np.argsort(-sums[:, :, -1], axis=1, kind="stable")
    model.centres = np.take_along_axis(model.centres, order[:, :, None], axis=1)
    return model


def with_topics(
    docs: DataFrame, model: TopicModel, topic: str, words: str, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``docs`` with each whole text's ``topic`` and number of ``words`` as further columns.

    ``text`` holds texts, or the bags that ``with_bags`` makes of them. A text
    without words, or in a language without a model, has the topic ``none``.
    """
    at, of = docs.columns.index(text), docs.columns.index(lang)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            bags = _bags(batch.column(at))
            known = np.array([model.at.get(x, -1) for x in batch.column(of).to_pylist()], "int64")
            nearest = model.nearest(bags, known, model.vectors(bags, known))
            names = [f"topic {k}" if n and i >= 0 else _OTHER for k, n, i in zip(nearest, bags.sizes, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(bags.words())], [*batch.schema.names, topic, words]
            )

    schema = StructType([*docs.schema.fields]).add(topic, "string").add(words, "long")
    return docs.mapInArrow(run, schema)
