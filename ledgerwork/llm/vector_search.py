"""Nearest neighbours through learned partitions.

The neighbour graph of a bounded sample is cut into balanced partitions, and a
small classifier learns to tell from a vector in which partition its
neighbours lie. It places every vector in its most probable partition and
sends every query to the most probable ones, as many as the sample showed to
be needed; the vectors found there are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.llm.common import slices, stored
from ledgerwork.llm.vectors import bounded_sample, in_blocks, matrix, usable


def _halves(x: np.ndarray, rows: np.ndarray, parts: int, first: int, out: np.ndarray) -> None:
    """Cut ``rows`` into ``parts`` (a power of two) equal parts along their main directions."""
    if parts == 1:
        out[rows] = first
        return
    centred = x[rows] - x[rows].mean(0)
    order = rows[np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0], kind="stable")]
    for half, start in ((order[: len(order) // 2], first), (order[len(order) // 2 :], first + parts // 2)):
        _halves(x, half, parts // 2, start, out)


def _balanced(neighbours: np.ndarray, label: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Move nodes to the partition of most neighbours, none growing above its share by a twentieth."""
    n = len(label)
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), neighbours.shape[1]), label[neighbours].ravel()), 1)
        np.add.at(votes, (neighbours.ravel(), np.repeat(label, neighbours.shape[1])), 1)
        votes[np.arange(n), label] += 0.5
        choice, room, new = np.argsort(-votes, axis=1), np.full(parts, int(np.ceil(n / parts * 1.05))), label.copy()
        ranked = np.sort(votes, axis=1)
        for node in np.argsort(ranked[:, -2] - ranked[:, -1], kind="stable"):
            new[node] = next(p for p in choice[node] if room[p] > 0)
            room[new[node]] -= 1
        if (new == label).all():
            break
        label = new
    return label


class Router:
    """A one-layer network from vectors to partition probabilities."""

    def __init__(self, x: np.ndarray, parts: int, k: int, recall: float, hidden: int = 128, seed: int = 7):
        random, n = np.random.default_rng(seed), len(x)
        self.parts = min(parts, 1 << max(0, int(np.log2(max(n // 64, 1)))))
        self.scale = float(np.sqrt((x * x).sum(1).mean())) if n else 1.0
        width = x.shape[1]
        self.weights = [random.normal(0, width**-0.5 * 2, (width, hidden)), np.zeros(hidden), np.zeros((hidden, self.parts)), np.zeros(self.parts)]
        self.reach = 1.0
        if self.parts == 1:
            return
        scores = x @ x.T
        np.fill_diagonal(scores, -np.inf)
        k = min(k, n - 1)
        near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        label = np.zeros(n, int)
        _halves(x, np.arange(n), self.parts, 0, label)
        label = _balanced(near[:, : min(k, 10)], label, self.parts)
        goal = np.eye(self.parts)[label] + np.eye(self.parts)[label[near]].mean(1)
        self._train(x / self.scale, goal / 2, random)
        chance = self.probabilities(x)
        home, order = chance.argmax(1), np.argsort(-chance, axis=1)
        place = np.argsort(order, axis=1)  # each partition's place in a query's order
        before = np.take_along_axis(np.cumsum(np.take_along_axis(chance, order, 1), 1), place, 1) - chance
        needed = before[np.arange(n)[:, None], home[near]]
        self.reach = float(min(1.0, np.quantile(needed, recall) + 1e-6))

    def _train(self, x: np.ndarray, goal: np.ndarray, random: np.random.Generator, epochs: int = 40, batch: int = 256) -> None:
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // batch)):
                step += 1
                hidden = np.maximum(x[rows] @ self.weights[0] + self.weights[1], 0)
                error = (self._softmax(hidden @ self.weights[2] + self.weights[3]) - goal[rows]) / len(rows)
                back = (error @ self.weights[2].T) * (hidden > 0)
                for i, slope in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.99 * second[i] + 0.01 * slope * slope
                    rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[i] = self.weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum(x / self.scale @ self.weights[0] + self.weights[1], 0)
        return self._softmax(hidden @ self.weights[2] + self.weights[3])

    def routes(self, x: np.ndarray, held: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``row, partition`` for every partition a query must visit.

        ``held`` counts the vectors of each partition; visits go on until they
        have met ``k`` vectors besides the query.
        """
        chance = self.probabilities(x)
        order = np.argsort(-chance, axis=1)
        sorted_chance, met = np.take_along_axis(chance, order, 1), held[order]
        likely = np.cumsum(sorted_chance, 1) - sorted_chance <= self.reach
        row, place = np.nonzero(likely | (np.cumsum(met, 1) - met <= k))
        return row, order[row, place]


def _best(k: int):
    """The ``k`` best vectors for each of a block of queries; blocks of vectors that follow each other add up."""

    def compare(queries: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
        scores = np.where(queries[:, None] == ids, -np.inf, q @ x.T)
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(q), -np.inf)
        # Matrix products round by position; what may tie is computed again, alike for equal vectors.
        margin = 1e-9 * np.maximum(np.abs(np.where(np.isfinite(least), least, 0)), 1e-3)
        i, j = np.nonzero((scores >= (least - margin)[:, None]) & (scores > -np.inf))
        parts = len(i) // 65536 + 1
        exact = [(q[a] * x[b]).sum(1) for a, b in zip(np.array_split(i, parts), np.array_split(j, parts), strict=True)]
        return i, ids[j], np.concatenate(exact)

    def first(i: np.ndarray, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -score, i))
        place = np.arange(len(i)) - np.searchsorted(i[order], i[order])
        order = order[place < k]
        return i[order], ids[order], score[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best = np.zeros(0, "<i8"), (np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0))

        def result() -> pa.RecordBatch:
            i, ids, score = best
            return pa.RecordBatch.from_arrays([pa.array(queries[i]), pa.array(ids), pa.array(score)], ["query_id", "id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                ids, asked = (np.frombuffer(batch.column(c)[row].as_py(), "<i8") for c in ("ids", "q_ids"))
                x, q = (
                    np.frombuffer(batch.column(c)[row].as_py(), "<f8").reshape(len(i), -1)
                    for c, i in (("vectors", ids), ("q_vectors", asked))
                )
                found = compare(asked, q, ids, x)
                if np.array_equal(asked, queries):
                    found = tuple(np.concatenate(pair) for pair in zip(best, found, strict=True))
                else:
                    yield result()
                queries, best = asked, first(*found)
        yield result()

    return run


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, parts: int = 16, recall: float = 0.97, sample: int = 4096,
    block: int = 4096, share: int = 32768, id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of largest inner product for every row that ``queries`` selects, itself excluded.

    Returns ``query_id, rank, id, score``, nearest first, ties to the smaller
    id; fewer rows than ``k`` where there are fewer. The partitions are learned
    from at most ``sample`` vectors; every vector is indexed. ``recall`` is the
    share of the sample's neighbours that the visited partitions must hold. A
    partition is searched in shares of about ``share`` vectors, each by a task.
    Vectors that are null, zero, or hold null or non-finite components, and rows
    without an id, take no part; repeated rows count once; shorter vectors
    count as filled up with zeros.
    """
    rows = vectors.where(usable(vector) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).distinct()
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    router = Router(bounded_sample(rows, "v", "id", sample, width), parts, k, recall)

    def packed(parts: np.ndarray, ids: pa.Array, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(parts.astype("int32")), ids, pa.array(list(x), pa.list_(pa.float64()))], ["part", "id", "vector"]
        )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = matrix(batch.column("v"), width)
            yield packed(router.probabilities(x).argmax(1), batch.column("id"), x)

    schema = "part int, id long, vector array<double>"
    placed = rows.select("id", "v").mapInArrow(place, schema)
    index = stored(in_blocks(placed, ["part"], [], width, block), "search_index")
    held = np.zeros(router.parts, "int64")
    # One row for each partition.
    for row in index.groupBy("part").agg(F.sum(F.octet_length("ids")).alias("bytes")).collect():
        held[row["part"]] = row["bytes"] // 8
    shares = F.element_at(F.lit([int(n) // share + 1 for n in held]), F.col("part") + 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = matrix(batch.column("v"), width)
            query, part = router.routes(x, held, k)
            yield packed(part, batch.column("id").take(pa.array(query)), x[query])

    asked = in_blocks(rows.where("asks").select("id", "v").mapInArrow(route, schema), ["part"], [], width, block // 8)
    sent = asked.select(
        "part", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")
    )
    shared = index.select("part", F.pmod(F.hash("block"), shares).alias("share"), "ids", "vectors")
    # A merge join brings all of a share's vectors to one block of queries after the other.
    found = sent.join(shared.hint("merge"), ["part", "share"]).mapInArrow(_best(k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id), "score"
    )
