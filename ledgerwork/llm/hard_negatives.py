"""Hard negatives by windowed search in a multiway hyperplane tree.

A hard negative is a vector of another label that scores nearly, but not quite,
as high against an anchor as the anchor's positives do. Vectors are laid on a
sphere by one more component, so that a window of inner products is a ring of
distances around the anchor. The tree's split points keep, for every subtree
beside them, the range of distances of all its vectors; a subtree whose range
cannot meet the ring is left out. Vectors of the remaining leaves are compared
exactly, so the tree decides the cost and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerwork.llm.common import slices, stored
from ledgerwork.llm.vectors import in_blocks, matrix

_SLACK = 1e-6


class SplitTree:
    """Split points chosen from a bounded sample of vectors, and what lies how far from them."""

    def __init__(self, sample: np.ndarray, top: float, ways: int = 8, levels: int = 2, least: int = 64):
        self.top, self.leaves = top, 0
        self.points = np.zeros((0, sample.shape[1] + 1))
        self.root = self._split(self._lifted(sample), ways, levels, least)

    def _lifted(self, x: np.ndarray) -> np.ndarray:
        """``x`` with the component that puts every vector at the same distance from zero."""
        return np.hstack([x, np.sqrt(np.maximum(self.top - (x * x).sum(1), 0))[:, None]])

    def _split(self, x: np.ndarray, ways: int, levels: int, least: int) -> tuple[int, list] | int:
        """A node as its first split point and its children, or the number of a leaf."""
        if levels == 0 or len(x) <= least:
            self.leaves += 1
            return self.leaves - 1
        pool, chosen = x[: 3 * ways], [0]
        while len(chosen) < ways:
            apart = ((pool[:, None] - pool[chosen]) ** 2).sum(2).min(1)
            if apart.max() == 0:
                break
            chosen.append(int(apart.argmax()))
        first = len(self.points)
        self.points = np.vstack([self.points, pool[chosen]])
        nearest = ((x[:, None] - pool[chosen]) ** 2).sum(2).argmin(1)
        return first, [self._split(x[nearest == j], ways, levels - 1, least) for j in range(len(chosen))]

    def distances(self, x: np.ndarray, asking: bool = False) -> np.ndarray:
        """Distance of each vector to every split point; an asking vector has no additional component."""
        lifted = np.hstack([x, np.zeros((len(x), 1))]) if asking else self._lifted(x)
        size = (lifted * lifted).sum(1)[:, None] + (self.points * self.points).sum(1)
        return np.sqrt(np.maximum(size - 2 * lifted @ self.points.T, 0))

    def place(self, distances: np.ndarray) -> np.ndarray:
        """The leaf of every vector: at each node it follows the nearest split point."""
        out = np.zeros(len(distances), "int32")

        def descend(node: tuple[int, list] | int, rows: np.ndarray) -> None:
            if isinstance(node, int):
                out[rows] = node
                return
            first, children = node
            nearest = distances[rows, first : first + len(children)].argmin(1)
            for j, child in enumerate(children):
                descend(child, rows[nearest == j])

        descend(self.root, np.arange(len(distances)))
        return out

    def visits(self, distances: np.ndarray, near: np.ndarray, far: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold a vector between ``near`` and ``far`` (one column a ring) of each asking one.

        ``low`` and ``high`` bound each leaf's distances (rows) to every split point (columns).
        """
        out = np.zeros((len(distances), self.leaves), bool)

        def below(node: tuple[int, list] | int) -> list[int]:
            return [node] if isinstance(node, int) else [x for child in node[1] for x in below(child)]

        def descend(node: tuple[int, list] | int, rows: np.ndarray) -> None:
            if isinstance(node, int):
                out[rows, node] = True
                return
            first, children = node
            at = slice(first, first + len(children))
            d = distances[rows, at]
            for child in children:
                under = below(child)
                lo, hi = low[under, at].min(0), high[under, at].max(0)
                least = np.maximum(np.maximum(d - hi, lo - d), 0).max(1)[:, None]
                most = (d + hi).min(1)[:, None]
                meets = ((least <= far[rows]) & (most >= near[rows]) & (near[rows] <= far[rows])).any(1)
                descend(child, rows[meets])

        descend(self.root, np.arange(len(distances)))
        return out


def _matching(same: bool, own: np.ndarray, labels: np.ndarray, asked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which vectors an asking one may find: those of the same or of another label, never itself."""
    equal = own[:, None] == labels
    return (equal if same else ~equal) & (asked[:, None] != ids)


def _compare(width: int, k: int, same: bool):
    """The ``k`` best vectors of a block for every query's windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, asked, own = (np.frombuffer(row[c], "<i8") for c in ("ids", "weights", "q_ids", "q_weights"))
                x = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                q = np.frombuffer(row["q_vectors"], "<f8").reshape(len(asked), -1)
                scores = q[:, :width] @ x.T
                allowed, found = _matching(same, own, labels, asked, ids), []
                for at, (low, high) in enumerate(zip(*np.split(q[:, width:].T, 2), strict=True)):
                    i, j = np.nonzero(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
                    order = np.lexsort((ids[j], -scores[i, j], i))
                    i, j = i[order], j[order]
                    first = np.arange(len(i)) - np.searchsorted(i, i) < k
                    i, j = i[first], j[first]
                    found.append((asked[i], np.full(len(i), at), ids[j], scores[i, j].astype("int64")))
                columns = [pa.array(np.concatenate(c).astype("int64")) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "window", "found", "score"])

    return run


class _Index:
    """All vectors in the leaves of a tree, in blocks on shared storage."""

    def __init__(self, rows: DataFrame, sample: int, block: int, share: int):
        self.block, self.width, top = block, *rows.agg(F.max(F.size("vector")), F.max(_size("vector"))).first()
        self.width, top = self.width or 1, top or 0.0
        if top >= 1 << 53:
            raise ValueError("scores of 2**53 and more are not exact: choose a smaller scale")
        seen = rows.select("id", "label", "vector", F.xxhash64("id").alias("_h")).orderBy("_h").limit(sample).toArrow().combine_chunks()
        self.sample = matrix(seen["vector"].combine_chunks(), self.width) if len(seen) else np.zeros((0, self.width))
        self.sample_ids, self.sample_labels = (seen[c].to_numpy().astype("int64") for c in ("id", "label"))
        self.tree, width = SplitTree(self.sample, top), self.width
        tree = self.tree

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                leaf = tree.place(tree.distances(matrix(batch.column("vector"), width)))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["part", *batch.schema.names])

        placed = rows.mapInArrow(place, "part int, id long, label long, vector array<double>")
        self.blocks = stored(in_blocks(placed, ["part"], [], width, block, "label", tree.distances), "negatives_index")
        # One row for each leaf and split point, whatever the number of vectors.
        shape = (tree.leaves, len(tree.points))
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        ranges = self.blocks.select("part", F.posexplode(F.arrays_zip("low", "high")).alias("at", "span"))
        for r in ranges.groupBy("part", "at").agg(F.min("span.low").alias("low"), F.max("span.high").alias("high")).collect():
            self.low[r["part"], r["at"]], self.high[r["part"], r["at"]] = r["low"], r["high"]
        held = dict(self.blocks.groupBy("part").agg(F.sum(F.octet_length("ids")) / 8).collect())
        self.shares = [int(held.get(leaf, 0)) // share + 1 for leaf in range(tree.leaves)]

    def search(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """``anchor, window, found, score``: the ``k`` best vectors in each window of scores, with their ``place``.

        ``queries`` has ``id, label, vector`` and the windows' ends ``lows`` and
        ``highs``. The sample's vectors tell a score that the best ``k`` reach at
        least, which narrows a window before the tree is asked.
        """
        tree, width, low, high = self.tree, self.width, self.low, self.high
        sample, sample_ids, sample_labels = self.sample, self.sample_ids, self.sample_labels
        count = queries.agg(F.max(F.size("lows"))).first()[0] or 1

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1 << 18):
                x = matrix(batch.column("vector"), width)
                lows, highs = (matrix(batch.column(c), count) for c in ("lows", "highs"))
                ends = np.diff(batch.column("lows").offsets.to_numpy())
                lows[np.arange(count) >= ends[:, None]] = np.inf
                ids, own = (batch.column(c).to_numpy() for c in ("id", "label"))
                scores = np.where(_matching(same, own, sample_labels, ids, sample_ids), x @ sample.T, -np.inf)
                if scores.shape[1] >= k:
                    for w in range(count):
                        inside = np.where((scores >= lows[:, w, None]) & (scores <= highs[:, w, None]), scores, -np.inf)
                        lows[:, w] = np.maximum(lows[:, w], np.partition(inside, -k, axis=1)[:, -k])
                size = (x * x).sum(1)[:, None] + tree.top
                with np.errstate(invalid="ignore"):
                    near, far = (np.sqrt(np.maximum(size - 2 * s, 0)) for s in (highs, lows))
                slack = _SLACK * np.sqrt(size)
                far = np.where(lows > highs, -np.inf, far + slack)
                row, leaf = np.nonzero(tree.visits(tree.distances(x, asking=True), near - slack, far, low, high))
                packed = np.hstack([x, lows, highs])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf.astype("int32")), pa.array(ids[row]), pa.array(own[row]), pa.array(list(packed[row]), pa.list_(pa.float64()))],
                    ["part", "id", "label", "vector"],
                )

        sent = queries.select("id", "label", "vector", "lows", "highs").mapInArrow(
            route, "part int, id long, label long, vector array<double>"
        )
        asked = in_blocks(sent, ["part"], [], width + 2 * count, self.block // 8, "label")
        shares = F.element_at(F.lit(self.shares), F.col("part") + 1)
        left = asked.select(
            "part", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"),
            F.col("ids").alias("q_ids"), F.col("weights").alias("q_weights"), F.col("vectors").alias("q_vectors"),
        )
        right = self.blocks.select("part", F.pmod(F.hash("block"), shares).alias("share"), "ids", "weights", "vectors")
        met = left.join(right, ["part", "share"]).mapInArrow(
            _compare(width, k, same), "anchor long, window long, found long, score long"
        )
        best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")
        return met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def _size(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, k: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    sample: int = 4096, block: int = 4096, share: int = 32768, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """The hardest negatives of every anchor that ``anchors`` selects, for each of its positives.

    Components are scaled by ``scale`` and rounded down; scores are the exact
    inner products of these integers. An anchor's positives are its first
    ``positives`` other rows of the same label; the negatives of a positive are
    the first ``k`` rows of another label that score from ``low`` to ``high``
    per cent of it. Higher scores come first, ties by the smaller id. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such rows is absent, and so is one
    that scores below zero.

    The tree's split points come from at most ``sample`` vectors; every vector
    is indexed. Rows without an id, label or vector, or with a null or
    non-finite component, take no part. Of rows that share an id the one with
    the greatest label and vector counts. Shorter vectors count as filled up
    with zeros; labels other than integers are compared by a 64-bit hash;
    other columns are ignored, and an empty table gives an empty result.
    """
    code = F.col(label).cast("long") if isinstance(vectors.schema[label].dataType, IntegralType) else F.xxhash64(label)
    endless = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~endless).select(
        F.col(id).cast("long").alias("id"), F.coalesce(anchors, F.lit(False)).alias("asks"), code.alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    newest = F.max(F.struct("label", "vector", "asks")).alias("r")
    rows = stored(rows.groupBy("id").agg(newest).select("id", "r.label", "r.vector", "r.asks"), "negatives_rows")
    index = _Index(rows.drop("asks"), sample, block, share)
    asking = rows.where("asks").drop("asks")
    endless_window = asking.withColumn("lows", F.lit([float("-inf")])).withColumn("highs", F.lit([float("inf")]))
    pairs = stored(index.search(endless_window, positives, same=True).where("score >= 0"), "negatives_positives")
    ends = pairs.select(
        F.col("anchor").alias("id"), "place",
        F.expr(f"cast((score * {low} + 99) div 100 as double)").alias("low"), F.expr(f"cast(score * {high} div 100 as double)").alias("high"),
    )
    windows = ends.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "low", "high"))).alias("w"))
    asked = asking.join(windows, "id").select("id", "label", "vector", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    found = index.search(asked, k, same=False).select(
        "anchor", (F.col("window") + 1).alias("place"), F.col("place").alias("rank"), F.col("found").alias("negative_id"), F.col("score").alias("negative_score")
    )
    # Places count the positives from 1, as the windows do.
    return found.join(pairs.select("anchor", "place", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
