"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length one, where a least cosine is a greatest distance
``eps``. Cells of that width on the leading principal axes give the vectors an
order, and stretches of that order become blocks. Only blocks whose bounds lie
within ``eps`` of each other are paired; a pair of blocks is halved again and
again, dropping parts that are provably apart, before vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import stored
from ledgerwork.llm.vectors import bounded_sample, in_blocks, matrix, usable
from ledgerwork.operators.graph import connected_components

_LEAF = 128
_SLACK = 1e-9


def _near(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    return float((gap * gap).sum()) <= eps * eps + _SLACK


def _links(units: tuple, places: tuple, at: tuple[slice, slice], same: bool, eps: float, cosine: float, found: list):
    """Collect the links between two stretches of the order into ``found``."""
    a, b = at
    if not _near(places[0][a], places[1][b], eps):
        return
    sizes = [x.stop - x.start for x in at]
    if max(sizes) > _LEAF:
        halves = [
            [slice(x.start, x.start + n // 2), slice(x.start + n // 2, x.stop)] if n > _LEAF else [x]
            for x, n in zip(at, sizes, strict=True)
        ]
        for left in halves[0]:
            for right in halves[1]:
                if not same or left.start <= right.start:
                    _links(units, places, (left, right), same, eps, cosine, found)
        return
    close = units[0][a] @ units[1][b].T >= cosine
    if same and a.start == b.start:
        close = np.triu(close, 1)
    if close.any():
        i, j = np.nonzero(close)
        found.append((i + a.start, j + b.start))


def _spanning(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that links ``i, j`` connect it to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(axes: np.ndarray, cosine: float, eps: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                ids = [np.frombuffer(row[f"ids_{s}"], "<i8") for s in "ab"]
                weights = [np.frombuffer(row[f"weights_{s}"], "<i8") for s in "ab"]
                units = [np.frombuffer(row[f"vectors_{s}"], "<f8").reshape(len(i), -1) for s, i in zip("ab", ids, strict=True)]
                places = [u @ axes for u in units]
                found: list = []
                same = row["a"] == row["b"]
                _links(tuple(units), tuple(places), tuple(slice(0, len(i)) for i in ids), same, eps, cosine, found)
                if not found:
                    continue
                i, j = (np.concatenate(x) for x in zip(*found, strict=True))
                n = 0 if same else len(ids[0])
                nodes = ids[0] if same else np.concatenate(ids)
                links = np.zeros(len(nodes), "int64")
                np.add.at(links, i, weights[1][j])
                np.add.at(links, j + n, weights[0][i])
                root = nodes[_spanning(i, j + n, len(nodes))]
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[some]), pa.array(root[some]), pa.array(links[some])], ["node", "root", "links"]
                )

    return run


def linked_vectors(
    vectors: DataFrame, cosine: float = 0.98, axes: int = 8, block: int = 1024, sample: int = 4096,
    id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Link all vectors of one label whose cosine is at least ``cosine``; one row per input row.

    Returns ``id, n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (the row is that smallest one).
    Equal vectors are compared once and counted as often as they occur; rows
    that repeat the smallest id of several vectors share these vectors' links.
    Vectors that are null, zero, or hold null or non-finite components, and
    rows without a label or an id, have no links; nor have vectors of different
    lengths. ``sample`` bounds the vectors that choose the ``axes``; they
    decide what is compared in vain, never the result.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("v"), F.col(label).alias("label"))
    compared = usable("v") & F.col("label").isNotNull() & F.col("id").isNotNull()
    good = rows.where(compared)
    classes = stored(
        good.groupBy("label", "v").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "links_classes"
    )
    width = classes.agg(F.max(F.size("v"))).first()[0] or 1
    seen = bounded_sample(classes, "v", "node", sample, width)
    seen = seen / np.maximum(np.linalg.norm(seen, axis=1, keepdims=True), 1e-300)
    basis = np.linalg.svd(seen - seen.mean(0), full_matrices=False)[2][:axes].T if len(seen) > 1 else np.eye(width)[:, :axes]
    eps = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    step = max(eps, 1e-6)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("v"), width)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            cells = np.floor(x @ basis / step).astype("int32")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("label", "dims", "node", "copies")), pa.array(cells.tolist(), pa.list_(pa.int32())),
                 pa.array(list(x), pa.list_(pa.float64()))],
                ["label", "dims", "id", "copies", "cells", "vector"],
            )

    kind = rows.schema["label"].dataType.simpleString()
    placed = classes.select("label", F.size("v").alias("dims"), "node", "copies", "v").mapInArrow(
        place, f"label {kind}, dims int, id long, copies long, cells array<int>, vector array<double>"
    )
    blocks = stored(
        in_blocks(placed, ["label", "dims"], ["cells"], width, block, "copies", lambda x: x @ basis), "links_blocks"
    )
    bounds = blocks.select(
        "label", "dims", "block", "low", "high",
        F.floor(F.col("low")[0] / step).cast("int").alias("first"), F.floor(F.col("high")[0] / step).cast("int").alias("last"),
    )
    side = {
        s: bounds.select(
            "label", "dims", F.explode(F.expr(f"sequence(first - {w}, last + {w})")).alias("cell"),
            F.col("block").alias(s), F.col("low").alias(f"low_{s}"), F.col("high").alias(f"high_{s}"),
        )
        for s, w in (("a", 0), ("b", 1))
    }
    gaps = "zip_with(zip_with(low_a, high_b, (x, y) -> x - y), zip_with(low_b, high_a, (x, y) -> x - y), (x, y) -> greatest(x, y, 0D))"
    apart = F.expr(f"aggregate({gaps}, 0D, (s, x) -> s + x * x)")
    pairs = (
        side["a"].join(side["b"], ["label", "dims", "cell"])
        .where((F.col("a") <= F.col("b")) & (apart <= eps * eps + _SLACK))
        .select("a", "b").distinct()
    )
    for s in "ab":
        payload = blocks.select(F.col("block").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("ids", "weights", "vectors")))
        pairs = pairs.join(payload, s)
    found = stored(pairs.mapInArrow(_compare(basis, cosine, eps), "node long, root long, links long"), "links_found")
    groups = connected_components(classes.select("node").distinct(), found.where("node != root"), "node", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(groups, "node").join(counts, "node", "left").select(
        F.col("label").alias("_label"), F.col("v").alias("_v"), "component",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    linked = good.join(named, (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v"))).select("id", "links", "component")
    rest = rows.where(~compared).select(
        "id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component")
    )
    return linked.unionByName(rest).select(
        F.col("id").alias(id), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
