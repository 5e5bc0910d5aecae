"""Embedding operators against brute force on small made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwork.llm import vector_links, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, id string, node string"


def _rows():
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 16))
    x = np.concatenate([np.repeat(centres, 20, 0) + random.normal(size=(600, 16)) * 0.05, random.normal(size=(600, 16))])
    x = np.concatenate([x, np.repeat(x[:1], 700, 0)]).astype("f4")
    return [(i, v.tolist(), int(i % 2) if i % 50 else None, "clash", None) for i, v in enumerate(x)]


ODD = [
    (9001, None, 1, None, None),
    (9002, [0.0] * 16, 1, None, None),
    (9003, [1.0] * 15 + [float("nan")], 1, None, None),
    (9004, [1.0] * 15 + [None], 1, None, None),
    (9005, [1.0, 2.0], 1, None, None),
    (None, [1.0] * 16, 1, None, None),
]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_rows() + ODD, SCHEMA).repartition(5)


def test_links_equal_brute_force(vectors):
    rows = _rows()
    x = np.array([r[1] for r in rows], "f4").astype("f8")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows)])
    links = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    component = np.arange(len(rows))
    while True:
        new = np.minimum(component, np.where(links, component, len(rows)).min(1))
        if (new == component).all():
            break
        component = new
    found = {r.vec_id: r for r in vector_links.linked_vectors(vectors, block=100).collect()}
    assert found[None].component_id is None
    assert len(found) == len(rows) + len(ODD)
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links[i].sum(), component[i], component[i] == i)
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in ODD)
    assert vector_links.linked_vectors(vectors.limit(0)).collect() == []


def test_search_finds_nearly_all_neighbours(vectors):
    rows = _rows()
    x = np.array([r[1] for r in rows], "f4").astype("f8")
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=10, parts=8, block=200).toPandas()
    hits = []
    for query, got in found.groupby("query_id"):
        if query >= len(rows):
            continue
        score = (x[query] * x).sum(1)
        score[query] = -np.inf
        got = got.sort_values("rank")
        best = np.lexsort((np.arange(len(x)), -score))[:10]
        assert list(got["rank"]) == list(range(1, 11)) and query not in set(got.vec_id)
        inside = got[got.vec_id < len(rows)]
        assert np.allclose(inside.score, score[inside.vec_id])
        order = list(zip(-got.score, got.vec_id, strict=True))
        assert order == sorted(order)
        hits.append(len(set(best) & set(got.vec_id)) / 10)
    assert len(hits) == len(range(0, len(rows), 20)) and np.mean(hits) >= 0.9
    assert not found.vec_id.isna().any()
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).collect() == []


def test_every_query_gets_all_it_can(spark):
    random = np.random.default_rng(5)
    x = np.concatenate([random.normal(size=(400, 8)) * 0.1 + 3, random.normal(size=(6, 8)) * 0.1 - 3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.lit(True), k=20, parts=4, recall=0.5).toPandas()
    assert (found.groupby("query_id").vec_id.nunique() == 20).all() and len(found) == 20 * len(rows)
    few = vector_search.nearest(table.where("vec_id < 5"), F.lit(True), k=20).toPandas()
    assert len(few) == 5 * 4
