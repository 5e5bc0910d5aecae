"""Connected components with DataFrame joins (alternating large-star / small-star).

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Edges are kept as pairs ``(lo, hi)`` with ``lo < hi``. A large-star step
links every neighbour larger than a node to the smallest node of its
neighbourhood; a small-star step links a node and its smaller neighbours
to the smallest of them. Alternating the two converges, in O(log^2 n)
rounds, to one star per component centred on its smallest node. Each round
is a few aggregations and joins over the edge list - no group is gathered
anywhere - and the edge list is checkpointed between rounds to keep the
lineage short. The minima are checkpointed before they are joined: adaptive
execution cannot split a join whose input is an aggregate on the same key, and
the centre of a large component has very many edges. Every join is a merge
join, as all tables grow with the graph and a broadcast would gather one of
them on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.sources.workspace import ensure_checkpoint_dir


def _normalize(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    linked = both.where(F.col("v") > F.col("u")).join(smallest.hint("merge"), "u").select("v", "m")
    return _normalize(linked, "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    smallest = e.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    joined = e.join(smallest.hint("merge"), "hi")
    linked = joined.select(F.col("lo").alias("x"), "m").unionByName(
        joined.select(F.col("hi").alias("x"), "m")
    )
    return _normalize(linked, "x", "m")


def _fingerprint(e: DataFrame) -> tuple:
    row = e.agg(
        F.count(F.lit(1)),
        F.bit_xor(F.xxhash64("lo", "hi")),
        F.sum(F.xxhash64("lo").cast("decimal(38,0)")),
        F.sum(F.xxhash64("hi").cast("decimal(38,0)")),
    ).collect()[0]
    return tuple(row)


def connected_components(nodes: DataFrame, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` links ``src`` to ``dst``
    (direction ignored, self-loops allowed). Returns ``(node, component)``.
    Convergence is checked with a count-and-hash fingerprint of the edge
    list after each round, one small action per round.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = _normalize(edges, src, dst).checkpoint(eager=True)
    seen = _fingerprint(e)
    while True:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        now = _fingerprint(e)
        if now == seen:
            break
        seen = now
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(labels.hint("merge"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
