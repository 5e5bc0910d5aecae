"""Overlapping time intervals that touch the same resource.

Each row of the input is a *use* of a resource by a transaction over the
interval ``[start_seq, end_seq)``. Uses are copied into the fixed-width time
buckets their interval touches and joined on ``(resource, bucket)``, so only
uses close in time on the same resource are compared - never all pairs of a
busy resource. Uses are sorted into tiers whose bucket widths grow by
``long_factor`` per tier, so however long a transaction runs it is copied
into at most ``long_factor + 1`` buckets of its tier. A pair of overlapping
uses is kept only in the tier of its longer use and in the bucket holding
its later start, so each (pair, resource) appears once and the per-pair
aggregation counts the shared resources exactly.

Most uses meet no other one. They are found by one sort of each bucket and
left out before the join, and the number of partitions follows the number of
uses, so that the memory of a task does not grow with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.sources.workspace import ensure_checkpoint_dir

USES_PER_TASK = 1_000_000


def _in_buckets(uses: DataFrame, width: int) -> DataFrame:
    first = F.expr(f"start_seq div {width}")
    last = F.expr(f"(end_seq - 1) div {width}")
    return uses.withColumn("bucket", F.explode(F.sequence(first, F.greatest(first, last))))


def meeting_uses(uses: DataFrame, keys: list[str], width: int, partitions: int) -> DataFrame:
    """The ``uses`` in their buckets, without those that overlap no other use of the resource there."""
    placed = _in_buckets(uses, width).repartition(partitions, *keys, "bucket")
    by_start = Window.partitionBy(*keys, "bucket").orderBy("start_seq")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    timed = placed.withColumn("_until", F.max("end_seq").over(before)).withColumn("_next", F.lead("start_seq").over(by_start))
    return timed.where("_until > start_seq or _next < end_seq").drop("_until", "_next")


def _pairs(uses: DataFrame, keys: list[str], tier: int, width: int, keep: Column) -> DataFrame:
    a = uses.where(F.col("tier") == tier).alias("a")
    b = uses.alias("b")
    cond = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.txn_id") != F.col("b.txn_id"))
    for k in keys:
        cond = cond & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    cond = cond & (F.col("a.start_seq") < F.col("b.end_seq")) & (F.col("b.start_seq") < F.col("a.end_seq"))
    home = F.col("a.bucket") == F.expr(f"greatest(a.start_seq, b.start_seq) div {width}")
    return a.join(b, cond).where(home & keep).select(
        F.least("a.txn_id", "b.txn_id").alias("txn_a"), F.greatest("a.txn_id", "b.txn_id").alias("txn_b")
    )


def overlapping_pairs(uses: DataFrame, keys: list[str], bucket_width: int, long_factor: int = 64) -> DataFrame:
    """``(txn_a, txn_b, shared)`` for transactions that overlap in time on ``shared`` resources.

    ``uses`` has ``txn_id, start_seq, end_seq`` and the resource ``keys``;
    repeated rows are ignored. ``txn_a < txn_b``; ``shared`` counts the
    distinct resources both used while overlapping.

    Tier ``t`` holds the uses no longer than ``long_factor`` buckets of width
    ``bucket_width * long_factor ** t`` (and longer than the tier below), so
    every use is copied into at most ``long_factor + 1`` buckets of its own
    tier. Tier ``t`` is joined against the uses of tiers ``0..t`` at its own
    width; a pair is produced in the tier of its longer use only.
    """
    w = max(int(bucket_width), 1)
    distinct = uses.select("txn_id", "start_seq", "end_seq", *keys).distinct()
    length = F.col("end_seq") - F.col("start_seq")
    longest, count = uses.agg(F.max(length), F.count(F.lit(1))).first()
    longest = longest or 0
    tiers = 1
    while w * long_factor**tiers < longest:
        tiers += 1
    tier = F.lit(0)
    for t in range(1, tiers):
        tier = F.when(length > F.lit(w * long_factor**t), F.lit(t)).otherwise(tier)
    tagged = distinct.withColumn("tier", tier)
    ensure_checkpoint_dir(uses.sparkSession)
    partitions = max(uses.sparkSession.sparkContext.defaultParallelism, -(-count // USES_PER_TASK))
    found = None
    for t in range(tiers):
        width = w * long_factor**t
        meeting = meeting_uses(tagged.where(F.col("tier") <= t), keys, width, partitions).checkpoint(eager=True)
        keep = (F.col("b.tier") < F.col("a.tier")) | (F.col("a.txn_id") < F.col("b.txn_id"))
        pairs = _pairs(meeting, keys, t, width, keep)
        found = pairs if found is None else found.unionByName(pairs)
    return found.groupBy("txn_a", "txn_b").agg(F.count(F.lit(1)).alias("shared"))


def typical_width(uses: DataFrame, quantile: float = 0.9) -> int:
    """A bucket width: the ``quantile`` of interval lengths (one small aggregate)."""
    length = F.col("end_seq") - F.col("start_seq")
    value = uses.agg(F.percentile_approx(length, quantile, 1000)).collect()[0][0]
    return max(int(value or 1), 1)
