"""What balances would hold if overlapping transfers overwrote each other.

Assume that a transfer reads a balance when it starts and stores what it read
plus its own change when it ends. Whatever others stored in between is lost. The
balance stored last is then the sum over a chain: the last transfer, the one
whose balance it read, the one that this read, and so on.

Chains are as long as an account is busy, so they are not followed link by link
over the cluster. The transfers are sorted by account and end over all
partitions, and each partition follows its own links in one pass. What is left
are the few reads that reach over the start of a partition; those are joined
with themselves, so that each round doubles the distance.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.operators.ordering import with_running_max_in_group
from ledgerwork.sources.workspace import ensure_checkpoint_dir

CHAINS = "acct long, end_seq long, txn_id long, read_at long, total long, change long"
_NAMES = [column.split()[0] for column in CHAINS.split(", ")]
_FLUSH = 1 << 16


def account_uses(transfers: DataFrame) -> DataFrame:
    """``txn_id, start_seq, end_seq, acct, change`` of every account that a committed transfer touches.

    A transfer to its own payer is one use that changes nothing.
    """
    columns = ["txn_id", "from_acct", "to_acct", "amount", "start_seq", "end_seq"]
    once = transfers.where(F.col("status") == "committed").select(*columns).distinct()
    sides = F.expr(
        "if(from_acct = to_acct, array(struct(from_acct as acct, 0L as change)),"
        " array(struct(from_acct as acct, -amount as change), struct(to_acct as acct, amount as change)))"
    )
    return once.select("txn_id", "start_seq", "end_seq", F.inline(sides))


def _follow_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each chain as far back as this partition goes.

    ``total`` is the sum and ``read_at`` the time of the read that leads to an
    earlier partition, null if there is none. Only the first account can have
    begun earlier and only the last can go on later; of those in between, their
    last row is enough, and its ``change`` is that of the whole account.
    """
    between: list[tuple] = []
    ends, txns, reads, totals, changes = held = _no_rows()
    acct, first = None, True
    for batch in batches:
        for txn, start, end, owner, change in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ends and owner != acct:
                if first:
                    yield _whole_account(acct, held, first)
                else:
                    between.append((acct, ends[-1], txns[-1], None, totals[-1], sum(changes)))
                ends, txns, reads, totals, changes = held = _no_rows()
                first = False
                if len(between) >= _FLUSH:
                    yield _last_rows(between)
                    between = []
            acct = owner
            seen = bisect_right(ends, start)
            reads.append(reads[seen - 1] if seen else start)
            totals.append((totals[seen - 1] if seen else 0) + change)
            ends.append(end)
            txns.append(txn)
            changes.append(change)
    yield _last_rows(between)
    if ends:
        yield _whole_account(acct, held, first)


def _no_rows() -> tuple[array, ...]:
    return tuple(array("q") for _ in range(5))


def _whole_account(acct: int, held: tuple[array, ...], first: bool) -> pa.RecordBatch:
    ends, txns, reads, totals, changes = (pa.array(np.asarray(column)) for column in held)
    if not first:
        reads = pa.nulls(len(ends), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(ends), acct)), ends, txns, reads, totals, changes], _NAMES)


def _last_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _NAMES)


def _reads_across_partitions(chains: DataFrame) -> DataFrame:
    """``acct, read_at, before``: what each open read of ``chains`` found stored."""
    reads = chains.where("read_at is not null").select("acct", F.col("read_at").alias("at")).distinct()
    # At most one account per partition has such reads.
    writes = chains.join(F.broadcast(reads.select("acct").distinct()), "acct", "left_semi")
    events = writes.select(
        "acct",
        F.col("end_seq").alias("at"),
        F.lit(0).alias("asked"),
        "txn_id",
        F.struct("end_seq", "txn_id", "read_at", "total").alias("write"),
    ).unionByName(reads.withColumn("asked", F.lit(1)), allowMissingColumns=True)
    seen = with_running_max_in_group(events, ["acct"], ["at", "asked", "txn_id"], "write", "found")
    steps = seen.where("asked = 1").select(
        "acct", "at", F.col("found.read_at").alias("next"), F.coalesce("found.total", F.lit(0)).alias("before")
    ).checkpoint()
    while not steps.where("next is not null").isEmpty():
        onward = steps.select("acct", F.col("at").alias("next"), F.col("next").alias("after"), F.col("before").alias("more"))
        steps = steps.join(onward, ["acct", "next"], "left").select(
            "acct", "at", F.col("after").alias("next"), (F.col("before") + F.coalesce("more", F.lit(0))).alias("before")
        ).checkpoint()
    return steps.select("acct", F.col("at").alias("read_at"), "before")


def lost_updates(uses: DataFrame) -> DataFrame:
    """``acct, delta, stored, lost`` for every account of ``uses``.

    ``delta`` is the true change, ``stored`` the balance that the last transfer
    (by ``end_seq``, then ``txn_id``) would have left and ``lost`` their
    difference. ``(acct, txn_id)`` must be unique and no column null. A
    transfer reads before it ends, whatever its ``start_seq`` says.
    """
    ensure_checkpoint_dir(uses.sparkSession)
    start = F.least(F.col("start_seq"), F.col("end_seq") - 1)
    ordered = uses.select("txn_id", start.alias("start_seq"), "end_seq", "acct", "change").orderBy("acct", "end_seq", "txn_id")
    chains = ordered.mapInArrow(_follow_chains, CHAINS).checkpoint()
    last = chains.groupBy("acct").agg(
        F.sum("change").alias("delta"), F.max(F.struct("end_seq", "txn_id", "read_at", "total")).alias("write")
    ).select("acct", "delta", "write.read_at", "write.total")
    stored = F.col("total") + F.coalesce("before", F.lit(0))
    return last.join(_reads_across_partitions(chains), ["acct", "read_at"], "left").select(
        "acct", "delta", stored.alias("stored"), (F.col("delta") - stored).alias("lost")
    )
