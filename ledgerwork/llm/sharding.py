"""Balanced label propagation of documents into shards.

Documents with equal texts are linked. All start in a shard given by their
id; in each round the members of a group move to the shard where most of the
group lies, as far as the receiving shard has room. The state of a round is
one row for each group and starting shard, never a row for each document or
link. A last numbering of all documents evens the shards out to the row,
moving documents without links first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import stored
from ledgerwork.operators.ordering import with_row_number

_GROUP = ["hash", "crc", "size"]


def _labels(rows: DataFrame, shards: int, quota: int, rounds: int) -> DataFrame:
    """``hash, crc, size, home, shard``: where each group's members from each starting shard belong."""
    counts = rows.groupBy(*_GROUP, "home").agg(F.count(F.lit(1)).alias("n"))
    linked = counts.groupBy(*_GROUP).agg(F.sum("n").alias("total")).where("total > 1")
    # A group larger than half a shard moves in parts, each of whole starting shards.
    parts = F.least(F.lit(shards), F.ceil(F.col("total") * 2 / F.lit(max(quota, 1)))).cast("int")
    state = stored(
        counts.join(linked, _GROUP).select(*_GROUP, "home", "n", F.col("home").alias("shard"), F.expr("home").alias("part"), parts.alias("parts"))
        .withColumn("part", F.col("part") % F.col("parts"))
        .drop("parts"),
        "sharding",
    )
    for number in range(rounds):
        votes = state.groupBy(*_GROUP, "part", "shard").agg(F.sum("n").alias("votes"))
        wanted = votes.groupBy(*_GROUP, "part").agg(
            F.max_by("shard", F.struct("votes", -F.col("shard"))).alias("target")
        )
        moving = state.join(wanted, [*_GROUP, "part"])
        moves = F.col("shard") != F.col("target")
        load = moving.groupBy("target").agg(F.sum(F.when(moves, F.col("n"))).alias("asked"))
        held = state.groupBy(F.col("shard").alias("target")).agg(F.sum("n").alias("held"))
        # At most one row for each shard.
        room = {
            r["target"]: max(0.0, (quota - (r["held"] or 0)) / r["asked"])
            for r in load.join(held, "target", "left").where("asked > 0").collect()
        }
        if not any(room.values()):
            break
        accepted = F.lit(0.0)
        for target, share in room.items():
            accepted = F.when(F.col("target") == target, F.lit(min(1.0, share))).otherwise(accepted)
        draw = F.pmod(F.xxhash64("hash", "home", F.lit(number)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        state = stored(
            moving.withColumn("shard", F.when(moves & (draw < accepted), F.col("target")).otherwise(F.col("shard"))).drop(
                "target"
            ),
            "sharding",
        )
    return state.select(*_GROUP, "home", "shard")


def _choose(value: Column, choices: dict[int, int]) -> Column:
    out = F.lit(None).cast("long")
    for key, number in choices.items():
        out = F.when(value == key, F.lit(number).cast("long")).otherwise(out)
    return out


def balanced_shards(
    docs: DataFrame, shards: int = 16, rounds: int = 5, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Rows with equal texts stay together as far as the shards' sizes allow; a
    null text counts as empty. Returns ``id, size`` (UTF-8 bytes plus one),
    ``text_crc32, shard`` and ``slot``, the row's place in its shard, without
    gaps from 0. Repeated rows are separate rows; a null id sorts first;
    other columns are ignored; an empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id).alias("id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("crc"),
            F.xxhash64(content).alias("hash"),
            F.pmod(F.xxhash64(id), F.lit(shards)).cast("int").alias("home"),
        ),
        "sharding_rows",
    )
    total = rows.count()
    goal = {s: total // shards + (s < total % shards) for s in range(shards)}
    labels = _labels(rows, shards, total // shards, rounds)
    labelled = rows.join(labels, [*_GROUP, "home"], "left").select(
        "id", "size", "crc", "hash", F.coalesce("shard", "home").alias("label"), F.col("shard").isNull().alias("alone")
    )
    order = [F.col(c).asc() for c in ("label", "alone", "hash", "crc", "size", "id")]
    numbered = stored(with_row_number(labelled, order, "_row"), "sharding_order")
    # One row for each shard: what it holds, gives away and takes.
    held = {r["label"]: (r["n"], r["first"]) for r in numbered.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).collect()}
    keeps, given, taken, ranges = {}, {}, {}, []
    out_of = into = 0
    for s in range(shards):
        n = held.get(s, (0, 0))[0]
        keeps[s], given[s], taken[s] = min(n, goal[s]), out_of, into
        ranges.append((into, into + goal[s] - keeps[s], s))
        out_of, into = out_of + n - keeps[s], into + goal[s] - keeps[s]
    place = F.col("_row") - _choose(F.col("label"), {s: first for s, (_, first) in held.items()})
    spare = _choose(F.col("label"), given) + F.col("_place") - _choose(F.col("label"), keeps)
    new = F.lit(None).cast("int")
    for low, high, s in ranges:
        if high > low:
            new = F.when((F.col("_spare") >= low) & (F.col("_spare") < high), F.lit(s)).otherwise(new)
    stays = F.col("_place") < _choose(F.col("label"), keeps)
    moved_slot = _choose(F.col("shard"), keeps) + F.col("_spare") - _choose(F.col("shard"), taken)
    return (
        numbered.withColumn("_place", place)
        .withColumn("_spare", spare)
        .withColumn("shard", F.when(stays, F.col("label")).otherwise(new))
        .select(
            F.col("id").alias(id),
            "size",
            F.col("crc").alias("text_crc32"),
            "shard",
            F.when(stays, F.col("_place")).otherwise(moved_slot).alias("slot"),
        )
    )
