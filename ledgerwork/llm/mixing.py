"""Mixing text sources to target weights by iterative proportional fitting.

Token counts are summed into cells, one for each combination of the mixed
columns. The cells' weights are then raked: scaled to each column's target
shares in turn until all agree. Documents are sampled with the probability
that their cell's weight asks for.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import stored


def word_count(text: str = "text") -> Column:
    """Words of a text between white space; none for a null or blank text."""
    return F.when(F.trim(F.coalesce(text, F.lit(""))) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+"))).cast(
        "long"
    )


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares ``column, share``: the observed token shares raised to ``power``."""
    mass = cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("mass"))
    total = mass.agg(F.sum("mass").alias("total"))
    return mass.join(F.broadcast(total)).select(column, (F.col("mass") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Add ``weight``: shares of the whole that fit every target's shares, closest to the cells' ``tokens``.

    Each target is a table ``column, share``. Rounds end when no column is
    further than ``tolerance`` from its target, or after ``rounds``, where
    targets contradict each other. A value without a target gets weight 0.
    """
    fitted = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "raking")
    wanted = {
        name: stored(t.select(F.col(name).alias("_value"), F.col("share").alias("_share")), "raking_target")
        for name, t in targets.items()
    }
    for _ in range(rounds):
        gap = F.lit(0.0)
        for name, target in wanted.items():
            sums = fitted.groupBy(F.col(name).alias("_value")).agg(F.sum("weight").alias("_sum"))
            scale = sums.alias("s").join(target.alias("t"), F.col("s._value").eqNullSafe(F.col("t._value")), "left")
            scale = scale.select(
                F.col("s._value").alias("_value"),
                F.when(F.col("_sum") > 0, F.coalesce("_share", F.lit(0.0)) / F.col("_sum")).otherwise(0.0).alias("_by"),
            )
            fitted = (
                fitted.join(scale, fitted[name].eqNullSafe(scale["_value"]))
                .withColumn("weight", F.col("weight") * F.col("_by"))
                .withColumn(f"_gap_{name}", F.abs(F.col("_by") - 1))
                .drop("_value", "_by")
            )
            gap = F.greatest(gap, F.when(F.col("weight") > 0, F.col(f"_gap_{name}")).otherwise(0.0))
        fitted = stored(fitted.withColumn("_gap", gap).drop(*(f"_gap_{n}" for n in wanted)), "raking")
        if (fitted.agg(F.max("_gap")).first()[0] or 0.0) <= tolerance:
            break
        fitted = fitted.drop("_gap")
    return fitted.drop("_gap")


def sampling_rate(cells: DataFrame, share: float) -> float:
    """The rate at which sampling each cell with ``min(1, rate * _ratio)`` keeps ``share`` of all ``tokens``.

    It is never lower than the rate that takes the cell with the largest ratio
    whole. Each step takes the cells that are whole at the last rate as given
    and spreads the rest of the tokens asked for over the others; the rate
    only rises, and ends where no further cell becomes whole.
    """
    total, most = cells.agg(F.sum("tokens"), F.max("_ratio")).first()
    if not most:
        return 0.0
    rate = 1 / most
    while True:
        whole = F.col("_ratio") * rate >= 1
        taken, open_weight = cells.agg(
            F.sum(F.when(whole, F.col("tokens")).otherwise(0)), F.sum(F.when(whole, 0.0).otherwise(F.col("weight")))
        ).first()
        if open_weight <= 0 or (share * total - taken) / open_weight <= rate * (1 + 1e-6):
            return rate
        rate = (share * total - taken) / open_weight


def cell_chances(cells: DataFrame, powers: dict[str, float], rounds: int, share: float) -> DataFrame:
    """The probability ``_chance`` with which each cell's documents are sampled, its columns renamed to ``_c_...``."""
    targets = {n: tempered_targets(cells, n, power) for n, power in powers.items()}
    weights = rake(cells, targets, rounds).withColumn("_ratio", F.col("weight") / F.col("tokens"))
    rate = F.lit(sampling_rate(weights, share))
    named = [F.col(n).alias(f"_c_{n}") for n in powers]
    return stored(weights.select(*named, F.least(F.lit(1.0), F.col("_ratio") * rate).alias("_chance")), "mixing_chances")


def mix(
    docs: DataFrame,
    columns: dict[str, Column],
    powers: dict[str, float],
    tokens: Column | None = None,
    seed: int = 17,
    id: str = "doc_id",
    rounds: int = 30,
    share: float = 0.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decide for every document whether it belongs to the mixed sample.

    ``columns`` names the mixed columns and how to compute each; the target
    shares of a column are its observed token shares raised to its power in
    ``powers`` (1 keeps them, 0 makes them equal). Returns ``id``, the mixed
    columns, ``tokens``, ``probability`` and ``sampled``, and the columns
    ``keep`` of ``docs`` before them. The sample is the
    largest one with the target mix, in which the cell that is shortest of
    its target is taken whole and every other one in proportion. Where that
    holds less than ``share`` of all tokens, the rate rises until the sample
    is expected to hold so much: scarce cells are taken whole, and the others
    keep their proportions. A document's draw is a hash of ``seed`` and its id: copies of a row share
    it, and a repeated run gives the same sample. Null values are a value of
    their own; documents without tokens or without an id are kept, as they
    weigh nothing or cannot be drawn.

    The documents meet a small table with one row for each combination of
    values, so they are never shuffled.
    """
    size = word_count() if tokens is None else tokens
    names: Sequence[str] = list(columns)
    kept = [F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)]
    rows = docs.select(*kept, F.col(id).alias("_id"), size.cast("long").alias("_size"), *(c.alias(n) for n, c in columns.items()))
    cells = rows.groupBy(*names).agg(F.sum("_size").alias("tokens")).where("tokens > 0")
    chances = cell_chances(stored(cells, "mixing"), {n: powers[n] for n in names}, rounds, share)
    same = reduce(Column.__and__, (F.col(n).eqNullSafe(F.col(f"_c_{n}")) for n in names))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chance = F.when((F.col("_size") > 0) & F.col("_id").isNotNull(), F.coalesce("_chance", F.lit(1.0))).otherwise(1.0)
    return (
        rows.join(chances, same, "left")
        .withColumn("probability", chance)
        .select(
            *(F.col(f"_k{i}").alias(c) for i, c in enumerate(keep) if c not in (id, *names)),
            F.col("_id").alias(id),
            *names,
            F.col("_size").alias("tokens"),
            "probability",
            (draw < F.col("probability")).alias("sampled"),
        )
    )
