"""Versioned wide-column cells as a long table.

A cell table has one row per cell write: ``row_key, family, qualifier``
(the coordinate), ``version`` and ``value``. Nothing is updated in place:
the current table is a query. For each coordinate the highest version wins;
among writes tied on version the greatest value wins in binary order, with
NULL lowest. That rule is a maximum over ``struct(version, value)``, which
Spark aggregates partially on the map side, so exact repeats, late arrivals
and hot rows cost nothing extra and arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATE = ["row_key", "family", "qualifier"]
CELL_COLUMNS = [*COORDINATE, "version", "value"]
CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, value string"
INDEX_COLUMNS = ["qualifier", "value", "row_key"]


def latest(
    df: DataFrame, keys: list[str], order: list[str], payload: list[str]
) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order`` columns (then payload).

    Returns ``keys + order + payload`` columns. NULL payload ranks lowest.
    """
    win = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_win")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col(f"_win.{c}").alias(c) for c in order + payload])


def current_cells(cells: DataFrame, as_of: int | None = None) -> DataFrame:
    """Snapshot: the newest visible write of every coordinate, optionally as of a version."""
    if as_of is not None:
        cells = cells.where(F.col("version") <= F.lit(as_of))
    return latest(cells, COORDINATE, ["version"], ["value"])


def merge_cells(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``base``: a change replaces only its own coordinate."""
    return current_cells(base.select(*CELL_COLUMNS).unionByName(changes.select(*CELL_COLUMNS)))


def merge_into_current(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into a current table (one row per coordinate).

    The changes are reduced to their newest write per coordinate and
    full-outer-joined with the table; the winner of the two is kept. When the
    table is stored bucketed by coordinate the join reads it without a
    shuffle, so the cost follows the size of the changes, not of the table.
    Equal to ``merge_cells(current, changes)``.
    """
    newest = current_cells(changes.select(*CELL_COLUMNS))
    joined = current.select(*CELL_COLUMNS).alias("t").join(newest.alias("c"), COORDINATE, "full_outer")
    winner = F.greatest(
        F.struct(F.col("t.version"), F.col("t.value")), F.struct(F.col("c.version"), F.col("c.value"))
    )
    return joined.select(*COORDINATE, winner.alias("_w")).select(
        *COORDINATE, F.col("_w.version").alias("version"), F.col("_w.value").alias("value")
    )


def visible_writes(cells: DataFrame, txns: DataFrame) -> DataFrame:
    """Cell writes of committed transactions plus writes outside any transaction.

    A semi-join keeps whole transactions or nothing; the non-transactional
    writes skip the join entirely.
    """
    committed = txns.where(F.col("status") == "committed").select("txn_id")
    return cells.where(F.col("txn_id").isNull()).unionByName(
        cells.where(F.col("txn_id").isNotNull()).join(committed, "txn_id", "left_semi")
    )


def build_index(current: DataFrame, qualifier: str) -> DataFrame:
    """Distinct ``(qualifier, value, row_key)`` for current non-NULL cells of ``qualifier``."""
    return (
        current.where((F.col("qualifier") == qualifier) & F.col("value").isNotNull())
        .select(*INDEX_COLUMNS)
        .distinct()
    )


def index_of_cells(cells: DataFrame, qualifier: str) -> DataFrame:
    """Index of a raw cell log for one qualifier.

    The qualifier is part of the coordinate, so the filter is applied before
    the snapshot (and pushed into the scan) without changing the result.
    """
    return build_index(current_cells(cells.where(F.col("qualifier") == qualifier)), qualifier)


def rows_matching(index: DataFrame, value: str | Column) -> DataFrame:
    """Row keys whose indexed value equals ``value`` exactly."""
    return index.where(F.col("value") == F.lit(value)).select("row_key").distinct()


def cells_of_rows(current: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Current cells of the given rows (semi-join; adaptive execution picks the strategy)."""
    return current.join(row_keys, "row_key", "left_semi")


def pivot_latest_cells(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key with a current cell in ``family``, one column per qualifier, in one aggregation.

    Each qualifier's winner is a max over ``struct(version, value)`` restricted
    to that qualifier, so the snapshot and the pivot share one shuffle by row
    key (partially aggregated map-side).
    """
    fam = cells.where(F.col("family") == family)
    wins = [
        F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(q)
        for q in qualifiers
    ]
    return fam.groupBy("row_key").agg(*wins).select(
        "row_key", *[F.col(f"`{q}`.value").alias(q) for q in qualifiers]
    )


def diff_snapshots(cells: DataFrame, t1: int, t2: int) -> DataFrame:
    """Coordinates whose current version differs between versions ``t1`` and ``t2``.

    Both snapshots come out of one aggregation over the writes up to ``t2``.
    """
    both = (
        cells.where(F.col("version") <= F.lit(t2))
        .groupBy(*COORDINATE)
        .agg(
            F.max(F.when(F.col("version") <= F.lit(t1), F.struct("version", "value"))).alias("a"),
            F.max(F.struct("version", "value")).alias("b"),
        )
    )
    changed = both.where(F.col("a").isNull() | (F.col("a.version") != F.col("b.version")))
    return changed.select(
        *COORDINATE,
        F.col("a.version").alias("old_version"),
        F.col("a.value").alias("old_value"),
        F.col("b.version").alias("new_version"),
        F.col("b.value").alias("new_value"),
        F.when(F.col("a").isNull(), "added")
        .when(~F.col("a.value").eqNullSafe(F.col("b.value")), "changed")
        .otherwise("rewritten")
        .alias("change"),
    )


def lookup_rows(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each request ``(request_id, row_key)`` with the row's current cells.

    A request for a row with no cells gets one row with NULL cell columns.
    """
    return requests.join(current, "row_key", "left").select(
        "request_id", "row_key", "family", "qualifier", "version", "value"
    )


def lookup_values(index: DataFrame, current: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each requested value (``sought``) with all current cells of the rows it points to.

    A value without a row gets one row with NULL cell columns. Such misses are
    added at the end: in an outer join their empty keys would all meet in one task.
    """
    entries = index.select(F.col("value").alias("sought"), "row_key").distinct()
    hits = requests.join(entries, "sought").join(current, "row_key").select("sought", *CELL_COLUMNS)
    misses = requests.join(entries, "sought", "left_anti")
    return hits.unionByName(misses, allowMissingColumns=True)


def range_cells(spark, lo: int, hi: int, family: str, qualifier: str, value: str) -> DataFrame:
    """One constant cell for every integer key of ``[lo, hi]``.

    Keys are 4-byte big-endian integers, values UTF-8 bytes: the shape of a
    sample load file. Generated by ``spark.range``, so it is distributed.
    """
    from ledgerwork.functions.binary import encode_int_be

    return spark.range(lo, hi + 1).select(
        encode_int_be("id").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.encode(F.lit(value), "UTF-8").alias("value"),
    )
