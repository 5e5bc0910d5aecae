"""Key ranges of nearly equal size for a new cell table, and load files that fit them.

A table that starts as one region takes all writes on one server until it has
split often enough. Planned regions spread the first load at once, and files
that each lie in one region are taken over as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.operators.cells import COORDINATE
from ledgerwork.operators.ordering import with_running_sum_in_group
from ledgerwork.operators.sizing import partitions_for

CELL_BYTES = (
    "octet_length(row_key) + octet_length(family) + octet_length(qualifier) + coalesce(octet_length(value), 0) + 8L"
)


def plan_regions(cells: DataFrame, n: int = 16) -> DataFrame:
    """At most ``n`` regions ``region, start_key, end_key, row_keys, cells, bytes`` that cover all keys.

    The keys are laid end to end by size, and a key belongs to the ``n``-th part
    in which it begins. So a region exceeds an ``n``-th of all bytes by less than its
    last key. Keys are never divided and no region is empty; a table without cells has none.
    """
    keys = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"), F.sum(F.expr(CELL_BYTES)).alias("bytes"))
    laid = with_running_sum_in_group(keys, [], ["row_key"], "bytes", "upto")
    total = laid.agg(F.max("upto")).first()[0] or 1
    parts = laid.groupBy(F.expr(f"(upto - bytes) * {int(n)} div {total}").alias("part")).agg(
        F.min("row_key").alias("first_key"),
        F.count(F.lit(1)).alias("row_keys"),
        F.sum("cells").alias("cells"),
        F.sum("bytes").alias("bytes"),
    )
    in_order = Window.orderBy("part")  # at most n rows
    region = F.row_number().over(in_order)
    return parts.select(
        region.alias("region"),
        F.when(region == 1, "").otherwise(F.col("first_key")).alias("start_key"),
        F.lead("first_key").over(in_order).alias("end_key"),
        "row_keys",
        "cells",
        "bytes",
    )


def stage_regions(cells: DataFrame, regions: DataFrame, path: str) -> None:
    """Write ``cells`` as load files sorted by coordinate, newest version first, in one folder per region.

    A large region gets several files with ranges of their own, and so does a
    row with very many cells.
    """
    starts = [r.start_key for r in regions.select("start_key").orderBy("region").collect()]
    region = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("row_key")))
    order = ["region", *COORDINATE, F.col("version").desc()]
    cells.withColumn("region", region).repartitionByRange(partitions_for(cells), *order).sortWithinPartitions(
        *order
    ).write.partitionBy("region").parquet(path)
