"""Global ordering without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Instead
the rows are range-partitioned and sorted by Spark, each row is tagged with
its partition and position inside it, the per-partition row counts (one
row per partition) give each partition's offset, and the offsets are joined
back by broadcast. The tagged rows are checkpointed first so that the
counts and the numbering see the same partition assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.sources.workspace import ensure_checkpoint_dir


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` (a total order is the caller's job)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    )
    return numbered.drop("_pid", "_mid", "_first", "_offset")


def paged_groups(
    df: DataFrame, key: str, order: list[Column], fields: list[str], page_size: int
) -> DataFrame:
    """Each ``key`` group's ``fields`` in ``order``, cut into pages of at most ``page_size``.

    Rows are numbered by a distributed global sort on ``key`` then ``order``;
    a group's first number (a partially aggregated minimum) turns each row's
    number into its 0-based position in the group, and ``position div
    page_size`` is its page. No step gathers a whole group in one task, so a
    group holding a large share of the rows yields many bounded pages.
    Returns ``key, page, first_position, records`` (records as structs of
    ``fields``, in order).
    """
    numbered = with_row_number(df.select(key, *fields), [F.col(key).asc_nulls_first(), *order], "_rank")
    starts = numbered.groupBy(key).agg(F.min("_rank").alias("_start"))
    placed = numbered.join(starts, numbered[key].eqNullSafe(starts[key])).drop(starts[key])
    placed = placed.withColumn("_pos", F.col("_rank") - F.col("_start"))
    paged = placed.withColumn("page", F.expr(f"_pos div {int(page_size)}"))
    return paged.groupBy(key, "page").agg(
        F.min("_pos").alias("first_position"),
        F.sort_array(F.collect_list(F.struct("_pos", *fields))).alias("_records"),
    ).select(
        key,
        "page",
        "first_position",
        F.transform("_records", lambda r: r.dropFields("_pos")).alias("records"),
    )


def with_running_max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows earlier in ``order`` (NULL for the first).

    ``order`` must be unique. Rows are range-partitioned and sorted on it and
    checkpointed; each partition's maximum (one row per partition) gives,
    by a prefix maximum, what came before the partition; inside a partition
    a running window adds the earlier rows of the same partition. No step
    holds more than one range partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    maxima = tagged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_pid", F.max("_pmax").over(before).alias("_carried"))
    inside = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(carried), "_pid").withColumn(
        name, F.greatest(F.col("_carried"), F.max(value).over(inside))
    )
    return out.drop("_pid", "_carried")


def sorted_parts(df: DataFrame, sort: list[str], part: str) -> DataFrame:
    """``df`` sorted over all partitions, with the number of each row's partition as ``part``.

    Checkpointed, so that everything computed from it sees the same partitions.
    Functions that take ``part`` share this one sort.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.orderBy(*sort).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)


def with_next_in_group(df: DataFrame, keys: list[str], order: str, name: str, part: str | None = None) -> DataFrame:
    """Add ``name``: the next greater ``order`` value within the same ``keys`` (NULL for the last).

    ``(keys, order)`` must be unique. Rows are globally range-sorted and
    checkpointed; a ``lead`` window over each group's rows inside one
    partition finds the next row, and a group's last row in a partition
    looks at the first row of the next non-empty partition (a table with one
    row per partition). A group that spans many partitions is therefore
    handled by many tasks. With ``part``, ``df`` holds rows of
    ``sorted_parts`` by ``keys`` and ``order`` and is not sorted again.
    """
    sort, pid = [*keys, order], part or "_pid"
    tagged = df if part else sorted_parts(df, sort, pid)
    firsts = tagged.groupBy(pid).agg(F.min(F.struct(*sort)).alias("_first"))
    handover = firsts.select(pid, F.lead("_first").over(Window.orderBy(pid)).alias("_next_first"))
    inside = F.lead(order).over(Window.partitionBy(pid, *keys).orderBy(order))
    same_group = F.lit(True)
    for k in keys:
        same_group = same_group & F.col(f"_next_first.{k}").eqNullSafe(F.col(k))
    crossed = F.when(same_group, F.col(f"_next_first.{order}"))
    out = tagged.withColumn("_inside", inside).join(F.broadcast(handover), pid)
    return out.withColumn(name, F.coalesce("_inside", crossed)).select(*df.columns, name)


def with_running_sum_in_group(
    df: DataFrame, keys: list[str], order: list[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one.

    ``(keys, order)`` must be unique. Rows are globally range-sorted by
    ``keys`` then ``order`` and checkpointed. Inside a partition a running
    window sums each group's rows. A group continues from earlier partitions
    only when it is the first group of its partition, so what it carries in
    is a table of at most one row per partition, built from per-partition
    group sums and broadcast back. A group spanning many partitions is
    summed by many tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*keys, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sums = tagged.groupBy("_pid", *keys).agg(F.sum(value).alias("_psum"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("_pid", *keys, F.sum("_psum").over(earlier).alias("_carry")).where(
        F.col("_carry").isNotNull()
    )
    inside = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(F.broadcast(carried), ["_pid", *keys], "left")
    return joined.withColumn(
        name, F.coalesce(F.col("_carry"), F.lit(0)) + F.sum(value).over(inside)
    ).drop("_pid", "_carry")


def with_running_max_in_group(
    df: DataFrame, keys: list[str], order: list[str], value: str | list[str], name: str | list[str], part: str | None = None
) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the group's rows before this one (NULL for the first).

    ``(keys, order)`` must be unique. The rows are sorted over all partitions,
    once for all columns where ``value`` and ``name`` are lists. A partition
    can only continue the group in which the one before it ended, so what is
    carried over is a table of one row per partition. With ``part``, ``df``
    holds rows of ``sorted_parts`` by ``keys`` and ``order`` and is not sorted again.
    """
    names = {name: value} if isinstance(name, str) else dict(zip(name, value, strict=True))
    pid = part or "_pid"
    tagged = df if part else sorted_parts(df, [*keys, *order], pid)
    # The greatest struct belongs to the partition's last group, and has that group's greatest value.
    ends = tagged.groupBy(pid).agg(
        F.max(F.struct(*keys)).alias("_group"),
        *(F.max(F.struct(*keys, F.col(v).alias("_value")))["_value"].alias(n) for n, v in names.items()),
    )
    so_far = Window.partitionBy("_group").orderBy(pid)
    ended = ends.select(pid, F.struct("_group", *(F.max(n).over(so_far).alias(n) for n in names)).alias("_end"))
    carried = ended.select(F.col(pid).alias("_next"), F.lag("_end").over(Window.orderBy(pid)).alias("_end"))
    earlier = Window.partitionBy(pid, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = tagged.select("*", *(F.max(v).over(earlier).alias(n) for n, v in names.items()))
    continued = F.col(pid) == F.col("_next")
    for k in keys:
        continued = continued & F.col(k).eqNullSafe(F.col(f"_end._group.{k}"))
    return inside.join(F.broadcast(carried.where("_end is not null")), continued, "left").select(
        *df.columns, *(F.greatest(n, f"_end.{n}").alias(n) for n in names)
    )
