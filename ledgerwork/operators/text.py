"""Line and token analytics over a ``value`` column of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.functions.text import field, split_fields


def line_field(lines: DataFrame, sep: str, index: int, name: str, column: str = "value") -> DataFrame:
    """Project field ``index`` of every line (NULL when the line is too short).

    The split stops after ``index + 2`` fields, which leaves the wanted field
    unchanged and saves splitting the rest of long lines.
    """
    fields = split_fields(F.col(column), sep, limit=index + 2)
    return lines.select(field(fields, index).alias(name))


def count_by(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value of ``key`` (NULL is a group). Two-phase hash aggregate."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per space-separated token (``word``), case and punctuation kept."""
    return lines.select(F.explode(split_fields(F.col(column), " ")).alias("word"))


def token_positions(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token with its zero-based position in the line."""
    return lines.select(
        F.posexplode(split_fields(F.col(column), " ")).alias("position", "token")
    ).select("token", F.col("position").cast("int").alias("position"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, count)`` for every distinct token, the empty token included."""
    return count_by(tokens(lines, column), "word")


def top_k(counts: DataFrame, k: int, key: str = "word", count: str = "count") -> DataFrame:
    """The ``k`` rows with the highest count, ties broken by key in binary order.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, never a full sort; the rank is
    then numbered over those ``k`` rows only.
    """
    order = [F.col(count).desc(), F.col(key).asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, count
    )


def count_matching(lines: DataFrame, needle: str, column: str = "value") -> DataFrame:
    """One row: lines containing ``needle`` (case-sensitive) and all lines."""
    return lines.agg(
        F.count_if(F.col(column).contains(F.lit(needle))).alias("matches"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_k_per_group(counts: DataFrame, group: str, key: str, count: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest count in each group, ties broken by key.

    A ranked window filtered to ``rank <= k``: Spark plans it with a partial
    per-group limit before the shuffle (``WindowGroupLimit``), so each map
    task forwards at most ``k`` rows per group and a group with very many
    keys never reaches one task whole. Returns ``group, rank, key, count``.
    """
    order = [F.col(count).desc(), F.col(key).asc()]
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", key, count)
