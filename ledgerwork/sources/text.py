"""Plain text lines: read, write and the ``(key,count)`` pair format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), blank lines included.

    Lines are split on ``\\n`` only, so a carriage return inside a line is
    kept as data rather than treated as a second line break.
    """
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row to a new folder; fail if it already exists."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)


def format_pair(key: Column | str, count: Column | str) -> Column:
    """``(key,count)``, the text form of a key/count pair."""
    k = F.col(key) if isinstance(key, str) else key
    n = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("("), F.coalesce(k, F.lit("")), F.lit(","), n.cast("string"), F.lit(")"))


def read_delimited(
    spark: SparkSession, path: str, sep: str, names: list[str], quoted: bool = False
) -> DataFrame:
    """Headerless delimited text as named string columns, bound by position.

    By default every line is a record and quotes are ordinary characters
    (fields split on every ``sep``, trailing empty fields dropped, a missing
    field NULL); blank lines become records too. ``quoted=True`` uses Spark's
    CSV reader instead, which honours quotes and skips blank lines.
    """
    from ledgerwork.functions.text import field, split_fields

    if quoted:
        schema = ", ".join(f"`{n}` string" for n in names)
        return spark.read.schema(schema).option("sep", sep).option("header", "false").csv(path)
    fields = split_fields(F.col("value"), sep, limit=len(names) + 1)
    lines = read_lines(spark, path).select(fields.alias("_f"))
    return lines.select(*[field(F.col("_f"), i).alias(n) for i, n in enumerate(names)])
