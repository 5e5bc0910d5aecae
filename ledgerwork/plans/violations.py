"""Jobs over the comma-separated parking-violation export (``violation_lines``).

The export is read as raw lines: header lines, blank lines and repeats are
data, quotes are ordinary characters, and tokens are split on single spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.functions.text import field, split_fields
from ledgerwork.operators.sketches import distinct_count_by, frequent_items
from ledgerwork.operators.text import (
    count_by,
    count_matching,
    line_field,
    token_positions,
    tokens,
    top_k,
    top_k_per_group,
    word_counts,
)
from ledgerwork.plans.sqltext import fields_sql
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.text import format_pair, read_lines, write_lines
from ledgerwork.sources.workspace import run_path

_C = fields_sql("value", ",")
_S = fields_sql("value", " ")

TOKENS_SQL = f"SELECT unnest({_S}) AS word FROM violation_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violation_lines")


def export_word_counts(lines: DataFrame, out_dir: str) -> DataFrame:
    """Count tokens and write ``(word,count)`` text lines to ``out_dir/text``.

    The counts are aggregated once and kept as Parquet in ``out_dir/counts``;
    the text lines are formatted from that copy, and the returned DataFrame
    reads it, so the input is scanned and shuffled only once. Fails if the
    text folder already exists.
    """
    spark = lines.sparkSession
    counts_path = f"{out_dir}/counts"
    word_counts(lines).write.mode("errorifexists").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    write_lines(counts.select(format_pair("word", "count").alias("value")), f"{out_dir}/text")
    return counts


def word_count_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the export, also written as ``(word,count)`` text lines."""
    return export_word_counts(_lines(spark, data_dir), run_path(spark, "word_count_file"))


WORD_COUNT_FILE_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its zero-based position in its line."""
    return token_positions(_lines(spark, data_dir))


TOKENIZE_LINES_SQL = f"""
SELECT f[i] AS token, CAST(i - 1 AS INTEGER) AS position
FROM (SELECT {_S} AS f FROM violation_lines), LATERAL (SELECT unnest(range(1, len(f) + 1)) AS i)
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with count and rank (ties by token)."""
    return top_k(word_counts(_lines(spark, data_dir)), k)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_FILE_SQL}) QUALIFY rank <= 100
"""


def line_match_count(spark: SparkSession, data_dir: str, needle: str = "some") -> DataFrame:
    """Lines containing ``needle`` (case-sensitive) and the number of lines."""
    return count_matching(_lines(spark, data_dir), needle)


LINE_MATCH_COUNT_SQL = """
SELECT count_if(contains(value, 'some')) AS matches, count(*) AS lines FROM violation_lines
"""


def violation_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per violation code, the sixth comma-separated field."""
    return count_by(line_field(_lines(spark, data_dir), ",", 5, "code"), "code")


VIOLATION_CODE_COUNTS_SQL = f"""
SELECT f[6] AS code, count(*) AS count FROM (SELECT {_C} AS f FROM violation_lines) GROUP BY 1
"""


def approx_distinct_plates(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Estimated distinct plate ids per registration state.

    One HyperLogLog sketch per state with ``2 ** precision`` registers (a
    standard error below 1%).
    """
    f = split_fields(F.col("value"), ",", limit=4)
    rows = _lines(spark, data_dir).select(
        field(f, 2).alias("state"), field(f, 1).alias("plate")
    )
    counted = distinct_count_by(rows.where(F.col("state").isNotNull()), ["state"], "plate", precision)
    return counted.withColumnRenamed("distinct", "plates")


EXACT_DISTINCT_PLATES_SQL = f"""
SELECT f[3] AS state, count(DISTINCT f[2]) AS plates
FROM (SELECT {_C} AS f FROM violation_lines) WHERE len(f) >= 3 GROUP BY 1
"""


def approx_word_frequencies(
    spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Frequent tokens and their counts from one bounded-memory pass.

    Every token with at least ``support`` of all tokens is listed, none with
    less than ``error``, and every count is within ``error`` of the truth.
    """
    found = frequent_items(tokens(_lines(spark, data_dir)), "word", support, error)
    return found.select(F.col("item").alias("word"), "count")


def line_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as a plain text folder and read the lines back."""
    path = run_path(spark, "line_file_roundtrip")
    write_lines(_lines(spark, data_dir), path)
    return read_lines(spark, path)


LINE_FILE_ROUNDTRIP_SQL = "SELECT value FROM violation_lines"


def plate_repeat_offenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per registration state, the ``k`` plates with the most violation lines.

    Fields as in the distinct-plates job (comma split, no quoting; state is
    field 2, plate field 1; lines without a state or plate are skipped).
    Lines per (state, plate) are counted with a two-phase aggregate, and the
    per-state ranking keeps at most ``k`` plates per state in each task
    before its shuffle, so a state with very many plates is not ranked in
    one task. Ties go to the smaller plate text.
    """
    f = split_fields(F.col("value"), ",", limit=4)
    rows = _lines(spark, data_dir).select(field(f, 2).alias("state"), field(f, 1).alias("plate"))
    counts = rows.where(F.col("state").isNotNull() & F.col("plate").isNotNull()).groupBy("state", "plate").agg(
        F.count(F.lit(1)).alias("violations")
    )
    return top_k_per_group(counts, "state", "plate", "violations", k)


PLATE_REPEAT_OFFENDERS_SQL = f"""
SELECT state, CAST(rank AS INTEGER) AS rank, plate, violations FROM (
  SELECT state, plate, violations,
         row_number() OVER (PARTITION BY state ORDER BY violations DESC, plate ASC) AS rank
  FROM (SELECT f[3] AS state, f[2] AS plate, count(*) AS violations
        FROM (SELECT {_C} AS f FROM violation_lines) WHERE len(f) >= 3 GROUP BY 1, 2))
WHERE rank <= 10
"""
