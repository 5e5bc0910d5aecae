"""Jobs over the comma-separated athlete export (``athlete_lines``).

Fields (zero-based): 0 id, 1 name, 4 height, 6 team, 11 country, 14 medal.
Lines are split on every comma with no quote handling, so a name holding a
comma shifts later fields; header lines and repeats are ordinary lines.
Heights are cleaned with the strict rule: an optional sign and ASCII digits
that fit in 32 bits, anything else 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.functions.numbers import int_or_zero
from ledgerwork.functions.text import field, split_fields
from ledgerwork.plans.sqltext import fields_sql, strict_int_sql
from ledgerwork.sources.tables import read_table

_F = fields_sql("value", ",")
MEDALS = ["Gold", "Silver", "Bronze"]  # medal texts counted by the medal table, exact case


def _fields(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "athlete_lines")
    return lines.select(split_fields(F.col("value"), ",", limit=limit).alias("f"))


def heights(fields: DataFrame) -> DataFrame:
    """``id_field``, ``name``, ``raw_height`` and the cleaned integer ``height``."""
    return fields.select(
        field(F.col("f"), 0).alias("id_field"),
        field(F.col("f"), 1).alias("name"),
        field(F.col("f"), 4).alias("raw_height"),
    ).withColumn("height", int_or_zero("raw_height"))


def height_summary(h: DataFrame) -> DataFrame:
    """One row: ``total`` (64-bit), ``nonzero`` and the truncated ``mean``."""
    agg = h.agg(
        F.coalesce(F.sum(F.col("height").cast("bigint")), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("height") != 0).alias("nonzero"),
    )
    return agg.select(
        "total",
        "nonzero",
        F.when(F.col("nonzero") != 0, F.expr("total div nonzero")).cast("bigint").alias("mean"),
    )


def athlete_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's id field, raw height and cleaned integer height."""
    return heights(_fields(spark, data_dir, limit=6)).select("id_field", "raw_height", "height")


_H = strict_int_sql("f[5]")
ATHLETE_HEIGHTS_SQL = f"""
SELECT f[1] AS id_field, f[5] AS raw_height, coalesce({_H}, 0) AS height
FROM (SELECT {_F} AS f FROM athlete_lines)
"""


def height_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, non-zero count and truncated mean of the cleaned heights."""
    return height_summary(heights(_fields(spark, data_dir, limit=6)))


HEIGHT_STATS_SQL = f"""
SELECT total, nonzero,
       CASE WHEN nonzero <> 0 THEN CAST(sign(total) * (abs(total) // nonzero) AS BIGINT) END AS mean
FROM (SELECT CAST(coalesce(sum(height), 0) AS BIGINT) AS total, count_if(height <> 0) AS nonzero
      FROM ({ATHLETE_HEIGHTS_SQL}))
"""


def above_average_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of lines taller than the truncated mean of the non-zero heights.

    The mean is a scalar subquery (one small aggregate job), compared with
    every line in a plain filter - no join.
    """
    h = heights(_fields(spark, data_dir, limit=6))
    mean = height_summary(h).select("mean").scalar()
    return h.where(F.col("height") > mean).select("name")


ABOVE_AVERAGE_HEIGHT_SQL = f"""
WITH h AS (SELECT f[2] AS name, coalesce({_H}, 0) AS height FROM (SELECT {_F} AS f FROM athlete_lines)),
     s AS (SELECT sum(height) AS total, count_if(height <> 0) AS n FROM h)
SELECT name FROM h, s WHERE s.n > 0 AND height > CAST(sign(total) * (abs(total) // n) AS BIGINT)
"""


def gold_medals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose medal field contains "Gold", per country field."""
    f = _fields(spark, data_dir)
    return (
        f.where(field(F.col("f"), 14).contains("Gold"))
        .groupBy(field(F.col("f"), 11).alias("country"))
        .agg(F.count(F.lit(1)).alias("gold_count"))
    )


GOLD_MEDALS_BY_COUNTRY_SQL = f"""
SELECT f[12] AS country, count(*) AS gold_count
FROM (SELECT {_F} AS f FROM athlete_lines) WHERE contains(f[15], 'Gold') GROUP BY 1
"""


def team_gold_count(
    spark: SparkSession, data_dir: str, team: str = "Drennik", medal: str = "Gold"
) -> DataFrame:
    """Lines whose team field contains ``team`` and medal field contains ``medal``."""
    f = _fields(spark, data_dir)
    hit = field(F.col("f"), 14).contains(medal) & field(F.col("f"), 6).contains(team)
    return f.agg(F.count_if(hit).alias("count"))


TEAM_GOLD_COUNT_SQL = f"""
SELECT count_if(contains(f[15], 'Gold') AND contains(f[7], 'Drennik')) AS count
FROM (SELECT {_F} AS f FROM athlete_lines)
"""


def medal_table_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-text Gold, Silver and Bronze line counts per country."""
    f = _fields(spark, data_dir)
    medal = field(F.col("f"), 14)
    counted = f.select(field(F.col("f"), 11).alias("country"), medal.alias("medal")).where(
        F.col("medal").isin(MEDALS)
    )
    out = counted.groupBy("country").agg(
        *[F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS]
    )
    return out.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


MEDAL_TABLE_BY_COUNTRY_SQL = f"""
SELECT f[12] AS country, count_if(f[15] = 'Gold') AS gold, count_if(f[15] = 'Silver') AS silver,
       count_if(f[15] = 'Bronze') AS bronze, count(*) AS total
FROM (SELECT {_F} AS f FROM athlete_lines) WHERE f[15] IN ('Gold', 'Silver', 'Bronze') GROUP BY 1
"""


def country_height_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned heights per country, medal lines and the others apart.

    Country is field 11 (NULL for shorter lines); a line is a medal line when
    field 14 is exactly Gold, Silver or Bronze. Per (country, medal line):
    the number of lines, how many have a non-zero height, and the truncated
    mean of those heights (NULL when none). A partially aggregated grouping.
    """
    f = _fields(spark, data_dir)
    rows = f.select(
        field(F.col("f"), 11).alias("country"),
        field(F.col("f"), 14).isin(MEDALS).alias("medal_line"),
        int_or_zero(field(F.col("f"), 4)).alias("height"),
    ).withColumn("medal_line", F.coalesce("medal_line", F.lit(False)))
    g = rows.groupBy("country", "medal_line").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("height") != 0).alias("measured"),
        F.sum(F.col("height").cast("bigint")).alias("_total"),
    )
    return g.select(
        "country",
        "medal_line",
        "lines",
        "measured",
        F.when(F.col("measured") != 0, F.expr("_total div measured")).cast("bigint").alias("mean_height"),
    )


COUNTRY_HEIGHT_PROFILE_SQL = f"""
SELECT country, medal_line, count(*) AS lines, count_if(height <> 0) AS measured,
       CASE WHEN count_if(height <> 0) <> 0
            THEN CAST(sign(sum(height)) * (abs(sum(height)) // count_if(height <> 0)) AS BIGINT) END AS mean_height
FROM (SELECT f[12] AS country, coalesce(f[15] IN ('Gold', 'Silver', 'Bronze'), false) AS medal_line,
             coalesce({_H}, 0) AS height
      FROM (SELECT {_F} AS f FROM athlete_lines))
GROUP BY country, medal_line
"""
