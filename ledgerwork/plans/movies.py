"""Similar movies and what follows from them, from the rating export (``rating_lines``)."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwork.functions.text import field, split_fields
from ledgerwork.operators.similarity import nearest_movies, predict, recommend
from ledgerwork.plans.ratings import VALID_RATINGS, valid_ratings
from ledgerwork.plans.sqltext import fields_sql
from ledgerwork.sources import fs, versioned
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import run_path, table_root

log = logging.getLogger(__name__)

_F = fields_sql("value", "\t")


def _stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's highest rating of each movie, written once for the joins that read it."""
    best = valid_ratings(read_table(spark, data_dir, "rating_lines")).groupBy("user_id", "movie_id").agg(
        F.max("rating").alias("rating")
    )
    path = run_path(spark, "user_ratings")
    best.write.parquet(path)
    return spark.read.parquet(path)


def movie_similarity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar movies of every movie, kept as a table for recommendations."""
    return _neighbour_table(spark, data_dir, _stored_ratings(spark, data_dir), k)


def _neighbour_table(spark: SparkSession, data_dir: str, ratings: DataFrame, k: int) -> DataFrame:
    root = table_root(spark, f"movie_neighbours_{k}", data_dir)
    return spark.read.parquet(versioned.write_version(nearest_movies(ratings, k), root))


def movie_recommendations(spark: SparkSession, data_dir: str, n: int = 10, k: int = 10) -> DataFrame:
    """The ``n`` movies that suit every user best among those they have not rated.

    Candidates are the ``k`` nearest movies of those the user rated, from a
    neighbour table made of the same ratings.
    """
    ratings = _stored_ratings(spark, data_dir)
    return recommend(ratings, _neighbour_table(spark, data_dir, ratings, k), n)


_RATED = f"""
SELECT f[1] AS user_id, f[2] AS movie_id, max(CAST(f[3] AS INTEGER)) AS rating
FROM (SELECT {_F} AS f FROM rating_lines)
WHERE len(f) >= 3 AND f[3] IN ('1', '2', '3', '4', '5') GROUP BY 1, 2
"""


def _pairs_sql(rated: str) -> str:
    return f"""
SELECT a.movie_id, b.movie_id AS neighbour, count(*) AS common,
       sum(a.rating * b.rating) / sqrt(any_value(x.size)::DOUBLE * any_value(y.size)::DOUBLE) AS similarity
FROM {rated} a JOIN {rated} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
JOIN (SELECT movie_id, sum(rating * rating) AS size FROM {rated} GROUP BY 1) x ON x.movie_id = a.movie_id
JOIN (SELECT movie_id, sum(rating * rating) AS size FROM {rated} GROUP BY 1) y ON y.movie_id = b.movie_id
GROUP BY 1, 2
"""


_NEIGHBOURS = f"""
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common DESC, neighbour) AS INTEGER) AS place,
       neighbour, similarity, common
FROM (SELECT movie_id, neighbour, common, round(similarity, 6) AS similarity FROM ({_pairs_sql("r")}))
QUALIFY place <= 10
"""
MOVIE_SIMILARITY_SQL = f"WITH r AS ({_RATED}) {_NEIGHBOURS}"
MOVIE_RECOMMENDATIONS_SQL = f"""
WITH r AS ({_RATED}), n AS ({_NEIGHBOURS}),
s AS (SELECT r.user_id, n.neighbour AS movie_id, sum(CAST(n.similarity AS DECIMAL(10, 6)) * r.rating) AS score
      FROM r JOIN n ON r.movie_id = n.movie_id GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS place,
       movie_id, CAST(score AS DOUBLE) AS score
FROM s ANTI JOIN r ON s.user_id = r.user_id AND s.movie_id = r.movie_id
QUALIFY place <= 10
"""


def latest_movies(lines: DataFrame) -> DataFrame:
    """``user_id, movie_id`` of the movie in each user's latest valid line, for users of two movies or more.

    A line's time is its fourth field, without one trailing carriage return,
    where that is 1 to 18 ASCII digits; otherwise 0. Ties go to the smallest
    movie id.
    """
    f = F.col("f")
    stamp = F.regexp_replace(F.coalesce(field(f, 3), F.lit("")), r"\r\z", "")
    timed = lines.select(split_fields(F.col("value"), "\t", limit=5).alias("f")).where(field(f, 2).isin(VALID_RATINGS)).select(
        field(f, 0).alias("user_id"),
        field(f, 1).alias("movie_id"),
        F.when(stamp.rlike(r"\A[0-9]{1,18}\z"), stamp.cast("bigint")).otherwise(F.lit(0)).alias("time"),
    )
    per_movie = timed.groupBy("user_id", "movie_id").agg(F.max("time").alias("time"))
    latest = per_movie.groupBy("user_id").agg(
        F.min(F.struct((-F.col("time")).alias("age"), "movie_id")).alias("last"), F.count(F.lit(1)).alias("movies")
    )
    return latest.where(F.col("movies") >= 2).select("user_id", F.col("last.movie_id").alias("movie_id"))


def rating_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's latest rating from the others, to see how much movie similarity is worth.

    Every user's latest movie is hidden at once. Its rating is predicted as the
    mean of the user's other ratings, weighted by the similarity, over the
    remaining ratings of all users, of their movies to the hidden one; NULL
    where none is similar. The predictions become a version of their table,
    with the root mean squared error in ``_error.json`` beside them.
    """
    ratings = _stored_ratings(spark, data_dir)
    path = run_path(spark, "hidden_ratings")
    latest_movies(read_table(spark, data_dir, "rating_lines")).join(ratings, ["user_id", "movie_id"]).write.parquet(path)
    hidden = spark.read.parquet(path)
    rest = ratings.join(hidden.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    predicted = predict(hidden.select("user_id", "movie_id"), rest)
    result = hidden.join(predicted, "user_id", "left").select(
        "user_id", F.col("movie_id").alias("hidden_movie"), F.col("rating").cast("int").alias("rating"), "predicted"
    )
    version = versioned.write_version(result, table_root(spark, "rating_backtest", data_dir))
    written = spark.read.parquet(version)
    miss = F.col("predicted") - F.col("rating")
    users, tested, error = written.agg(F.count(F.lit(1)), F.count("predicted"), F.sqrt(F.avg(miss * miss))).first()
    report = {"users": users, "predicted": tested, "rmse": error}
    fs.write_text_file(spark, f"{version}/_error.json", json.dumps(report))
    log.info("rating backtest %s", report)
    return written


_STAMP = "regexp_replace(coalesce(f[4], ''), '\\r$', '')"
RATING_BACKTEST_SQL = f"""
WITH l AS (SELECT f[1] AS user_id, f[2] AS movie_id, CAST(f[3] AS INTEGER) AS rating,
                  CASE WHEN regexp_full_match({_STAMP}, '[0-9]{{1,18}}') THEN CAST({_STAMP} AS BIGINT) ELSE 0 END AS time
           FROM (SELECT {_F} AS f FROM rating_lines) WHERE len(f) >= 3 AND f[3] IN ('1', '2', '3', '4', '5')),
a AS (SELECT user_id, movie_id, max(rating) AS rating, max(time) AS time FROM l GROUP BY 1, 2),
h AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS movies FROM a
      QUALIFY movies >= 2 AND row_number() OVER (PARTITION BY user_id ORDER BY time DESC, movie_id) = 1),
r AS (SELECT a.* FROM a ANTI JOIN h ON a.user_id = h.user_id AND a.movie_id = h.movie_id),
p AS ({_pairs_sql("r")})
SELECT h.user_id, h.movie_id AS hidden_movie, h.rating, sum(p.similarity * r.rating) / sum(p.similarity) AS predicted
FROM h LEFT JOIN (r JOIN p ON p.neighbour = r.movie_id) ON r.user_id = h.user_id AND p.movie_id = h.movie_id
GROUP BY 1, 2, 3
"""
