"""Jobs over the tab-separated rating export (``rating_lines``).

Lines are ``user, movie, rating, epoch-seconds``; fields are taken as
written (no trimming or parsing) unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwork.functions.text import field, split_fields
from ledgerwork.operators.text import count_by, line_field
from ledgerwork.plans.sqltext import fields_sql
from ledgerwork.sources.tables import read_table

_F = fields_sql("value", "\t")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per rating value (third field), in ascending binary order of the rating.

    The sort runs on the aggregated histogram, which holds one row per
    distinct rating text, never on the lines.
    """
    lines = read_table(spark, data_dir, "rating_lines")
    ratings = line_field(lines, "\t", 2, "rating")
    return count_by(ratings, "rating").orderBy(F.col("rating").asc_nulls_first())


RATING_HISTOGRAM_SQL = f"""
SELECT f[3] AS rating, count(*) AS count
FROM (SELECT {_F} AS f FROM rating_lines)
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per movie id (second field, as written; NULL for one-field lines)."""
    lines = read_table(spark, data_dir, "rating_lines")
    return count_by(line_field(lines, "\t", 1, "movie_id"), "movie_id", "ratings")


MOVIE_RATING_COUNTS_SQL = f"""
SELECT f[2] AS movie_id, count(*) AS ratings
FROM (SELECT {_F} AS f FROM rating_lines) GROUP BY 1
"""


def split_rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four named fields of every line plus its field count."""
    lines = read_table(spark, data_dir, "rating_lines")
    f = split_fields(F.col("value"), "\t")
    return lines.select(f.alias("f")).select(
        field(F.col("f"), 0).alias("user_id"),
        field(F.col("f"), 1).alias("movie_id"),
        field(F.col("f"), 2).alias("rating"),
        field(F.col("f"), 3).alias("ts"),
        F.size("f").cast("int").alias("n_fields"),
    )


SPLIT_RATING_FIELDS_SQL = f"""
SELECT f[1] AS user_id, f[2] AS movie_id, f[3] AS rating, f[4] AS ts,
       CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT {_F} AS f FROM rating_lines)
"""

VALID_RATINGS = ["1", "2", "3", "4", "5"]  # the only rating texts a valid line may hold


def valid_ratings(lines: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating)`` of lines whose rating is exactly 1..5."""
    f = split_fields(F.col("value"), "\t", limit=5)
    return (
        lines.select(f.alias("f"))
        .select(
            field(F.col("f"), 0).alias("user_id"),
            field(F.col("f"), 1).alias("movie_id"),
            field(F.col("f"), 2).alias("rating"),
        )
        .where(F.col("rating").isin(VALID_RATINGS))
        .select("user_id", "movie_id", F.col("rating").cast("int").alias("rating"))
    )


def rating_mean_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per movie and their mean."""
    lines = read_table(spark, data_dir, "rating_lines")
    return valid_ratings(lines).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").cast("double").alias("mean")
    )


RATING_MEAN_BY_MOVIE_SQL = f"""
SELECT f[2] AS movie_id, count(*) AS ratings, avg(CAST(f[3] AS INTEGER))::DOUBLE AS mean
FROM (SELECT {_F} AS f FROM rating_lines)
WHERE len(f) >= 3 AND f[3] IN ('1', '2', '3', '4', '5')
GROUP BY 1
"""


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 20, min_ratings: int = 5) -> DataFrame:
    """The ``k`` movies with the highest mean valid rating among those with ``min_ratings`` or more.

    Ties go to more ratings, then to the smaller movie id text. The top-k runs
    as a per-partition top-k and one small merge, never a full sort.
    """
    means = rating_mean_by_movie(spark, data_dir).where(F.col("ratings") >= min_ratings)
    order = [F.col("mean").desc(), F.col("ratings").desc(), F.col("movie_id").asc()]
    best = means.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movie_id", "ratings", "mean"
    )


TOP_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean DESC, ratings DESC, movie_id ASC) AS INTEGER) AS rank,
       movie_id, ratings, mean
FROM ({RATING_MEAN_BY_MOVIE_SQL}) WHERE ratings >= 5
QUALIFY rank <= 20
"""


def rating_triples(lines: DataFrame) -> DataFrame:
    """Valid ratings by user and movie id as written."""
    return valid_ratings(lines).select(
        F.col("user_id").alias("user"), F.col("movie_id").alias("movie"), F.col("rating").cast("float")
    )


def _numbered(ratings_: DataFrame, column: str) -> DataFrame:
    """The distinct ids of ``column`` with the integer that stands for each in the factorization."""
    from ledgerwork.operators.ordering import with_row_number

    ids = with_row_number(ratings_.select(column).distinct(), [F.col(column).asc()], f"{column}_no")
    return ids.withColumn(f"{column}_no", F.col(f"{column}_no").cast("int"))


def held_out(ratings_: DataFrame, test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split by a hash of the (user, movie) pair."""
    bucket = F.pmod(F.xxhash64("user", "movie"), F.lit(100))
    return ratings_.where(bucket >= test_share), ratings_.where(bucket < test_share)


def rating_factorization(
    spark: SparkSession,
    data_dir: str,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 1.0,
    seed: int = 42,
    blocks: int | None = None,
) -> DataFrame:
    """Learn user and movie factors (alternating least squares) and predict held-out ratings.

    Valid ratings are split by a hash of the (user, movie) pair; the model is
    fitted on 80% and predicts the other 20%. Factors are learned on the
    ratings minus the training mean (so sparse users and movies fall back to
    the mean rather than to 0) and predictions are clipped to the 1..5 scale.
    Returns ``user_id, movie_id, rating, prediction`` for all held-out pairs;
    without training ratings of the user or the movie the prediction is the
    mean. Ids may be any text. ``blocks`` is the number of user and of item
    blocks and defaults to the cluster's parallelism.
    """
    from pyspark.ml.recommendation import ALS

    from ledgerwork.sources.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    triples = rating_triples(read_table(spark, data_dir, "rating_lines"))
    triples = triples.join(_numbered(triples, "user"), "user").join(_numbered(triples, "movie"), "movie")
    train, test = held_out(triples)
    mean = train.agg(F.avg("rating")).collect()[0][0] or 0.0
    blocks = blocks or spark.sparkContext.defaultParallelism
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_no",
        itemCol="movie_no",
        ratingCol="residual",
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=5,
    )
    model = als.fit(train.withColumn("residual", F.col("rating") - F.lit(mean)))
    predicted = F.least(F.greatest(F.nanvl("prediction", F.lit(0.0)) + F.lit(mean), F.lit(1.0)), F.lit(5.0))
    return model.transform(test).select(
        F.col("user").alias("user_id"),
        F.col("movie").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
        predicted.cast("double").alias("prediction"),
    )
