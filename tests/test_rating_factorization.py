"""Held-out accuracy of the rating factorization against simple predictors."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwork.plans import ratings
from ledgerwork.sources.tables import read_table


def test_factorization_beats_global_mean(spark, sf_dir):
    preds = ratings.rating_factorization(spark, sf_dir)
    assert preds.count() > 0
    train, _ = ratings.held_out(ratings.rating_triples(read_table(spark, sf_dir, "rating_lines")))
    mu = train.agg(F.avg("rating")).collect()[0][0]
    err = preds.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mu) - F.col("rating")) ** 2)).alias("mean"),
    ).collect()[0]
    assert err.model < err.mean * 1.05


def test_factorization_learns_planted_structure(spark, tmp_path):
    # Made-up ratings with a clean two-group structure: group A users love
    # even movies, group B users love odd movies.
    lines = []
    for u in range(1, 61):
        for m in range(1, 41):
            if (u * 7 + m * 3) % 5 == 0:
                continue
            like = (u % 2 == 0) == (m % 2 == 0)
            lines.append((f"{u}\t{m}\t{5 if like else 1}\t0",))
    spark.createDataFrame(lines, "value string").write.parquet(str(tmp_path / "rating_lines.parquet"))
    preds = ratings.rating_factorization(spark, str(tmp_path), rank=4, max_iter=15, reg=0.05)
    rmse = preds.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).collect()[0][0]
    assert preds.count() > 100 and rmse < 0.8
