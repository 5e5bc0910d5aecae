"""Current cell tables stored bucketed by coordinate.

A current cell table (one row per coordinate) is written with
``bucketBy(n, row_key, family, qualifier)``. Joins and aggregations on the
coordinate then read it without a shuffle, so merging a batch of changes
into it moves only the changes. A table has one name in the catalog, which
always shows its newest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.cells import CELL_COLUMNS, CELL_SCHEMA, COORDINATE


def bucket_count(spark: SparkSession, name: str) -> int:
    """Buckets of the table ``name``; for a new one ``spark.sql.shuffle.partitions``.

    With fewer buckets than that, Spark would shuffle a bucketed side again.
    """
    if spark.catalog.tableExists(name):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        return int(details.where(F.col("col_name") == "Num Buckets").first()["data_type"])
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_current(current: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write a current cell table bucketed and sorted by coordinate; return it read back.

    The rows are dealt out by bucket before the write, so each bucket is one
    file. Spark writes buckets only through its catalog: the entry made for
    that is dropped again, which leaves the files in place.
    """
    spark = current.sparkSession
    entry = f"cells_{uuid.uuid4().hex}"
    (
        current.select(*CELL_COLUMNS)
        .repartition(buckets, *COORDINATE)
        .write.bucketBy(buckets, *COORDINATE)
        .sortBy(*COORDINATE)
        .format("parquet")
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(entry)
    )
    written = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")
    return written


def open_current(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """Let the catalog table ``name`` show the bucketed cell table at ``path``; return it."""
    if spark.catalog.tableExists(name):
        if bucket_count(spark, name) != buckets:
            raise ValueError(f"{name} has {bucket_count(spark, name)} buckets, not {buckets}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        coord = ", ".join(COORDINATE)
        spark.sql(
            f"CREATE TABLE {name} ({CELL_SCHEMA}) USING parquet "
            f"CLUSTERED BY ({coord}) SORTED BY ({coord}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)
