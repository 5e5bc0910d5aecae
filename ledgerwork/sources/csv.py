"""CSV files with a header line, read into a declared schema.

Values are written and read exactly: leading and trailing spaces are kept
(Spark trims them on write by default), values holding the separator,
quotes or spaces are quoted, and columns bind by position, not header name.
Empty text and NULL are indistinguishable in CSV and both read back NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_EXACT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # RFC 4180: a quote inside a quoted value is written twice.
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .options(**_EXACT)
        .option("header", "true")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_EXACT)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
