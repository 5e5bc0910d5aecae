"""Jobs over the product list (``products``: ``id``, ``name``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwork.functions.text import first_char
from ledgerwork.operators.ordering import paged_groups, with_row_number
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import run_path


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its upper-case name, initial and rank by (name, id).

    Names sort in binary code point order with NULL last; the rank is a
    distributed global row number, not a single-partition window.
    """
    p = _products(spark, data_dir).select(
        "id", "name", F.upper("name").alias("upper_name"), first_char("name").alias("initial")
    )
    ranked = with_row_number(p, [F.col("name").asc_nulls_last(), F.col("id").asc()], "sort_rank")
    return ranked.select("id", "name", "upper_name", "initial", "sort_rank")


def products_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped by the first character of their name, each group sorted by id."""
    p = _products(spark, data_dir).select(first_char("name").alias("initial"), "id", "name")
    return p.groupBy("initial").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("id", "name"))).alias("products")
    )


def products_by_initial_pages(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """Products grouped by initial in id order, in pages of at most ``page_size``.

    Same groups and order as ``products_by_initial``, but a common initial
    yields many bounded rows instead of one row holding a large share of
    all products.
    """
    p = _products(spark, data_dir).select(first_char("name").alias("initial"), "id", "name")
    return paged_groups(p, "initial", [F.col("id").asc()], ["id", "name"], page_size)


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the merged product list that several ids share, as written and after trimming and upper-casing.

    The ids of a name are numbered by one sort over all names, so that a very
    common name is numbered by many tasks. Counts are written first, so that
    Spark can split the join on such a name.
    """
    named = read_table(spark, data_dir, "merged_products").where(F.col("name").isNotNull())
    forms = F.array(
        F.struct(F.lit("exact").alias("kind"), F.col("name")), F.struct(F.lit("folded").alias("kind"), F.upper(F.trim("name")).alias("name"))
    )
    numbered = with_row_number(named.select("id", F.inline(forms)), [F.col(c).asc() for c in ("kind", "name", "id")], "number")
    path = run_path(spark, "product_name_collisions")
    groups = numbered.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("ids"), F.min("number").alias("first"))
    groups.where(F.col("ids") >= 2).write.parquet(path)
    shared = numbered.join(spark.read.parquet(path), ["kind", "name"])
    return shared.select("kind", "name", "id", "ids", (F.col("number") - F.col("first") + 1).alias("place"))


def set_column(df: DataFrame, field: str, value) -> DataFrame:
    """Overwrite an existing column with ``value`` on every row, keeping its type.

    Raises ``ValueError`` for a column the frame does not have (exact,
    case-sensitive name): ``withColumn`` alone would silently add it.
    """
    schema: StructType = df.schema
    if field not in schema.fieldNames():
        raise ValueError(f"no field named {field!r}; fields are {schema.fieldNames()}")
    return df.withColumn(field, F.lit(value).cast(schema[field].dataType))


def set_field(spark: SparkSession, data_dir: str, field: str = "name", value: str = "baz") -> DataFrame:
    """Every product with ``field`` overwritten by ``value``; unknown fields are an error."""
    return set_column(_products(spark, data_dir), field, value)


SET_FIELD_SQL = "SELECT id, 'baz' AS name FROM products"
PRODUCTS_BY_INITIAL_SQL = """
SELECT substring(name, 1, 1) AS initial, count(*) AS n,
       list({'id': id, 'name': name} ORDER BY id) AS products
FROM products GROUP BY 1
"""
PRODUCT_LISTING_SQL = """
SELECT id, name, replace(upper(name), 'ẞ', 'SS') AS upper_name, substring(name, 1, 1) AS initial,
       row_number() OVER (ORDER BY name ASC NULLS LAST, id ASC) AS sort_rank
FROM products
"""
PRODUCTS_BY_INITIAL_PAGES_SQL = """
SELECT initial, pos // 1000 AS page, min(pos) AS first_position,
       list({'id': id, 'name': name} ORDER BY pos) AS records
FROM (SELECT substring(name, 1, 1) AS initial, id, name,
             row_number() OVER (PARTITION BY substring(name, 1, 1) ORDER BY id) - 1 AS pos
      FROM products)
GROUP BY initial, pos // 1000
"""
PRODUCT_NAME_COLLISIONS_SQL = """
SELECT * FROM (
  SELECT kind, name, id, count(*) OVER (PARTITION BY kind, name) AS ids,
         row_number() OVER (PARTITION BY kind, name ORDER BY id) AS place
  FROM (SELECT 'exact' AS kind, name, id FROM merged_products
        UNION ALL SELECT 'folded', replace(upper(replace(trim(name, ' '), 'ß', 'SS')), 'ẞ', 'SS'), id FROM merged_products)
  WHERE name IS NOT NULL)
WHERE ids >= 2
"""
