"""Position-file records: validation, cells and per-account layouts.

A position row is ``acct_key, pp_code, posn, amount`` (all text, as written
in the file) plus ``file_date`` and ``line_no``, which together order the
rows: a later file wins, then a greater line number. Rows repeating a
``line_no`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.functions.keys import composite_key
from ledgerwork.functions.numbers import strict_long

POSITION_COLUMNS = ["acct_key", "pp_code", "posn", "amount", "file_date", "line_no"]
POSITION_SCHEMA = (
    "acct_key string, pp_code string, posn string, amount string, file_date date, line_no bigint"
)
POSITION_FAMILY = "position"
# Cell qualifier for each position field, mapped by name.
POSITION_QUALIFIERS = {"amount": "amount", "posn": "position", "pp_code": "pp_code"}


def _cell_array(pairs: list[tuple[str, Column]]) -> Column:
    return F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in pairs])


def position_cells(positions: DataFrame, keep: list[str]) -> DataFrame:
    """Up to three named cells per position under the account key.

    A NULL or empty field gives no cell. ``keep`` lists position columns
    carried onto every cell (for its version). Narrow: no shuffle.
    """
    pairs = [(q, F.col(c)) for c, q in POSITION_QUALIFIERS.items()]
    exploded = positions.select(
        F.col("acct_key").alias("row_key"), *keep, F.inline(_cell_array(pairs))
    )
    return exploded.where(F.col("value").isNotNull() & (F.col("value") != "")).select(
        "row_key", F.lit(POSITION_FAMILY).alias("family"), "qualifier", *keep, "value"
    )


def positions_to_cells(positions: DataFrame) -> DataFrame:
    """Cells ``row_key, family, qualifier, version, value`` with ``version = line_no``."""
    cells = position_cells(positions, ["line_no"])
    return cells.select("row_key", "family", "qualifier", F.col("line_no").alias("version"), "value")


def rows_to_cells(positions: DataFrame, sep: str) -> tuple[DataFrame, DataFrame]:
    """Every non-NULL column as a text cell under ``acct_key + sep + posn``.

    Returns ``(cells, rejected)``: rows with a NULL key part make no cells and
    are returned in ``rejected`` unchanged.
    """
    keyed = positions.withColumn("_key", composite_key("acct_key", "posn", sep=sep))
    rejected = keyed.where(F.col("_key").isNull()).drop("_key")
    text = {c: F.col(c).cast("string") for c in POSITION_COLUMNS}
    cells = keyed.where(F.col("_key").isNotNull()).select(
        F.col("_key").alias("row_key"),
        F.lit(POSITION_FAMILY).alias("family"),
        F.col("line_no").alias("version"),
        F.inline(_cell_array(list(text.items()))),
    )
    cells = cells.where(F.col("value").isNotNull()).select(
        "row_key", "family", "qualifier", "version", "value"
    )
    return cells, rejected


def validate(positions: DataFrame) -> DataFrame:
    """Typed position rows with a validity flag and the first failing field."""
    typed = positions.select(
        "line_no",
        "acct_key",
        "pp_code",
        strict_long("posn").alias("posn"),
        strict_long("amount").alias("amount"),
    )
    reason = (
        F.when(F.col("pp_code").isNull(), "pp_code")
        .when(F.col("posn").isNull(), "posn")
        .when(F.col("amount").isNull(), "amount")
    )
    return typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        "line_no", "acct_key", "pp_code", "posn", "amount", "valid", "reason"
    )


def account_totals(positions: DataFrame) -> DataFrame:
    """Distinct rows, total of valid amounts and count of bad amounts per account.

    Copies are removed by a distinct on ``(acct_key, line_no, amount)``; the
    per-account aggregate that follows is partially aggregated map-side, so a
    hot account does not end up as one large task.
    """
    distinct_rows = positions.select("acct_key", "line_no", "amount").distinct()
    amount = strict_long("amount")
    return distinct_rows.groupBy("acct_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias("amount_total"),
        F.count_if(amount.isNull()).alias("bad_amounts"),
    )


RECORD_FIELDS = ["line_no", "pp_code", "posn", "amount", "file_date"]


def records_by_account(positions: DataFrame) -> DataFrame:
    """One row per account with all its records, ordered by ``line_no``.

    The whole group is one output row by definition, so the largest account
    bounds the row size; ``paged_groups`` is the bounded form.
    """
    return positions.groupBy("acct_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct(*RECORD_FIELDS))).alias("records"),
    )


def upsert_by_key(positions: DataFrame, sep: str) -> DataFrame:
    """Field-by-field upsert under ``acct_key + sep + posn``; newest non-NULL value wins.

    Each field's winner is a max over ``struct(file_date, line_no, field)``
    restricted to rows where the field is set, so all fields and the newest
    row come out of a single partially aggregated shuffle by key.
    """
    keyed = positions.where(F.col("posn").isNotNull()).withColumn(
        "row_key", composite_key("acct_key", "posn", sep=sep)
    )
    fields = ["acct_key", "pp_code", "posn", "amount"]
    aggs = [
        F.max(F.when(F.col(f).isNotNull(), F.struct("file_date", "line_no", f))).alias(f"_{f}")
        for f in fields
    ]
    aggs.append(F.max(F.struct("file_date", "line_no")).alias("_row"))
    out = keyed.groupBy("row_key").agg(*aggs)
    return out.select(
        "row_key",
        *[F.col(f"_{f}.{f}").alias(f) for f in fields],
        F.col("_row.file_date").alias("file_date"),
        F.col("_row.line_no").alias("line_no"),
    )


def account_bucket(buckets: int, key: str = "acct_key") -> Column:
    """Load unit of an account: a stable hash bucket holding whole accounts."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_per_account(
    positions: DataFrame,
    path: str,
    buckets: int,
    files: int | None = None,
    mode: str = "errorifexists",
    layout: str = "bucket",
) -> None:
    """Write all rows of each account into one load unit, in one pass.

    ``layout="bucket"`` (the default, for any number of accounts) hashes
    accounts into ``buckets`` folders (``bucket=<n>``), so every account's
    rows sit in exactly one folder; ``layout="account"`` writes one folder
    per account (``acct_key=<key>``), which suits a moderate number of
    accounts. The rows are range-partitioned on the unit, account and line
    into ``files`` balanced tasks (default: from the data size), so a unit
    may hold several files, each sorted by account and line, and an account
    with a large share of the rows is written by several tasks.
    """
    from ledgerwork.operators.sizing import partitions_for

    n = files or partitions_for(positions, minimum=buckets)
    if layout == "bucket":
        unit = "bucket"
        data = positions.withColumn("bucket", account_bucket(buckets))
        order = ["bucket", "acct_key", "line_no"]
    elif layout == "account":
        unit = "acct_key"
        data = positions
        order = ["acct_key", "line_no"]
    else:
        raise ValueError("layout must be 'bucket' or 'account'")
    (
        data.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy(unit)
        .parquet(path)
    )


def read_per_account(spark, path: str, layout: str = "bucket") -> DataFrame:
    """Read a per-account export back with its declared schema.

    The schema keeps account keys as text, so a folder named
    ``acct_key=0000000007`` reads back as "0000000007", not 7.
    """
    extra = ", bucket int" if layout == "bucket" else ""
    return spark.read.schema(POSITION_SCHEMA + extra).parquet(path).select(*POSITION_COLUMNS)


def records_by_account_pages(positions: DataFrame, page_size: int) -> DataFrame:
    """Each account's records in line order, cut into pages of at most ``page_size``.

    The bounded form of ``records_by_account``; see ``paged_groups``.
    Returns ``acct_key, page, first_position, records``.
    """
    from ledgerwork.operators.ordering import paged_groups

    order = [F.col(c).asc_nulls_first() for c in RECORD_FIELDS]
    return paged_groups(positions, "acct_key", order, RECORD_FIELDS, page_size)
