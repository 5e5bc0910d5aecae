"""Jobs over the position file (``positions``)."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.functions.keys import composite_key
from ledgerwork.operators.cells import latest
from ledgerwork.operators.positions import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    account_bucket,
    account_totals,
    position_cells,
    positions_to_cells,
    read_per_account,
    records_by_account,
    records_by_account_pages,
    rows_to_cells,
    upsert_by_key,
    validate,
    write_per_account,
)
from ledgerwork.operators.sizing import partitions_for
from ledgerwork.plans.cells import stage_cells
from ledgerwork.sources import fs, versioned
from ledgerwork.sources.csv import read_csv
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import run_path, table_root

_INT64 = "regexp_full_match({c}, '[+-]?[0-9]+')"


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "positions")


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account keys, compared as exact text."""
    return _positions(spark, data_dir).select("acct_key").distinct()


DISTINCT_ACCOUNTS_SQL = "SELECT DISTINCT acct_key FROM positions"


def filter_by_account(spark: SparkSession, data_dir: str, acct: str = "0000000007") -> DataFrame:
    """All rows of one account; the equality filter is pushed into the Parquet scan."""
    return _positions(spark, data_dir).where(F.col("acct_key") == acct).select(*POSITION_COLUMNS)


FILTER_BY_ACCOUNT_SQL = (
    "SELECT acct_key, pp_code, posn, amount, file_date, line_no FROM positions "
    "WHERE acct_key = '0000000007'"
)


def repartition_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows unchanged, hash-partitioned so each account sits in one partition."""
    return _positions(spark, data_dir).select(*POSITION_COLUMNS).repartition("acct_key")


POSITIONS_SQL = "SELECT acct_key, pp_code, posn, amount, file_date, line_no FROM positions"
REPARTITION_BY_ACCOUNT_SQL = POSITIONS_SQL


def composite_key_job(spark: SparkSession, data_dir: str, sep: str = "") -> DataFrame:
    """Each row's key: account and position joined by ``sep`` (NULL when posn is NULL)."""
    p = _positions(spark, data_dir)
    return p.select("line_no", composite_key("acct_key", "posn", sep=sep).alias("row_key"))


COMPOSITE_KEY_SQL = "SELECT line_no, acct_key || posn AS row_key FROM positions"


def positions_to_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three named cells per row (``amount``, ``position``, ``pp_code``)."""
    return positions_to_cells(_positions(spark, data_dir))


POSITIONS_TO_CELLS_SQL = """
SELECT acct_key AS row_key, 'position' AS family, qualifier, line_no AS version, value
FROM (SELECT acct_key, line_no, 'pp_code' AS qualifier, pp_code AS value FROM positions
      UNION ALL SELECT acct_key, line_no, 'position', posn FROM positions
      UNION ALL SELECT acct_key, line_no, 'amount', amount FROM positions)
WHERE value IS NOT NULL AND value <> ''
"""


def rows_to_cells_job(spark: SparkSession, data_dir: str, sep: str = "") -> DataFrame:
    """Every non-NULL column as a text cell under the composite key.

    Rows with a NULL key part are written to a rejected folder of this run.
    """
    cells, rejected = rows_to_cells(_positions(spark, data_dir), sep)
    rejected.write.mode("errorifexists").parquet(run_path(spark, "rows_to_cells", "rejected"))
    return cells


ROWS_TO_CELLS_SQL = """
SELECT acct_key || posn AS row_key, 'position' AS family, qualifier, line_no AS version, value
FROM (SELECT acct_key, posn, line_no, 'acct_key' AS qualifier, acct_key AS value FROM positions
      UNION ALL SELECT acct_key, posn, line_no, 'pp_code', pp_code FROM positions
      UNION ALL SELECT acct_key, posn, line_no, 'posn', posn FROM positions
      UNION ALL SELECT acct_key, posn, line_no, 'amount', amount FROM positions
      UNION ALL SELECT acct_key, posn, line_no, 'file_date', strftime(file_date, '%Y-%m-%d') FROM positions
      UNION ALL SELECT acct_key, posn, line_no, 'line_no', CAST(line_no AS VARCHAR) FROM positions)
WHERE posn IS NOT NULL AND value IS NOT NULL
"""


def position_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rows; valid rows land in a typed table, the rest in quarantine.

    One pass writes both, partitioned by validity: ``valid=true`` is the typed
    table and ``valid=false`` the quarantine with each row's reason.
    """
    path = run_path(spark, "position_quarantine")
    validate(_positions(spark, data_dir)).write.mode("errorifexists").partitionBy("valid").parquet(path)
    schema = "line_no bigint, acct_key string, pp_code string, posn bigint, amount bigint, reason string, valid boolean"
    out = spark.read.schema(schema).parquet(path)
    return out.select("line_no", "acct_key", "pp_code", "posn", "amount", "valid", "reason")


_POSN = f"CASE WHEN {_INT64.format(c='posn')} THEN TRY_CAST(posn AS BIGINT) END"
_AMT = f"CASE WHEN {_INT64.format(c='amount')} THEN TRY_CAST(amount AS BIGINT) END"
POSITION_QUARANTINE_SQL = f"""
SELECT line_no, acct_key, pp_code, p AS posn, a AS amount,
       (pp_code IS NOT NULL AND p IS NOT NULL AND a IS NOT NULL) AS valid,
       CASE WHEN pp_code IS NULL THEN 'pp_code' WHEN p IS NULL THEN 'posn'
            WHEN a IS NULL THEN 'amount' END AS reason
FROM (SELECT *, {_POSN} AS p, {_AMT} AS a FROM positions)
"""


def account_position_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct rows, total of valid amounts, number of bad amounts."""
    return account_totals(_positions(spark, data_dir))


ACCOUNT_POSITION_TOTALS_SQL = f"""
SELECT acct_key, count(*) AS rows, CAST(coalesce(sum(a), 0) AS BIGINT) AS amount_total,
       count(*) FILTER (WHERE a IS NULL) AS bad_amounts
FROM (SELECT DISTINCT acct_key, line_no, amount, {_AMT} AS a FROM positions) GROUP BY acct_key
"""


def positions_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's records as one list ordered by line number, repeats kept."""
    return records_by_account(_positions(spark, data_dir))


POSITIONS_BY_ACCOUNT_SQL = """
SELECT acct_key, count(*) AS n,
       list({'line_no': line_no, 'pp_code': pp_code, 'posn': posn, 'amount': amount,
             'file_date': file_date} ORDER BY line_no, pp_code, posn, amount, file_date) AS records
FROM positions GROUP BY acct_key
"""


def positions_by_account_pages(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """Each account's records in line order, in pages of at most ``page_size`` records.

    Same records and order as ``positions_by_account``, but no output row
    grows with the account, so a very large account cannot exhaust a task.
    """
    return records_by_account_pages(_positions(spark, data_dir), page_size)


POSITIONS_BY_ACCOUNT_PAGES_SQL = """
SELECT acct_key, pos // 1000 AS page, min(pos) AS first_position,
       list({'line_no': line_no, 'pp_code': pp_code, 'posn': posn, 'amount': amount, 'file_date': file_date}
            ORDER BY pos) AS records
FROM (SELECT *, row_number() OVER (PARTITION BY acct_key
                                   ORDER BY line_no NULLS FIRST, pp_code NULLS FIRST, posn NULLS FIRST,
                                            amount NULLS FIRST, file_date NULLS FIRST) - 1 AS pos
      FROM positions)
GROUP BY acct_key, pos // 1000
"""


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows from late files: a business date earlier than a row loaded before them.

    Rows are taken once per ``line_no`` (the load order). A row is late when
    some row with a smaller line number carries a later ``file_date``; the
    report gives that latest earlier date and how many days the row lags
    it. Late files are the rows an upsert must not let overwrite newer
    values, and a sign of a feed delivered out of order.
    """
    from ledgerwork.operators.ordering import with_running_max_before

    rows = _positions(spark, data_dir).select("line_no", "acct_key", "file_date").distinct()
    marked = with_running_max_before(rows, "line_no", "file_date", "newest_before")
    late = marked.where(F.col("file_date") < F.col("newest_before"))
    return late.select(
        "line_no",
        "acct_key",
        "file_date",
        "newest_before",
        F.datediff("newest_before", "file_date").cast("int").alias("days_late"),
    )


LATE_FILE_REPORT_SQL = """
SELECT line_no, acct_key, file_date, newest_before,
       CAST(date_diff('day', file_date, newest_before) AS INTEGER) AS days_late
FROM (SELECT *, max(file_date) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM (SELECT DISTINCT line_no, acct_key, file_date FROM positions))
WHERE file_date < newest_before
"""


def position_amount_drift(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """Accounts whose total position amount moves sharply between consecutive file dates.

    Rows count once per ``line_no``; only valid amounts (sign and ASCII
    digits, 64-bit) add up. Per account and file date the amounts are
    totalled (partially aggregated), then each total is compared with the
    account's previous file date. A row is reported when the change exceeds
    ``share`` of the previous total's size, or the previous total was 0 and
    this one is not. The per-account window holds one row per file date, a
    calendar-sized set, however many positions the account has.
    """
    from pyspark.sql import Window

    from ledgerwork.functions.numbers import strict_long

    rows = _positions(spark, data_dir).select("acct_key", "file_date", "line_no", "amount").distinct()
    totals = rows.groupBy("acct_key", "file_date").agg(
        F.coalesce(F.sum(strict_long("amount")), F.lit(0)).cast("bigint").alias("total")
    )
    w = Window.partitionBy("acct_key").orderBy("file_date")
    paired = totals.select(
        "acct_key",
        "file_date",
        F.lag("file_date").over(w).alias("prev_file_date"),
        F.lag("total").over(w).alias("prev_total"),
        "total",
    ).where(F.col("prev_file_date").isNotNull())
    change = F.col("total") - F.col("prev_total")
    sharp = F.when(F.col("prev_total") == 0, F.col("total") != 0).otherwise(
        F.abs(change) > F.lit(share) * F.abs(F.col("prev_total"))
    )
    return paired.withColumn("change", change.cast("bigint")).where(sharp).select(
        "acct_key", "file_date", "prev_file_date", "prev_total", "total", "change"
    )


POSITION_AMOUNT_DRIFT_SQL = f"""
WITH t AS (SELECT acct_key, file_date, CAST(coalesce(sum({_AMT}), 0) AS BIGINT) AS total
           FROM (SELECT DISTINCT acct_key, file_date, line_no, amount FROM positions) GROUP BY ALL),
p AS (SELECT acct_key, file_date, lag(file_date) OVER w AS prev_file_date, lag(total) OVER w AS prev_total, total
      FROM t WINDOW w AS (PARTITION BY acct_key ORDER BY file_date))
SELECT acct_key, file_date, prev_file_date, prev_total, total, total - prev_total AS change FROM p
WHERE prev_file_date IS NOT NULL
  AND CASE WHEN prev_total = 0 THEN total <> 0 ELSE abs(total - prev_total) > 0.5 * abs(prev_total) END
"""


def position_upsert(spark: SparkSession, data_dir: str, sep: str = "") -> DataFrame:
    """Upsert rows under ``acct_key + sep + posn`` field by field; written as a new version."""
    root = table_root(spark, "position_upsert", data_dir)
    return spark.read.parquet(versioned.write_version(upsert_by_key(_positions(spark, data_dir), sep), root))


def _newest(field: str) -> str:
    return f"arg_max({field}, struct_pack(d := file_date, l := line_no)) FILTER (WHERE {field} IS NOT NULL)"


POSITION_UPSERT_SQL = f"""
SELECT acct_key || posn AS row_key, {_newest('acct_key')} AS acct_key, {_newest('pp_code')} AS pp_code,
       {_newest('posn')} AS posn, {_newest('amount')} AS amount,
       max(struct_pack(d := file_date, l := line_no)).d AS file_date,
       max(struct_pack(d := file_date, l := line_no)).l AS line_no
FROM positions WHERE posn IS NOT NULL GROUP BY acct_key || posn
"""


def per_account_export(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Write the rows as one load unit per account (hash buckets) and read them back.

    The export is a versioned table: a rerun publishes a new version that
    replaces the previous one for readers, without rewriting it in place.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = versioned.claim_version(spark, table_root(spark, "per_account_export", data_dir))
    write_per_account(_positions(spark, data_dir), path, n)
    return read_per_account(spark, path)


PER_ACCOUNT_EXPORT_SQL = POSITIONS_SQL


def sorted_bulk_export(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Write position cells as key-ordered files with disjoint row-key ranges; read back."""
    path = run_path(spark, "sorted_bulk_export")
    stage_cells(positions_to_cells(_positions(spark, data_dir)), path, files)
    return spark.read.parquet(path)


SORTED_BULK_EXPORT_SQL = POSITIONS_TO_CELLS_SQL

DATED_CELL_SCHEMA = (
    "row_key string, family string, qualifier string, value string, file_date date, line_no bigint"
)


def current_position_cells(cells: DataFrame) -> DataFrame:
    """Newest cell per ``(row_key, qualifier)`` by ``(file_date, line_no)``."""
    newest = latest(cells, ["row_key", "family", "qualifier"], ["file_date", "line_no"], ["value"])
    return newest.select("row_key", "family", "qualifier", "value", "file_date", "line_no")


def load_positions(spark: SparkSession, positions: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Bulk-load position rows into the position cell table at ``table``.

    Cells are staged as key-sorted files, one load unit (hash bucket) per
    account, then appended to the table. Appending a load again adds only
    copies of cells already there, so a rerun after a stop leaves the current
    cells unchanged. The load's wall time is recorded next to the table.
    Returns the table's current cells.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = run_path(spark, "position_bulk_load", "staged")
    cells = position_cells(positions, ["file_date", "line_no"])
    # One folder per load unit (hash bucket of whole accounts); range
    # partitioning spreads a large account over several sorted files.
    order = ["bucket", "row_key", "qualifier", F.col("file_date").desc(), F.col("line_no").desc()]
    (
        cells.withColumn("bucket", account_bucket(n, "row_key"))
        .repartitionByRange(partitions_for(cells, minimum=n), *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .parquet(staged)
    )
    started = time.time()
    spark.read.schema(DATED_CELL_SCHEMA + ", bucket int").parquet(staged).select(
        "row_key", "family", "qualifier", "value", "file_date", "line_no"
    ).write.mode("append").parquet(table)
    millis = int((time.time() - started) * 1000)
    fs.write_text_file(
        spark,
        f"{table}/_loads/{int(started * 1000)}.json",
        json.dumps({"staged": staged, "started_ms": int(started * 1000), "wall_ms": millis}),
    )
    return current_position_cells(spark.read.schema(DATED_CELL_SCHEMA).parquet(table))


def read_positions_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a position CSV with a header into the declared position schema (by position)."""
    return read_csv(spark, csv_path, POSITION_SCHEMA)


def position_bulk_load_from_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Read a position CSV (header, declared schema) and bulk-load it into ``table``."""
    return load_positions(spark, read_csv(spark, csv_path, POSITION_SCHEMA), table)


POSITION_BULK_LOAD_SQL = """
SELECT row_key, 'position' AS family, qualifier, arg_max(value, struct_pack(d := file_date, l := line_no)) AS value,
       max(struct_pack(d := file_date, l := line_no)).d AS file_date,
       max(struct_pack(d := file_date, l := line_no)).l AS line_no
FROM (SELECT acct_key AS row_key, file_date, line_no, 'pp_code' AS qualifier, pp_code AS value FROM positions
      UNION ALL SELECT acct_key, file_date, line_no, 'position', posn FROM positions
      UNION ALL SELECT acct_key, file_date, line_no, 'amount', amount FROM positions)
WHERE value IS NOT NULL AND value <> ''
GROUP BY row_key, qualifier
"""
