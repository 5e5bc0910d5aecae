"""Jobs over the cash reconciliation feeds (``recon_balances``, ``recon_txns``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.recon import (
    RECON_COLUMNS,
    break_streaks,
    breaks,
    daily_totals,
    quality_rules,
    reconcile,
    snapshot_windows,
    window_before,
    window_calendar,
)
from ledgerwork.sources import versioned
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import run_path, table_root

RECON_SCHEMA = (
    "acct_id bigint, opening bigint, txn_total bigint, expected bigint, closing bigint, "
    "diff bigint, matched boolean, as_of date"
)


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "recon_balances"), read_table(spark, data_dir, "recon_txns")


def store_results(recon: DataFrame, path: str) -> DataFrame:
    """Write reconciliation results as a table partitioned by date; return it read back."""
    recon.repartitionByRange("as_of", "acct_id").write.mode("errorifexists").partitionBy("as_of").parquet(path)
    return recon.sparkSession.read.schema(RECON_SCHEMA).parquet(path).select(*RECON_COLUMNS)


def cash_reconciliation(spark: SparkSession, data_dir: str, as_of: str = "2026-03-03") -> DataFrame:
    """Reconcile every account for one business date and store the results."""
    balances, txns = _feeds(spark, data_dir)
    recon = reconcile(balances, txns, window_before(balances, as_of))
    root = table_root(spark, f"cash_reconciliation_{as_of}", data_dir)
    return store_results(recon, versioned.claim_version(spark, root))


def reconcile_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every snapshot date against the one before it, in one job, and store."""
    balances, txns = _feeds(spark, data_dir)
    recon = reconcile(balances, txns, snapshot_windows(balances))
    return store_results(recon, versioned.claim_version(spark, table_root(spark, "reconciliation", data_dir)))


def recon_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account and date whose reconciliation fails, with the kind of break."""
    balances, txns = _feeds(spark, data_dir)
    return breaks(reconcile(balances, txns, snapshot_windows(balances)))


def recon_break_streaks(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Accounts failing reconciliation on ``min_length`` or more consecutive snapshot dates.

    One row per run: first and last date, number of dates, the summed
    difference (missing closings add nothing) and how many dates lacked a
    closing balance. Persistent breaks point at a feed problem rather than a
    one-day timing difference.
    """
    balances, txns = _feeds(spark, data_dir)
    windows = snapshot_windows(balances)
    return break_streaks(reconcile(balances, txns, windows), min_length, windows)


def recon_break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks still open on the latest snapshot date, with how long they have been open.

    One row per account failing on the latest date: the first date of its
    unbroken run of failing dates, the run's length, the summed difference
    over the run, and the latest difference and kind of break.
    """
    balances, txns = _feeds(spark, data_dir)
    # Stored once; the dates, the runs and the latest breaks all read it.
    recon = store_results(reconcile(balances, txns, snapshot_windows(balances)), run_path(spark, "reconciliation"))
    latest = recon.agg(F.max("as_of")).scalar()
    runs = break_streaks(recon, min_length=1).where(F.col("end_date") == latest)
    today = breaks(recon).where(F.col("as_of") == latest).select("acct_id", F.col("diff").alias("last_diff"), "kind")
    return runs.join(today, "acct_id").select(
        "acct_id",
        F.col("start_date").alias("open_since"),
        F.col("dates").alias("open_dates"),
        "total_diff",
        "last_diff",
        "kind",
    )


def recon_breaks_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation breaks per snapshot date, balance source and kind of break.

    The source is that of the account's closing balance row (core, custody,
    manual; NULL when the closing balance is missing). Counts and summed
    differences per group show which feed disagrees with the transactions.
    Breaks are few next to balances; they are matched to the balance rows
    by a join that adaptive execution can broadcast.
    """
    balances, txns = _feeds(spark, data_dir)
    failed = breaks(reconcile(balances, txns, snapshot_windows(balances)))
    sources = balances.select("acct_id", "as_of", "source").distinct()
    tagged = failed.join(sources, ["acct_id", "as_of"], "left").withColumn(
        "source", F.when(F.col("closing").isNotNull(), F.col("source"))
    )
    return tagged.groupBy("as_of", "source", "kind").agg(
        F.count(F.lit(1)).alias("breaks"),
        F.coalesce(F.sum("diff"), F.lit(0)).cast("bigint").alias("total_diff"),
    )


def recon_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that late bookings changed: as first known on the snapshot date, beside the final one.

    A transaction of a window is late when it was booked on a day after the
    window's end. One row per account and date with a late transaction.
    """
    balances, txns = _feeds(spark, data_dir)
    windows = snapshot_windows(balances)
    booked = txns.select("txn_id", "acct_id", "value_date", "amount", F.to_date("booked_at").alias("booked"))
    late = booked.where(F.col("amount").isNotNull()).join(window_calendar(windows), "value_date").where(
        F.col("booked") > F.col("as_of")
    )
    totals = late.distinct().groupBy("acct_id", "as_of").agg(
        F.count(F.lit(1)).alias("late_txns"), F.sum("amount").cast("bigint").alias("late_total")
    )
    first = (F.col("diff") + F.col("late_total")).cast("bigint")
    return reconcile(balances, txns, windows).join(totals, ["acct_id", "as_of"]).select(
        "as_of",
        "acct_id",
        "late_txns",
        "late_total",
        first.alias("first_diff"),
        F.coalesce(first == 0, F.lit(False)).alias("first_matched"),
        F.col("diff").alias("final_diff"),
        F.col("matched").alias("final_matched"),
    )


def roll_forward(
    spark: SparkSession, data_dir: str, opening_date: str = "2026-03-02", as_of: str = "2026-03-03"
) -> DataFrame:
    """Expected balance per account: opening at ``opening_date`` plus the period's transactions."""
    balances, txns = _feeds(spark, data_dir)
    window = spark.createDataFrame(
        [(dt.date.fromisoformat(opening_date), dt.date.fromisoformat(as_of))], "prev_date date, as_of date"
    )
    recon = reconcile(balances, txns, window, with_closing=False)
    return recon.select("acct_id", "opening", "txn_total", "expected")


def market_value_rules(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """The not-zero and above-threshold quality rules on every balance row."""
    balances = read_table(spark, data_dir, "recon_balances").select("acct_id", "as_of", "balance")
    return quality_rules(balances, "balance", threshold)


def recon_txn_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions and their total per account and value date."""
    return daily_totals(read_table(spark, data_dir, "recon_txns"))


def late_booking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions booked on a later calendar day than their value date."""
    txns = read_table(spark, data_dir, "recon_txns")
    booked_day = F.to_date("booked_at")
    late = txns.where(booked_day > F.col("value_date")).select(
        "txn_id", "acct_id", "value_date", "booked_at"
    ).distinct()
    return late.withColumn("days_late", F.datediff(F.to_date("booked_at"), "value_date").cast("int"))


def txn_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the transaction feed: count, with amount, credits, debits, net."""
    txns = read_table(spark, data_dir, "recon_txns").select("txn_id", "amount").distinct()
    a = F.col("amount")
    zero = F.lit(0)
    return txns.agg(
        F.count(F.lit(1)).alias("txns"),
        F.count(a).alias("with_amount"),
        F.coalesce(F.sum(F.when(a > 0, a)), zero).cast("bigint").alias("credits"),
        F.coalesce(F.sum(F.when(a < 0, a)), zero).cast("bigint").alias("debits"),
        F.coalesce(F.sum(a), zero).cast("bigint").alias("net"),
    )


def approx_txn_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amounts per transaction type.

    Greenwald-Khanna summaries with rank error at most ``1 / accuracy`` of the
    group size; each reported value is an amount of the group.
    """
    txns = read_table(spark, data_dir, "recon_txns").select("txn_id", "txn_type", "amount").distinct()
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = txns.where(F.col("amount").isNotNull()).groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select(
        "txn_type", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


_BAL = "SELECT DISTINCT acct_id, as_of, balance FROM recon_balances"
_TX = "SELECT DISTINCT txn_id, acct_id, value_date, amount FROM recon_txns"


def _recon_sql(windows: str, closing: bool = True) -> str:
    closing_rows = (
        f"UNION ALL SELECT b.acct_id, w.as_of, NULL, b.balance, NULL FROM bal b JOIN w ON b.as_of = w.as_of"
        if closing
        else ""
    )
    return f"""
WITH bal AS ({_BAL}), tx AS ({_TX}), w AS ({windows}),
rows AS (
  SELECT b.acct_id, w.as_of, b.balance AS opening, NULL::BIGINT AS closing, NULL::BIGINT AS amount
  FROM bal b JOIN w ON b.as_of = w.prev_date
  {closing_rows}
  UNION ALL SELECT t.acct_id, w.as_of, NULL, NULL, t.amount
  FROM tx t JOIN w ON t.value_date > w.prev_date AND t.value_date <= w.as_of),
g AS (SELECT acct_id, as_of, max(opening) AS opening, max(closing) AS closing,
             CAST(coalesce(sum(amount), 0) AS BIGINT) AS txn_total FROM rows GROUP BY acct_id, as_of)
SELECT acct_id, as_of, opening, txn_total, coalesce(opening, 0) + txn_total AS expected, closing,
       closing - (coalesce(opening, 0) + txn_total) AS diff,
       coalesce(closing - (coalesce(opening, 0) + txn_total) = 0, false) AS matched
FROM g
"""


_ALL_WINDOWS = """
SELECT prev_date, as_of FROM (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev_date
                              FROM (SELECT DISTINCT as_of FROM recon_balances))
WHERE prev_date IS NOT NULL
"""
_ONE_WINDOW = """
SELECT max(as_of) AS prev_date, DATE '2026-03-03' AS as_of FROM recon_balances
WHERE as_of < DATE '2026-03-03' HAVING max(as_of) IS NOT NULL
"""

RECONCILE_ALL_DATES_SQL = _recon_sql(_ALL_WINDOWS)
CASH_RECONCILIATION_SQL = _recon_sql(_ONE_WINDOW)
RECON_BREAKS_SQL = f"""
SELECT as_of, acct_id, opening, expected, closing, diff,
       CASE WHEN closing IS NULL THEN 'missing_closing' ELSE 'amount' END AS kind
FROM ({RECONCILE_ALL_DATES_SQL}) WHERE NOT matched
"""
ROLL_FORWARD_SQL = f"""
SELECT acct_id, opening, txn_total, expected FROM ({_recon_sql(
    "SELECT DATE '2026-03-02' AS prev_date, DATE '2026-03-03' AS as_of", closing=False)})
"""
MARKET_VALUE_RULES_SQL = """
SELECT acct_id, as_of, balance, coalesce(balance <> 0, false) AS not_zero,
       coalesce(balance > 100, false) AS above
FROM recon_balances
"""
RECON_TXN_DAILY_TOTALS_SQL = f"""
SELECT acct_id, value_date, count(*) AS txns, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM ({_TX}) GROUP BY acct_id, value_date
"""
LATE_BOOKING_REPORT_SQL = """
SELECT DISTINCT txn_id, acct_id, value_date, booked_at,
       CAST(date_diff('day', value_date, CAST(booked_at AS DATE)) AS INTEGER) AS days_late
FROM recon_txns WHERE CAST(booked_at AS DATE) > value_date
"""
TXN_AMOUNT_TOTAL_SQL = """
SELECT count(*) AS txns, count(amount) AS with_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS debits,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS net
FROM (SELECT DISTINCT txn_id, amount FROM recon_txns)
"""
TXN_AMOUNTS_SQL = "SELECT DISTINCT txn_id, txn_type, amount FROM recon_txns WHERE amount IS NOT NULL"
RECON_BREAK_STREAKS_SQL = f"""
WITH r AS ({RECONCILE_ALL_DATES_SQL}),
d AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS n FROM (SELECT DISTINCT as_of FROM r)),
f AS (SELECT r.*, d.n, d.n - row_number() OVER (PARTITION BY acct_id ORDER BY d.n) AS island
      FROM r JOIN d USING (as_of) WHERE NOT matched)
SELECT acct_id, min(as_of) AS start_date, max(as_of) AS end_date, count(*) AS dates,
       CAST(coalesce(sum(diff), 0) AS BIGINT) AS total_diff,
       count(*) FILTER (WHERE closing IS NULL) AS missing_closing
FROM f GROUP BY acct_id, island HAVING count(*) >= 2
"""
RECON_BREAK_AGING_SQL = f"""
WITH r AS ({RECONCILE_ALL_DATES_SQL}),
d AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS n FROM (SELECT DISTINCT as_of FROM r)),
f AS (SELECT r.*, d.n, d.n - row_number() OVER (PARTITION BY acct_id ORDER BY d.n) AS island
      FROM r JOIN d USING (as_of) WHERE NOT matched),
runs AS (SELECT acct_id, min(as_of) AS open_since, max(as_of) AS end_date, count(*) AS open_dates,
                CAST(coalesce(sum(diff), 0) AS BIGINT) AS total_diff FROM f GROUP BY acct_id, island),
l AS (SELECT max(as_of) AS latest FROM r)
SELECT runs.acct_id, open_since, open_dates, total_diff, f.diff AS last_diff,
       CASE WHEN f.closing IS NULL THEN 'missing_closing' ELSE 'amount' END AS kind
FROM runs, l, f WHERE runs.end_date = l.latest AND f.acct_id = runs.acct_id AND f.as_of = l.latest
"""
RECON_BREAKS_BY_SOURCE_SQL = f"""
WITH b AS ({RECON_BREAKS_SQL}),
s AS (SELECT DISTINCT acct_id, as_of, source FROM recon_balances)
SELECT b.as_of, CASE WHEN b.closing IS NOT NULL THEN s.source END AS source, b.kind,
       count(*) AS breaks, CAST(coalesce(sum(b.diff), 0) AS BIGINT) AS total_diff
FROM b LEFT JOIN s ON b.acct_id = s.acct_id AND b.as_of = s.as_of
GROUP BY 1, 2, 3
"""
RECON_RESTATEMENT_SQL = f"""
WITH r AS ({RECONCILE_ALL_DATES_SQL}), w AS ({_ALL_WINDOWS}),
l AS (SELECT acct_id, w.as_of, count(*) AS late_txns, CAST(sum(amount) AS BIGINT) AS late_total
      FROM (SELECT DISTINCT txn_id, acct_id, value_date, amount, booked_at FROM recon_txns WHERE amount IS NOT NULL) t
      JOIN w ON t.value_date > w.prev_date AND t.value_date <= w.as_of AND CAST(t.booked_at AS DATE) > w.as_of GROUP BY 1, 2)
SELECT r.as_of, r.acct_id, late_txns, late_total, diff + late_total AS first_diff,
       coalesce(diff + late_total = 0, false) AS first_matched, diff AS final_diff, matched AS final_matched
FROM r JOIN l ON r.acct_id = l.acct_id AND r.as_of = l.as_of
"""
