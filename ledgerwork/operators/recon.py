"""Cash reconciliation: opening balance + period transactions = closing balance.

A reconciliation window is a pair of snapshot dates ``(prev_date, as_of)``;
its transactions are those with ``prev_date < value_date <= as_of``. Any
number of windows is reconciled in one job: opening rows, closing rows and
windowed transaction rows are unioned into one long table and grouped once
by ``(acct_id, as_of)``. That single, map-side partially aggregated shuffle
replaces a chain of full outer joins, and hot accounts are pre-reduced
before they move.

Repeated input rows are exact copies: balances are taken with ``max`` (a
copy changes nothing) and transactions are de-duplicated on ``txn_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECON_COLUMNS = ["acct_id", "as_of", "opening", "txn_total", "expected", "closing", "diff", "matched"]


def distinct_txns(txns: DataFrame) -> DataFrame:
    """One row per transaction (copies share every column)."""
    return txns.select("txn_id", "acct_id", "value_date", "amount").distinct()


def snapshot_windows(balances: DataFrame) -> DataFrame:
    """``(prev_date, as_of)`` for every snapshot date that has an earlier one.

    The snapshot dates, a set the size of a calendar, are gathered in the one
    row of a global aggregate. Spark knows that such a table is small and
    broadcasts it, so neither balances nor transactions are shuffled by date.
    """
    dates = balances.agg(F.array_sort(F.collect_set("as_of")).alias("d"))
    pairs = F.expr("if(size(d) > 1, arrays_zip(slice(d, 1, size(d) - 1), slice(d, 2, size(d) - 1)), array())")
    return dates.select(F.explode(pairs).alias("p")).select(F.col("p.0").alias("prev_date"), F.col("p.1").alias("as_of"))


def window_before(balances: DataFrame, as_of: str) -> DataFrame:
    """The one window ending at ``as_of``, opened by the latest earlier snapshot date.

    Empty when there is no earlier snapshot date.
    """
    d = F.lit(as_of).cast("date")
    return (
        balances.where(F.col("as_of") < d)
        .agg(F.max("as_of").alias("prev_date"))
        .where(F.col("prev_date").isNotNull())
        .select("prev_date", d.alias("as_of"))
    )


def window_calendar(windows: DataFrame) -> DataFrame:
    """Every value date inside a window, mapped to the window's ``as_of``."""
    days = F.sequence(F.date_add("prev_date", 1), F.col("as_of"))
    return windows.select(F.explode(days).alias("value_date"), "as_of")


def window_roles(windows: DataFrame, with_closing: bool = True) -> DataFrame:
    """Which snapshot dates feed which window: ``(_date, as_of, _opening)``.

    A window's start date supplies its opening balances and its end date
    its closing balances, so the balances are scanned and joined once.
    """
    roles = windows.select(F.col("prev_date").alias("_date"), "as_of", F.lit(True).alias("_opening"))
    if with_closing:
        roles = roles.unionByName(
            windows.select(F.col("as_of").alias("_date"), "as_of", F.lit(False).alias("_opening"))
        )
    return roles


def reconcile(
    balances: DataFrame, txns: DataFrame, windows: DataFrame, with_closing: bool = True
) -> DataFrame:
    """Reconcile every account for every window.

    One row per ``(acct_id, as_of)`` with a balance row at the window's
    start (or end, ``with_closing``) or a transaction inside it. NULL
    balances count as missing; a missing opening counts 0 in ``expected``;
    a missing closing gives a NULL ``diff`` and ``matched = false``.

    ``windows`` is small (one row per snapshot date); it is joined to the
    balances and, through the calendar of its days, to the transactions.
    Adaptive execution broadcasts it once its real size is known.
    """
    null = F.lit(None).cast("bigint")
    roles = window_roles(windows, with_closing)
    bal = balances.select("acct_id", F.col("as_of").alias("_date"), "balance")
    snapshots = bal.join(roles, "_date").select(
        "acct_id",
        "as_of",
        F.when(F.col("_opening"), F.col("balance")).alias("opening"),
        F.when(~F.col("_opening"), F.col("balance")).alias("closing"),
        null.alias("amount"),
    )
    # Transactions meet the calendar before the de-duplicating shuffle, so
    # only those inside a window move; copies share their window.
    windowed = txns.select("txn_id", "acct_id", "value_date", "amount").join(
        window_calendar(windows), "value_date"
    )
    moves = windowed.select("txn_id", "acct_id", "as_of", "amount").distinct().select(
        "acct_id", "as_of", null.alias("opening"), null.alias("closing"), "amount"
    )
    grouped = snapshots.unionByName(moves).groupBy("acct_id", "as_of").agg(
        F.max("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("txn_total"),
    )
    expected = F.coalesce(F.col("opening"), F.lit(0)) + F.col("txn_total")
    out = grouped.withColumn("expected", expected.cast("bigint"))
    out = out.withColumn("diff", (F.col("closing") - F.col("expected")).cast("bigint"))
    out = out.withColumn("matched", F.coalesce(F.col("diff") == 0, F.lit(False)))
    return out.select(*RECON_COLUMNS)


def breaks(recon: DataFrame) -> DataFrame:
    """Failed reconciliations with their kind: ``missing_closing`` or ``amount``."""
    kind = F.when(F.col("closing").isNull(), "missing_closing").otherwise("amount")
    return recon.where(~F.col("matched")).select(
        "as_of", "acct_id", "opening", "expected", "closing", "diff", kind.alias("kind")
    )


def daily_totals(txns: DataFrame) -> DataFrame:
    """Distinct transactions, their total and NULL-amount count per account and value date."""
    return distinct_txns(txns).groupBy("acct_id", "value_date").agg(
        F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def quality_rules(values: DataFrame, column: str, threshold: int) -> DataFrame:
    """Add ``not_zero`` and ``above`` (strictly greater than ``threshold``); NULL fails both."""
    v = F.col(column)
    return values.withColumn("not_zero", F.coalesce(v != 0, F.lit(False))).withColumn(
        "above", F.coalesce(v > F.lit(threshold), F.lit(False))
    )


def break_streaks(recon: DataFrame, min_length: int = 2, dates: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive snapshot dates on which an account fails to reconcile.

    Snapshot dates are numbered in order (a calendar-sized table); a run is
    an island of consecutive numbers among an account's failing dates
    (number minus the account's own row number is constant within a run).
    Each account's window holds at most one row per snapshot date. The snapshot
    dates are those of ``recon`` unless ``dates`` gives them.
    """
    ordinal = (recon if dates is None else dates).select("as_of").distinct()
    ordinal = ordinal.select("as_of", F.row_number().over(Window.orderBy("as_of")).alias("_n"))
    failed = recon.where(~F.col("matched")).join(ordinal, "as_of")
    per_acct = Window.partitionBy("acct_id").orderBy("_n")
    islands = failed.withColumn("_island", F.col("_n") - F.row_number().over(per_acct))
    runs = islands.groupBy("acct_id", "_island").agg(
        F.min("as_of").alias("start_date"),
        F.max("as_of").alias("end_date"),
        F.count(F.lit(1)).alias("dates"),
        F.coalesce(F.sum("diff"), F.lit(0)).cast("bigint").alias("total_diff"),
        F.count_if(F.col("closing").isNull()).alias("missing_closing"),
    )
    return runs.where(F.col("dates") >= min_length).drop("_island")
