"""Reconciliation jobs against their SQL statements, plus golden cases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ledgerwork.operators.recon import quality_rules, reconcile
from ledgerwork.plans import recon
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (recon.cash_reconciliation, recon.CASH_RECONCILIATION_SQL),
    (recon.reconcile_all_dates, recon.RECONCILE_ALL_DATES_SQL),
    (recon.recon_breaks, recon.RECON_BREAKS_SQL),
    (recon.roll_forward, recon.ROLL_FORWARD_SQL),
    (recon.market_value_rules, recon.MARKET_VALUE_RULES_SQL),
    (recon.recon_txn_daily_totals, recon.RECON_TXN_DAILY_TOTALS_SQL),
    (recon.late_booking_report, recon.LATE_BOOKING_REPORT_SQL),
    (recon.txn_amount_total, recon.TXN_AMOUNT_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_quantiles_within_rank_error(spark, data_dir):
    amounts = defaultdict(list)
    for _, t, a in sql_rows(data_dir, recon.TXN_AMOUNTS_SQL):
        amounts[t].append(a)
    got = {r[0]: r[1:] for r in rows_of(recon.approx_txn_amount_quantiles(spark, data_dir))}
    assert set(got) == set(amounts)
    for t, vals in amounts.items():
        n, *qs = got[t]
        assert n == len(vals)
        for q, v in zip([0.5, 0.9, 0.99], qs):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= max(0.01 * n, 1)


def _d(s):
    return dt.date.fromisoformat(s)


def test_reconcile_golden(spark):
    # Made-up balances and transactions for four accounts.
    # accounts: 1 (100, [10], 111), 2 (5, none, 5), 3 (none, [7], 7), 4 (9, none, none)
    bal = [(1, _d("2026-03-02"), 100), (1, _d("2026-03-03"), 111), (2, _d("2026-03-02"), 5),
           (2, _d("2026-03-03"), 5), (3, _d("2026-03-03"), 7), (4, _d("2026-03-02"), 9)]
    txn = [(1, 1, _d("2026-03-03"), 10), (2, 3, _d("2026-03-03"), 7), (3, 3, _d("2026-03-04"), 99)]
    b = spark.createDataFrame(bal, "acct_id long, as_of date, balance long")
    t = spark.createDataFrame(txn, "txn_id long, acct_id long, value_date date, amount long")
    w = spark.createDataFrame([(_d("2026-03-02"), _d("2026-03-03"))], "prev_date date, as_of date")
    got = {r.acct_id: (r.diff, r.matched) for r in reconcile(b, t, w).collect()}
    assert got == {1: (1, False), 2: (0, True), 3: (0, True), 4: (None, False)}


def test_reconcile_worked_example(spark):
    b = spark.createDataFrame([(1, _d("2026-03-02"), 100), (1, _d("2026-03-03"), 200)], "acct_id long, as_of date, balance long")
    t = spark.createDataFrame([(i, 1, _d("2026-03-03"), a) for i, a in enumerate([10, 20, 30, 40])],
                              "txn_id long, acct_id long, value_date date, amount long")
    w = spark.createDataFrame([(_d("2026-03-02"), _d("2026-03-03"))], "prev_date date, as_of date")
    r = reconcile(b, t, w).collect()[0]
    assert (r.expected, r.diff, r.matched) == (200, 0, True)


def test_quality_rules_golden(spark):
    df = spark.createDataFrame([(x,) for x in [0, -5, 100, 101, None, 50]], "v long")
    got = [(r.not_zero, r.above) for r in quality_rules(df, "v", 100).collect()]
    assert got == [(False, False), (True, False), (True, False), (True, True), (False, False), (True, False)]


def test_reconciliation_does_not_shuffle_by_date(spark, sf_dir):
    from ledgerwork.operators.recon import reconcile, snapshot_windows
    from ledgerwork.sources.tables import read_table

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")  # the feeds count as too large to broadcast
    try:
        balances, txns = (read_table(spark, sf_dir, f"recon_{t}") for t in ("balances", "txns"))
        plan = reconcile(balances, txns, snapshot_windows(balances))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "hashpartitioning(value_date" not in plan and "hashpartitioning(_date" not in plan


def test_bucketed_table_has_one_file_a_bucket(spark, tmp_path):
    from ledgerwork.sources.cell_tables import write_current

    cells = spark.range(5000).selectExpr(
        "concat('row', id) as row_key", "'f' as family", "'q' as qualifier", "id as version", "'v' as value"
    )
    write_current(cells.repartition(8), str(tmp_path / "table"), buckets=6)
    assert len(list((tmp_path / "table").glob("part-*.parquet"))) == 6
