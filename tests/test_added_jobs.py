"""Break streaks, version depth and hot accounts: SQL statements and brute-force checks."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerwork.operators.recon import break_streaks
from ledgerwork.plans import cells, ledger, recon
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (recon.recon_break_streaks, recon.RECON_BREAK_STREAKS_SQL),
    (recon.recon_break_aging, recon.RECON_BREAK_AGING_SQL),
    (recon.recon_breaks_by_source, recon.RECON_BREAKS_BY_SOURCE_SQL),
    (cells.cell_version_depth, cells.CELL_VERSION_DEPTH_SQL),
    (ledger.transfer_hot_accounts, ledger.TRANSFER_HOT_ACCOUNTS_SQL),
    (cells.index_value_history, cells.INDEX_VALUE_HISTORY_SQL),
    (ledger.transfer_overdrafts, ledger.TRANSFER_OVERDRAFTS_SQL),
    (cells.cell_write_conflicts, cells.CELL_WRITE_CONFLICTS_SQL),
    (ledger.account_statement, ledger.ACCOUNT_STATEMENT_SQL),
]


def test_amount_drift_matches_sql(spark, data_dir):
    from ledgerwork.plans import positions

    assert_same_rows(positions.position_amount_drift(spark, data_dir), data_dir, positions.POSITION_AMOUNT_DRIFT_SQL)


def test_pages_match_sql(spark, data_dir):
    from ledgerwork.plans import positions

    assert_same_rows(positions.positions_by_account_pages(spark, data_dir), data_dir, positions.POSITIONS_BY_ACCOUNT_PAGES_SQL)


def test_pages_rebuild_whole_lists(spark, sf_dir):
    from ledgerwork.operators.positions import records_by_account, records_by_account_pages

    p = spark.read.parquet(f"{sf_dir}/positions.parquet")
    whole = {r.acct_key: [tuple(x) for x in r.records] for r in records_by_account(p).collect()}
    pages: dict[str, list] = {}
    for r in records_by_account_pages(p, 7).orderBy("acct_key", "page").collect():
        assert len(r.records) <= 7 and r.first_position == 7 * r.page
        pages.setdefault(r.acct_key, []).extend(tuple(x) for x in r.records)
    assert pages == whole


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_break_streaks_brute_force(spark):
    # Made-up reconciliation results over seven snapshot dates.
    days = [dt.date(2026, 3, d) for d in range(2, 9)]
    # account 1 fails on dates 1, 2, 3 and 5; account 2 on 0 and 6; account 3 never
    fails = {1: {1, 2, 3, 5}, 2: {0, 6}, 3: set()}
    rows = []
    for acct, bad in fails.items():
        for i, d in enumerate(days):
            matched = i not in bad
            rows.append((acct, d, 0, 0, 0, 0 if matched else None if i == 5 else 7, None if matched else (None if i == 5 else 7), matched))
    df = spark.createDataFrame(rows, "acct_id long, as_of date, opening long, txn_total long, expected long, closing long, diff long, matched boolean")
    got = sorted(rows_of(break_streaks(df)))
    assert got == [(1, days[1].isoformat(), days[3].isoformat(), 3, 21, 0)]
    longer = sorted(rows_of(break_streaks(df, min_length=1)))
    assert len(longer) == 4


def test_product_pages_match_sql(spark, data_dir):
    from ledgerwork.plans import products

    assert_same_rows(products.products_by_initial_pages(spark, data_dir), data_dir, products.PRODUCTS_BY_INITIAL_PAGES_SQL)


def test_product_pages_small(spark, tmp_path):
    from ledgerwork.plans import products

    # Made-up products; NULL and empty names form their own groups.
    rows = [(i, n) for i, n in enumerate(["Mira", "Hale", "Mira", None, "", "Moss", "Hale", None], start=1)]
    spark.createDataFrame(rows, "id long, name string").write.parquet(str(tmp_path / "products.parquet"))
    got = {}
    for r in products.products_by_initial_pages(spark, str(tmp_path), page_size=2).collect():
        got.setdefault(r.initial, []).append((r.page, [p.id for p in r.records]))
    assert sorted(got["M"]) == [(0, [1, 3]), (1, [6])]
    assert got["H"] == [(0, [2, 7])] and got[None] == [(0, [4, 8])] and got[""] == [(0, [5])]


def test_late_file_report_matches_sql(spark, data_dir):
    from ledgerwork.plans import positions

    assert_same_rows(positions.late_file_report(spark, data_dir), data_dir, positions.LATE_FILE_REPORT_SQL)


@pytest.fixture
def many_partitions(spark):
    """Keep every sort partition (no coalescing) so partition boundaries are exercised."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    yield spark
    if before is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, before)


def test_running_max_before_brute_force(many_partitions):
    spark = many_partitions
    import random

    from ledgerwork.operators.ordering import with_running_max_before

    rnd = random.Random(9)
    rows = [(i, rnd.randrange(1000)) for i in rnd.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = {r.k: r.m for r in with_running_max_before(df, "k", "v", "m").collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_next_in_group_brute_force(many_partitions):
    spark = many_partitions
    import random

    from ledgerwork.operators.ordering import with_next_in_group

    rnd = random.Random(4)
    # Made-up keyed versions; key "hot" holds most rows and spans partitions.
    rows = {(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randrange(100000)) for _ in range(4000)}
    df = spark.createDataFrame(sorted(rows, key=lambda r: (r[0] or "", r[1])), "k string, v long").repartition(9)
    result = with_next_in_group(df, ["k"], "v", "n")
    assert result.rdd.getNumPartitions() > 1
    got = {(r.k, r.v): r.n for r in result.collect()}
    by_key: dict = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    for k, vs in by_key.items():
        vs.sort()
        for a, b in zip(vs, vs[1:] + [None]):
            assert got[(k, a)] == b


def test_running_sum_in_group_brute_force(many_partitions):
    import random

    from ledgerwork.operators.ordering import with_running_sum_in_group

    spark = many_partitions
    rnd = random.Random(8)
    # Made-up account changes; account 7 holds most rows and spans partitions.
    keys = {(rnd.choice([7] * 5 + [1, 2, 3]), rnd.randrange(100000)) for _ in range(4000)}
    rows = [(k, o, rnd.randrange(-50, 50)) for k, o in keys]
    df = spark.createDataFrame(rows, "k long, o long, v long").repartition(5)
    result = with_running_sum_in_group(df, ["k"], ["o"], "v", "r")
    got = {(r.k, r.o): r.r for r in result.collect()}
    total: dict = {}
    for k, o, v in sorted(rows):
        total[k] = total.get(k, 0) + v
        assert got[(k, o)] == total[k]


def test_cell_write_conflicts_golden(spark, tmp_path):
    from ledgerwork.plans import cells as cell_jobs

    # Made-up transactions: 1 and 2 overlap on two cells; 3 writes later; 4 overlaps on another cell;
    # 5 is very long and overlaps 1, 2 and 3 on cell a.
    writes = [("r1", "f", "a", 1, "x", 1), ("r1", "f", "b", 1, "y", 1), ("r1", "f", "a", 2, "z", 2),
              ("r1", "f", "b", 2, "w", 2), ("r1", "f", "b", 2, "w", 2), ("r1", "f", "a", 3, "q", 3),
              ("r2", "f", "a", 4, "p", 4), ("r1", "f", "a", 5, None, 5), ("r9", "f", "a", 6, "n", None)]
    txns = [(1, "committed", 0, 10), (2, "aborted", 5, 15), (3, "committed", 20, 30),
            (4, "committed", 8, 9), (5, "in_progress", 1, 100000)]
    spark.createDataFrame(writes, "row_key string, family string, qualifier string, version long, value string, txn_id long") \
        .write.parquet(str(tmp_path / "cell_log.parquet"))
    spark.createDataFrame(txns, "txn_id long, status string, start_seq long, end_seq long") \
        .write.parquet(str(tmp_path / "cell_txns.parquet"))
    got = sorted(rows_of(cell_jobs.cell_write_conflicts(spark, str(tmp_path))))
    assert got == [(1, 2, 2), (1, 5, 1), (2, 5, 1), (3, 5, 1)]
    assert_same_rows(cell_jobs.cell_write_conflicts(spark, str(tmp_path)), str(tmp_path), cell_jobs.CELL_WRITE_CONFLICTS_SQL)


def test_shared_values_pages_match_sql(spark, data_dir):
    assert_same_rows(cells.shared_index_values_pages(spark, data_dir), data_dir, cells.SHARED_INDEX_VALUES_PAGES_SQL)


def test_shared_values_pages_rebuild_lists(spark, sf_dir):
    whole = {r.value: list(r.row_keys) for r in cells.shared_index_values(spark, sf_dir).collect()}
    paged: dict = {}
    for r in cells.shared_index_values_pages(spark, sf_dir, page_size=2).orderBy("value", "page").collect():
        assert len(r.row_keys) <= 2 and r.rows == len(whole[r.value])
        paged.setdefault(r.value, []).extend(r.row_keys)
    assert paged == whole
