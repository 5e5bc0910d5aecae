"""Physical-plan properties: no cartesian or nested-loop joins, no row-at-a-time
Python, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from ledgerwork.plans import athletes, cells, ledger, positions, products, ratings, recon, violations
from ledgerwork.streaming import jobs as streams

JOBS = [
    ratings.rating_histogram, ratings.movie_rating_counts, ratings.rating_mean_by_movie,
    violations.word_count_file, violations.top_words, violations.approx_distinct_plates,
    violations.approx_word_frequencies, athletes.above_average_height, athletes.medal_table_by_country,
    positions.account_position_totals, positions.positions_by_account, positions.position_upsert,
    positions.positions_by_account_pages, positions.late_file_report,
    recon.reconcile_all_dates, recon.recon_breaks, recon.roll_forward, recon.late_booking_report,
    recon.approx_txn_amount_quantiles,
    cells.snapshot_scan, cells.cells_to_rows, cells.index_lookup, cells.snapshot_diff,
    cells.shared_index_values, cells.apply_committed_cells, cells.index_value_history,
    cells.cell_write_conflicts, positions.position_amount_drift,
    ledger.apply_transfers, ledger.conflict_audit, ledger.transfer_books_audit,
    ledger.get_or_default_balances, ledger.transfer_components, ledger.approx_distinct_counterparties,
    ledger.transfer_overdrafts,
    products.product_listing, streams.transfer_balance_stream,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_python(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan, f"{job.__name__}: {bad}"


def test_filters_reach_scan(spark, sf_dir):
    plan = plan_of(positions.filter_by_account(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(acct_key), EqualTo(acct_key,0000000007)]" in plan
    plan = plan_of(cells.point_get(spark, sf_dir))
    assert "EqualTo(row_key,row7)" in plan
    plan = plan_of(ledger.apply_transfers(spark, sf_dir))
    assert "EqualTo(status,committed)" in plan
    from ledgerwork.operators.cells import index_of_cells

    plan = plan_of(index_of_cells(spark.read.parquet(f"{sf_dir}/cell_log.parquet"), "email"))
    assert "EqualTo(qualifier,email)" in plan


def test_column_pruning(spark, sf_dir):
    plan = plan_of(ledger.apply_transfers(spark, sf_dir))
    assert "ReadSchema: struct<txn_id:bigint,from_acct:bigint,to_acct:bigint,amount:bigint,status:string>" in plan
    plan = plan_of(ratings.rating_histogram(spark, sf_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_aggregations_are_partial(spark, sf_dir):
    for job in [ratings.rating_histogram, ledger.apply_transfers, cells.snapshot_scan, recon.reconcile_all_dates]:
        df = job(spark, sf_dir)
        if job is recon.reconcile_all_dates:
            from ledgerwork.operators.recon import reconcile, snapshot_windows

            b = spark.read.parquet(f"{sf_dir}/recon_balances.parquet")
            t = spark.read.parquet(f"{sf_dir}/recon_txns.parquet")
            df = reconcile(b, t, snapshot_windows(b))
        assert "partial_" in plan_of(df), job.__name__


def test_per_group_top_k_limits_before_shuffle(spark, sf_dir):
    df = violations.plate_repeat_offenders(spark, sf_dir)
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "job", [ratings.rating_histogram, ledger.apply_transfers, recon.recon_breaks, positions.account_position_totals],
    ids=lambda j: j.__name__,
)
def test_hot_paths_are_code_generated(spark, sf_dir, job):
    df = job(spark, sf_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "*(" in final, "no whole-stage code generation in the final plan"
    assert "Python" not in final


@pytest.mark.parametrize(
    "job",
    [
        ratings.rating_histogram, violations.word_count_file, positions.account_position_totals,
        positions.position_upsert, cells.snapshot_scan, cells.cells_to_rows, cells.apply_committed_cells,
        ledger.apply_transfers, ledger.conflict_audit, ledger.account_activity, recon.recon_txn_daily_totals,
    ],
    ids=lambda j: j.__name__,
)
def test_no_single_partition_exchange(spark, sf_dir, job):
    assert "SinglePartition" not in plan_of(job(spark, sf_dir)), job.__name__
