"""Streaming jobs: final state equals the batch result; restarts and replays change nothing."""

from __future__ import annotations

import os

import pytest

from ledgerwork.plans import cells, positions, ratings, recon, violations
from ledgerwork.plans import ledger
from ledgerwork.streaming import jobs
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (jobs.word_count_stream, violations.WORD_COUNT_FILE_SQL),
    (jobs.rating_histogram_stream, ratings.RATING_HISTOGRAM_SQL),
    (jobs.line_match_stream, violations.LINE_MATCH_COUNT_SQL),
    (jobs.cell_snapshot_stream, cells.SNAPSHOT_SCAN_SQL),
    (jobs.position_stream_upsert, positions.POSITION_BULK_LOAD_SQL),
    (jobs.recon_txn_stream_totals, recon.RECON_TXN_DAILY_TOTALS_SQL),
    (jobs.transfer_balance_stream, ledger.APPLY_TRANSFERS_SQL),
    (jobs.index_stream, cells.BUILD_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


TABLES = {
    "transfer_balance_stream": "transfers",
    "recon_txn_stream_totals": "recon_txns",
    "cell_snapshot_stream": "cell_log",
    "word_count_stream": "violation_lines",
    "rating_histogram_stream": "rating_lines",
    "line_match_stream": "violation_lines",
    "position_stream_upsert": "positions",
    "index_stream": "cell_log",
}
NAMES = {"line_match_stream": f"line_match_stream_{b'some'.hex()}", "index_stream": f"index_stream_{b'email'.hex()}"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_restart_and_replay(spark, sf_dir, tmp_path, job, sql):
    table = TABLES[job.__name__]
    src = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    folder = str(tmp_path / f"{table}.parquet")
    parts[0].repartition(2).write.parquet(folder)
    job(spark, str(tmp_path), max_files=1)
    for p in parts[1:]:
        p.repartition(2).write.mode("append").parquet(folder)
    job(spark, str(tmp_path), max_files=1)
    # Forget that the last batch was committed: the restart replays it.
    from ledgerwork.streaming.batches import stream_home
    from ledgerwork.sources.tables import table_path

    home = stream_home(spark, NAMES.get(job.__name__, job.__name__), table_path(str(tmp_path), table)).replace("file:", "")
    commits = sorted(int(n) for n in os.listdir(f"{home}/checkpoint/commits") if n.isdigit())
    assert len(commits) >= 4
    os.remove(f"{home}/checkpoint/commits/{commits[-1]}")
    crc = f"{home}/checkpoint/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    result = job(spark, str(tmp_path), max_files=1)
    assert_same_rows(result, sf_dir, sql)


def test_each_run_publishes_the_whole_state(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from ledgerwork.streaming.batches import publish, published, read_stream, run_batches

    src = spark.read.parquet(f"{sf_dir}/transfers.parquet")
    folder, home = str(tmp_path / "in"), str(tmp_path / "home")
    src.repartition(6).write.parquet(folder)

    def reduce(batch):
        return batch.groupBy("from_acct").agg(F.count(F.lit(1)).alias("n"))

    def fold(parts):
        return parts.groupBy("from_acct").agg(F.sum("n").cast("bigint").alias("n"))

    def run():
        run_batches(read_stream(spark, folder, 1), reduce, home)
        publish(spark, home, "from_acct bigint, n bigint", fold)
        return published(spark, home)

    first, batches = run()
    assert batches == 6
    assert sorted(rows_of(spark.read.parquet(first))) == sorted(rows_of(reduce(src)))
    assert run() == (first, batches)  # nothing new: the version stands
    extra = src.where("txn_id <= 100")
    extra.coalesce(1).write.mode("append").parquet(folder)
    second, _ = run()
    assert second != first
    assert sorted(rows_of(spark.read.parquet(second))) == sorted(rows_of(reduce(src.unionByName(extra))))
