"""Position jobs against their SQL statements, plus layout checks and golden cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwork.operators.positions import POSITION_SCHEMA, positions_to_cells, rows_to_cells
from ledgerwork.plans import positions
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (positions.distinct_accounts, positions.DISTINCT_ACCOUNTS_SQL),
    (positions.filter_by_account, positions.FILTER_BY_ACCOUNT_SQL),
    (positions.repartition_by_account, positions.REPARTITION_BY_ACCOUNT_SQL),
    (positions.composite_key_job, positions.COMPOSITE_KEY_SQL),
    (positions.positions_to_cells_job, positions.POSITIONS_TO_CELLS_SQL),
    (positions.rows_to_cells_job, positions.ROWS_TO_CELLS_SQL),
    (positions.position_quarantine, positions.POSITION_QUARANTINE_SQL),
    (positions.account_position_totals, positions.ACCOUNT_POSITION_TOTALS_SQL),
    (positions.positions_by_account, positions.POSITIONS_BY_ACCOUNT_SQL),
    (positions.position_upsert, positions.POSITION_UPSERT_SQL),
    (positions.per_account_export, positions.PER_ACCOUNT_EXPORT_SQL),
    (positions.sorted_bulk_export, positions.SORTED_BULK_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_each_account_in_one_partition(spark, data_dir):
    tagged = positions.repartition_by_account(spark, data_dir).select("acct_key", F.spark_partition_id().alias("p"))
    spread = tagged.groupBy("acct_key").agg(F.countDistinct("p").alias("parts"))
    assert spread.where("parts > 1").count() == 0


def test_sorted_export_layout(spark, sf_dir):
    import pyarrow.parquet as pq
    import glob

    positions.sorted_bulk_export(spark, sf_dir, files=4)
    from ledgerwork.sources.workspace import job_path

    runs = sorted(glob.glob(job_path(spark, "sorted_bulk_export", "*").replace("file:", "")))
    files = sorted(glob.glob(runs[-1] + "/*.parquet"))
    ranges = []
    for f in files:
        t = pq.read_table(f).to_pylist()
        if not t:
            continue
        keys = [(r["row_key"], r["family"], r["qualifier"], -r["version"]) for r in t]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi < b_lo


def test_per_account_export_keeps_text_keys(spark, tmp_path):
    from ledgerwork.operators.positions import read_per_account, write_per_account

    # Made-up position rows for one account whose key has leading zeros.
    rows = [("007", "PP01", "1", "2", dt.date(2026, 1, 1), 1), ("007", None, None, None, dt.date(2026, 1, 2), 2)]
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    path = str(tmp_path / "export")
    write_per_account(df, path, 4)
    write_per_account(df, path, 4, mode="overwrite")
    back = sorted(rows_of(read_per_account(spark, path)), key=lambda r: r[5])
    assert back == sorted(rows_of(df), key=lambda r: r[5]) and back[0][0] == "007"


def test_cells_golden(spark):
    # Made-up position rows; the second lacks a position.
    rows = [("A1", "P1", "10", "100", dt.date(2026, 1, 1), 1), ("A2", "P1", None, "300", dt.date(2026, 1, 1), 2)]
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    got = sorted((r.row_key, r.qualifier, r.value) for r in positions_to_cells(df).collect())
    assert got == [("A1", "amount", "100"), ("A1", "position", "10"), ("A1", "pp_code", "P1"),
                   ("A2", "amount", "300"), ("A2", "pp_code", "P1")]
    cells, rejected = rows_to_cells(df, sep=":")
    assert rejected.count() == 1
    assert cells.where("row_key = 'A1:10'").count() == 6


def test_composite_key_collision_law(spark):
    df = spark.createDataFrame([("A1", "10"), ("A11", "0")], "acct_key string, posn string")
    from ledgerwork.functions.keys import composite_key

    plain = {r[0] for r in df.select(composite_key("acct_key", "posn", sep="")).collect()}
    sep = {r[0] for r in df.select(composite_key("acct_key", "posn", sep=":")).collect()}
    assert plain == {"A110"} and len(sep) == 2


def test_bulk_load_rerun_same(spark, sf_dir, tmp_path):
    df = spark.read.parquet(f"{sf_dir}/positions.parquet")
    table = str(tmp_path / "table")
    once = positions.load_positions(spark, df, table)
    first = sorted(rows_of(once))
    twice = positions.load_positions(spark, df, table)
    assert sorted(rows_of(twice)) == first


def test_rows_to_cells_round_trip(spark):
    from ledgerwork.operators.cells import pivot_latest_cells

    # Made-up position rows with a NULL code, a padded amount and a NULL amount.
    rows = [("A1", "P1", "10", "100", dt.date(2026, 1, 1), 1), ("A2", None, "5", " 7", dt.date(2026, 1, 2), 2),
            ("A3", "p3", "0", None, dt.date(2026, 1, 3), 3)]
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    cells, rejected = rows_to_cells(df, sep=":")
    names = ["acct_key", "pp_code", "posn", "amount", "file_date", "line_no"]
    back = pivot_latest_cells(cells, "position", names).select(*names)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v is None else str(v) for v in r) for r in rows)
    assert got == want and rejected.count() == 0


def test_per_account_folders_keep_text_keys(spark, tmp_path):
    from ledgerwork.operators.positions import read_per_account, write_per_account

    # Made-up rows for two accounts whose keys look like numbers.
    rows = [("007", "PP01", "1", "2", dt.date(2026, 1, 1), 1), ("0000000007", None, "3", None, dt.date(2026, 1, 2), 2),
            ("007", "PP02", "5", "6", dt.date(2026, 1, 3), 3)]
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    path = str(tmp_path / "by_account")
    write_per_account(df, path, 4, layout="account")
    import os

    assert sorted(n for n in os.listdir(path) if n.startswith("acct_key=")) == ["acct_key=0000000007", "acct_key=007"]
    back = sorted(rows_of(read_per_account(spark, path, layout="account")), key=lambda r: r[5])
    assert back == sorted(rows_of(df), key=lambda r: r[5])
    with pytest.raises(ValueError):
        write_per_account(df, str(tmp_path / "x"), 4, layout="file")
