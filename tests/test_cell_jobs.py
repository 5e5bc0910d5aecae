"""Cell-log jobs against their SQL statements, plus laws and small golden cases."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerwork.operators.cells import (
    CELL_SCHEMA,
    build_index,
    current_cells,
    lookup_rows,
    merge_cells,
)
from ledgerwork.plans import cells
from ledgerwork.sources.workspace import source_tag
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (cells.snapshot_scan, cells.SNAPSHOT_SCAN_SQL),
    (cells.point_get, cells.POINT_GET_SQL),
    (cells.cells_to_rows, cells.CELLS_TO_ROWS_SQL),
    (cells.upsert_cells, cells.UPSERT_CELLS_SQL),
    (cells.apply_committed_cells, cells.APPLY_COMMITTED_CELLS_SQL),
    (cells.build_index_job, cells.BUILD_INDEX_SQL),
    (cells.index_lookup, cells.INDEX_LOOKUP_SQL),
    (cells.indexed_upsert, cells.INDEXED_UPSERT_SQL),
    (cells.shared_index_values, cells.SHARED_INDEX_VALUES_SQL),
    (cells.snapshot_diff, cells.SNAPSHOT_DIFF_SQL),
    (cells.bulk_load_cells, cells.BULK_LOAD_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_approx_distinct_values_within_bound(spark, data_dir):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in sql_rows(data_dir, cells.EXACT_DISTINCT_VALUES_SQL)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(cells.approx_distinct_values_per_qualifier(spark, data_dir))}
    assert set(got) == set(exact)
    for k, (n, v) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - v) <= 0.05 * v


GOLDEN = [
    ("r1", "f", "name", 1, "x"),
    ("r1", "f", "city", 1, "c"),
    ("r2", "f", "name", 1, "x"),
    ("r3", "f", "name", 1, "xy"),
    ("r1", "f", "name", 2, "y"),
]


def test_snapshot_golden(spark):
    df = spark.createDataFrame(GOLDEN, CELL_SCHEMA)
    now = {(r.row_key, r.qualifier): r.value for r in current_cells(df).collect()}
    assert now == {("r1", "name"): "y", ("r1", "city"): "c", ("r2", "name"): "x", ("r3", "name"): "xy"}
    old = {(r.row_key, r.qualifier): r.value for r in current_cells(df, as_of=1).collect()}
    assert old[("r1", "name")] == "x"


def test_snapshot_ties_and_nulls(spark):
    rows = [("r", "f", "q", 5, None), ("r", "f", "q", 5, "a"), ("r", "f", "q", 5, "B"),
            ("s", "f", "q", 7, None), ("s", "f", "q", 3, "z")]
    got = {r.row_key: (r.version, r.value) for r in current_cells(spark.createDataFrame(rows, CELL_SCHEMA)).collect()}
    assert got == {"r": (5, "a"), "s": (7, None)}


def test_index_golden(spark):
    df = spark.createDataFrame(GOLDEN, CELL_SCHEMA)
    idx = build_index(current_cells(df), "name")
    assert sorted(r.row_key for r in idx.where(F.col("value") == "x").collect()) == ["r2"]
    assert [r.row_key for r in idx.where(F.col("value") == "y").collect()] == ["r1"]
    assert idx.where(F.col("value") == "z").count() == 0


def test_multi_get_golden(spark):
    cur = current_cells(spark.createDataFrame(GOLDEN, CELL_SCHEMA))
    req = spark.createDataFrame([(1, "r2"), (2, "r9"), (3, "r2")], "request_id long, row_key string")
    got = sorted(rows_of(lookup_rows(cur, req)))
    assert got == [(1, "r2", "f", "name", 1, "x"), (2, "r9", None, None, None, None), (3, "r2", "f", "name", 1, "x")]


def test_merge_is_idempotent(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/cell_log.parquet").select("row_key", "family", "qualifier", "version", "value")
    base = current_cells(log.where(F.col("version") < cells.CUTOFF))
    changes = log.where(F.col("version") >= cells.CUTOFF)
    once = merge_cells(base, changes)
    twice = merge_cells(once, changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_create_cell_table_is_idempotent(spark, sf_dir):
    first = {r.kind: r.created for r in cells.create_cell_table(spark, sf_dir, name="cells_test").collect()}
    again = {r.kind: r.created for r in cells.create_cell_table(spark, sf_dir, name="cells_test").collect()}
    assert again == {"cells": False, "index": False}
    assert set(first) == {"cells", "index"}


def test_range_cells_golden(spark):
    from ledgerwork.operators.cells import range_cells

    got = range_cells(spark, 3, 9, "fam", "col", "some text").orderBy("row_key").collect()
    assert [bytes(r.row_key).hex().upper() for r in got] == [f"{i:08X}" for i in range(3, 10)]
    assert {(r.family, r.qualifier, bytes(r.value)) for r in got} == {("fam", "col", b"some text")}


def test_bucketed_merge_shuffles_only_changes(spark, data_dir, tmp_path):
    from ledgerwork.operators.cells import merge_into_current
    from ledgerwork.sources.cell_tables import open_current, write_current

    log = spark.read.parquet(f"{data_dir}/cell_log.parquet").select("row_key", "family", "qualifier", "version", "value")
    base = current_cells(log.where(F.col("version") < cells.CUTOFF))
    changes = log.where(F.col("version") >= cells.CUTOFF)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = write_current(base, str(tmp_path / "base"), buckets)
    merged = merge_into_current(table, changes)
    want = merge_cells(base, changes)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    # A name in the catalog shows the same rows, and keeps the bucket layout.
    again = open_current(spark, f"merge_{uuid.uuid4().hex}", str(tmp_path / "base"), buckets)
    assert again.count() == table.count()
    plan = merge_into_current(again, changes)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan


@pytest.mark.parametrize("job", [cells.upsert_cells, cells.indexed_upsert])
def test_second_upsert_adds_versions_and_no_catalog_entry(spark, sf_dir, job):
    first = job(spark, sf_dir)
    before, rows = {t.name for t in spark.catalog.listTables()}, sorted(rows_of(first))
    second = job(spark, sf_dir)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert sorted(rows_of(second)) == sorted(rows_of(first)) == rows
    assert not set(first.inputFiles()) & set(second.inputFiles())


def test_upsert_shows_under_one_name(spark, sf_dir):
    merged = cells.upsert_cells(spark, sf_dir)
    shown = spark.table(f"upsert_cells_{source_tag(sf_dir)}")
    assert sorted(shown.inputFiles()) == sorted(merged.inputFiles())


def test_lookup_follows_the_log_and_does_not_shuffle_it(spark, tmp_path):
    path = str(tmp_path / "cell_log.parquet")

    def write(mode: str, *rows: tuple) -> None:
        schema = "row_key string, family string, qualifier string, version bigint, value string"
        spark.createDataFrame(list(rows), schema).write.mode(mode).parquet(path)

    write("error", ("r1", "f", "email", 1, "a"), ("r1", "f", "city", 1, "x"), ("r2", "f", "email", 1, "b"))
    found = cells.index_lookup(spark, str(tmp_path), v="a")
    assert {r.row_key for r in found.collect()} == {"r1"} and found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    write("append", ("r3", "f", "email", 1, "a"), ("r1", "f", "email", 2, "c"))
    assert {r.row_key for r in cells.index_lookup(spark, str(tmp_path), v="a").collect()} == {"r3"}


def test_staging_splits_a_very_large_row(spark, tmp_path):
    log = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', concat('row', id)) as row_key", "'f' as family", "'q' as qualifier",
        "id as version", "'v' as value",
    )
    cells.stage_cells(log, str(tmp_path / "staged"), files=9, split_rows=True)
    staged = spark.read.parquet(str(tmp_path / "staged")).where("row_key = 'hot'")
    per_file = staged.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in per_file) == 3000 and max(r["count"] for r in per_file) < 2000
