"""What jobs leave on storage beside the rows they return."""

from __future__ import annotations

import json

from ledgerwork.plans import cells, ledger, positions
from ledgerwork.sources import fs, versioned
from ledgerwork.sources.workspace import job_path, table_root
from tests.conftest import rows_of, sql_rows


def new_folder(spark, job, data_dir: str, *parts: str):
    """Run ``job``; return its result and the one folder that it added under ``parts``."""
    root = job_path(spark, *parts)
    before = set(fs.list_names(spark, root))
    result = job(spark, data_dir)
    (name,) = set(fs.list_names(spark, root)) - before
    return result, f"{root}/{name}"


def test_audit_report_beside_the_balances(spark, data_dir):
    balances = ledger.transfer_books_audit(spark, data_dir)
    path = versioned.latest_path(spark, table_root(spark, "balances", data_dir))
    report = json.loads(fs.read_text_file(spark, f"{path}/_audit.json"))
    assert report["version"] == path
    assert report["accounts"] == balances.count()
    assert report["delta_total"] == 0 and report["passed"] is True


def test_rows_without_a_key_are_stored_as_rejected(spark, data_dir):
    _, path = new_folder(spark, positions.rows_to_cells_job, data_dir, "rows_to_cells", "rejected")
    want = sql_rows(data_dir, "SELECT count(*) FROM positions WHERE acct_key IS NULL OR posn IS NULL")
    assert [(spark.read.parquet(path).count(),)] == want and want != [(0,)]


def test_quarantine_and_typed_table_as_stored(spark, data_dir):
    result, path = new_folder(spark, positions.position_quarantine, data_dir, "position_quarantine")
    good, bad = (spark.read.parquet(f"{path}/valid={v}") for v in ("true", "false"))
    assert good.where("reason IS NOT NULL").count() == 0 and bad.where("reason IS NULL").count() == 0
    assert dict(good.dtypes)["amount"] == dict(good.dtypes)["posn"] == "bigint"
    assert good.count() == result.where("valid").count() > 0
    assert bad.count() == result.where("NOT valid").count() > 0


def test_second_export_adds_a_version(spark, sf_dir):
    first = positions.per_account_export(spark, sf_dir)
    rows = sorted(map(repr, rows_of(first)))
    second = positions.per_account_export(spark, sf_dir)
    assert not set(first.inputFiles()) & set(second.inputFiles())
    assert sorted(map(repr, rows_of(second))) == sorted(map(repr, rows_of(first))) == rows


def test_bulk_load_stopped_part_way(spark, sf_dir, tmp_path):
    log = spark.read.parquet(f"{sf_dir}/cell_log.parquet").select(*cells.CELL_COLUMNS)
    staged, table = str(tmp_path / "staged"), str(tmp_path / "table")
    cells.stage_cells(log, staged, files=4, split_rows=True)
    # A stopped load: only the first staged file arrived.
    spark.read.parquet(sorted(spark.read.parquet(staged).inputFiles())[0]).write.parquet(table)
    cells.bulk_load(spark, staged, table)
    loaded = cells.current_cells(spark.read.schema(cells.CELL_SCHEMA).parquet(table))
    assert sorted(map(repr, rows_of(loaded))) == sorted(map(repr, sql_rows(sf_dir, cells.CURRENT_SQL)))
