"""Versioned table folders, multi-table commits, text/CSV round trips and stream sources."""

from __future__ import annotations

import datetime as dt
import os

from ledgerwork.sources import fs, versioned
from ledgerwork.sources.csv import read_csv, write_csv
from ledgerwork.sources.text import read_lines, write_lines


def test_versions_skip_incomplete_and_never_reuse(spark, tmp_path):
    root = str(tmp_path / "table")
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    first = versioned.write_version(df, root)
    os.makedirs(versioned.version_path(root, 2))  # a crashed write: no _SUCCESS marker
    assert versioned.versions(spark, root) == [1]
    third = versioned.write_version(df, root)
    assert third.endswith("v00000003") and versioned.versions(spark, root) == [1, 3]
    assert versioned.latest_path(spark, root) == third and first != third


def test_commit_publishes_tables_together(spark, tmp_path):
    root = str(tmp_path / "pair")
    assert versioned.latest_commit(spark, root) is None
    versioned.commit(spark, root, {"table": "t1", "index": "i1"})
    versioned.commit(spark, root, {"table": "t2", "index": "i2"})
    assert versioned.latest_commit(spark, root) == {"table": "t2", "index": "i2"}
    assert not [n for n in os.listdir(f"{root}/_commits") if n.endswith(".tmp")]


def test_text_round_trip_keeps_every_line(spark, tmp_path):
    # Made-up lines with a carriage return, blanks, quotes and non-ASCII text.
    lines = ["a\r", "", "  x  ", '"q",1', "déjà vu", "", "tab\there"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    path = str(tmp_path / "lines")
    write_lines(df, path)
    assert sorted(r.value for r in read_lines(spark, path).collect()) == sorted(lines)


def test_csv_round_trip_keeps_values(spark, tmp_path):
    schema = "a string, b string, d date, n long"
    # Made-up rows with spaces, commas, quotes, leading zeros and NULL/empty text.
    rows = [(" 7", "x,y", dt.date(2026, 1, 2), 1), ('say "hi"', None, dt.date(2026, 1, 3), None), ("007", "", None, 3)]
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame(rows, schema), path)
    back = sorted((tuple(r) for r in read_csv(spark, path, schema).collect()), key=lambda r: r[0])
    want = sorted(((a, b if b else None, d, n) for a, b, d, n in rows), key=lambda r: r[0])
    assert back == want


def test_stream_source_for_file_and_folder(spark, tmp_path):
    folder = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1,)], "x long").coalesce(1).write.parquet(folder)
    assert fs.stream_source(spark, folder) == (folder, {})
    part = fs.list_files(spark, folder, ".parquet")[0].replace("file:", "")
    path, options = fs.stream_source(spark, part)
    assert options == {"basePath": os.path.dirname(part)} and path.endswith("]")


def test_workspace_paths(spark):
    from ledgerwork.sources.workspace import job_path, run_path, workspace_root

    root = workspace_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert job_path(spark, "a", "b") == job_path(spark, "a", "b") == f"{root}/ledgerwork/a/b"
    first, second = run_path(spark, "job"), run_path(spark, "job")
    assert first != second and first.startswith(f"{root}/ledgerwork/job/")
