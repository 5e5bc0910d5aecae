"""The command-line entry point runs a job and writes or shows its result."""

from __future__ import annotations

import pytest

from ledgerwork.__main__ import main, resolve
from ledgerwork.plans import ratings


def test_resolve():
    assert resolve("plans.ratings.rating_histogram") is ratings.rating_histogram
    with pytest.raises(SystemExit):
        resolve("sources.fs.exists")
    with pytest.raises(SystemExit):
        resolve("plans.ratings.no_such_job")


def test_runs_job_with_params(spark, sf_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["plans.violations.top_words", sf_dir, "--param", "k=7", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 7
    assert main(["plans.recon.cash_reconciliation", sf_dir, "--param", "as_of=2026-03-04", "--show", "3"]) == 0
