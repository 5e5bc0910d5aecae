"""Merged customer records and row histories against SQL statements."""

from __future__ import annotations

import pytest

from ledgerwork.plans import customers
from tests.conftest import assert_same_rows

CASES = [(customers.merge_customers, customers.MERGE_CUSTOMERS_SQL), (customers.row_history, customers.ROW_HISTORY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)
