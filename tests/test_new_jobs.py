"""Similar movies, stored lookups, compaction, typed loads and daily balances against SQL statements."""

from __future__ import annotations

import pytest

from ledgerwork.plans import cell_history, ledger, loads, movies, products, recon
from tests.conftest import assert_same_rows

CASES = [
    (movies.movie_similarity, movies.MOVIE_SIMILARITY_SQL),
    (movies.movie_recommendations, movies.MOVIE_RECOMMENDATIONS_SQL),
    (movies.rating_backtest, movies.RATING_BACKTEST_SQL),
    (cell_history.stored_index_lookup, cell_history.STORED_INDEX_LOOKUP_SQL),
    (cell_history.late_cell_writes, cell_history.LATE_CELL_WRITES_SQL),
    (cell_history.compact_cell_log, cell_history.COMPACT_CELL_LOG_SQL),
    (cell_history.torn_transactions, cell_history.TORN_TRANSACTIONS_SQL),
    (loads.position_table_loads, loads.POSITION_TABLE_LOADS_SQL),
    (loads.violation_table_load, loads.VIOLATION_TABLE_LOAD_SQL),
    (loads.violation_cube, loads.VIOLATION_CUBE_SQL),
    (recon.recon_restatement, recon.RECON_RESTATEMENT_SQL),
    (ledger.ledger_daily_balances, ledger.LEDGER_DAILY_BALANCES_SQL),
    (ledger.lost_update_audit, ledger.LOST_UPDATE_AUDIT_SQL),
    (products.product_name_collisions, products.PRODUCT_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)
