"""Ledger and product jobs against their SQL statements, laws and golden cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerwork.functions.binary import decode_int_be, decode_long_be, encode_int_be, encode_long_be
from ledgerwork.operators.ledger import audit_zero_sum, committed, net_changes, overlap_pairs
from ledgerwork.plans import ledger, products
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (ledger.apply_transfers, ledger.APPLY_TRANSFERS_SQL),
    (ledger.balances_as_of_seq, ledger.BALANCES_AS_OF_SEQ_SQL),
    (ledger.verify_zero_sum, ledger.VERIFY_ZERO_SUM_SQL),
    (ledger.account_activity, ledger.ACCOUNT_ACTIVITY_SQL),
    (ledger.decode_balance_cells, ledger.DECODE_BALANCE_CELLS_SQL),
    (ledger.encode_balance_cells, ledger.ENCODE_BALANCE_CELLS_SQL),
    (ledger.get_or_default_balances, ledger.GET_OR_DEFAULT_BALANCES_SQL),
    (ledger.transfer_books_audit, ledger.TRANSFER_BOOKS_AUDIT_SQL),
    (ledger.conflict_audit, ledger.CONFLICT_AUDIT_SQL),
    (ledger.transfer_components, ledger.TRANSFER_COMPONENTS_SQL),
    (products.set_field, products.SET_FIELD_SQL),
    (products.products_by_initial, products.PRODUCTS_BY_INITIAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_product_listing_matches_sql(spark, data_dir):
    assert_same_rows(products.product_listing(spark, data_dir), data_dir, products.PRODUCT_LISTING_SQL)


def test_product_listing(spark, data_dir):
    # DuckDB's upper() differs from Java's full case mapping (e.g. for "ß"), so
    # names are compared through Python's full mapping, ranks through SQL.
    got = {r.id: r for r in products.product_listing(spark, data_dir).collect()}
    want = sql_rows(data_dir, products.PRODUCT_LISTING_SQL)
    assert len(got) == len(want)
    for pid, name, _, initial, rank in want:
        r = got[pid]
        assert (r.name, r.initial, r.sort_rank) == (name, initial, rank)
        assert r.upper_name == (name.upper() if name is not None else None)


def test_product_listing_golden(spark, tmp_path):
    # Made-up product names, including odd ones (NULL, empty, leading space, "ß").
    rows = [(1, "Mira"), (2, "Hale"), (3, "Mira"), (4, "Hale"), (5, None), (6, "ßa"), (7, " x"), (8, "")]
    spark.createDataFrame(rows, "id long, name string").write.parquet(str(tmp_path / "products.parquet"))
    got = {r.id: (r.sort_rank, r.upper_name, r.initial) for r in products.product_listing(spark, str(tmp_path)).collect()}
    assert [i for i, _ in sorted(got.items(), key=lambda kv: kv[1][0])] == [8, 7, 2, 4, 1, 3, 6, 5]
    assert got[6][1] == "SSA" and got[7][2] == " " and got[8][2] == "" and got[5][2] is None
    groups = {r.initial: [p.id for p in r.products] for r in products.products_by_initial(spark, str(tmp_path)).collect()}
    assert groups["H"] == [2, 4] and groups["M"] == [1, 3] and groups[None] == [5]


def test_set_field_unknown_is_error(spark, sf_dir):
    with pytest.raises(ValueError):
        products.set_field(spark, sf_dir, field="Hello")
    with pytest.raises(ValueError):
        products.set_field(spark, sf_dir, field="Name")


# Made-up transfer log: (txn_id, from, to, amount, start_seq, end_seq, status).
GOLDEN = [(1, 1, 0, 30, 1, 4, "committed"), (2, 1, 2, 50, 2, 5, "aborted"), (3, 0, 2, 10, 6, 7, "committed")]
SCHEMA = "txn_id long, from_acct long, to_acct long, amount long, start_seq long, end_seq long, status string"


def test_transfers_golden(spark):
    t = spark.createDataFrame(GOLDEN, SCHEMA)
    assert dict(rows_of(net_changes(committed(t)))) == {0: 20, 1: -30, 2: 10}
    audit = audit_zero_sum(net_changes(committed(t)), "delta").collect()[0]
    assert (audit.total, audit.passed) == (0, True)
    assert rows_of(overlap_pairs(t, 2)) == [(1, 2)]


def test_audit_empty_and_one_sided(spark):
    empty = spark.createDataFrame([], "acct long, balance long")
    assert tuple(audit_zero_sum(empty).collect()[0]) == (0, 0, True)
    one = spark.createDataFrame([(0, 1000)], "acct long, balance long")
    assert tuple(audit_zero_sum(one).collect()[0]) == (1, 1000, False)


def test_overlap_pairs_any_width(spark, sf_dir):
    t = spark.read.parquet(f"{sf_dir}/transfers.parquet").select("txn_id", "from_acct", "to_acct", "start_seq", "end_seq").distinct()
    want = sorted(sql_rows(sf_dir, ledger.CONFLICT_AUDIT_SQL))
    for width in [1_000_000, 7_000_000, 60_000_000]:
        assert sorted(rows_of(overlap_pairs(t, width))) == want


def test_codec_round_trip(spark):
    df = spark.createDataFrame([(-1, -30), (1000, 2**62), (0, -(2**63)), (2**31 - 1, 2**63 - 1)], "a long, b long")
    enc = df.select(encode_int_be("a").alias("k"), encode_long_be("b").alias("v"))
    hexes = [(bytes(r.k).hex(), bytes(r.v).hex()) for r in enc.collect()]
    assert hexes[0] == ("ffffffff", "ffffffffffffffe2")
    assert hexes[1][0] == "000003e8"
    dec = enc.select(decode_int_be("k").alias("a"), decode_long_be("v").alias("b"))
    assert rows_of(dec) == rows_of(df)
    short = spark.createDataFrame([(b"four",)], "v binary").select(decode_long_be("v")).collect()[0][0]
    assert short is None


def test_counterparties_within_bound(spark, data_dir):
    exact = dict(sql_rows(data_dir, ledger.EXACT_COUNTERPARTIES_SQL))
    got = dict(rows_of(ledger.approx_distinct_counterparties(spark, data_dir)))
    assert set(got) == set(exact)
    for acct, n in exact.items():
        assert abs(got[acct] - n) <= 0.05 * n


def test_components_against_union_find(spark, data_dir):
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in sql_rows(data_dir, ledger.COMMITTED_EDGES_SQL):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {n: min(ms) for ms in members.values() for n in ms}
    got = dict(rows_of(ledger.transfer_components(spark, data_dir)))
    assert got == want


def test_components_chain_and_self_loop(spark):
    from ledgerwork.operators.graph import connected_components

    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100), (200, 201), (202, 201)]
    e = spark.createDataFrame(edges, "a long, b long")
    nodes = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct()
    got = dict(rows_of(connected_components(nodes, e, "a", "b")))
    assert all(got[i] == 1 for i in range(1, 41))
    assert got[100] == 100 and got[200] == got[201] == got[202] == 200


def test_overlap_pairs_with_long_transfers(spark):
    import random

    # Made-up transfers: mostly short, some very long, on twelve accounts.
    rnd = random.Random(5)
    rows = []
    for i in range(1, 400):
        start = rnd.randrange(0, 100_000)
        length = rnd.choice([rnd.randrange(1, 50), rnd.randrange(1, 50), rnd.randrange(1, 50), rnd.randrange(500, 60_000)])
        rows.append((i, rnd.randrange(0, 12), rnd.randrange(0, 12), 1, start, start + length, "committed"))
    rows.append(rows[3])  # a repeated log row
    t = spark.createDataFrame(rows, SCHEMA)
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and {a[1], a[2]} & {b[1], b[2]} and a[4] < b[5] and b[4] < a[5]:
                want.add((a[0], b[0]))
    for width in [7, 40, 1000]:
        got = rows_of(overlap_pairs(t, width, long_factor=4))
        assert len(got) == len(set(got)) and set(got) == want
