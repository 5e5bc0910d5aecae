"""Hot keys: one key holding a third of the rows still gives exact results,
and the plans keep such keys from landing whole in one task."""

from __future__ import annotations

import random

import pytest

from ledgerwork.operators.cells import CELL_SCHEMA, current_cells, visible_writes
from ledgerwork.operators.graph import connected_components
from ledgerwork.operators.ledger import committed, net_changes
from tests.conftest import rows_of

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_transaction_in_committed_apply(skew_conf):
    spark = skew_conf
    rnd = random.Random(11)
    # Made-up cell writes: transaction 1 writes a third of all cells.
    cells, txns = [], []
    for i in range(6000):
        txn = 1 if i % 3 == 0 else rnd.randrange(2, 400)
        cells.append((f"row{rnd.randrange(300)}", "f", rnd.choice(["a", "b", "c"]), rnd.randrange(50), rnd.choice(["x", "y", None]), txn))
    for t in range(1, 400):
        txns.append((t, "aborted" if t % 7 == 0 else "committed"))
    log = spark.createDataFrame(cells, CELL_SCHEMA + ", txn_id long").repartition(8)
    status = spark.createDataFrame(txns, "txn_id long, status string")
    result = current_cells(visible_writes(log, status))
    got = sorted(rows_of(result))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan

    ok = {t for t, s in txns if s == "committed"}
    best: dict = {}
    for r, f, q, v, val, t in cells:
        if t in ok:
            key = (r, f, q)
            cand = (v, val is not None, val or "")
            if key not in best or cand > best[key][0]:
                best[key] = (cand, (r, f, q, v, val))
    assert got == sorted(x[1] for x in best.values())


def test_hot_account_netting(spark):
    rnd = random.Random(3)
    # Made-up transfers: account 7 pays or receives in a third of them.
    rows = []
    for i in range(1, 9000):
        a, b = rnd.randrange(1, 500), rnd.randrange(1, 500)
        if i % 3 == 0:
            a = 7
        rows.append((i, a, b, rnd.randrange(100), 0, 1, "committed"))
    t = spark.createDataFrame(rows, "txn_id long, from_acct long, to_acct long, amount long, start_seq long, end_seq long, status string")
    result = net_changes(committed(t.unionByName(t.where("txn_id % 5 = 0"))))
    want: dict = {}
    for _, a, b, amt, *_ in rows:
        want[a] = want.get(a, 0) - amt
        want[b] = want.get(b, 0) + amt
    assert dict(rows_of(result)) == want
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_frequent_items_with_hot_item(spark):
    from ledgerwork.operators.sketches import frequent_items

    rnd = random.Random(21)
    # Made-up tokens: "hot" is a third of all items, a few others are frequent, the rest rare.
    items = []
    for i in range(60000):
        if i % 3 == 0:
            items.append("hot")
        elif i % 11 == 0:
            items.append(f"warm{i % 5}")
        else:
            items.append(f"cold{rnd.randrange(20000)}")
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(8)
    got = dict(rows_of(frequent_items(df, "w", 0.001, 0.0005)))
    n = len(items)
    truth: dict = {}
    for x in items:
        truth[x] = truth.get(x, 0) + 1
    assert {w for w, c in truth.items() if c >= 0.001 * n} <= set(got)
    for w, c in got.items():
        assert truth[w] >= 0.0005 * n and abs(c - truth[w]) <= 0.0005 * n


def test_distinct_counts_with_hot_group(spark):
    from ledgerwork.operators.sketches import distinct_count_by

    rnd = random.Random(5)
    # Made-up pairs: group 0 holds a third of the rows and 20000 distinct values.
    rows = [(0, rnd.randrange(20000)) if i % 3 == 0 else (rnd.randrange(1, 300), rnd.randrange(40)) for i in range(60000)]
    df = spark.createDataFrame(rows, "g long, v long")
    got = dict(rows_of(distinct_count_by(df, ["g"], "v")))
    truth: dict = {}
    for g, v in rows:
        truth.setdefault(g, set()).add(v)
    assert set(got) == set(truth)
    for g, vs in truth.items():
        if g == 0:
            assert abs(got[g] - len(vs)) <= 0.05 * len(vs)
        else:
            assert got[g] == len(vs)


def test_overdrafts_do_not_gather_an_account_after_its_running_sum(skew_conf, sf_dir):
    from ledgerwork.plans.ledger import transfer_overdrafts

    plan = transfer_overdrafts(skew_conf, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "partial_min" in plan


def test_component_search_broadcasts_no_table(spark):
    nodes = spark.createDataFrame([(i,) for i in range(5)], "node long")
    edges = spark.createDataFrame([(3, 1), (4, 3)], "a long, b long")
    found = connected_components(nodes, edges, "a", "b")
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 1), (2, 2), (3, 1), (4, 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
