"""Planned regions and lost updates on small made-up rows, with one key that holds a third of them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerwork.operators.cells import CELL_COLUMNS, CELL_SCHEMA
from ledgerwork.operators.overwrites import account_uses, lost_updates
from ledgerwork.operators.regions import plan_regions, stage_regions
from tests.conftest import rows_of

TRANSFERS = "txn_id long, from_acct long, to_acct long, amount long, start_seq long, end_seq long, status string"


@pytest.fixture
def many_partitions(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield spark
    spark.conf.unset(key)


@pytest.mark.parametrize("longest", [2, 40, 3000])
def test_lost_updates_equal_a_replay(many_partitions, longest):
    rnd = random.Random(longest)
    rows = []
    for i in range(1500):
        start = rnd.randrange(3000)
        payer = 7 if i % 3 == 0 else rnd.randrange(20)
        status = rnd.choice(["committed"] * 9 + ["aborted"])
        rows.append((i, payer, rnd.randrange(20), rnd.randrange(100), start, start + rnd.randrange(1, longest), status))
    written: dict = {}
    true: dict = {}
    for i, payer, payee, amount, start, end, status in sorted(rows, key=lambda r: (r[5], r[0])):
        if status == "committed":
            for acct, change in [(payer, 0)] if payer == payee else ((payer, -amount), (payee, amount)):
                earlier = [balance for at, balance in written.get(acct, []) if at <= start]
                written.setdefault(acct, []).append((end, (earlier or [0])[-1] + change))
                true[acct] = true.get(acct, 0) + change
    want = [(a, true[a], w[-1][1], true[a] - w[-1][1]) for a, w in sorted(written.items())]
    table = many_partitions.createDataFrame(rows + rows[:50], TRANSFERS).repartition(5)
    assert sorted(rows_of(lost_updates(account_uses(table)))) == want


def test_lost_updates_of_no_transfers(spark):
    assert rows_of(lost_updates(account_uses(spark.createDataFrame([], TRANSFERS)))) == []


def _check_regions(cells, regions, n):
    """``regions`` cover all keys without a gap, count exactly and keep the promised size."""
    found = regions.orderBy("region").collect()
    sizes: dict = {}
    for r in cells.collect():
        size = 8 + sum(len((v or "").encode()) for v in (r.row_key, r.family, r.qualifier, r.value))
        sizes.setdefault(r.row_key.encode(), []).append(size)
    assert [r.region for r in found] == list(range(1, len(found) + 1)) and len(found) <= n
    assert found[0].start_key == "" and found[-1].end_key is None
    assert [r.end_key for r in found[:-1]] == [r.start_key for r in found[1:]]
    total = sum(map(sum, sizes.values()))
    for r in found:
        inside = [s for k, s in sizes.items() if r.start_key.encode() <= k and (r.end_key is None or k < r.end_key.encode())]
        assert (r.row_keys, r.cells, r.bytes) == (len(inside), sum(map(len, inside)), sum(map(sum, inside)))
        assert inside and r.bytes <= total / n + max(map(sum, inside))


@pytest.mark.parametrize("n", [1, 5, 16, 1000])
def test_regions_and_their_load_files(many_partitions, tmp_path, n):
    rnd = random.Random(n)
    rows = [
        ("hot" if i % 3 == 0 else rnd.choice(["é", "z", "", "𝛼"]) + str(rnd.randrange(90)), "f", rnd.choice("abc"), rnd.randrange(50), rnd.choice([None, "x" * rnd.randrange(30)]))
        for i in range(2000)
    ]
    cells = many_partitions.createDataFrame(rows, CELL_SCHEMA)
    regions = plan_regions(cells, n)
    _check_regions(cells, regions, n)
    path = str(tmp_path / "staged")
    stage_regions(cells, regions, path)
    staged = many_partitions.read.parquet(path)
    assert sorted(map(repr, staged.select(*CELL_COLUMNS).collect())) == sorted(map(repr, cells.collect()))
    bounds = {r.region: (r.start_key.encode(), r.end_key and r.end_key.encode()) for r in regions.collect()}
    files: dict = {}
    for r in staged.withColumn("file", F.input_file_name()).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect():
        low, high = bounds[r.region]
        assert low <= r.row_key.encode() and (high is None or r.row_key.encode() < high)
        files.setdefault(r.file, []).append((r.row_key.encode(), r.family, r.qualifier, -r.version))
    assert all(keys == sorted(keys) for keys in files.values())


def test_regions_of_the_cell_log(spark, data_dir):
    from ledgerwork.plans.cells import presplit_cell_load

    _check_regions(spark.read.parquet(f"{data_dir}/cell_log.parquet"), presplit_cell_load(spark, data_dir), 16)


def test_an_empty_table_has_no_regions(spark, tmp_path):
    empty = spark.createDataFrame([], CELL_SCHEMA)
    regions = plan_regions(empty)
    stage_regions(empty, regions, str(tmp_path / "staged"))
    assert rows_of(regions) == []
