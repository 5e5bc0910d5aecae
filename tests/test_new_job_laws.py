"""What the newer jobs promise, on small made-up rows that the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerwork.operators.cells import current_cells
from ledgerwork.operators.ledger import encode_cells
from ledgerwork.operators.ordering import sorted_parts, with_next_in_group, with_running_max_in_group
from ledgerwork.operators.similarity import co_ratings, nearest_movies, recommend
from ledgerwork.plans import cell_history, loads, products
from ledgerwork.plans.cells import stored_index
from tests.conftest import rows_of

CELLS = "row_key string, family string, qualifier string, version long, value string, txn_id long"


@pytest.fixture(scope="module")
def ratings():
    """Made-up ratings: user 0 has rated every movie, which is about a third of all ratings."""
    rnd = random.Random(6)
    some = {(f"u{rnd.randrange(1, 30)}", f"m{rnd.randrange(60)}") for _ in range(120)} | {("u0", f"m{i}") for i in range(60)}
    return sorted((u, m, rnd.randrange(1, 6)) for u, m in some)


@pytest.mark.parametrize("part", [1000, 7])
def test_similarity_equals_brute_force_however_a_user_is_cut(spark, ratings, part):
    table = spark.createDataFrame(ratings, "user_id string, movie_id string, rating int")
    by_movie: dict = {}
    for user, movie, rating in ratings:
        by_movie.setdefault(movie, {})[user] = rating
    want = []
    for a, x in by_movie.items():
        near = []
        for b, y in by_movie.items():
            both = x.keys() & y.keys()
            if a != b and both:
                size = math.sqrt(sum(r * r for r in x.values()) * sum(r * r for r in y.values()))
                near.append((-round(sum(x[u] * y[u] for u in both) / size, 6), -len(both), b))
        want += [(a, i, b, -s, -n) for i, (s, n, b) in enumerate(sorted(near)[:4], 1)]
    neighbours = nearest_movies(table, 4, part)
    assert sorted(rows_of(neighbours)) == sorted(want)
    rated = {(u, m): r for u, m, r in ratings}
    scores: dict = {}
    for m, _, b, s, _ in want:
        for u in by_movie[m]:
            if (u, b) not in rated:
                scores.setdefault(u, {}).setdefault(b, []).append(round(s * 10**6) * rated[u, m])
    best = [
        (u, i, m, -s / 10**6)
        for u, found in scores.items()
        for i, (s, m) in enumerate(sorted((-sum(x), m) for m, x in found.items())[:3], 1)
    ]
    assert sorted(rows_of(recommend(table, neighbours, 3))) == sorted((u, i, m, round(s, 6)) for u, i, m, s in best)


def test_a_busy_user_is_cut_into_small_groups(spark, ratings):
    table = spark.createDataFrame(ratings, "user_id string, movie_id string, rating int")
    from ledgerwork.operators.similarity import in_parts

    largest = in_parts(table, 7).groupBy("user_id", "own").count().agg(F.max("count")).first()[0]
    assert largest < 20 and co_ratings(table, 7).where("movie_a >= movie_b").isEmpty()


def test_only_pairs_that_can_rank_are_passed_on(spark, ratings):
    from ledgerwork.operators.similarity import in_parts, numbered_pairs

    cut = in_parts(spark.createDataFrame(ratings, "user_id string, movie_id string, rating int"), 7)
    every, near = numbered_pairs(cut, 7), numbered_pairs(cut, 7, 1)
    assert every.count() == every.select("a", "b").distinct().count() == 60 * 59 // 2
    assert near.count() < every.count() / 2 and near.exceptAll(every).isEmpty()


def test_only_ranked_movies_get_their_names(spark, ratings):
    table = spark.createDataFrame([*ratings, (None, "m1", 5), ("u1", None, 5)], "user_id string, movie_id string, rating int")
    found = nearest_movies(table, 4, 7)
    above_ranking = found._jdf.queryExecution().optimizedPlan().toString().partition("Window [row_number()")[0]
    assert above_ranking.count("Join Inner") >= 2
    assert found.where("movie_id is null or neighbour is null").isEmpty()


def test_predictions_equal_brute_force(spark, ratings):
    from ledgerwork.operators.similarity import predict

    by_movie: dict = {}
    for user, movie, rating in ratings:
        by_movie.setdefault(movie, {})[user] = rating
    length = {m: math.sqrt(sum(r * r for r in x.values())) for m, x in by_movie.items()}
    users = sorted({u for u, _, _ in ratings} - {"u0"})
    asked = [(u, next(m for m in by_movie if u not in by_movie[m])) for u in users]
    want = []
    for user, movie in asked:
        alike = {m: sum(r * by_movie[movie].get(u, 0) for u, r in x.items()) / length[m] for m, x in by_movie.items() if user in x}
        want.append((user, round(sum(s * by_movie[m][user] for m, s in alike.items()) / sum(alike.values()), 6)))
    table = spark.createDataFrame(ratings, "user_id string, movie_id string, rating int")
    assert sorted(rows_of(predict(spark.createDataFrame(asked, "user_id string, movie_id string"), table, 7))) == want


def test_uses_that_meet_no_other_are_left_out(spark):
    from ledgerwork.operators.intervals import meeting_uses, overlapping_pairs

    apart = [(i, 10 * i, 10 * i + 5, "x") for i in range(100)]
    long_and_equal = [(200, 103, 131, "x"), (201, 5000, 5005, "x"), (202, 5000, 5005, "x"), (203, 5000, 5005, "y")]
    uses = spark.createDataFrame(apart + long_and_equal, "txn_id long, start_seq long, end_seq long, cell string")
    met = {r.txn_id for r in meeting_uses(uses, ["cell"], 50, 3).collect()}
    assert met == {10, 11, 12, 13, 200, 201, 202}
    assert sorted(rows_of(overlapping_pairs(uses, ["cell"], 5, 2))) == [(10, 200, 1), (11, 200, 1), (12, 200, 1), (13, 200, 1), (201, 202, 1)]


def test_compaction_changes_no_later_read_and_can_be_repeated(spark, sf_dir):
    log, txns = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("cell_log", "cell_txns"))
    horizon = 1782864000000000
    once = cell_history.compacted(log, txns, horizon).persist()
    assert sorted(map(repr, once.collect())) == sorted(map(repr, cell_history.compacted(once, txns, horizon).collect()))
    settled = log.join(txns.where("status = 'committed'"), "txn_id", "left_semi").unionByName(log.where("txn_id is null"))
    for limit in (horizon, horizon + 10**12, None):
        after = current_cells(once.where("txn_id is null"), limit)
        before = current_cells(settled, limit)
        assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()


def test_index_is_built_again_after_a_change_of_equal_size(spark, tmp_path):
    def write(value: str) -> None:
        rows = [("r1", "contact", "email", 1, value, None)]
        spark.createDataFrame(rows, CELLS).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "cell_log.parquet"))

    write("a@x.org")
    assert [r.value for r in stored_index(spark, str(tmp_path), "email").collect()] == ["a@x.org"]
    write("b@x.org")
    assert [r.value for r in stored_index(spark, str(tmp_path), "email").collect()] == ["b@x.org"]


def test_running_maximum_over_partitions(spark):
    rnd = random.Random(3)
    # Made-up writes; most belong to one cell.
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b"]), i, rnd.randrange(10**6)) for i in rnd.sample(range(10**5), 3000)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        found = with_running_max_in_group(spark.createDataFrame(rows, "k string, o long, v long").repartition(5), ["k"], ["o"], "v", "m")
        got = {(r.k, r.o): r.m for r in found.collect()}
    finally:
        spark.conf.unset(key)
    top: dict = {}
    for k, o, v in sorted(rows):
        assert got[k, o] == top.get(k)
        top[k] = max(v, top.get(k, v))


def test_maxima_and_next_row_share_one_sort(spark):
    rnd = random.Random(5)
    # Made-up writes; most belong to one cell, some to none.
    rows = [
        (rnd.choice(["hot"] * 6 + ["a", "b", None]), i, rnd.choice([None, rnd.randrange(10**6)]), f"{rnd.random()}")
        for i in rnd.sample(range(10**5), 3000)
    ]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        parts = sorted_parts(spark.createDataFrame(rows, "k string, o long, v long, w string").repartition(5), ["k", "o"], "part")
        assert parts.where("k = 'hot'").select("part").distinct().count() > 2
        seen = with_running_max_in_group(parts, ["k"], ["o"], ["v", "w"], ["before_v", "before_w"], "part")
        found = with_next_in_group(seen.where("o % 3 > 0"), ["k"], "o", "next", "part")
        assert "rangepartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        got = {(r.k, r.o): (r.before_v, r.before_w, r.next) for r in found.collect()}
    finally:
        spark.conf.unset(key)
    expected = {}
    for k in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows if r[0] == k)
        kept = [o for o, _, _ in own if o % 3 > 0]
        following = dict(zip(kept, [*kept[1:], None], strict=True))
        for i, (o, _, _) in enumerate(own):
            if o in following:
                earlier = own[:i]
                v = max((v for _, v, _ in earlier if v is not None), default=None)
                expected[k, o] = v, max((w for _, _, w in earlier), default=None), following[o]
    assert got == expected


def test_loads_leave_one_table_with_the_same_content(spark, tmp_path):
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    rows = [("01", "PP1", "5", "10", days[0], 1), ("01", "PP1", "5", "10", days[0], 1), ("01", "PP1", "6", "", days[1], 2), ("02", None, "1", None, days[1], 3)]
    schema = "acct_key string, pp_code string, posn string, amount string, file_date date, line_no long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "positions.parquet"))
    want = [("2026-03-02", 1, 3, 0, 0, 3), ("2026-03-03", 2, 1, 1, 1, 4)]
    tables = []
    for _ in range(2):
        assert sorted(rows_of(loads.position_table_loads(spark, str(tmp_path), "made_up_positions"))) == want
        tables.append(sorted(rows_of(spark.table("made_up_positions"))))
    assert tables[0] == tables[1] and len(tables[0]) == 4


def test_quotes_and_reasons_of_violation_lines(spark):
    # Made-up export lines.
    def line(number="1", text="x", day="01/31/2026", code="7", more=""):
        return f"{number},P1,NY,PAS,{day},{code},SDN,,T,1,MAIN,{text},BLUE{more}"

    lines = {
        "": "skipped",
        "summons_number,plate_id": "skipped",
        line(text='"a, ""b"""'): None,
        line(more=",,,,"): None,
        line(more=',,,,""'): None,
        line(more=",,,,x"): "fields",
        line(more=",,,,,"): "fields",
        line(text='a "b" c'): "quotes",
        line(text='"open'): "quotes",
        line(number="1a"): "summons_number",
        line(day="02/30/2026"): "issue_date",
        line(code=""): "violation_code",
        line(text='"' + '""' * 100_000 + '"'): None,
        " ": "fields",
    }
    found = loads.parse_violations(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    rejected = {r.value: r.reason for r in found if r.reason}
    assert rejected == {x: why for x, why in lines.items() if why not in (None, "skipped")}
    accepted = [r.violation_text for r in found if not r.reason]
    assert sorted(accepted, key=len) == ["x", "x", 'a, "b"', '"' * 100_000] and all(r.vehicle_make is None for r in found)


def test_names_shared_by_ids(spark, tmp_path):
    rows = [(1, "Mira"), (2, "mira "), (3, "Mira"), (4, None), (5, "Straße"), (6, "STRASSE"), (7, ""), (8, " ")]
    spark.createDataFrame(rows, "id long, name string").write.parquet(str(tmp_path / "merged_products.parquet"))
    found = sorted(rows_of(products.product_name_collisions(spark, str(tmp_path))))
    assert found == [
        ("exact", "Mira", 1, 2, 1), ("exact", "Mira", 3, 2, 2), ("folded", "", 7, 2, 1), ("folded", "", 8, 2, 2),
        ("folded", "MIRA", 1, 3, 1), ("folded", "MIRA", 2, 3, 2), ("folded", "MIRA", 3, 3, 3),
        ("folded", "STRASSE", 5, 2, 1), ("folded", "STRASSE", 6, 2, 2),
    ]


def test_accounts_beyond_32_bits_are_an_error(spark):
    balances = spark.createDataFrame([(2**40, 5)], "acct long, delta long")
    with pytest.raises(Exception, match="32 bits"):
        encode_cells(balances).collect()
