"""Line, token and field jobs against their SQL statements, plus split edge cases."""

from __future__ import annotations

import pytest

from ledgerwork.functions.numbers import int_or_zero
from ledgerwork.functions.text import split_fields
from ledgerwork.operators.text import word_counts
from ledgerwork.plans import athletes, ratings, violations
from ledgerwork.sources.text import format_pair
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    (ratings.movie_rating_counts, ratings.MOVIE_RATING_COUNTS_SQL),
    (ratings.split_rating_fields, ratings.SPLIT_RATING_FIELDS_SQL),
    (ratings.rating_mean_by_movie, ratings.RATING_MEAN_BY_MOVIE_SQL),
    (violations.word_count_file, violations.WORD_COUNT_FILE_SQL),
    (violations.tokenize_lines, violations.TOKENIZE_LINES_SQL),
    (violations.line_match_count, violations.LINE_MATCH_COUNT_SQL),
    (violations.violation_code_counts, violations.VIOLATION_CODE_COUNTS_SQL),
    (violations.line_file_roundtrip, violations.LINE_FILE_ROUNDTRIP_SQL),
    (athletes.athlete_heights, athletes.ATHLETE_HEIGHTS_SQL),
    (athletes.height_stats, athletes.HEIGHT_STATS_SQL),
    (athletes.above_average_height, athletes.ABOVE_AVERAGE_HEIGHT_SQL),
    (athletes.gold_medals_by_country, athletes.GOLD_MEDALS_BY_COUNTRY_SQL),
    (athletes.team_gold_count, athletes.TEAM_GOLD_COUNT_SQL),
    (athletes.medal_table_by_country, athletes.MEDAL_TABLE_BY_COUNTRY_SQL),
    (athletes.country_height_profile, athletes.COUNTRY_HEIGHT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_rating_histogram_order(spark, data_dir):
    assert_same_rows(
        ratings.rating_histogram(spark, data_dir), data_dir, ratings.RATING_HISTOGRAM_SQL, ordered=True
    )


def test_top_words_ranked(spark, data_dir):
    assert_same_rows(violations.top_words(spark, data_dir), data_dir, violations.TOP_WORDS_SQL, ordered=True)


def test_split_edge_cases(spark):
    lines = ["a b a", "a  b", " a", "b  ", "", "   ", "A a,"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r[0] for r in df.select(split_fields("value", " ")).collect()]
    assert got == [["a", "b", "a"], ["a", "", "b"], ["", "a"], ["b"], [""], [], ["A", "a,"]]
    counts = dict(rows_of(word_counts(df)))
    assert counts == {"a": 4, "b": 3, "": 3, "A": 1, "a,": 1}
    pairs = {r[0] for r in word_counts(df).select(format_pair("word", "count")).collect()}
    assert "(a,4)" in pairs and "(,3)" in pairs


def test_split_limit_keeps_leading_fields(spark):
    df = spark.createDataFrame([("a\tb\tc\td\te",), ("a\t\tc\t\t",), ("\t\t",), ("x",)], "value string")
    full = [r[0] for r in df.select(split_fields("value", "\t")).collect()]
    cut = [r[0] for r in df.select(split_fields("value", "\t", limit=4)).collect()]
    for f, c in zip(full, cut):
        assert f[:3] == c[:3]


def test_int_or_zero_cases(spark):
    raw = ["180", "+5", "-7", "007", " 12", "1.5", "NA", "", "2147483648", None, "١٢"]
    df = spark.createDataFrame([(x,) for x in raw], "v string")
    got = [r[0] for r in df.select(int_or_zero("v")).collect()]
    assert got == [180, 5, -7, 7, 0, 0, 0, 0, 0, 0, 0]


def test_height_mean_null_without_heights(spark, tmp_path):
    # A made-up athlete line with height "NA", and a blank line.
    lines = ["1,A,M,20,NA,1,T,N,G,2000,S,C,S,E,Gold", ""]
    path = tmp_path / "athlete_lines.parquet"
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.parquet(str(path))
    stats = athletes.height_stats(spark, str(tmp_path)).collect()[0]
    assert (stats.total, stats.nonzero, stats.mean) == (0, 0, None)
    assert athletes.above_average_height(spark, str(tmp_path)).count() == 0


def test_approx_distinct_plates_within_bound(spark, data_dir):
    exact = dict(sql_rows(data_dir, violations.EXACT_DISTINCT_PLATES_SQL))
    got = dict(rows_of(violations.approx_distinct_plates(spark, data_dir)))
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_approx_word_frequencies_guarantees(spark, data_dir):
    exact = dict(sql_rows(data_dir, violations.WORD_COUNT_FILE_SQL))
    n = sum(exact.values())
    got = dict(rows_of(violations.approx_word_frequencies(spark, data_dir)))
    for word, c in exact.items():
        if c >= 0.001 * n:
            assert word in got
    for word, c in got.items():
        assert exact[word] >= 0.0005 * n
        assert abs(c - exact[word]) <= 0.0005 * n


def test_word_count_text_output(spark, tmp_path):
    df = spark.createDataFrame([("x y x",), ("",)], "value string")
    out = str(tmp_path / "wc")
    violations.export_word_counts(df, out)
    text = sorted(r[0] for r in spark.read.text(out + "/text").collect())
    assert text == ["(,1)", "(x,2)", "(y,1)"]
    with pytest.raises(Exception):
        violations.export_word_counts(df, out)


def test_read_delimited(spark, tmp_path):
    from ledgerwork.sources.text import read_delimited

    path = tmp_path / "ratings.tsv"
    # Made-up rating lines: a short line, a blank line and a quoted field.
    path.write_text('1\t10\t4\t99\n2\t20\n\n3\t"3\t0"\t5\t7\n')
    names = ["user", "movie", "rating", "ts"]
    got = [tuple(r) for r in read_delimited(spark, str(path), "\t", names).collect()]
    assert got == [("1", "10", "4", "99"), ("2", "20", None, None), ("", None, None, None), ("3", '"3', '0"', "5")]
    quoted = [tuple(r) for r in read_delimited(spark, str(path), "\t", names, quoted=True).collect()]
    assert ("3", "3\t0", "5", "7") in quoted and len(quoted) == 3


def test_top_rated_movies_ranked(spark, data_dir):
    assert_same_rows(ratings.top_rated_movies(spark, data_dir), data_dir, ratings.TOP_RATED_MOVIES_SQL, ordered=False)


def test_plate_repeat_offenders(spark, data_dir):
    assert_same_rows(violations.plate_repeat_offenders(spark, data_dir), data_dir, violations.PLATE_REPEAT_OFFENDERS_SQL)


def test_top_k_per_group_two_phase(spark):
    import random

    from ledgerwork.operators.text import top_k_per_group

    rnd = random.Random(2)
    # Made-up counts: group "big" has many keys spread over all partitions.
    rows = [("big" if i % 4 else f"g{i % 7}", f"k{i}", rnd.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string, n long").repartition(6)
    got = sorted(rows_of(top_k_per_group(df, "g", "k", "n", 5)))
    want = []
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(want)
