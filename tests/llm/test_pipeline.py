"""Every stage of the corpus pipeline on small made-up rows, odd ones included."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

ENGLISH = "the weather was good and they walked along the river with their children before the evening came"
GERMAN = "das wetter war schön und sie gingen mit ihren kindern am fluss entlang bevor der abend kam"
LONG = " ".join(f"word{i}" for i in range(30000))
# An invented credential.
LEAK = "notes on the harbour, where password = hunter2222 was written on the wall"
ROWS = [
    (1, ENGLISH, "en", "a"),
    (2, ENGLISH.upper(), "en", "b"),
    (3, GERMAN, "de", None),
    (3, GERMAN, "de", None),
    (4, None, "en", "a"),
    (5, "", None, "a"),
    (6, "12 + 3 !!", None, None),
    (7, LONG, None, "a"),
    (8, LEAK, None, "b"),
    (None, "a text that has no number of its own", "en", "b"),
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, lang_pred string, score string, id string, count int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, len(r[1] or ""), "und", "clash", None, 0) for r in ROWS]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def ids(df) -> Counter:
    return Counter(r.doc_id for r in df.collect())


def test_language_stage_drops_texts_without_letters(spark, docs):
    found = pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert ids(found) == Counter([1, 2, 3, 3, 7, 8, None])
    assert {r.lang_pred for r in found.collect()} == {"und"}


def test_language_stage_keeps_texts_where_nothing_is_labelled(spark, docs):
    found = pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert found.columns == docs.columns
    assert ids(found) == Counter([1, 2, 3, 3, 7, 8, None])


def test_one_of_each_group_stays(spark, docs):
    found = pipeline.one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    assert ids(found) == Counter([1, 3, 4, 6, 7, 8, None])


def test_secrets_go_and_documents_stay(spark, docs):
    found = pipeline.without_secrets(spark, docs, "")
    assert found.columns == docs.columns and ids(found) == ids(docs)
    text = {r.doc_id: r for r in found.collect()}
    assert text[8].text == "notes on the harbour, where [secret] was written on the wall" and text[8].n_chars == len(text[8].text)
    assert text[1].text == ENGLISH and text[4].text is None


def test_mix_keeps_whole_rows(spark, docs):
    found = pipeline.mixed(spark, docs, "")
    assert found.columns == docs.columns and not ids(found) - ids(docs)
    assert {4, 5, None} <= set(ids(found))


def test_a_scarce_source_leaves_the_mix_of_the_others(spark):
    rows = [(i, "word " * 2000, "en", f"s{i % 2}") for i in range(3000)] + [(3000, "one small text", "en", "new")]
    found = ids(pipeline.mixed(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ""))
    assert found[3000] == 1 and abs(len(found) / len(rows) - 0.8) < 0.04


def test_packing_stage_takes_every_row(spark, docs):
    starts = pipeline.packed(spark, docs, "").where("start = 0")
    assert ids(starts) == ids(docs)


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= {1, 3, 7, 8, None} and found
    ends = sorted((r.sequence_id * 2048 + r.offset, r.length) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(ends, ends[1:], strict=False))
