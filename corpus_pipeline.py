"""From raw documents to packed training sequences, in five written stages.

Each stage works on all that the one before it kept, and its result is written
as Parquet and read back, so a lost executor or a restart costs one stage.
Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.llm import jobs, language, mixing, packing, secret_scan, simhash, topics
from ledgerwork.llm.common import stored
from ledgerwork.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with text in a recognised language; those without a letter go.

    Where no document has a label to learn from, every text with a letter stays.
    """
    sample = language.reference_excerpts(docs)
    if not sample:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Columns go by their place, so that none clashes with the prediction's.
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    text = plain.columns[docs.columns.index("text")]
    found = language.identify(plain, sample, keep=tuple(plain.columns), text=text)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(plain.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id and its text become one; those without an id stay.
    The ids kept grow with the corpus, so the join never counts on a broadcast.
    """
    groups = simhash.near_duplicates(docs, words=3, max_bits=2)
    kept = stored(groups.where("doc_id = component_id").groupBy("doc_id").count(), "pipeline_kept")
    found = docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi")
    if not kept.where("count > 1").isEmpty():
        found = found.dropDuplicates(["doc_id", "text"])
    return found.select(docs.columns).unionByName(docs.where("doc_id is null"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with the secrets in its text replaced by a mark and its length updated."""
    clean = secret_scan.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the calibrated mix of sources, languages and topics samples.

    The draw goes by the id, so documents without one all stay.
    """
    # Columns go by their place, so that none clashes with those of the mix.
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    at = dict(zip(docs.columns, plain.columns, strict=True))
    model = topics.learn_topics(plain, text=at["text"], lang=at["lang"])
    named = topics.with_topics(plain, model, "topic", "words", at["text"], at["lang"])
    columns = {"source": F.col(at["source"]), "lang": F.col(at["lang"]), "topic": F.col("topic")}
    found = mixing.mix(
        named, columns, jobs.MIX_POWERS, F.col("words"), id=at["doc_id"], share=jobs.MIX_SHARE, keep=plain.columns
    )
    return found.where("sampled").select(plain.columns).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all remaining documents and their places in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
