"""Corpus jobs over the tables ``documents`` and ``embeddings`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.llm import collocations, language, mixing, packing, repeats, secret_scan, sharding, simhash, surrogates, topics, vector_links, vector_search
from ledgerwork.llm.common import stored
from ledgerwork.sources.tables import read_table

# How far the mix moves from the observed shares towards equal ones: 1 keeps them, 0 makes them equal.
MIX_POWERS = {"source": 0.9, "lang": 0.9, "topic": 0.95}
# The mix keeps at least this share of all tokens, however scarce some source, language or topic is.
MIX_SHARE = 0.8


def _in_test_fold(id: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.col(id).cast("string")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    sample = language.reference_excerpts(docs.where(~_in_test_fold()))
    return language.identify(docs, sample).select(
        "doc_id", _in_test_fold().alias("held_out"), "lang_pred", "score"
    )


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of documents it is linked to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the pattern-based ones."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    return found.select(
        "doc_id",
        *(
            F.expr(f"cast(size(filter(secrets, x -> x.kind = '{k}')) as long)").alias(f"n_{k}")
            for k in secret_scan.KINDS
        ),
        F.sha2(joined("filter(secrets, x -> x.kind != 'novel')"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated sampling of the documents towards more even sources, languages and topics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    # Written as bags of words, so that each text is read for its topic once.
    bags = stored(topics.with_bags(docs), "bags")
    named = stored(topics.with_topics(bags, topics.learn_topics(bags), "topic", "words").drop("text"), "topics")
    columns = {name: F.col(name) for name in MIX_POWERS}
    return mixing.mix(named, columns, MIX_POWERS, F.col("words"), share=MIX_SHARE)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token sequences of 2048; ``tokenizer`` defaults to a file in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, data_dir, "documents"), path)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that several documents share, as word ranges of each document."""
    return repeats.repeated_passages(read_table(spark, data_dir, "documents"), words=50)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of 0.98 or more."""
    return vector_links.linked_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with personal data replaced by surrogates made with ``key``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of 2 to 5 words in every language of the documents."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), minimum=100, longest=5, first=2000)
