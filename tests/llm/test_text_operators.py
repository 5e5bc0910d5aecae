"""Text operators against brute force on small made-up rows, odd ones included.

All names, addresses, numbers and credentials below are invented for these tests.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwork.llm import collocations, language, mixing, packing, repeats, secret_scan, sharding, simhash, surrogates, topics

SCHEMA = "doc_id long, text string, lang string, source string, id string, shard string, fingerprint string"
WORDS = [f"w{i}" for i in range(4000)]
PASSAGE = " ".join(WORDS[100:151])
TEXTS = {
    0: None,
    1: "",
    2: " \n\t ",
    3: "One small text, no more.",
    4: "One small text, no more.",
    5: " ".join(WORDS),
    6: " ".join(WORDS[:2000] + ["other"] + WORDS[2001:]),
    7: f"before it {PASSAGE} after it",
    8: f"quite another {PASSAGE} end",
    9: "x" * 5000,
    10: "two  spaces \n \n and more <|endoftext|> ünïcode 漢字",
    11: "again and again " * 200,
    12: "1234 !!",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, "clash", None, "clash") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_is_an_exact_round_trip(docs, nothing, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    want = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in TEXTS.items()}
    pieces = packing.pack(docs, tokenizer, window=64).collect()
    seen = {i: 0 for i in TEXTS}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = want[p.doc_id][p.start : p.start + p.length]
        assert p.start == seen[p.doc_id] and p.doc_tokens == len(want[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids.tobytes())
        seen[p.doc_id] += p.length
    assert seen == {i: len(x) for i, x in want.items()}
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert (p.sequence_id, p.offset) == divmod(at, 64)
        at += p.length
    assert packing.pack(nothing, tokenizer).collect() == []


def test_fingerprint_bits_are_majorities():
    words = "The quick  brown\tfox The quick brown fox jumps".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"The quick  brown\tfox The quick brown fox jumps") % 2**64 == want
    assert simhash.fingerprint(b"One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowd", [4096, 3])
def test_close_fingerprints_are_all_found(spark, crowd):
    random = np.random.default_rng(1)
    base = random.integers(-(2**63), 2**63 - 1, 12)
    flips = [0, 1, 1 << 63, 3, 1 << 40 | 1, 7, 1 << 33 | 1 << 60, 1 << 5 | 1 << 6 | 1 << 50]
    prints = sorted({int(np.int64(b) ^ np.uint64(f).astype("i8")) for b, f in product(base, flips)})
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "f long"), 2, crowd).collect()
    near = {(a, b) for a, b in product(prints, prints) if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert {(min(p), max(p)) for p in found} == near


def test_near_duplicates_of_odd_rows(docs, nothing):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs.unionByName(docs)).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[3] == groups[4] == 3 and groups[5] == groups[6] == 5
    assert groups[9] == 9
    assert simhash.near_duplicates(nothing).collect() == []


def test_languages_of_held_out_sentences(spark, docs, nothing):
    # Sentences written for this test.
    known = {
        "en": "the weather was good and they walked along the river with their children before the evening came",
        "de": "das wetter war schön und sie gingen mit ihren kindern am fluss entlang bevor der abend kam",
    }
    labelled = spark.createDataFrame([(t, k) for k, t in known.items()] + [(None, "en"), ("text", None)], "text string, lang string")
    sample = language.reference_excerpts(labelled)
    assert set(sample) == {"en", "de"}
    asked = spark.createDataFrame(
        [(1, "They walked with the children."), (2, "Der Abend war schön."), (3, None), (4, "12 + 3!"), (5, "")], "doc_id long, text string"
    )
    found = {r.doc_id: r for r in language.identify(asked, sample).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(docs, sample).count() == len(TEXTS)
    assert language.identify(nothing, sample).collect() == []
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_languages_with_many_letters_stay_apart(spark):
    # Made-up languages: each draws its words from 400 letters of its own.
    random = np.random.default_rng(3)

    def text(first: int, size: int) -> str:
        return "".join(map(chr, random.integers(first, first + 400, size)))

    sample = {"one": (text(0x4E00, 4000),), "two": (text(0x6E00, 4000),)}
    rows = [(i, text((0x4E00, 0x6E00)[i % 2], 6)) for i in range(60)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), sample).collect()
    assert all(r.lang_pred == ("one", "two")[r.doc_id % 2] for r in found)


def test_secrets_and_their_surroundings(spark, docs, nothing):
    # Invented credentials.
    key, random = "AKIA" + "Q7" * 8, "q8Zk3vX0pLw7Ty5RbN2m"
    rows = [
        (1, f"é password = 'hunter22' then {key}, token: ab and {'0af1' * 6}"),
        (2, f"Signing key of the session: {random}."),
        (3, f"{random} stands alone, and the private key_name_identifier_2 is a name"),
        (4, None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(table).collect()}
    text = rows[0][1]
    at = text.index(key)
    assert found[1] == [("assign", 2, 22), ("access", at, at + 20), ("hex", len(text) - 24, len(text))]
    assert [k for k, _, _ in found[2]] == ["novel"] and found[3] == [] and found[4] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact(table).collect()}
    assert clean[1] == "é [secret]' then [secret], token: ab and [secret]" and clean[3] == rows[2][1] and clean[4] is None
    assert secret_scan.find_secrets(docs).count() == len(TEXTS) and secret_scan.find_secrets(nothing).collect() == []


def test_secrets_in_other_notations_and_printed_twice(spark):
    # Invented credentials.
    random, other = "q8Zk3vX0pLw7Ty5RbN2m", "Hd4sW9cJx1Ge6UoKf8Va"
    texts = [
        f"<password>{random}</password>",
        f"'secret' => '{random}'",
        f"token {random}",
        f"secret session_identifier_1 {random}",
        f"private_key={random}",
        f"session {random}, again session {random}",
        f"token {other} {'and so on ' * 24}token {other}",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact(table).collect()}
    assert clean == {i: t.replace(random, "[secret]").replace(other, "[secret]") for i, t in enumerate(texts)}


def test_mix_meets_its_targets(spark, docs, nothing):
    rows = [(i, "w " * (1 + i % 7), "ab"[i % 5 == 0], "xyz"[i % 3]) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    columns = {"source": F.col("source"), "lang": F.col("lang")}
    found = mixing.mix(table, columns, {"source": 0.0, "lang": 1.0}).toPandas()
    expected = (found.tokens * found.probability).groupby(found.source).sum()
    assert abs(expected["a"] / expected.sum() - 0.5) < 0.002 and found.probability.max() == pytest.approx(1)
    drawn = found[found.sampled].groupby("source").tokens.sum()
    assert abs(drawn["a"] / drawn.sum() - 0.5) < 0.05
    odd = mixing.mix(docs, columns | {"topic": F.length("text")}, {"source": 1.0, "lang": 1.0, "topic": 1.0}).collect()
    assert len(odd) == len(TEXTS) and all(r.sampled for r in odd if r.doc_id < 3)
    assert mixing.mix(nothing, columns, {"source": 1.0, "lang": 1.0}).collect() == []


def test_repeated_passages_equal_brute_force(docs, nothing):
    words = {i: (t or "").split() for i, t in TEXTS.items()}
    places: dict[tuple, set] = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            places.setdefault(tuple(w[k : k + 50]), set()).add(i)
    covered = {
        (i, k + j) for i, w in words.items() for k in range(len(w) - 49) if len(places[tuple(w[k : k + 50])]) > 1 for j in range(50)
    }
    found = repeats.repeated_passages(docs.unionByName(docs)).collect()
    assert {(r.doc_id, j) for r in found for j in range(r.start, r.end)} == covered
    assert {r.doc_id for r in found} == {5, 6, 7, 8}
    assert repeats.repeated_passages(nothing).collect() == []


@pytest.mark.parametrize("often", [1, 2])
def test_repeats_of_one_document_may_fill_several_partitions(spark, often):
    # Key 5 occurs 4000 times in document `often` and once in the other one.
    rows = [(5, often, at) for at in range(4000)] + [(5, 3 - often, 0), (6, 1, 1), (6, 1, 2)]
    found = repeats._shared(spark.createDataFrame(rows, "key long, id long, at long"), "test_repeats").collect()
    assert sorted(map(tuple, found)) == sorted((id, at) for key, id, at in rows if key == 5)


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, nothing):
    rows = [(i, f"text {i}" if i % 3 else f"copy {i % 60}") for i in range(3000)] + [(i, "hot") for i in range(3000, 4500)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 16).toPandas()
    sizes = found.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and len(sizes) == 16
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    text = found.doc_id.map(dict(rows))
    spread = found.groupby(text).shard.nunique()
    assert spread["hot"] <= 12 and spread.drop("hot").mean() < 1.2
    odd = sharding.balanced_shards(docs.unionByName(docs), 4).toPandas()
    assert len(odd) == 2 * len(TEXTS) and set(odd[odd.doc_id < 2]["size"]) == {1}
    assert sharding.balanced_shards(nothing, 4).collect() == []


def test_surrogates_keep_kind_and_identity(spark, docs, nothing):
    # Invented people and numbers.
    rows = [
        (1, "Mail ann.b7@post.example.org, card 4111 1111 1111 1111, from 10.20.30.40."),
        (2, "Mrs. Ann Brown met Mr. Green; ann.b7@post.example.org"),
        (3, "Nothing to hide in 2024, on page 12."),
        (4, None),
    ]
    found = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert [found[i].n_replaced for i in range(1, 5)] == [3, 3, 0, 0] and found[3].text == rows[2][1]
    for value in ("ann.b7@post", "1111 1111", "10.20.30.40", "Brown", "Green"):
        assert all(value not in (r.text or "") for r in found.values())
    mail = found[1].text.split()[1].rstrip(",")
    assert found[2].text.endswith(mail) and mail.endswith(".org") and found[2].text.startswith("Mrs. ")
    card = [int(c) for c in found[1].text.split("card ")[1][:19] if c.isdigit()]
    assert sum(c if i % 2 == 0 else sum(divmod(2 * c, 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    assert surrogates.with_surrogates(docs, "k").count() == len(TEXTS)
    assert surrogates.with_surrogates(nothing, "k").collect() == []


def test_personal_data_is_found_as_by_each_pattern_tried_everywhere(spark):
    values = ["a.b@mail.example", "10.1.2.33", "+44 20 7946 0958", "(020) 7946 0958", "123-45-6789", "4000 1234 5678 9010"]
    values += ["555 123 4567", "020 7946 0958", "Mr Adam Smith", "Frau von Berg", "Monsieur Paul", "господин Иванов", "@", "+", "7", "Mr", "plain"]
    around = ["", " ", "x", "5", ".", "-", "+", "(", "é", "@"]
    rows = [(None,), ("",), *((f"{a}{v}{b} {w}",) for v, w in zip(values, values[1:] + values[:1]) for a, b in product(around, around))]
    texts = spark.createDataFrame(rows, "text string")
    kinds = ["_MAIL", "_NETWORK", "_PHONE", "_SOCIAL", "_CARD", "_GROUPED", "_NAME"]
    everywhere = "|".join(getattr(surrogates, k) for k in kinds)
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (surrogates.PATTERN, everywhere)]
    assert texts.where(~found[0].eqNullSafe(found[1])).isEmpty()
    replaced = surrogates.with_surrogates(texts, "k")
    # Texts without an at sign are not searched for mail addresses.
    assert "Contains(" in replaced._jdf.queryExecution().optimizedPlan().toString()
    counts = texts.select(F.greatest(F.size(found[1]), F.lit(0)).alias("n")).groupBy("n").count().collect()
    assert sorted(counts) == sorted(replaced.groupBy("n_replaced").count().collect())


def test_surrogates_are_equal_for_other_spellings(spark):
    # Invented people and numbers.
    values = ["Mr. John Smith", "Mr. Smith", "Mr Smith", "Mr Jack Smith", "(555) 123-4567", "(555)1234567", "+1 (555) 123 4567"]
    found = surrogates.distinct_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "k").collect()
    new = {r.value: r.surrogate for r in found}
    family = new["Mr Smith"].split()[-1]
    assert family != "Smith" and new["Mr. Smith"] == f"Mr. {family}"
    assert new["Mr. John Smith"].endswith(f" {family}") and new["Mr Jack Smith"].endswith(f" {family}")
    assert new["Mr. John Smith"].split()[1] != new["Mr Jack Smith"].split()[1]
    digits = {"".join(c for c in new[v] if c.isdigit())[-10:] for v in values[4:]}
    assert len(digits) == 1 and "5551234567" not in digits and new["+1 (555) 123 4567"].startswith("+1 (")


def test_whole_names_and_plain_phone_numbers_are_replaced(spark):
    # Invented people and numbers.
    texts = {
        "Call 555-123-4567 or 1.555.123.4568, not on 01.02.2024.": ("Call ", ", not on 01.02.2024.", 2),
        "Then Mr John F. Kennedy spoke.": ("Then Mr ", " spoke.", 1),
        "Then Mrs Ann Mary Brown spoke.": ("Then Mrs ", " spoke.", 1),
        "Then Ms Smith-Jones, Mr. O'Brien and Herr Ludwig van Beethoven spoke.": ("Then Ms ", " spoke.", 3),
    }
    found = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    for r in found:
        start, end, count = list(texts.values())[r.doc_id]
        assert r.text.startswith(start) and r.text.endswith(end) and r.n_replaced == count
    text = " ".join(r.text for r in found)
    hidden = "123 4567 4568 John F. Kennedy Ann Mary Brown Smith Jones Brien Ludwig Beethoven".split()
    assert not [x for x in hidden if x in text]


def test_surrogates_grow_where_their_format_is_used_up(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    every = spark.createDataFrame([(f"{a}@{b}.example",) for a in letters for b in letters], "value string")
    found = surrogates.distinct_surrogates(every, "k").toPandas()
    assert len(found) == found.surrogate.nunique() == 26 * 26 and not set(found.surrogate) & set(found.value)


def test_surrogates_never_collide(spark):
    values = spark.range(400).select(F.format_string("%03d-%02d-%04d", F.col("id") % 4, F.col("id") % 10, F.col("id")).alias("value"))
    few = values.unionByName(spark.range(3000).select(F.format_string("Mr. A%s", F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("value")))
    found = surrogates.distinct_surrogates(few, "k").toPandas()
    assert len(found) == 3400 and found.surrogate.nunique() == 3400 and not set(found.surrogate) & set(found.value)


def test_close_fingerprints_meet_without_a_broadcast(spark, tmp_path):
    # The variants are many times the fingerprints, however small these look to the planner.
    spark.createDataFrame([(0b1,), (0b111,), (-1,)], "f long").write.parquet(str(tmp_path / "prints"))
    pairs = simhash.close_pairs(spark.read.parquet(str(tmp_path / "prints")))
    assert {tuple(sorted(r)) for r in pairs.collect()} == {(0b1, 0b111)}
    assert "SortMergeJoin [key" in pairs._jdf.queryExecution().executedPlan().toString()


def test_topics_follow_the_words(spark, docs, nothing):
    # Made-up texts about two things.
    random, words = np.random.default_rng(2), {0: "ship harbour sail captain wind".split(), 1: "oven flour dough baker yeast".split()}
    rows = [(i, " ".join(random.choice(words[i % 2], 12)) + " and the") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    found = topics.with_topics(table, topics.learn_topics(table, topics=2), "topic", "words").collect()
    assert {r.words for r in found} == {14}
    assert len({(r.doc_id % 2, r.topic) for r in found}) == 2 == len({r.topic for r in found})
    model = topics.learn_topics(docs)
    odd = {r.doc_id: r for r in topics.with_topics(docs, model, "topic", "words").collect()}
    assert all((odd[i].topic, odd[i].words) == ("none", 0) for i in (0, 1, 2)) and odd[5].words == 4000
    assert topics.with_topics(nothing, topics.learn_topics(nothing), "topic", "words").collect() == []


def test_topics_are_learned_from_every_text(spark):
    # Made-up texts: the words that tell the two topics apart stand late in them.
    rows = [("en", "same start " * 300 + f"{'ship' if i % 2 else 'oven'} w{i}") for i in range(1500)]
    table = spark.createDataFrame([*rows, *rows[:500]], "lang string, text string").repartition(5)
    model, at = topics.learn_topics(table, topics=2), zlib.crc32(b"ship") % 1024
    bags = {frozenset(Counter(zlib.crc32(w.encode()) % 1024 for w in text.split()).items()) for _, text in rows}
    assert model.weights[0, at] == pytest.approx(np.log((len(bags) + 1) / (sum(at in dict(b) for b in bags) + 1)))
    again = topics.learn_topics(topics.with_bags(table.repartition(3)), topics=2)
    assert (again.centres == model.centres).all()


def test_packing_takes_very_long_white_space(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    for text in ("a" + " " * 1_100_000 + "b", "\n" * 1_100_000):
        assert packing.token_ids(vocabulary, text) == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def test_surrogates_of_very_long_names_and_addresses(spark):
    # Made-up entities with very many parts, and columns named like those that the operator makes.
    texts = ["a@" + "bc." * 100_000 + "org", "Mr. " + "-".join(["Abel"] * 100_000), "Mr. Abel Brown"]
    rows = [(i, t, i, "x", "y") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row long, found string, c1 string")
    found = {r.doc_id: r for r in surrogates.with_surrogates(table, "key").collect()}
    assert all(found[i].n_replaced == 1 and found[i].text != texts[i] and found[i].row == i for i in range(3))
    assert found[0].text.endswith(".org") and (found[2].found, found[2].c1) == ("x", "y")


def test_documents_that_share_an_id_stay_apart(spark):
    rows = [(1, "one text of some words"), (1, "quite another text than that"), (2, "quite another text than that"), (3, None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 3)]


def test_collocations_equal_brute_force(spark, docs, nothing):
    random = np.random.default_rng(4)
    rows = [("en" if i % 3 else None, " ".join(random.choice(list("abcdeF,.;"), 40)).replace(" ,", ",")) for i in range(60)]
    rows += [("en", None), ("en", ""), ("en", " \t . \n"), ("en", "ä é " * 50), ("de", "x\x0by z" * 9)]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, of in counts.items():
        whole = {p: a for p, a in of.items() if a >= 8 and len(p) > 1}
        inside = {p[i:j] for p, a in whole.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= of[p[i:j]]}
        scored = []
        for p in set(whole) - inside:
            score, k = min((1000 * of[p] * sizes[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:30], 1)]
    found = collocations.collocations(table, minimum=8, longest=4, first=30, shard=200).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert collocations.collocations(docs, minimum=2).count() > 0 and collocations.collocations(nothing).collect() == []


def test_bags_count_every_word_of_every_text():
    import zlib
    from collections import Counter

    from ledgerwork.llm.topics import Bags

    texts = [b"One two  TWO\nthree", None, b"", "zw\u00f6lf zw\u00f6lf one".encode()]
    bags = Bags.of_texts(texts)
    want = [sorted(Counter(zlib.crc32(w) % 1024 for w in (t or b"").lower().split()).items()) for t in texts]
    assert list(zip(bags.buckets.tolist(), bags.counts.tolist())) == [x for bag in want for x in bag]
    assert bags.sizes.tolist() == [len(bag) for bag in want] and Bags.of_texts([]).sizes.tolist() == []
