"""Hard negatives against brute force, and the URL filter's rules and held-out verdicts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerwork.llm.hard_negatives import hard_negatives
from ledgerwork.llm.url_filter import UrlClassifier, judge_urls

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(8)
    x = random.normal(size=(400, 6)).astype("float32")
    x[50:90] = x[7]  # many ties
    rows = [(i, v.tolist(), int(random.integers(3)), None) for i, v in enumerate(x)]
    odd = [(400, None, 1, None), (401, [1.0] * 6, None, None), (402, [float("nan")] * 6, 1, None), (403, [None] * 6, 1, None), (None, [1.0] * 6, 1, None)]
    table = spark.createDataFrame(rows + odd + rows[:5], VECTORS).repartition(3)
    whole, label, ids = np.floor(x.astype("f8") * 256).astype("i8"), np.array([r[2] for r in rows]), np.arange(400)
    want = []
    for a in range(0, 400, 10):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if label[j] == label[a] and j != a][:3]:
            near = [j for j in order if label[j] != label[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:4]
            want += [(a, int(p), n, int(j), int(score[p]), int(score[j])) for n, j in enumerate(near, 1)]
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, k=4, block=64, share=100)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_rules_come_before_the_classifier(spark):
    # Made-up URLs: the classifier learns that poker is to be blocked.
    seen = [(f"https://{w}-{i}.example.net/en/{i}", v) for i in range(12) for w, v in (("poker", "block"), ("museum", "allow"))]
    model = UrlClassifier.fit(spark.createDataFrame(seen + [(None, "block"), ("x", "other")], "url string, label string"))
    rules = [("org/", "allow"), ("poker.org/win/", "block"), ("museum.net/old", "block")]
    urls = {
        "http://www.Poker.org/about?x=1": ("www.poker.org", "/about", "org/", "allow"),
        "http://poker.org/win/now#top": ("poker.org", "/win/now", "poker.org/win/", "block"),
        "https://a.museum.net/older": ("a.museum.net", "/older", "museum.net/old", "block"),
        "https://notmuseum.net/old": ("notmuseum.net", "/old", None, "allow"),
        "https://big-poker.example.net/en/99": ("big-poker.example.net", "/en/99", None, "block"),
        "https://the-museum.example.net/en/99": ("the-museum.example.net", "/en/99", None, "allow"),
        "http://poker.org?next=/win/": ("poker.org", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://museum.net/" + "a" * 20000: ("museum.net", "/" + "a" * 20000, None, None),
    }
    rows = [(i, u, "clash", "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, score string")
    found = {r.page_id: r for r in judge_urls(pages, model, rules, threshold=0.5).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), model, rules).collect() == []
