"""URL filter: host and path rules first, then a classifier that reads the URL's characters.

The classifier is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled URLs. Everything runs on Spark's own
functions and its machine-learning transformers, so no URL leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small ASCII letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: str) -> Column:
    """What follows the host up to the first ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``rules`` that fits, as ``rule, verdict``; null where none does.

    A rule such as ``example.org/shop/`` fits its host and all subdomains where
    the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngrams(text: Column, sizes: Sequence[int]) -> Column:
    """All stretches of each size in ``text``."""

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.char_length(text) - (n - 1))
        return F.when(F.char_length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))).otherwise(
            F.array().cast("array<string>")
        )

    return F.concat(*(of_size(n) for n in sizes))


def _features(urls: DataFrame, host: str, path: str, sizes: Sequence[int], buckets: int) -> DataFrame:
    """``urls`` with the hashed n-grams of host and path; a mark keeps those of host and path apart."""
    digits_alike = F.regexp_replace(path, "[0-9]+", "0")
    pieces = F.concat(
        ngrams(F.concat(F.lit("^"), F.col(host), F.lit("$")), sizes),
        F.transform(ngrams(digits_alike, sizes), lambda x: F.concat(F.lit("/"), x)),
    )
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="_pieces", outputCol="_features")
    return hashing.transform(urls.withColumn("_pieces", pieces)).drop("_pieces")


class UrlClassifier:
    """A logistic regression that gives the probability that a URL is to be blocked."""

    def __init__(self, model: LogisticRegressionModel, sizes: Sequence[int], buckets: int):
        self.model, self.sizes, self.buckets = model, tuple(sizes), buckets

    @classmethod
    def fit(
        cls, labelled: DataFrame, url: str = "url", label: str = "label", sizes: Sequence[int] = (3, 4, 5),
        buckets: int = 1 << 16, penalty: float = 0.003, rounds: int = 100,
    ) -> UrlClassifier:
        """Learn from the rows of ``labelled`` whose ``label`` is ``allow`` or ``block``; others are left out."""
        rows = labelled.where(F.col(label).isin("allow", "block") & F.col(url).isNotNull()).select(
            host_of(url).alias("host"), path_of(url).alias("path"), (F.col(label) == "block").cast("double").alias("y")
        )
        learner = LogisticRegression(featuresCol="_features", labelCol="y", regParam=penalty, maxIter=rounds)
        return cls(learner.fit(_features(rows, "host", "path", sizes, buckets)), sizes, buckets)

    def score(self, urls: DataFrame, host: str, path: str, name: str) -> DataFrame:
        """``urls`` with the probability of a block as column ``name``."""
        model = self.model.copy().setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
        found = model.transform(_features(urls, host, path, self.sizes, self.buckets))
        return found.withColumn(name, vector_to_array("_probability")[1]).drop("_probability", "_features")


def judge_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Sequence[tuple[str, str]] = (), threshold: float = 0.8,
    id: str = "page_id", url: str = "url",
) -> DataFrame:
    """Allow or block the URL of every row: by the longest fitting rule, else by the classifier.

    Returns ``id, host, path, rule, verdict, score``: the rule that decided
    (null where the classifier did) and the classifier's probability of a
    block, which decides from ``threshold`` on. ``rules`` are pairs of a rule
    and its verdict. A null URL, or one without ``://``, has an empty host and
    path and is judged like any other. Rows repeat as given; other columns are
    ignored; an empty table gives an empty result.
    """
    rows = pages.select(F.col(id).alias("_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = classifier.score(rows, "host", "path", "score").withColumn("_rule", matching_rule("host", "path", rules))
    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select(
        F.col("_id").alias(id), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", learned).alias("verdict"), "score",
    )
