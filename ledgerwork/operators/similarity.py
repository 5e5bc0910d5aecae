"""Item-to-item similarity from ratings: a sparse product of the rating table with itself.

Two movies are alike when the same users rate both alike: the similarity is
the cosine of their rating columns. Every user contributes one product per
pair of their movies, summed by pair. The movies are numbered and cut into
blocks, and every two blocks make a tile, to which users send only their
ratings of these two blocks. A tile's task adds up the products in place, so
that each pair of movies leaves it once, however many users rated both. Busy
users and busy movies are spread over many tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.operators.ordering import with_row_number

PART = 2048  # movies in a block; at most 4096
_PRODUCTS = 1 << 20  # added up at once
_ROWS = 1 << 16  # returned at once
_RATINGS_PER_TASK = 100_000  # each stands for as many offers as its movie has neighbours
_MILLION = 1_000_000


def numbered_movies(ratings: DataFrame) -> DataFrame:
    """``movie_id, size, number``: the sum of each movie's squared ratings, and its place from 0 in order of the ids."""
    square = (F.col("rating") * F.col("rating")).cast("bigint")
    sizes = ratings.groupBy("movie_id").agg(F.sum(square).alias("size"))
    return with_row_number(sizes, [F.asc("movie_id")], "number").withColumn("number", F.col("number") - 1)


def in_parts(ratings: DataFrame, part: int = PART, movies: DataFrame | None = None) -> DataFrame:
    """``user_id, rating, number, size`` of all ratings, and the ``own`` block of ``part`` movies of each."""
    movies = numbered_movies(ratings) if movies is None else movies
    return ratings.join(movies, "movie_id").select(
        "user_id", "rating", "number", "size", F.expr(f"number div {int(part)}").alias("own")
    )


class _Tile:
    """The summed products of the ratings of two blocks of movies."""

    def __init__(self, part: int):
        self.part = part
        self.dots, self.common = np.zeros(part * part, "int64"), np.zeros(part * part, "int64")
        self.sizes = np.zeros((2, part))

    def add(self, left: pa.ListArray, right: pa.ListArray) -> None:
        """Add the products of every two entries in the same row."""
        counts = [np.diff(x.offsets.to_numpy()) for x in (left, right)]
        entries = [x.flatten().to_numpy() for x in (left, right)]
        places = [x >> 8 & 4095 for x in entries]
        for sizes, place, x in zip(self.sizes, places, entries, strict=True):
            sizes[place] = x >> 20
        rated = [x & 255 for x in entries]
        ends = [np.append(0, np.cumsum(n)) for n in counts]
        slices = np.cumsum(counts[0] * counts[1]) // _PRODUCTS
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(slices)]
        for start, stop in zip(cuts, cuts[1:]):
            a = np.arange(ends[0][start], ends[0][stop])
            partners = np.repeat(counts[1][start:stop], counts[0][start:stop])
            before = np.cumsum(partners) - partners
            shift = np.repeat(ends[1][start:stop], counts[0][start:stop]) - before
            a, b = np.repeat(a, partners), np.arange(partners.sum()) + np.repeat(shift, partners)
            cells = places[0][a] * self.part + places[1][b]
            np.add.at(self.dots, cells, rated[0][a] * rated[1][b])
            np.add.at(self.common, cells, 1)

    def pairs(self, i: int, j: int, k: int | None) -> Iterator[pa.RecordBatch]:
        cells = np.flatnonzero(self.common)
        a, b = np.divmod(cells, self.part)
        if i == j:
            cells, a, b = (x[a < b] for x in (cells, a, b))
        alike = self.dots[cells] / np.sqrt(self.sizes[0][a] * self.sizes[1][b])
        if k is not None:
            near = _among_nearest(a, alike, k) | _among_nearest(b, alike, k)
            cells, a, b, alike = (x[near] for x in (cells, a, b, alike))
        columns = [a + i * self.part, b + j * self.part, self.dots[cells], self.common[cells], alike]
        found = pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "dot", "common", "similarity"])
        for start in range(0, len(cells), _ROWS):
            yield found.slice(start, _ROWS)


def _among_nearest(movie: np.ndarray, alike: np.ndarray, k: int) -> np.ndarray:
    """Which pairs can be among the ``k`` most similar of their movie, once similarities are rounded to 6 decimals."""
    order = np.lexsort((-alike, movie))
    sorted_movies = movie[order]
    last = order[np.arange(len(order)) - np.searchsorted(sorted_movies, sorted_movies) == k - 1]
    least = np.full(movie.max(initial=0) + 1, -np.inf)
    least[movie[last]] = alike[last] - 2 / _MILLION
    return alike >= least[movie]


def numbered_pairs(cut: DataFrame, part: int = PART, k: int | None = None) -> DataFrame:
    """``a, b, dot, common, similarity`` of every two movie numbers (``a < b``) that a user rated both.

    ``cut`` comes from ``in_parts`` with the same ``part``; its ratings are
    whole numbers from 0 to 255. With ``k``, pairs that are surely not among
    the ``k`` most similar of either movie are left out.
    """
    place = F.col("number") - F.col("own") * part
    entry = F.col("size") * (1 << 20) + place * 256 + F.col("rating")
    lists = cut.repartition("user_id").groupBy("user_id", "own").agg(F.collect_list(entry).alias("entries"))
    left = lists.select("user_id", F.col("own").alias("i"), F.col("entries").alias("left"))
    right = lists.select("user_id", F.col("own").alias("j"), F.col("entries").alias("right"))
    tiles = left.join(right, "user_id").where("i < j or i = j and size(left) > 1").select("i", "j", "left", "right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tile = None, None
        for batch in batches:
            i, j = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(i) != 0) | (np.diff(j) != 0)) + 1), len(i)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if at != (i[start], j[start]):
                    if tile:
                        yield from tile.pairs(*at, k)
                    at, tile = (i[start], j[start]), _Tile(part)
                tile.add(*(batch.column(c).slice(start, stop - start) for c in (2, 3)))
        if tile:
            yield from tile.pairs(*at, k)

    together = tiles.repartition("i", "j").sortWithinPartitions("i", "j")
    return together.mapInArrow(run, "a long, b long, dot long, common long, similarity double")


def _with_names(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """``pairs`` with the ids of the movies numbered ``a`` and ``b`` as ``movie_a`` and ``movie_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(movies.select(F.col("number").alias(side), F.col("movie_id").alias(f"movie_{side}")), side)
    return pairs


def co_ratings(ratings: DataFrame, part: int = PART, k: int | None = None, movies: DataFrame | None = None) -> DataFrame:
    """``movie_a, movie_b, dot, common, similarity`` of every two movies (``movie_a < movie_b``) that a user rated both.

    ``ratings`` has one row ``user_id, movie_id, rating`` per user and movie.
    ``dot`` sums the products of the two ratings, ``common`` counts the users.
    ``k`` is that of ``numbered_pairs``. Callers that pass ``movies``, from
    ``numbered_movies``, get their numbers ``a`` and ``b`` instead of the ids.
    """
    if movies is not None:
        return numbered_pairs(in_parts(ratings, part, movies), part, k)
    movies = numbered_movies(ratings)
    named = _with_names(co_ratings(ratings, part, k, movies), movies)
    return named.select("movie_a", "movie_b", "dot", "common", "similarity")


def nearest_movies(ratings: DataFrame, k: int, part: int = PART) -> DataFrame:
    """``movie_id, place, neighbour, similarity, common``: the ``k`` most similar movies of every movie.

    Similarities are rounded to 6 decimals first; ties go to more common
    users, then to the smaller movie id. Movies are ranked by their numbers,
    which are in the order of the ids; only the ``k`` of each get their names.
    """
    movies = numbered_movies(ratings)
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    rounded = co_ratings(ratings, part, k, movies).select(F.inline(both), F.round("similarity", 6).alias("similarity"), "common")
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("common"), F.asc("b"))
    ranked = rounded.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return _with_names(ranked, movies).select(
        F.col("movie_a").alias("movie_id"), "place", F.col("movie_b").alias("neighbour"), "similarity", "common"
    )


def predict(asked: DataFrame, ratings: DataFrame, part: int = PART) -> DataFrame:
    """``user_id, predicted``: what each user would rate the ``movie_id`` in ``asked``, by their ``ratings`` of others.

    ``asked`` names one movie per user that the user has not rated. The
    prediction is the mean of the user's ratings, weighted by the similarity of
    their movies to that one; users without a similar movie are absent.
    """
    movies = numbered_movies(ratings)
    cut = in_parts(ratings, part, movies)
    wanted = asked.join(movies, "movie_id").select("user_id", F.col("number").alias("wanted"))
    known = wanted.join(cut, "user_id").select(
        "user_id", "rating", F.least("wanted", "number").alias("a"), F.greatest("wanted", "number").alias("b")
    )
    return known.join(numbered_pairs(cut, part).select("a", "b", "similarity"), ["a", "b"]).groupBy("user_id").agg(
        (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias("predicted")
    )


def recommend(ratings: DataFrame, neighbours: DataFrame, n: int) -> DataFrame:
    """``user_id, place, movie_id, score``: the ``n`` best movies that each user has not rated.

    A movie scores, over the user's movies that have it as a neighbour, the
    sum of similarity times rating. The sum runs over whole millionths, so it
    does not depend on the order of the rows. A movie's neighbours travel to
    its users as one list of numbers, and are spread into rows where all of a
    user's lists have met.
    """
    named = neighbours.select(F.explode(F.array("movie_id", "neighbour")).alias("movie_id")).distinct()
    movies = with_row_number(named, [F.asc("movie_id")], "number")
    alike = (F.col("similarity").cast("decimal(10,6)") * _MILLION).cast("bigint")
    near = (
        neighbours.join(movies.withColumnRenamed("movie_id", "neighbour"), "neighbour")
        .groupBy("movie_id")
        .agg(F.collect_list(F.col("number") * (1 << 20) + alike).alias("near"))
    )
    # The movie itself goes first, without a similarity: it marks what the user has rated.
    offers = movies.join(near, "movie_id", "left").select(
        "movie_id", F.concat(F.array(F.col("number") * (1 << 20)), F.coalesce("near", F.array().cast("array<bigint>"))).alias("offers")
    )
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // _RATINGS_PER_TASK))
    lists = ratings.join(offers, "movie_id").select("user_id", "rating", "offers").repartition(tasks, "user_id")
    offered = lists.select("user_id", "rating", F.posexplode("offers").alias("at", "offer"))
    scored = offered.groupBy("user_id", F.shiftright("offer", 20).alias("number")).agg(
        F.sum(F.col("offer").bitwiseAND((1 << 20) - 1) * F.col("rating")).alias("exact"), F.min("at").alias("first")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("exact"), F.asc("number"))
    best = scored.where(F.col("first") > 0).withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    return best.join(movies, "number").select("user_id", "place", "movie_id", (F.col("exact") / _MILLION).alias("score"))
