"""Bounded-memory summaries, each one built-in mergeable sketch aggregate.

Every task reduces its rows to sketches before the shuffle, so a group or an
item that holds a large share of the rows costs no more than any other, and
the same method serves groups of every size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch of m tracked items overstates a count by at most 3.5 N / m.
_SKETCH_ERROR = 3.5


def frequent_items(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose frequency reaches ``support``, with counts within ``error``.

    ``support`` and ``error`` are fractions of the number of items ``N``.
    Every item with a true count of at least ``support * N`` is returned, none
    with less than ``error * N``, and no count is further than ``error * N``
    from the truth. NULLs are not items. Output columns: ``item``, ``count``.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    tracked = 2 ** math.ceil(math.log2(_SKETCH_ERROR / min(error, support - error)))
    found = items.select(F.col(column).cast("string").alias("item")).agg(
        F.expr(f"approx_top_k(item, {math.ceil(2 / support)}, {tracked})").alias("top"), F.count("item").alias("n")
    )
    listed = found.select("n", F.explode("top").alias("t")).select("n", "t.item", "t.count")
    return listed.where(F.col("count") >= F.lit(support) * F.col("n")).select("item", "count")


def distinct_count_by(df: DataFrame, keys: list[str], value: str, precision: int = 14) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``keys``, as ``distinct``.

    A HyperLogLog sketch with ``2 ** precision`` registers has a relative
    standard error of about ``0.8 / sqrt(2 ** precision)``, and small groups
    are counted almost exactly by the same sketch.
    """
    sketch = F.hll_sketch_agg(value, F.lit(precision))
    return df.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("distinct"))
