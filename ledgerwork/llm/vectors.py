"""Blocks of vectors: many vectors in one row, for array work on pairs of blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A list column as rows of doubles, shorter vectors filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8")
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def bounded_sample(rows: DataFrame, vector: str, id: str, size: int, width: int) -> np.ndarray:
    """At most ``size`` vectors, chosen by a hash of their id."""
    chosen = rows.select(vector, F.xxhash64(id).alias("_h")).orderBy("_h").limit(size).select(vector)
    found = chosen.toArrow().column(0).combine_chunks()
    return matrix(found, width) if len(found) else np.zeros((0, width))


def in_blocks(
    rows: DataFrame, by: list[str], order: list[str], width: int, size: int, weight: str | None = None,
    box: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Gather ``id, vector`` rows that agree in ``by`` into blocks of at most ``size``, in ``order``.

    Rows are dealt out by ranges of ``by``, ``order`` and ``id``, so many rows
    of one value become many blocks in many tasks. Returns ``by``, ``block``,
    ``ids``, ``weights`` and ``vectors`` (packed arrays) and the bounds
    ``low``, ``high`` of what ``box`` makes of the vectors.
    """
    keys = [*by, *order, "id"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    dealt = dealt.select(*by, "id", (F.col(weight) if weight else F.lit(1)).cast("long").alias("weight"), "vector")
    schema = dealt.select(*by).schema
    for name, kind in (("block", "long"), ("ids", "binary"), ("weights", "binary"), ("vectors", "binary")):
        schema = schema.add(name, kind)
    schema = schema.add("low", ArrayType(DoubleType())).add("high", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made = TaskContext.get().partitionId() << 32, 0

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal made
            made += 1
            part = table.combine_chunks()
            vectors = matrix(part["vector"].combine_chunks(), width)
            seen = box(vectors) if box else np.zeros((1, 0))
            columns = [part[c].slice(0, 1).combine_chunks() for c in by]
            packed = [part["id"].to_numpy().astype("<i8"), part["weight"].to_numpy().astype("<i8"), vectors.astype("<f8")]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([first + made]), *(pa.array([x.tobytes()], pa.binary()) for x in packed),
                 pa.array([seen.min(0).tolist()], pa.list_(pa.float64())), pa.array([seen.max(0).tolist()], pa.list_(pa.float64()))],
                [*by, "block", "ids", "weights", "vectors", "low", "high"],
            )

        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]) if waiting is not None else table
            codes = np.zeros(waiting.num_rows - 1, bool)
            for c in by:
                values = waiting[c].combine_chunks().to_numpy(zero_copy_only=False)
                codes |= values[1:] != values[:-1]
            cuts = [0, *(np.flatnonzero(codes) + 1).tolist(), waiting.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                while end - start >= size or (end < waiting.num_rows and end > start):
                    step = min(size, end - start)
                    yield block(waiting.slice(start, step))
                    start += step
            waiting = waiting.slice(start) if start < waiting.num_rows else None
        if waiting is not None and waiting.num_rows:
            yield block(waiting)

    return dealt.mapInArrow(run, schema)
