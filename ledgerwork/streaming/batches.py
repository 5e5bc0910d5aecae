"""Exactly-once incremental tables from micro-batches.

Each micro-batch is reduced to a small partial result (token counts, cell
winners, per-account deltas) and written to a fresh attempt folder
``batches/batch_id=<n>/attempt=<id>``. Spark replays a batch with the same
id and the same input after a failure, so every complete attempt of a batch
holds the same rows; readers take exactly one complete attempt per batch
id, which makes replays harmless without deleting anything. The checkpoint
folder records source progress, so a restart resumes after the last
committed batch. After each run the partials of the new batches are folded
into the table's last state with the same associative rule the batches used
(sum, or max for newest-wins), and the result is published as the table's
next version: a plain Parquet folder that any reader can use.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwork.sources import fs, versioned
from ledgerwork.sources.workspace import job_path, source_tag


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Folder layout of incremental tables; a new layout starts new state.
LAYOUT = "v4"


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one streaming job over one source (state survives restarts)."""
    return job_path(spark, "streams", LAYOUT, job, source_tag(source))


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet file or folder, with the schema read from it."""
    schema = spark.read.parquet(source).schema
    path, options = fs.stream_source(spark, source)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_batches(
    stream: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
    home: str,
    name: str | None = None,
    rocksdb_state: bool = False,
) -> None:
    """Run ``stream`` until the available input is consumed.

    ``reduce_batch`` turns one micro-batch into its partial result.
    ``rocksdb_state`` keeps streaming state (such as de-duplication keys) in
    RocksDB, which spills to local disk and checkpoints incrementally,
    instead of executor memory; the setting is applied to this query only.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        reduce_batch(batch).write.mode("errorifexists").parquet(f"{home}/batches/batch_id={batch_id}/attempt={attempt}")

    writer = stream.writeStream
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    if rocksdb_state:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        query = (
            writer.foreachBatch(write_batch)
            .option("checkpointLocation", f"{home}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if rocksdb_state:
            if before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)
    query.awaitTermination()


def committed_attempts(spark: SparkSession, home: str, first: int = 0) -> list[tuple[int, str]]:
    """``(batch_id, folder)`` from batch ``first`` on: one complete attempt per batch id (the first in name order)."""
    found = []
    for name in fs.list_names(spark, f"{home}/batches"):
        batch = int(name.removeprefix("batch_id="))
        if batch < first:
            continue
        for attempt in fs.list_names(spark, f"{home}/batches/{name}"):
            folder = f"{home}/batches/{name}/{attempt}"
            if fs.exists(spark, f"{folder}/_SUCCESS"):
                found.append((batch, folder))
                break
    return sorted(found)


def published(spark: SparkSession, home: str) -> tuple[str | None, int]:
    """The folder of the table's newest version, and the first batch that is not in it."""
    newest = versioned.latest_commit(spark, home)
    return (newest["table"], int(newest["next_batch"])) if newest else (None, 0)


def publish(spark: SparkSession, home: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold the batches since the newest version into it, publish the next version and return it.

    ``fold`` must map partials to partials of the same schema and be
    associative (sums, newest-wins). Without new batches the newest version
    stands. Older versions and batches are left in place and no longer read.
    """
    table, first = published(spark, home)
    newer = committed_attempts(spark, home, first)
    if newer or table is None:
        folders = [folder for _, folder in newer] + ([table] if table else [])
        reader = spark.read.schema(schema)
        parts = reader.parquet(*folders) if folders else spark.createDataFrame([], schema)
        table = versioned.write_version(fold(parts), f"{home}/table")
        following = newer[-1][0] + 1 if newer else first
        versioned.commit(spark, home, {"table": table, "next_batch": str(following)})
    return spark.read.schema(schema).parquet(table)
