"""Streaming jobs. Each consumes its source table as a file stream and
publishes the table's current state as its next version; once the whole source has
been consumed that state equals the batch job's result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.cells import CELL_COLUMNS, CELL_SCHEMA, build_index, current_cells
from ledgerwork.operators.ledger import legs
from ledgerwork.operators.positions import position_cells
from ledgerwork.operators.text import count_matching, line_field, word_counts
from ledgerwork.plans.positions import DATED_CELL_SCHEMA, current_position_cells
from ledgerwork.sources.tables import table_path
from ledgerwork.streaming.batches import publish, read_stream, run_batches, stream_home


def _run(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: str,
    reduce_batch: Callable[[DataFrame], DataFrame],
    schema: str,
    fold: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    max_files: int | None = None,
    stateful: bool = False,
) -> DataFrame:
    """Stream ``table`` through ``prepare`` and ``reduce_batch``, and publish the folded state.

    ``stateful`` marks a ``prepare`` that keeps streaming state (such as
    de-duplication), which then lives in RocksDB.
    """
    source = table_path(data_dir, table)
    stream = read_stream(spark, source, max_files)
    if prepare is not None:
        stream = prepare(stream)
    home = stream_home(spark, job, source)
    run_batches(stream, reduce_batch, home, rocksdb_state=stateful)
    return publish(spark, home, schema, fold)


def _sum_by(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold rule of counting tables: per key, the 64-bit sum of each value (0 when empty)."""

    def fold(parts: DataFrame) -> DataFrame:
        sums = [F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(v) for v in values]
        return parts.groupBy(*keys).agg(*sums) if keys else parts.agg(*sums)

    return fold


def word_count_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running token counts over the violation lines stream."""
    return _run(
        spark, data_dir, "violation_lines", "word_count_stream", word_counts,
        "word string, count bigint", _sum_by(["word"], ["count"]), max_files=max_files,
    )


def rating_histogram_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running rating histogram over the rating lines stream."""

    def reduce(batch: DataFrame) -> DataFrame:
        return line_field(batch, "\t", 2, "rating").groupBy("rating").agg(F.count(F.lit(1)).alias("count"))

    return _run(
        spark, data_dir, "rating_lines", "rating_histogram_stream", reduce,
        "rating string, count bigint", _sum_by(["rating"], ["count"]), max_files=max_files,
    )


def line_match_stream(
    spark: SparkSession, data_dir: str, needle: str = "some", max_files: int | None = None
) -> DataFrame:
    """Running count of violation lines containing ``needle`` and of all lines."""
    return _run(
        spark, data_dir, "violation_lines", f"line_match_stream_{needle.encode().hex()}",
        lambda b: count_matching(b, needle),
        "matches bigint, lines bigint", _sum_by([], ["matches", "lines"]), max_files=max_files,
    )


def cell_snapshot_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Current cell table maintained from the cell log stream (newest write wins)."""
    return _run(
        spark, data_dir, "cell_log", "cell_snapshot_stream",
        lambda b: current_cells(b.select(*CELL_COLUMNS)), CELL_SCHEMA, current_cells, max_files=max_files,
    )


def position_stream_upsert(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Position cell table maintained from the position row stream (newest file and line win)."""

    def reduce(batch: DataFrame) -> DataFrame:
        return current_position_cells(position_cells(batch, ["file_date", "line_no"]))

    return _run(
        spark, data_dir, "positions", "position_stream_upsert", reduce,
        DATED_CELL_SCHEMA, current_position_cells, max_files=max_files,
    )


def recon_txn_stream_totals(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-account daily transaction totals kept current from the transaction stream.

    Repeats of a ``txn_id`` are dropped by streaming de-duplication state, so
    a transaction counts once however late or often it arrives.
    """

    def prepare(stream: DataFrame) -> DataFrame:
        return stream.select("txn_id", "acct_id", "value_date", "amount").dropDuplicates(["txn_id"])

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("acct_id", "value_date").agg(
            F.count(F.lit(1)).alias("txns"),
            F.sum("amount").cast("bigint").alias("total"),
            F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        )

    schema = "acct_id bigint, value_date date, txns bigint, total bigint, null_amounts bigint"
    fold = _sum_by(["acct_id", "value_date"], ["txns", "total", "null_amounts"])
    return _run(
        spark, data_dir, "recon_txns", "recon_txn_stream_totals", reduce, schema, fold, prepare, max_files, stateful=True
    )


def transfer_balance_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Account balances kept current from the transfer log stream; each txn applied once."""

    def prepare(stream: DataFrame) -> DataFrame:
        cols = ["txn_id", "from_acct", "to_acct", "amount", "status"]
        return stream.select(*cols).dropDuplicates(["txn_id"])

    def reduce(batch: DataFrame) -> DataFrame:
        moves = legs(batch.where(F.col("status") == "committed"))
        return moves.groupBy("acct").agg(F.sum("change").cast("bigint").alias("delta"))

    return _run(
        spark, data_dir, "transfers", "transfer_balance_stream", reduce,
        "acct bigint, delta bigint", _sum_by(["acct"], ["delta"]), prepare, max_files, stateful=True,
    )


def index_stream(
    spark: SparkSession, data_dir: str, q: str = "email", max_files: int | None = None
) -> DataFrame:
    """The secondary index of qualifier ``q`` kept current while the cell log streams in.

    Each batch keeps the newest write of every ``q`` cell (the qualifier
    filter is applied in the stream); batches fold newest-wins into the
    current ``q`` cells, whose non-NULL values form the index. After the
    whole log it equals the batch-built index.
    """

    def prepare(stream: DataFrame) -> DataFrame:
        return stream.where(F.col("qualifier") == q)

    cells = _run(
        spark, data_dir, "cell_log", f"index_stream_{q.encode().hex()}",
        lambda b: current_cells(b.select(*CELL_COLUMNS)), CELL_SCHEMA, current_cells, prepare, max_files,
    )
    return build_index(cells, q)
