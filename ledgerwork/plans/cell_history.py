"""Jobs about how the cell log came to be what it is, and what of it must be kept.

They read the log with its transactions (``cell_log``, ``cell_txns``) and the
journal of arrivals (``cell_arrivals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.cells import COORDINATE, current_cells, lookup_values
from ledgerwork.operators.ordering import with_running_max_in_group
from ledgerwork.plans.cells import CURRENT_SQL, CUTOFF, stored_index
from ledgerwork.sources import versioned
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import run_path, table_root


def stored_index_lookup(spark: SparkSession, data_dir: str, q: str = "email") -> DataFrame:
    """Look up every value that ``q`` ever held in its stored index, each with the whole matching rows.

    Values since overwritten are the misses, answered by one row without a
    cell. The index is found under its name and built again where the cell log
    has changed since. The requests are written first, so that Spark knows
    their size.
    """
    log = read_table(spark, data_dir, "cell_log")
    path = run_path(spark, "index_requests")
    held = log.where((F.col("qualifier") == q) & F.col("value").isNotNull())
    held.select(F.col("value").alias("sought")).distinct().write.parquet(path)
    return lookup_values(stored_index(spark, data_dir, q), current_cells(log), spark.read.parquet(path))


STORED_INDEX_LOOKUP_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
s AS (SELECT DISTINCT value AS sought FROM cell_log WHERE qualifier = 'email' AND value IS NOT NULL),
m AS (SELECT DISTINCT value, row_key FROM cur WHERE qualifier = 'email')
SELECT s.sought, c.* FROM s LEFT JOIN (m JOIN cur c ON m.row_key = c.row_key) ON m.value = s.sought
"""


def late_cell_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes that arrived after a newer version of their cell, with the newest version at that time.

    Arrivals are sorted over the whole cluster, so a cell with a large share of
    all writes is looked through by many tasks.
    """
    arrivals = read_table(spark, data_dir, "cell_arrivals").select("arrival_id", "arrived_at", *COORDINATE, "version")
    seen = with_running_max_in_group(arrivals, COORDINATE, ["arrived_at", "arrival_id"], "version", "newest_version")
    return seen.where(F.col("newest_version") > F.col("version"))


LATE_CELL_WRITES_SQL = """
SELECT * FROM (
  SELECT arrival_id, arrived_at, row_key, family, qualifier, version,
         max(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY arrived_at, arrival_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_version
  FROM cell_arrivals)
WHERE newest_version > version
"""


def compacted(cells: DataFrame, txns: DataFrame, horizon: int) -> DataFrame:
    """The writes that a reader of version ``horizon`` or later can still need.

    Writes of aborted transactions go. Settled ones, those committed or made
    outside any transaction, become one row per cell and version, and of the
    versions up to ``horizon`` only the newest stays. Writes of transactions
    still open, or unknown, stay as they are. Compacting the result again
    changes nothing.
    """
    columns = [*COORDINATE, "version", "value", "txn_id"]
    written = cells.select(*columns)
    known = written.where(F.col("txn_id").isNotNull()).join(txns.select("txn_id", "status"), "txn_id", "left")
    state = F.coalesce("status", F.lit(""))
    settled = written.where(F.col("txn_id").isNull()).select(*columns[:-1]).unionByName(
        known.where(state == "committed").select(*columns[:-1])
    )
    base = current_cells(settled, as_of=horizon)
    later = settled.where(F.col("version") > horizon).groupBy(*COORDINATE, "version").agg(F.max("value").alias("value"))
    pending = known.where(~state.isin("committed", "aborted")).select(*columns).distinct()
    return base.unionByName(later).withColumn("txn_id", F.lit(None).cast("bigint")).unionByName(pending)


def compact_cell_log(spark: SparkSession, data_dir: str, horizon: int = CUTOFF) -> DataFrame:
    """Compact the cell log into a new version of its own table; the log itself stays."""
    result = compacted(read_table(spark, data_dir, "cell_log"), read_table(spark, data_dir, "cell_txns"), horizon)
    return spark.read.parquet(versioned.write_version(result, table_root(spark, "compact_cell_log", data_dir)))


COMPACT_CELL_LOG_SQL = f"""
WITH l AS (SELECT c.*, CASE WHEN c.txn_id IS NULL OR t.status = 'committed' THEN 'settled'
                            WHEN t.status = 'aborted' THEN 'aborted' ELSE 'pending' END AS state
           FROM cell_log c LEFT JOIN cell_txns t ON c.txn_id = t.txn_id),
s AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM l WHERE state = 'settled' GROUP BY ALL)
SELECT *, NULL::BIGINT AS txn_id FROM s WHERE version > {CUTOFF}
UNION ALL
SELECT *, NULL FROM (SELECT * FROM s WHERE version <= {CUTOFF}
                     QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1)
UNION ALL
SELECT DISTINCT row_key, family, qualifier, version, value, txn_id FROM l WHERE state = 'pending'
"""


def torn_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed transactions whose writes did not all arrive at the same time.

    A write is a cell and version; it was received when it first arrived. Per
    transaction: its writes, when the first were received and how many, and
    when the last was, NULL where one never was.
    """
    write = [*COORDINATE, "version"]
    txns = read_table(spark, data_dir, "cell_txns").where(F.col("status") == "committed").select("txn_id")
    writes = read_table(spark, data_dir, "cell_log").select("txn_id", *write).where(F.col("txn_id").isNotNull()).distinct()
    received = read_table(spark, data_dir, "cell_arrivals").groupBy(*write).agg(F.min("arrived_at").alias("at"))
    timed = writes.join(txns, "txn_id").join(received, write, "left")
    per_time = timed.groupBy("txn_id", "at").agg(F.count(F.lit(1)).alias("n"))
    found = per_time.groupBy("txn_id").agg(
        F.sum("n").alias("writes"),
        F.min(F.when(F.col("at").isNotNull(), F.struct("at", "n"))).alias("first"),
        F.max("at").alias("last"),
        F.count_if(F.col("at").isNull()).alias("missing"),
    )
    return found.where(F.col("first.n") < F.col("writes")).select(
        "txn_id",
        "writes",
        F.col("first.at").alias("first_at"),
        F.col("first.n").alias("first_writes"),
        F.when(F.col("missing") == 0, F.col("last")).alias("complete_at"),
    )


TORN_TRANSACTIONS_SQL = """
WITH w AS (SELECT DISTINCT c.txn_id, row_key, family, qualifier, version FROM cell_log c
           JOIN cell_txns t ON c.txn_id = t.txn_id AND t.status = 'committed'),
a AS (SELECT row_key, family, qualifier, version, min(arrived_at) AS seen FROM cell_arrivals GROUP BY ALL),
j AS (SELECT w.txn_id, a.seen, min(a.seen) OVER (PARTITION BY w.txn_id) AS first_at
      FROM w LEFT JOIN a ON w.row_key = a.row_key AND w.family = a.family AND w.qualifier = a.qualifier AND w.version = a.version)
SELECT txn_id, count(*) AS writes, min(first_at) AS first_at, count(*) FILTER (WHERE seen = first_at) AS first_writes,
       CASE WHEN count(*) = count(seen) THEN max(seen) END AS complete_at
FROM j GROUP BY txn_id HAVING min(first_at) IS NOT NULL AND count(*) FILTER (WHERE seen = first_at) < count(*)
"""
