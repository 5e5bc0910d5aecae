"""Jobs over the versioned wide-column cell log (``cell_log``, ``cell_txns``).

Tables written by these jobs are Parquet folders under the job workspace;
every new state goes to a new version folder and never over a folder that
is being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.cells import (
    CELL_COLUMNS,
    COORDINATE,
    CELL_SCHEMA,
    build_index,
    cells_of_rows,
    current_cells,
    diff_snapshots,
    index_of_cells,
    merge_into_current,
    pivot_latest_cells,
    rows_matching,
    visible_writes,
)
from ledgerwork.operators.regions import plan_regions, stage_regions
from ledgerwork.sources import fs, versioned
from ledgerwork.sources.cell_tables import bucket_count, open_current, write_current
from ledgerwork.sources.tables import read_table, table_path
from ledgerwork.sources.workspace import job_path, run_path, source_tag, table_root

PERSONAL_QUALIFIERS = ["name", "city", "status", "tier", "birth_year"]  # columns of a person row
CUTOFF = 1782864000000000  # 2026-07-01 00:00 UTC in epoch microseconds
T1 = 1775001600000000  # 2026-04-01 00:00 UTC
T2 = 1790812800000000  # 2026-10-01 00:00 UTC


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_log")


CURRENT_SQL = """
SELECT row_key, family, qualifier, version, value FROM cell_log
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY version DESC, value DESC NULLS LAST) = 1
"""


def snapshot_scan(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Newest visible value of every cell, optionally as of a version."""
    return current_cells(_log(spark, data_dir), as_of)


SNAPSHOT_SCAN_SQL = CURRENT_SQL


def point_get(spark: SparkSession, data_dir: str, row: str = "row7") -> DataFrame:
    """Current cells of one row; the row-key filter reaches the Parquet scan."""
    return current_cells(_log(spark, data_dir).where(F.col("row_key") == row))


POINT_GET_SQL = f"SELECT * FROM ({CURRENT_SQL}) WHERE row_key = 'row7'"


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ``personal`` cells of each row as named columns."""
    return pivot_latest_cells(_log(spark, data_dir), "personal", PERSONAL_QUALIFIERS)


CELLS_TO_ROWS_SQL = f"""
SELECT row_key,
       max(value) FILTER (WHERE qualifier = 'name') AS name,
       max(value) FILTER (WHERE qualifier = 'city') AS city,
       max(value) FILTER (WHERE qualifier = 'status') AS status,
       max(value) FILTER (WHERE qualifier = 'tier') AS tier,
       max(value) FILTER (WHERE qualifier = 'birth_year') AS birth_year
FROM ({CURRENT_SQL}) WHERE family = 'personal' GROUP BY row_key
"""


def upsert_cells(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Merge the writes from ``cutoff`` on into the table built from earlier writes.

    The base table and the merged table are two versions, each stored
    bucketed by coordinate, so the merge shuffles only the changes. The
    catalog table ``upsert_cells_<source>`` shows the newest merged version.
    """
    log = _log(spark, data_dir).select(*CELL_COLUMNS)
    root = table_root(spark, "upsert_cells", data_dir)
    name = f"upsert_cells_{source_tag(data_dir)}"
    buckets = bucket_count(spark, name)
    earlier = current_cells(log.where(F.col("version") < cutoff))
    base = write_current(earlier, versioned.claim_version(spark, root), buckets)
    merged_path = versioned.claim_version(spark, root)
    merged = write_current(merge_into_current(base, log.where(F.col("version") >= cutoff)), merged_path, buckets)
    open_current(spark, name, merged_path, buckets)
    return merged


UPSERT_CELLS_SQL = CURRENT_SQL


def apply_committed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells from committed transactions and non-transactional writes only."""
    log = _log(spark, data_dir)
    txns = read_table(spark, data_dir, "cell_txns")
    root = table_root(spark, "apply_committed_cells", data_dir)
    return spark.read.parquet(versioned.write_version(current_cells(visible_writes(log, txns)), root))


APPLY_COMMITTED_CELLS_SQL = """
SELECT row_key, family, qualifier, version, value FROM cell_log c
WHERE c.txn_id IS NULL OR c.txn_id IN (SELECT txn_id FROM cell_txns WHERE status = 'committed')
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY version DESC, value DESC NULLS LAST) = 1
"""


def build_index_job(spark: SparkSession, data_dir: str, q: str = "email") -> DataFrame:
    """Secondary index value -> row key for qualifier ``q``, written as the next version of its table.

    The state of the cell log is noted beside the version, so that lookups can
    tell whether the index still answers for it.
    """
    state = fs.state(spark, table_path(data_dir, "cell_log"))
    path = versioned.write_version(index_of_cells(_log(spark, data_dir), q), _index_root(spark, data_dir, q))
    fs.write_text_file(spark, f"{path}/_source", state)
    return spark.read.parquet(path)


def _index_root(spark: SparkSession, data_dir: str, q: str) -> str:
    return table_root(spark, f"index_{q.encode().hex()}", data_dir)


def stored_index(spark: SparkSession, data_dir: str, q: str) -> DataFrame:
    """The written index of ``q``; built first if there is none or the cell log has changed since."""
    path = versioned.latest_path(spark, _index_root(spark, data_dir, q))
    if path and fs.exists(spark, f"{path}/_source"):
        if fs.read_text_file(spark, f"{path}/_source") == fs.state(spark, table_path(data_dir, "cell_log")):
            return spark.read.parquet(path)
    return build_index_job(spark, data_dir, q)


def _index_sql(q: str) -> str:
    return f"""
SELECT DISTINCT qualifier, value, row_key FROM ({CURRENT_SQL})
WHERE qualifier = '{q}' AND value IS NOT NULL
"""


BUILD_INDEX_SQL = _index_sql("email")


def index_lookup(
    spark: SparkSession, data_dir: str, q: str = "email", v: str | Column | None = None
) -> DataFrame:
    """Whole current rows whose current ``q`` cell equals ``v`` exactly.

    Without ``v`` the smallest indexed value is sought. The stored index gives
    the matching row keys. They are written and read back, so Spark knows
    their size and, where they are few, finds their cells without a shuffle
    of the log.
    """
    index = stored_index(spark, data_dir, q)
    if v is None:
        v = index.agg(F.min("value")).scalar()
    path = run_path(spark, "index_lookup")
    rows_matching(index, v).write.parquet(path)
    return current_cells(cells_of_rows(_log(spark, data_dir), spark.read.parquet(path)))


INDEX_LOOKUP_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
     idx AS (SELECT * FROM cur WHERE qualifier = 'email' AND value IS NOT NULL)
SELECT * FROM cur WHERE row_key IN
  (SELECT row_key FROM idx WHERE value = (SELECT min(value) FROM idx))
"""


def indexed_upsert(
    spark: SparkSession, data_dir: str, q: str = "email", cutoff: int = CUTOFF
) -> DataFrame:
    """Merge the writes from ``cutoff`` on and maintain the ``q`` index incrementally.

    The table versions are stored bucketed by coordinate, so the merge
    shuffles only the batch. Only rows whose ``q`` cells were written by the
    batch can change their index entries: their old entries are dropped with
    an anti-join and their new entries rebuilt from the merged table. The
    merged table and the new index are written as new versions and
    published by one commit.
    """
    log = _log(spark, data_dir).select(*CELL_COLUMNS)
    root = table_root(spark, f"indexed_upsert_{q.encode().hex()}", data_dir)
    table_versions, index_root = f"{root}/table", f"{root}/index"
    name = f"indexed_upsert_{q.encode().hex()}_{source_tag(data_dir)}"
    buckets = bucket_count(spark, name)

    base_path = versioned.claim_version(spark, table_versions)
    base = write_current(current_cells(log.where(F.col("version") < cutoff)), base_path, buckets)
    base_index_path = versioned.write_version(build_index(base, q), index_root)
    versioned.commit(spark, root, {"table": base_path, "index": base_index_path})

    changes = log.where(F.col("version") >= cutoff)
    merged_path = versioned.claim_version(spark, table_versions)
    merged = write_current(merge_into_current(base, changes), merged_path, buckets)
    touched = changes.where(F.col("qualifier") == q).select("row_key").distinct()
    kept = spark.read.parquet(base_index_path).join(touched, "row_key", "left_anti")
    fresh = build_index(cells_of_rows(merged.where(F.col("qualifier") == q), touched), q)
    new_index_path = versioned.write_version(kept.unionByName(fresh.select(*kept.columns)), index_root)
    versioned.commit(spark, root, {"table": merged_path, "index": new_index_path})
    open_current(spark, name, merged_path, buckets)
    return spark.read.parquet(new_index_path).select("qualifier", "value", "row_key")


INDEXED_UPSERT_SQL = BUILD_INDEX_SQL


def shared_index_values(spark: SparkSession, data_dir: str, q: str = "phone") -> DataFrame:
    """Indexed values of ``q`` that point to two or more rows, with those rows."""
    index = index_of_cells(_log(spark, data_dir), q)
    grouped = index.groupBy("value").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("row_key")).alias("row_keys")
    )
    return grouped.where(F.col("rows") >= 2)


SHARED_INDEX_VALUES_SQL = f"""
SELECT value, count(*) AS rows, list_sort(list(row_key)) AS row_keys
FROM ({_index_sql("phone")}) GROUP BY value HAVING count(*) >= 2
"""


def shared_index_values_pages(
    spark: SparkSession, data_dir: str, q: str = "phone", page_size: int = 1000
) -> DataFrame:
    """``shared_index_values`` with each value's row keys in pages of at most ``page_size``.

    Values pointing to two or more rows are found by a partially aggregated
    count; their row keys are listed in binary order by the distributed
    paging of ``paged_groups``, so a value shared by very many rows gives
    many bounded rows. Returns ``value, rows, page, first_position, row_keys``.
    """
    from ledgerwork.operators.ordering import paged_groups

    index = index_of_cells(_log(spark, data_dir), q).select("value", "row_key")
    # Written first, so that Spark can split the joins where one value is in very many rows.
    path = run_path(spark, "shared_index_values")
    index.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2).write.parquet(path)
    counts = spark.read.parquet(path)
    shared = index.join(counts.select("value"), "value", "left_semi")
    pages = paged_groups(shared, "value", [F.col("row_key").asc()], ["row_key"], page_size)
    return pages.join(counts, "value").select(
        "value", "rows", "page", "first_position", F.transform("records", lambda r: r["row_key"]).alias("row_keys")
    )


SHARED_INDEX_VALUES_PAGES_SQL = f"""
SELECT value, rows, pos // 1000 AS page, min(pos) AS first_position, list(row_key ORDER BY pos) AS row_keys
FROM (SELECT value, row_key, count(*) OVER (PARTITION BY value) AS rows,
             row_number() OVER (PARTITION BY value ORDER BY row_key) - 1 AS pos
      FROM ({_index_sql("phone")}))
WHERE rows >= 2
GROUP BY value, rows, pos // 1000
"""


def snapshot_diff(spark: SparkSession, data_dir: str, t1: int = T1, t2: int = T2) -> DataFrame:
    """Cells whose current version differs between versions ``t1`` and ``t2``."""
    return diff_snapshots(_log(spark, data_dir), t1, t2)


def _current_as_of(t: int) -> str:
    return f"""
SELECT row_key, family, qualifier, version, value FROM cell_log WHERE version <= {t}
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY version DESC, value DESC NULLS LAST) = 1
"""


SNAPSHOT_DIFF_SQL = f"""
SELECT b.row_key, b.family, b.qualifier, a.version AS old_version, a.value AS old_value,
       b.version AS new_version, b.value AS new_value,
       CASE WHEN a.version IS NULL THEN 'added'
            WHEN a.value IS DISTINCT FROM b.value THEN 'changed' ELSE 'rewritten' END AS change
FROM ({_current_as_of(T2)}) b
LEFT JOIN ({_current_as_of(T1)}) a USING (row_key, family, qualifier)
WHERE a.version IS NULL OR a.version <> b.version
"""


def stage_cells(cells: DataFrame, path: str, files: int | None = None, split_rows: bool = False) -> None:
    """Write cells as load-ready files: disjoint, ordered key ranges, sorted inside.

    Range partitioning samples the keys to cut ``files`` balanced ranges
    (default: one per ~256 MB of input); each partition becomes one file
    sorted by coordinate, newest version first. A row key stays in one file,
    unless ``split_rows`` lets a very large row span several.
    """
    from ledgerwork.operators.sizing import partitions_for

    n = files or partitions_for(cells)
    (
        cells.repartitionByRange(n, *([*COORDINATE, F.col("version").desc()] if split_rows else ["row_key"]))
        .sortWithinPartitions("row_key", "family", "qualifier", F.col("version").desc())
        .write.mode("errorifexists")
        .parquet(path)
    )


def create_empty_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table folder with ``schema`` unless one is already there."""
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def bulk_load(spark: SparkSession, staged: str, table: str) -> None:
    """Append staged cell files to the table. Replaying a load adds only copies,
    which the snapshot rule hides, so a rerun or resumed load is harmless."""
    spark.read.parquet(staged).select(*CELL_COLUMNS).write.mode("append").parquet(table)


def bulk_load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cell log, bulk-load it into an empty table twice, read current cells."""
    root = run_path(spark, "bulk_load_cells")
    staged, table = f"{root}/staged", f"{root}/table"
    stage_cells(_log(spark, data_dir).select(*CELL_COLUMNS), staged, split_rows=True)
    create_empty_table(spark, table, CELL_SCHEMA)
    bulk_load(spark, staged, table)
    bulk_load(spark, staged, table)
    return current_cells(spark.read.schema(CELL_SCHEMA).parquet(table))


BULK_LOAD_CELLS_SQL = CURRENT_SQL


def presplit_cell_load(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Plan at most ``n`` regions of nearly equal size for the cell log and stage it as load files that each fit one."""
    log = _log(spark, data_dir).select(*CELL_COLUMNS)
    regions = plan_regions(log, n)
    stage_regions(log, regions, run_path(spark, "presplit_cell_load"))
    return regions


def approx_distinct_values_per_qualifier(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Per column (family, qualifier): current cells and estimated distinct values."""
    sketch = F.hll_sketch_agg("value", F.lit(precision))
    return current_cells(_log(spark, data_dir)).groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("values"),
    )


EXACT_DISTINCT_VALUES_SQL = f"""
SELECT family, qualifier, count(*) AS cells, count(DISTINCT value) AS values
FROM ({CURRENT_SQL}) GROUP BY family, qualifier
"""


def create_cell_table(
    spark: SparkSession, data_dir: str, name: str = "cells", database: str = "default"
) -> DataFrame:
    """Create the cell table for the families of the cell log, and its index table,
    unless they exist. Returns one row per table: name, kind, families, created.

    Families become partitions of the table, so each family's cells sit in
    their own folders, as column families do in a wide-column store.
    """
    families = sorted(
        r[0] for r in _log(spark, data_dir).select("family").distinct().collect()
    )
    rows = []
    for table, kind, cols, part in [
        (name, "cells", CELL_SCHEMA, "family"),
        (f"{name}_idx", "index", "qualifier string, value string, row_key string", "qualifier"),
    ]:
        full = f"{database}.{table}"
        location = job_path(spark, "tables", database, table)
        marker = f"{location}/_families"
        existed = spark.catalog.tableExists(full) or fs.exists(spark, marker)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet "
            f"PARTITIONED BY ({part}) LOCATION '{location}' "
            f"TBLPROPERTIES ('families' = '{','.join(families)}')"
        )
        if not fs.exists(spark, marker):
            fs.write_text_file(spark, marker, ",".join(families))
        rows.append((full, kind, families, not existed))
    return spark.createDataFrame(rows, "table string, kind string, families array<string>, created boolean")


def cell_version_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep the version history of each column (family, qualifier) is.

    Per column: the number of coordinates, and the average and largest
    number of distinct versions a coordinate holds (replayed writes of the
    same version count once). Sizes retention and compaction. Three
    aggregation levels, each partially aggregated map-side.
    """
    log = _log(spark, data_dir).select("row_key", "family", "qualifier", "version").distinct()
    per_cell = log.groupBy("row_key", "family", "qualifier").agg(F.count(F.lit(1)).alias("versions"))
    return per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("coordinates"),
        F.avg("versions").cast("double").alias("avg_versions"),
        F.max("versions").cast("bigint").alias("max_versions"),
    )


CELL_VERSION_DEPTH_SQL = """
SELECT family, qualifier, count(*) AS coordinates, avg(versions)::DOUBLE AS avg_versions,
       max(versions) AS max_versions
FROM (SELECT row_key, family, qualifier, count(DISTINCT version) AS versions
      FROM cell_log GROUP BY row_key, family, qualifier)
GROUP BY family, qualifier
"""


def index_value_history(
    spark: SparkSession, data_dir: str, q: str = "email", v: str | Column | None = None
) -> DataFrame:
    """Every row that held value ``v`` in its ``q`` cell, and from which version until which.

    Per coordinate (any family, qualifier exactly ``q``) each written version
    holds its value (ties on a version go to the greatest value, NULL
    lowest) until the coordinate's next version. One row per write that set
    ``v``: ``row_key, family, from_version`` and ``until_version`` (NULL
    while it is still current). Without ``v`` the smallest current indexed
    value is traced. Next versions come from a distributed sort, so a
    coordinate with a very long history is not handled by one task.
    """
    from ledgerwork.operators.ordering import with_next_in_group

    log = _log(spark, data_dir).where(F.col("qualifier") == q)
    if v is None:
        v = index_of_cells(log, q).agg(F.min("value")).scalar()
    value = v if isinstance(v, Column) else F.lit(v)
    writes = log.groupBy("row_key", "family", "version").agg(F.max("value").alias("value"))
    timed = with_next_in_group(writes, ["row_key", "family"], "version", "until_version")
    return timed.where(F.col("value") == value).select(
        "row_key", "family", F.col("version").alias("from_version"), "until_version"
    )


INDEX_VALUE_HISTORY_SQL = f"""
WITH w AS (SELECT row_key, family, version, max(value) AS value FROM cell_log
           WHERE qualifier = 'email' GROUP BY row_key, family, version),
t AS (SELECT *, lead(version) OVER (PARTITION BY row_key, family ORDER BY version) AS until_version FROM w)
SELECT row_key, family, version AS from_version, until_version FROM t
WHERE value = (SELECT min(value) FROM ({_index_sql("email")}))
"""


def cell_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cell transactions that ran at the same time and wrote a common cell.

    A transaction (any status) writes the cells its rows in the cell log
    name and runs from ``start_seq`` to ``end_seq`` in ``cell_txns``. One
    row per pair ``txn_a < txn_b`` whose intervals overlap strictly and that
    both wrote at least one coordinate, with the number of such cells. These
    are the write-write conflicts an optimistic transaction manager has to
    resolve; the job reports them and picks no winner. The time-bucketed
    join never compares all writers of a busy cell with each other.
    """
    from ledgerwork.operators.intervals import overlapping_pairs, typical_width
    from ledgerwork.operators.sizing import partitions_for

    writes = _log(spark, data_dir).where(F.col("txn_id").isNotNull()).select("txn_id", *COORDINATE)
    writes = writes.repartition(partitions_for(writes, 8 * 1024 * 1024), "txn_id")
    txns = read_table(spark, data_dir, "cell_txns").select("txn_id", "start_seq", "end_seq")
    uses = writes.join(txns, "txn_id")
    pairs = overlapping_pairs(uses, COORDINATE, typical_width(txns))
    return pairs.select("txn_a", "txn_b", F.col("shared").alias("shared_cells"))


CELL_WRITE_CONFLICTS_SQL = """
WITH u AS (SELECT DISTINCT c.txn_id, t.start_seq, t.end_seq, c.row_key, c.family, c.qualifier
           FROM cell_log c JOIN cell_txns t ON c.txn_id = t.txn_id)
SELECT a.txn_id AS txn_a, b.txn_id AS txn_b, count(*) AS shared_cells
FROM u a JOIN u b ON a.row_key = b.row_key AND a.family = b.family AND a.qualifier = b.qualifier
  AND a.txn_id < b.txn_id AND a.start_seq < b.end_seq AND b.start_seq < a.end_seq
GROUP BY a.txn_id, b.txn_id
"""
