"""Customer rows of the cell log as whole records: merged over shared contacts, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.cells import current_cells, visible_writes
from ledgerwork.operators.graph import connected_components
from ledgerwork.operators.ordering import sorted_parts, with_next_in_group, with_running_max_in_group
from ledgerwork.plans.cells import APPLY_COMMITTED_CELLS_SQL, PERSONAL_QUALIFIERS
from ledgerwork.sources import versioned
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import run_path, table_root

CONTACTS = ["email", "phone"]  # columns whose shared values show that two rows are one customer


def _visible(spark: SparkSession, data_dir: str) -> DataFrame:
    return visible_writes(read_table(spark, data_dir, "cell_log"), read_table(spark, data_dir, "cell_txns"))


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows that share an email or a phone number, keeping the newest value of every column.

    Every row with a contact is linked to the smallest row that has it too, so a
    value shared by many rows gives one link a row, not one a pair. The merged
    records and the list of which customer each row belongs to are written as
    new versions and published together.
    """
    path = run_path(spark, "merge_customers")
    current_cells(_visible(spark, data_dir)).write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    held = cells.where(F.col("qualifier").isin(CONTACTS) & (F.col("value") != "")).select("qualifier", "value", "row_key").distinct()
    held.groupBy("qualifier", "value").agg(F.min("row_key").alias("first")).write.parquet(f"{path}/contacts")
    links = held.join(spark.read.parquet(f"{path}/contacts"), ["qualifier", "value"]).select("row_key", "first")
    found = connected_components(cells.select(F.col("row_key").alias("node")).distinct(), links, "row_key", "first")
    root = table_root(spark, "customers", data_dir)
    members = versioned.write_version(found.select(F.col("node").alias("row_key"), F.col("component").alias("customer")), f"{root}/members")
    belongs = spark.read.parquet(members)
    sizes = belongs.groupBy("customer").agg(F.count(F.lit(1)).alias("rows"))
    # The newest cell wins, then the greatest value (NULL lowest), then the smallest row.
    newest = F.max(F.struct("version", "value")).alias("w")
    per_row = cells.join(belongs, "row_key")
    best = per_row.groupBy("customer", "family", "qualifier").agg(newest)
    source = per_row.groupBy("customer", "family", "qualifier", "version", "value").agg(F.min("row_key").alias("source_row"))
    won = best.select("customer", "family", "qualifier", "w.version", "w.value").alias("b").join(
        source.alias("s"),
        F.expr("b.customer = s.customer AND b.family = s.family AND b.qualifier = s.qualifier AND b.version = s.version AND b.value <=> s.value"),
    ).select("b.*", "s.source_row")
    merged = won.join(sizes, "customer").select("customer", "rows", "family", "qualifier", "version", "value", "source_row")
    table = versioned.write_version(merged, f"{root}/records")
    versioned.commit(spark, root, {"members": members, "records": table})
    return spark.read.parquet(table)


MERGE_CUSTOMERS_SQL = f"""
WITH RECURSIVE c AS MATERIALIZED ({APPLY_COMMITTED_CELLS_SQL}),
e AS MATERIALIZED (SELECT DISTINCT a.row_key AS a, b.row_key AS b FROM c a JOIN c b
      ON a.qualifier = b.qualifier AND a.value = b.value AND a.qualifier IN ('email', 'phone') AND a.value <> ''),
reach(node, other) AS (SELECT DISTINCT row_key, row_key FROM c UNION SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a),
m AS (SELECT node AS row_key, min(other) AS customer FROM reach GROUP BY 1)
SELECT customer, (SELECT count(*) FROM m x WHERE x.customer = y.customer) AS rows, family, qualifier, version, value, row_key AS source_row
FROM (SELECT m.customer, c.* FROM c JOIN m ON c.row_key = m.row_key
      QUALIFY row_number() OVER (PARTITION BY customer, family, qualifier
                                 ORDER BY version DESC, value DESC NULLS LAST, c.row_key) = 1) y
"""


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that a row's personal columns have had, with the versions between which it held.

    For each column the value at a version is that of its newest write so far:
    a running maximum of the versions at which it was written, over a sort that
    lets a row with very many writes span many tasks. Versions that change
    nothing are left out.
    """
    writes = _visible(spark, data_dir).where((F.col("family") == "personal") & F.col("qualifier").isin(PERSONAL_QUALIFIERS))
    written = [F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(q) for q in PERSONAL_QUALIFIERS]
    states = sorted_parts(writes.groupBy("row_key", "version").agg(*written), ["row_key", "version"], "part")
    befores = [f"before_{q}" for q in PERSONAL_QUALIFIERS]
    states = with_running_max_in_group(states, ["row_key"], ["version"], PERSONAL_QUALIFIERS, befores, "part")
    now = F.struct(*(F.coalesce(q, f"before_{q}")["value"].alias(q) for q in PERSONAL_QUALIFIERS))
    before = F.struct(*(F.col(f"before_{q}")["value"].alias(q) for q in PERSONAL_QUALIFIERS))
    first = F.coalesce(*befores).isNull()
    changed = states.select("part", "row_key", "version", now.alias("now"), before.alias("before"), first.alias("first")).where(
        F.col("first") | ~F.col("now").eqNullSafe(F.col("before"))
    )
    return with_next_in_group(changed, ["row_key"], "version", "valid_to", "part").select(
        "row_key", F.col("version").alias("valid_from"), "valid_to", "now.*"
    )


ROW_HISTORY_SQL = """
WITH w AS (SELECT row_key, version, qualifier, max(value) AS value FROM cell_log c
           WHERE (c.txn_id IS NULL OR c.txn_id IN (SELECT txn_id FROM cell_txns WHERE status = 'committed'))
             AND family = 'personal' AND qualifier IN ('name', 'city', 'status', 'tier', 'birth_year') GROUP BY ALL),
v AS (SELECT DISTINCT row_key, version FROM w),
s AS (SELECT v.row_key, v.version,
             arg_max(struct_pack(x := w.value), w.version) FILTER (WHERE qualifier = 'name') AS name,
             arg_max(struct_pack(x := w.value), w.version) FILTER (WHERE qualifier = 'city') AS city,
             arg_max(struct_pack(x := w.value), w.version) FILTER (WHERE qualifier = 'status') AS status,
             arg_max(struct_pack(x := w.value), w.version) FILTER (WHERE qualifier = 'tier') AS tier,
             arg_max(struct_pack(x := w.value), w.version) FILTER (WHERE qualifier = 'birth_year') AS birth_year
      FROM v JOIN w ON v.row_key = w.row_key AND w.version <= v.version GROUP BY 1, 2),
t AS (SELECT row_key, version, name.x AS name, city.x AS city, status.x AS status, tier.x AS tier, birth_year.x AS birth_year FROM s),
c AS (SELECT *, row(name, city, status, tier, birth_year) AS now,
             lag(row(name, city, status, tier, birth_year)) OVER (PARTITION BY row_key ORDER BY version) AS before,
             row_number() OVER (PARTITION BY row_key ORDER BY version) AS n FROM t)
SELECT row_key, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to,
       name, city, status, tier, birth_year
FROM c WHERE n = 1 OR now IS DISTINCT FROM before
"""
