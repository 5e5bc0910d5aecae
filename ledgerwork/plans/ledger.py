"""Jobs over the transfer ledger (``transfers``, ``balance_cells``)."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwork.operators.graph import connected_components
from ledgerwork.operators.ledger import (
    activity,
    legs,
    audit_zero_sum,
    committed,
    decode_cells,
    encode_cells,
    net_changes,
    overlap_pairs,
    stored_balances,
)
from ledgerwork.operators.overwrites import account_uses, lost_updates
from ledgerwork.operators.sketches import distinct_count_by
from ledgerwork.sources import fs, versioned
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import table_root

log = logging.getLogger(__name__)

SEQ_POINT = 1782864000000000  # 2026-07-01 00:00 UTC on the microsecond sequence clock
BALANCE_SCHEMA = "acct bigint, opening bigint, delta bigint, balance bigint"


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def apply_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change of every account from the committed transfers."""
    return net_changes(committed(_transfers(spark, data_dir)))


def balances_as_of_seq(spark: SparkSession, data_dir: str, seq: int = SEQ_POINT) -> DataFrame:
    """Net change of every account from transfers committed by sequence point ``seq``."""
    return net_changes(committed(_transfers(spark, data_dir), up_to_seq=seq))


def verify_zero_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the balances produced by the transfer log: they must total zero."""
    return audit_zero_sum(apply_transfers(spark, data_dir), "delta")


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed transfers sent and received per account, with totals."""
    return activity(committed(_transfers(spark, data_dir)))


def decode_balance_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary balance cell dump as a typed table."""
    return decode_cells(read_table(spark, data_dir, "balance_cells"))


def encode_balance_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances from the transfer log as binary balance cells."""
    return encode_cells(apply_transfers(spark, data_dir))


def get_or_default_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored balance of every account in the log; absent accounts read 0."""
    t = _transfers(spark, data_dir)
    accounts = (
        t.select(F.col("from_acct").alias("acct"))
        .unionByName(t.select(F.col("to_acct").alias("acct")))
        .distinct()
    )
    stored = stored_balances(read_table(spark, data_dir, "balance_cells")).withColumn(
        "found", F.lit(True)
    )
    joined = accounts.join(stored, "acct", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    return joined.select(
        "acct",
        found.alias("found"),
        F.when(found, F.col("balance")).otherwise(F.lit(0).cast("bigint")).alias("balance"),
    )


def books(transfers: DataFrame, cells: DataFrame) -> DataFrame:
    """Opening balances from the cell dump plus committed transfer deltas.

    One row per account with a committed transfer or a balance cell. Opening
    is 0 without a cell and NULL when the cell's value is unreadable; the
    new balance is NULL whenever the opening is.
    """
    null = F.lit(None).cast("bigint")
    opening = stored_balances(cells).select(
        "acct", F.col("balance").alias("opening"), F.lit(True).alias("has_cell"), F.lit(0).cast("bigint").alias("delta")
    )
    moves = net_changes(committed(transfers)).select(
        "acct", null.alias("opening"), F.lit(False).alias("has_cell"), "delta"
    )
    g = opening.unionByName(moves).groupBy("acct").agg(
        F.max("opening").alias("opening"), F.max("has_cell").alias("has_cell"), F.sum("delta").alias("delta")
    )
    start = F.when(F.col("has_cell"), F.col("opening")).otherwise(F.lit(0).cast("bigint"))
    return g.select(
        "acct",
        start.alias("opening"),
        F.col("delta").cast("bigint").alias("delta"),
        (start + F.col("delta")).cast("bigint").alias("balance"),
    )


def transfer_books_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the committed transfers to the opening balance table and audit them.

    The balance table is created empty if it does not exist yet; the new
    balances are written as its next version; the audit (deltas must total
    zero) is written beside that version and logged.
    """
    root = table_root(spark, "balances", data_dir)
    if not versioned.versions(spark, root):
        versioned.write_version(spark.createDataFrame([], BALANCE_SCHEMA), root)
    result = books(_transfers(spark, data_dir), read_table(spark, data_dir, "balance_cells"))
    path = versioned.write_version(result, root)
    written = spark.read.schema(BALANCE_SCHEMA).parquet(path)
    audit = audit_zero_sum(written, "delta").collect()[0]
    report = {"version": path, "accounts": audit["accounts"], "delta_total": audit["total"], "passed": audit["passed"]}
    fs.write_text_file(spark, f"{path}/_audit.json", json.dumps(report))
    log.info("transfer audit %s", report)
    return written


def conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of logged transfers (any status) that overlapped in time on a shared account.

    The time-bucket width is the 90th percentile of transfer durations, so a
    typical transfer touches one or two buckets.
    """
    from ledgerwork.operators.intervals import typical_width

    t = _transfers(spark, data_dir).select("txn_id", "from_acct", "to_acct", "start_seq", "end_seq")
    return overlap_pairs(t, typical_width(t))


def lost_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account would have lost if overlapping transfers had overwritten each other's balances.

    Committed transfers only. An account whose transfers never overlap has lost 0.
    """
    return lost_updates(account_uses(_transfers(spark, data_dir)))


LOST_UPDATE_AUDIT_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT txn_id, from_acct, to_acct, amount, start_seq, end_seq
                     FROM transfers WHERE status = 'committed'),
u AS (SELECT txn_id, start_seq, end_seq, from_acct AS acct, CASE WHEN from_acct = to_acct THEN 0 ELSE -amount END AS change FROM t
      UNION ALL SELECT txn_id, start_seq, end_seq, to_acct, amount FROM t WHERE from_acct <> to_acct),
n AS (SELECT *, row_number() OVER (PARTITION BY acct ORDER BY end_seq, txn_id) AS i FROM u),
p AS (SELECT a.acct, a.i, a.change, coalesce(max(b.i), 0) AS parent
      FROM n a LEFT JOIN n b ON a.acct = b.acct AND b.i < a.i AND b.end_seq <= a.start_seq GROUP BY ALL),
r AS (SELECT acct, max(i) AS i, 0::HUGEINT AS stored FROM n GROUP BY acct
      UNION ALL SELECT r.acct, p.parent, r.stored + p.change FROM r JOIN p ON r.acct = p.acct AND r.i = p.i)
SELECT acct, delta::BIGINT, stored::BIGINT, (delta - stored)::BIGINT AS lost
FROM r JOIN (SELECT acct, sum(change) AS delta FROM u GROUP BY acct) USING (acct) WHERE i = 0
"""


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into clusters linked by committed transfers, labelled by their smallest account."""
    t = committed(_transfers(spark, data_dir))
    nodes = t.select(F.col("from_acct").alias("node")).unionByName(t.select(F.col("to_acct").alias("node"))).distinct()
    cc = connected_components(nodes, t, "from_acct", "to_acct")
    return cc.select(F.col("node").alias("acct"), "component")


def transfer_hot_accounts(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Accounts in at least ``share`` of all committed transfer legs.

    Per such account: its legs, the volume they move, and both as shares of
    the totals. These are the keys that make per-account work skewed (a
    clearing account, say) and that a job may need to split or salt.
    """
    moves = legs(committed(_transfers(spark, data_dir)))
    per_acct = moves.groupBy("acct").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(F.abs("change")).cast("bigint").alias("volume")
    )
    totals = moves.agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs("change")).alias("v"))
    n = totals.select("n").scalar()
    v = totals.select("v").scalar()
    out = per_acct.select(
        "acct",
        "legs",
        "volume",
        (F.col("legs") / n).cast("double").alias("leg_share"),
        (F.col("volume") / F.nullif(v, F.lit(0))).cast("double").alias("volume_share"),
    )
    return out.where(F.col("leg_share") >= F.lit(share))


def transfer_overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose balance drops below zero as committed transfers complete.

    The balance starts at the stored opening balance (0 without a cell;
    accounts whose cell is unreadable are left out) and moves with each
    committed transfer in ``end_seq`` order (ties by ``txn_id``; a
    self-transfer nets 0). One row per account that goes below zero: the
    opening, the sequence point and transfer after which it first does, the
    lowest balance, and how many of its transfers leave it below zero.
    The opening balance is the first row of an account's running sum, which
    comes from a distributed sort: a clearing account in a large share of
    the transfers is summed by many tasks, and no join gathers it after.
    """
    from ledgerwork.operators.ordering import with_running_sum_in_group

    t = _transfers(spark, data_dir).where(F.col("status") == "committed").select(
        "txn_id", "from_acct", "to_acct", "amount", "end_seq"
    ).distinct()
    moves = t.select(
        "txn_id", "end_seq",
        F.inline(F.array(
            F.struct(F.col("from_acct").alias("acct"), (-F.col("amount")).alias("change")),
            F.struct(F.col("to_acct").alias("acct"), F.col("amount").alias("change")),
        )),
    ).groupBy("acct", "end_seq", "txn_id").agg(F.sum("change").alias("change"))
    null = F.lit(None).cast("bigint")
    stored = stored_balances(read_table(spark, data_dir, "balance_cells")).where(F.col("acct").isNotNull())
    # Null sequence and transfer sort first.
    first = stored.select(
        "acct", null.alias("end_seq"), null.alias("txn_id"), F.col("balance").alias("change"), F.lit(True).alias("opens")
    )
    rows = first.unionByName(moves.withColumn("opens", F.lit(False)))
    running = with_running_sum_in_group(rows, ["acct"], ["end_seq", "txn_id"], "change", "balance")
    below = ~F.col("opens") & (F.col("balance") < 0)
    per_acct = running.groupBy("acct").agg(
        F.coalesce(F.max(F.when(F.col("opens"), F.col("change"))), F.lit(0)).cast("bigint").alias("opening"),
        F.count_if(F.col("opens") & F.col("change").isNull()).alias("_unreadable"),
        F.min(F.when(below, F.struct("end_seq", "txn_id"))).alias("_first"),
        F.min(F.when(~F.col("opens"), F.col("balance"))).cast("bigint").alias("lowest_balance"),
        F.count_if(below).alias("transfers_below_zero"),
    ).where(F.col("_unreadable") == 0)
    return per_acct.where(F.col("transfers_below_zero") > 0).select(
        "acct",
        "opening",
        F.col("_first.end_seq").alias("first_negative_seq"),
        F.col("_first.txn_id").alias("first_negative_txn"),
        "lowest_balance",
        "transfers_below_zero",
    )


def account_statement(spark: SparkSession, data_dir: str, acct: int = 7) -> DataFrame:
    """One account's committed transfers in completion order, with the running balance.

    Each committed transfer touching ``acct`` once (``end_seq`` order, ties by
    ``txn_id``): the counterparty, the change to the account (a
    self-transfer nets 0) and the balance after it, starting from the stored
    opening balance (0 without a cell, NULL when the cell is unreadable).
    The filter on the account reaches the scan; the running balance comes
    from a distributed sort, so a clearing account with a large share of
    the transfers is not summed in one task.
    """
    from ledgerwork.operators.ordering import with_running_sum_in_group

    t = _transfers(spark, data_dir).where(
        (F.col("status") == "committed") & ((F.col("from_acct") == acct) | (F.col("to_acct") == acct))
    ).select("txn_id", "from_acct", "to_acct", "amount", "end_seq").distinct()
    change = F.when(F.col("to_acct") == acct, F.col("amount")).otherwise(F.lit(0)) - F.when(
        F.col("from_acct") == acct, F.col("amount")
    ).otherwise(F.lit(0))
    other = F.when(F.col("from_acct") == acct, F.col("to_acct")).otherwise(F.col("from_acct"))
    moves = t.select(
        F.lit(acct).cast("bigint").alias("acct"), "end_seq", "txn_id", other.alias("counterparty"),
        change.cast("bigint").alias("change"),
    )
    running = with_running_sum_in_group(moves, ["acct"], ["end_seq", "txn_id"], "change", "moved")
    # The account's stored balance: at most one row, so it is broadcast.
    stored = stored_balances(read_table(spark, data_dir, "balance_cells")).where(F.col("acct") == acct)
    opening = stored.select("acct", F.col("balance").alias("opening"), F.lit(True).alias("has_cell"))
    with_open = running.join(F.broadcast(opening), "acct", "left")
    start = F.when(F.coalesce(F.col("has_cell"), F.lit(False)), F.col("opening")).otherwise(F.lit(0).cast("bigint"))
    return with_open.select(
        "acct", "end_seq", "txn_id", "counterparty", "change", (start + F.col("moved")).cast("bigint").alias("balance")
    )


def ledger_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's opening balance, money in and out and closing balance for every day it moved.

    A transfer belongs to the UTC day on which it completed. Transfers are
    summed by account and day first, so that what is carried from day to day
    is at most one row a day, however busy the account. Balances are NULL where
    the stored opening balance cannot be read.
    """
    t = _transfers(spark, data_dir).where(F.col("status") == "committed").select(
        "txn_id", "from_acct", "to_acct", "amount", F.expr("date_from_unix_date(cast(end_seq div 86400000000 as int))").alias("day")
    ).distinct()
    none = F.lit(0).cast("bigint")
    once = F.when(F.col("from_acct") == F.col("to_acct"), 0).otherwise(1)
    sides = F.array(
        F.struct(F.col("from_acct").alias("acct"), F.lit(1).alias("n"), none.alias("received"), F.col("amount").alias("sent")),
        F.struct(F.col("to_acct").alias("acct"), once.alias("n"), F.col("amount").alias("received"), none.alias("sent")),
    )
    daily = t.select("day", F.inline(sides)).groupBy("acct", "day").agg(
        F.sum("n").alias("transfers"), F.sum("received").alias("received"), F.sum("sent").alias("sent")
    )
    before = Window.partitionBy("acct").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.coalesce(F.sum(F.col("received") - F.col("sent")).over(before), none)
    stored = stored_balances(read_table(spark, data_dir, "balance_cells")).withColumn("has_cell", F.lit(True))
    start = F.when(F.col("has_cell"), F.col("balance")).otherwise(none)
    opened = daily.withColumn("moved", moved).join(stored, "acct", "left").withColumn("opening", start + F.col("moved"))
    closing = F.col("opening") + F.col("received") - F.col("sent")
    return opened.select("acct", "day", "transfers", "opening", "received", "sent", closing.alias("closing"))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Estimated number of distinct other accounts each account exchanged committed transfers with."""
    t = _transfers(spark, data_dir).where(F.col("status") == "committed")
    pairs = t.select(F.col("from_acct").alias("acct"), F.col("to_acct").alias("other")).unionByName(
        t.select(F.col("to_acct").alias("acct"), F.col("from_acct").alias("other"))
    )
    other = F.when(F.col("other") != F.col("acct"), F.col("other"))
    counted = distinct_count_by(pairs.withColumn("other", other), ["acct"], "other", precision)
    return counted.withColumnRenamed("distinct", "counterparties")


_COMMITTED = "SELECT DISTINCT txn_id, from_acct, to_acct, amount FROM transfers WHERE status = 'committed'"
_LEGS = f"""
SELECT from_acct AS acct, -amount AS change, 1 AS sent, 0 AS received, amount AS sent_amount, 0 AS received_amount FROM ({_COMMITTED})
UNION ALL
SELECT to_acct, amount, 0, 1, 0, amount FROM ({_COMMITTED})
"""
APPLY_TRANSFERS_SQL = f"SELECT acct, CAST(sum(change) AS BIGINT) AS delta FROM ({_LEGS}) GROUP BY acct"
BALANCES_AS_OF_SEQ_SQL = APPLY_TRANSFERS_SQL.replace(
    "status = 'committed'", f"status = 'committed' AND end_seq <= {SEQ_POINT}"
)
VERIFY_ZERO_SUM_SQL = f"""
SELECT count(*) AS accounts, CAST(coalesce(sum(delta), 0) AS BIGINT) AS total,
       coalesce(sum(delta), 0) = 0 AND count(*) = count(delta) AS passed
FROM ({APPLY_TRANSFERS_SQL})
"""
ACCOUNT_ACTIVITY_SQL = f"""
SELECT acct, CAST(sum(sent) AS BIGINT) AS sent_count, CAST(sum(sent_amount) AS BIGINT) AS sent_total,
       CAST(sum(received) AS BIGINT) AS received_count, CAST(sum(received_amount) AS BIGINT) AS received_total
FROM ({_LEGS}) GROUP BY acct
"""


def _be_long(col: str) -> str:
    u = f"CAST(('0x' || hex({col})) AS UBIGINT)"
    return (
        f"(CASE WHEN octet_length({col}) = 8 THEN CAST(CAST({u} AS HUGEINT) - "
        f"CASE WHEN {u} >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) END)"
    )


def _be_int(col: str) -> str:
    u = f"CAST(('0x' || hex({col})) AS UBIGINT)"
    return (
        f"(CASE WHEN octet_length({col}) = 4 THEN CAST(CAST({u} AS BIGINT) - "
        f"CASE WHEN {u} >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER) END)"
    )


DECODE_BALANCE_CELLS_SQL = f"""
SELECT {_be_int('row_key')} AS acct, family, qualifier, version, {_be_long('value')} AS balance
FROM balance_cells
"""
ENCODE_BALANCE_CELLS_SQL = f"""
SELECT unhex(lpad(hex(CAST(acct AS INTEGER)), 8, '0')) AS row_key, 'f' AS family, 'b' AS qualifier,
       unhex(lpad(hex(delta), 16, '0')) AS value
FROM ({APPLY_TRANSFERS_SQL})
"""
_STORED = f"""
SELECT CAST({_be_int('row_key')} AS BIGINT) AS acct, {_be_long('value')} AS balance FROM balance_cells
WHERE family = 'f' AND qualifier = 'b'
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC, value DESC NULLS LAST) = 1
"""
GET_OR_DEFAULT_BALANCES_SQL = f"""
WITH a AS (SELECT from_acct AS acct FROM transfers UNION SELECT to_acct FROM transfers),
     s AS ({_STORED})
SELECT a.acct, s.acct IS NOT NULL AS found, CASE WHEN s.acct IS NULL THEN 0 ELSE s.balance END AS balance
FROM a LEFT JOIN s ON a.acct = s.acct
"""
TRANSFER_BOOKS_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM ({_STORED}) WHERE acct IS NOT NULL), d AS ({APPLY_TRANSFERS_SQL})
SELECT coalesce(s.acct, d.acct) AS acct,
       CASE WHEN s.acct IS NULL THEN 0 ELSE s.balance END AS opening,
       coalesce(d.delta, 0) AS delta,
       CASE WHEN s.acct IS NULL THEN 0 ELSE s.balance END + coalesce(d.delta, 0) AS balance
FROM s FULL JOIN d ON s.acct = d.acct
"""
CONFLICT_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT txn_id, from_acct, to_acct, start_seq, end_seq FROM transfers),
l AS (SELECT txn_id, from_acct AS acct, start_seq, end_seq FROM t
      UNION SELECT txn_id, to_acct, start_seq, end_seq FROM t)
SELECT DISTINCT a.txn_id AS txn_a, b.txn_id AS txn_b FROM l a JOIN l b
  ON a.acct = b.acct AND a.txn_id < b.txn_id AND a.start_seq < b.end_seq AND b.start_seq < a.end_seq
"""
EXACT_COUNTERPARTIES_SQL = """
WITH t AS (SELECT from_acct AS acct, to_acct AS other FROM transfers WHERE status = 'committed'
           UNION ALL SELECT to_acct, from_acct FROM transfers WHERE status = 'committed')
SELECT acct, count(DISTINCT CASE WHEN other <> acct THEN other END) AS counterparties FROM t GROUP BY acct
"""
COMMITTED_EDGES_SQL = "SELECT DISTINCT from_acct, to_acct FROM transfers WHERE status = 'committed'"
TRANSFER_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT from_acct AS a, to_acct AS b FROM transfers WHERE status = 'committed'
  UNION SELECT to_acct, from_acct FROM transfers WHERE status = 'committed'),
reach(node, comp) AS (
  SELECT a, a FROM e
  UNION SELECT e.b, least(r.comp, e.b) FROM reach r JOIN e ON r.node = e.a)
SELECT node AS acct, min(comp) AS component FROM reach GROUP BY node
"""
TRANSFER_HOT_ACCOUNTS_SQL = f"""
WITH l AS (SELECT acct, abs(change) AS amount FROM ({_LEGS})),
t AS (SELECT count(*) AS n, sum(amount) AS v FROM l)
SELECT acct, count(*) AS legs, CAST(sum(amount) AS BIGINT) AS volume,
       count(*) / any_value(t.n) AS leg_share, sum(amount) / nullif(any_value(t.v), 0) AS volume_share
FROM l, t GROUP BY acct HAVING count(*) / any_value(t.n) >= 0.02
"""
TRANSFER_OVERDRAFTS_SQL = f"""
WITH t AS (SELECT DISTINCT txn_id, from_acct, to_acct, amount, end_seq FROM transfers WHERE status = 'committed'),
m AS (SELECT acct, end_seq, txn_id, sum(change) AS change
      FROM (SELECT from_acct AS acct, end_seq, txn_id, -amount AS change FROM t
            UNION ALL SELECT to_acct, end_seq, txn_id, amount FROM t) GROUP BY ALL),
s AS (SELECT * FROM ({_STORED}) WHERE acct IS NOT NULL),
r AS (SELECT m.*, sum(change) OVER (PARTITION BY acct ORDER BY end_seq, txn_id ROWS UNBOUNDED PRECEDING) AS moved FROM m),
b AS (SELECT r.*, CASE WHEN s.acct IS NULL THEN 0 ELSE s.balance END AS opening,
             s.acct IS NOT NULL AS has_cell, s.balance AS stored
      FROM r LEFT JOIN s ON r.acct = s.acct),
k AS (SELECT *, opening + moved AS bal FROM b WHERE NOT has_cell OR stored IS NOT NULL)
SELECT acct, max(opening) AS opening,
       (min({{'s': end_seq, 't': txn_id}}) FILTER (WHERE bal < 0)).s AS first_negative_seq,
       (min({{'s': end_seq, 't': txn_id}}) FILTER (WHERE bal < 0)).t AS first_negative_txn,
       CAST(min(bal) AS BIGINT) AS lowest_balance, count(*) FILTER (WHERE bal < 0) AS transfers_below_zero
FROM k GROUP BY acct HAVING count(*) FILTER (WHERE bal < 0) > 0
"""
ACCOUNT_STATEMENT_SQL = f"""
WITH t AS (SELECT DISTINCT txn_id, from_acct, to_acct, amount, end_seq FROM transfers
           WHERE status = 'committed' AND (from_acct = 7 OR to_acct = 7)),
m AS (SELECT 7::BIGINT AS acct, end_seq, txn_id, CASE WHEN from_acct = 7 THEN to_acct ELSE from_acct END AS counterparty,
             CAST((CASE WHEN to_acct = 7 THEN amount ELSE 0 END) - (CASE WHEN from_acct = 7 THEN amount ELSE 0 END) AS BIGINT) AS change
      FROM t),
s AS (SELECT * FROM ({_STORED}) WHERE acct = 7)
SELECT m.acct, end_seq, txn_id, counterparty, change,
       CAST(CASE WHEN s.acct IS NULL THEN 0 ELSE s.balance END
            + sum(change) OVER (ORDER BY end_seq, txn_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM m LEFT JOIN s ON m.acct = s.acct
"""
LEDGER_DAILY_BALANCES_SQL = f"""
WITH t AS (SELECT DISTINCT txn_id, from_acct, to_acct, amount, CAST(make_timestamp(end_seq) AS DATE) AS day
           FROM transfers WHERE status = 'committed'),
d AS (SELECT acct, day, count(DISTINCT txn_id) AS transfers, CAST(sum(received) AS BIGINT) AS received, CAST(sum(sent) AS BIGINT) AS sent
      FROM (SELECT txn_id, day, from_acct AS acct, 0 AS received, amount AS sent FROM t
            UNION ALL SELECT txn_id, day, to_acct, amount, 0 FROM t) GROUP BY 1, 2),
s AS (SELECT * FROM ({_STORED}) WHERE acct IS NOT NULL),
c AS (SELECT d.*, CASE WHEN s.acct IS NULL THEN 0 ELSE s.balance END
                  + sum(received - sent) OVER (PARTITION BY d.acct ORDER BY day ROWS UNBOUNDED PRECEDING) AS closing
      FROM d LEFT JOIN s ON d.acct = s.acct)
SELECT acct, day, transfers, CAST(closing - received + sent AS BIGINT) AS opening, received, sent, CAST(closing AS BIGINT) AS closing FROM c
"""
