"""Transfer ledger: netting, audits, balance cells and overlap detection.

A transfer moves ``amount`` from ``from_acct`` to ``to_acct``. Commit status
is data (``status``); only ``committed`` transfers move money. Addition
commutes, so committed transfers give the same balances in any order and
need no locking: a transfer log is netted by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.functions.binary import decode_int_be, decode_long_be, encode_int_be, encode_long_be

TRANSFER_KEYS = ["txn_id", "from_acct", "to_acct", "amount"]


def committed(transfers: DataFrame, up_to_seq: int | None = None) -> DataFrame:
    """Each committed transfer once: ``txn_id, from_acct, to_acct, amount``.

    Repeats of a ``txn_id`` are exact copies, so a distinct over the columns
    the netting needs removes them; the status filter (and the sequence
    bound, if any) reaches the scan before the de-duplicating shuffle.
    """
    t = transfers.where(F.col("status") == "committed")
    if up_to_seq is not None:
        t = t.where(F.col("end_seq") <= F.lit(up_to_seq))
    return t.select(*TRANSFER_KEYS).distinct()


def legs(transfers: DataFrame) -> DataFrame:
    """Two legs per transfer: ``(acct, change, sent, received)``."""
    pair = F.array(
        F.struct(
            F.col("from_acct").alias("acct"),
            (-F.col("amount")).alias("change"),
            F.lit(1).alias("sent"),
            F.lit(0).alias("received"),
            F.col("amount").alias("sent_amount"),
            F.lit(0).cast("bigint").alias("received_amount"),
        ),
        F.struct(
            F.col("to_acct").alias("acct"),
            F.col("amount").alias("change"),
            F.lit(0).alias("sent"),
            F.lit(1).alias("received"),
            F.lit(0).cast("bigint").alias("sent_amount"),
            F.col("amount").alias("received_amount"),
        ),
    )
    return transfers.select(F.inline(pair))


def net_changes(transfers: DataFrame) -> DataFrame:
    """``(acct, delta)``: received minus sent over the given transfers, in 64 bits.

    The per-account sum is partially aggregated map-side, so a clearing
    account in a large share of transfers is reduced before the shuffle.
    """
    return legs(transfers).groupBy("acct").agg(F.sum("change").cast("bigint").alias("delta"))


def activity(transfers: DataFrame) -> DataFrame:
    """Sent and received counts and totals per account (a self-transfer is both)."""
    return legs(transfers).groupBy("acct").agg(
        F.sum("sent").cast("bigint").alias("sent_count"),
        F.sum("sent_amount").cast("bigint").alias("sent_total"),
        F.sum("received").cast("bigint").alias("received_count"),
        F.sum("received_amount").cast("bigint").alias("received_total"),
    )


def audit_zero_sum(balances: DataFrame, column: str = "balance") -> DataFrame:
    """One row: ``accounts``, ``total`` and ``passed`` (total 0 and no NULL balance)."""
    b = F.col(column)
    agg = balances.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(b.isNull()).alias("_nulls"),
    )
    return agg.select("accounts", "total", ((F.col("total") == 0) & (F.col("_nulls") == 0)).alias("passed"))


def stored_balances(cells: DataFrame, family: str = "f", qualifier: str = "b") -> DataFrame:
    """Newest balance cell per account from a binary cell dump.

    Per row key, the highest version wins, ties to the greatest value in
    binary order (NULL lowest). Returns ``(acct, balance)``: ``acct`` is the
    4-byte key decoded (rows with other key widths are dropped) and
    ``balance`` the 8-byte value decoded, NULL for any other width or NULL.
    """
    bal = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    newest = bal.groupBy("row_key").agg(F.max(F.struct("version", "value")).alias("_w"))
    return newest.select(
        decode_int_be("row_key").cast("bigint").alias("acct"),
        decode_long_be(F.col("_w.value")).alias("balance"),
    ).where(F.col("acct").isNotNull())


def decode_cells(cells: DataFrame) -> DataFrame:
    """Typed view of a binary balance cell dump, row for row."""
    return cells.select(
        decode_int_be("row_key").alias("acct"),
        "family",
        "qualifier",
        "version",
        decode_long_be("value").alias("balance"),
    )


def encode_cells(balances: DataFrame, acct: str = "acct", balance: str = "delta") -> DataFrame:
    """Binary balance cells: 4-byte big-endian key, family ``f``, qualifier ``b``, 8-byte value.

    An account outside 32 bits has no such key and is an error.
    """
    key = encode_int_be(acct)
    too_long = F.concat(F.lit("account does not fit into 32 bits: "), F.col(acct).cast("string"))
    return balances.select(
        F.when(key.isNull() & F.col(acct).isNotNull(), F.raise_error(too_long)).otherwise(key).alias("row_key"),
        F.lit("f").alias("family"),
        F.lit("b").alias("qualifier"),
        encode_long_be(balance).alias("value"),
    )


def overlap_pairs(transfers: DataFrame, bucket_width: int, long_factor: int = 64) -> DataFrame:
    """Pairs ``(txn_a, txn_b)``, ``txn_a < txn_b``, that share an account and overlap in time.

    Intervals are ``[start_seq, end_seq)``; a transfer uses its payer and
    payee accounts. Pairs come from the time-bucketed join of
    ``operators.intervals``, so only transfers close in time on the same
    account are compared, never all pairs of a busy account; repeated log
    rows of a transfer change nothing.
    """
    from ledgerwork.operators.intervals import overlapping_pairs

    uses = transfers.select(
        "txn_id", "start_seq", "end_seq", F.explode(F.array_distinct(F.array("from_acct", "to_acct"))).alias("acct")
    )
    return overlapping_pairs(uses, ["acct"], bucket_width, long_factor).select("txn_a", "txn_b")
