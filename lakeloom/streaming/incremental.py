"""Incremental results kept up to date from a stream of landed change records.

Both jobs keep a bucketed, versioned result (see ``store``): each
micro-batch merges its records into the buckets their keys hash to, reading
only those buckets' previous versions, so the work per batch follows the
batch, not the whole result.  A batch replayed after a failure rewrites the
same versions, and the result after the last batch equals the batch
computation over all records for any split into batches and any arrival
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.cdc import latest_n_per_key
from lakeloom.streaming.store import VersionedTable, run_until_caught_up

LATEST_SCHEMA = "user_id string, payment_id string, amount int, offset bigint, timestamp timestamp, rn int"
STATE_SCHEMA = "id string, op string, user_id string, amount int, lsn bigint, offset bigint"


def latest_payment_rows(log: DataFrame) -> DataFrame:
    """The columns the latest-payments result keeps, from landed payment records."""
    return log.select(
        F.col("value.after.user_id").alias("user_id"),
        F.col("value.after.id").alias("payment_id"),
        F.col("value.after.amount").alias("amount"),
        "offset",
        "timestamp",
    )


def merge_latest(previous: DataFrame | None, batch_rows: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` per user of (previous top ``n``) plus the batch: the top ``n`` of everything so far.

    Deletes (no after image) rank together under a NULL user; ties are broken
    by timestamp, then offset, both descending.
    """
    rows = batch_rows if previous is None else batch_rows.unionByName(previous.drop("rn"))
    return latest_n_per_key(rows, key="user_id", order=("timestamp", "offset"), n=n).withColumn(
        "rn", F.col("rn").cast("int")
    )


def latest_table(spark, path: str) -> VersionedTable:
    """The bucketed store of latest payments, keyed by user."""
    return VersionedTable(spark, path, key="user_id")


def start_latest_payments(log: DataFrame, result_path: str, checkpoint: str, n: int = 3):
    """Keep each user's latest ``n`` payment records at ``result_path`` as records stream in."""
    def process(batch: DataFrame, batch_id: int) -> None:
        latest_table(batch.sparkSession, result_path).upsert(
            latest_payment_rows(batch), batch_id, lambda prev, rows: merge_latest(prev, rows, n), LATEST_SCHEMA
        )

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return run_until_caught_up(writer)


def state_rows(log: DataFrame) -> DataFrame:
    """Landed payment records as state candidates keyed by payment id."""
    key = F.coalesce(F.col("value.after.id"), F.col("value.before.id"))
    return log.where(key.isNotNull()).select(
        key.alias("id"),
        F.col("value.op").alias("op"),
        F.col("value.after.user_id").alias("user_id"),
        F.col("value.after.amount").alias("amount"),
        F.col("value.source.lsn").alias("lsn"),
        "offset",
    )


def merge_state(previous: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Per payment id keep the change last in (lsn, offset) order, deletes included as tombstones.

    Keeping tombstones means an older change arriving late never revives a
    deleted payment.  ``max_by`` is a partial aggregate, so a hot id is
    combined before the shuffle.
    """
    rows = batch_rows if previous is None else batch_rows.unionByName(previous)
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct("op", "user_id", "amount", "lsn", "offset"), F.struct("lsn", "offset")).alias("_w")
    )
    return latest.select("id", "_w.op", "_w.user_id", "_w.amount", "_w.lsn", "_w.offset")


def state_table(spark, path: str) -> VersionedTable:
    """The bucketed store of payment state, keyed by payment id."""
    return VersionedTable(spark, path, key="id")


def start_payment_state(log: DataFrame, state_path: str, checkpoint: str):
    """Upsert and delete payments in the state at ``state_path`` as records stream in."""
    def process(batch: DataFrame, batch_id: int) -> None:
        state_table(batch.sparkSession, state_path).upsert(state_rows(batch), batch_id, merge_state, STATE_SCHEMA)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return run_until_caught_up(writer)


def live_payments(state: DataFrame) -> DataFrame:
    """The live payment table from stored state: tombstones dropped."""
    return state.where(~F.col("op").eqNullSafe("d")).select("id", "user_id", "amount")
