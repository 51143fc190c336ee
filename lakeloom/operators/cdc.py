"""Operators over landed change logs.

A landed change log has the columns ``key``, ``offset``, ``timestamp`` and
``value``, where ``value`` is the change envelope
``struct<before, after, source, op, ts_ms, transaction>`` and ``before`` /
``after`` are row images of the source table.  The source tables have no
primary key, so ``key`` is not relied on: a record belongs to the row id
``coalesce(after.id, before.id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.functions.timeutil import shift_days, utc_date, utc_day_number



def row_id() -> Column:
    """The source row a change record belongs to: after-image id, else before-image id."""
    return F.coalesce(F.col("value.after.id"), F.col("value.before.id"))


def log_order() -> Column:
    """Commit order of change records: source log position, then topic offset."""
    return F.struct(F.col("value.source.lsn"), F.col("offset"))


def latest_n_per_key(
    log: DataFrame,
    key: str = "value.after.user_id",
    order: Sequence[str] = ("timestamp", "offset"),
    n: int = 3,
) -> DataFrame:
    """Keep the newest ``n`` rows per ``key``, with all input columns and ``rn``.

    Rows are ranked by ``order`` descending.  Nothing filters on ``op``:
    snapshot reads, inserts, updates and deletes all rank, and deletes (no
    after image) rank together in the NULL group.  ``row_number`` followed by
    ``rn <= n`` is planned as a WindowGroupLimit on both sides of the shuffle,
    so a hot key ships at most ``n`` rows per map task.
    """
    window = Window.partitionBy(F.col(key)).orderBy(*[F.col(c).desc() for c in order])
    return log.withColumn("rn", F.row_number().over(window)).where(F.col("rn") <= n)


def user_latest_payments(user_log: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """Pair each kept payment record with every user record of the same id.

    Inner equi-join of ``user.value.after.id`` to ``payment.value.after.user_id``
    with exact string equality; each stored user version multiplies the pairs.
    NULL keys cannot match, so both sides drop them before the shuffle.
    """
    users = user_log.select(
        F.col("value.after.id").alias("_user_id"), F.col("value.after.name").alias("name")
    ).where(F.col("_user_id").isNotNull())
    payments = latest_payments.select(
        F.col("value.after.user_id").alias("_payment_user"),
        F.col("value.after.amount").alias("amount"),
    ).where(F.col("_payment_user").isNotNull())
    return users.join(payments, users["_user_id"] == payments["_payment_user"], "inner").select(
        "name", "amount"
    )


def flatten_envelope(log: DataFrame, unprefixed: str | None = None) -> DataFrame:
    """Flatten ``value`` into one column per leaf, driven by the log's schema.

    Each struct field ``f`` of envelope part ``p`` becomes ``p_f``; scalar
    envelope fields keep their name.  The part named ``unprefixed`` keeps bare
    field names and comes first.
    """
    envelope = log.schema["value"].dataType
    leading: list[Column] = []
    rest: list[Column] = []
    for part in envelope.fields:
        if isinstance(part.dataType, StructType):
            for leaf in part.dataType.fields:
                source = F.col(f"value.{part.name}.{leaf.name}")
                if part.name == unprefixed:
                    leading.append(source.alias(leaf.name))
                else:
                    rest.append(source.alias(f"{part.name}_{leaf.name}"))
        else:
            rest.append(F.col(f"value.{part.name}").alias(part.name))
    return log.select(*leading, *rest)


def project_after_image(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep chosen after-image fields as ``after_<field>``; nested pruning reads only those."""
    return log.select(*[F.col(f"value.after.{f}").alias(f"after_{f}") for f in fields])


def count_after_images(log: DataFrame) -> DataFrame:
    """Count change records carrying an after-image id (records, not distinct rows)."""
    return log.agg(F.count(F.col("value.after.id")).alias("after_images"))


def owner_moves(log: DataFrame) -> DataFrame:
    """Updates that gave a payment another owner; redelivered copies (same offset) count once."""
    old, new = F.col("value.before.user_id"), F.col("value.after.user_id")
    moves = log.where((F.col("value.op") == "u") & (old != new)).dropDuplicates(["offset"])
    return moves.select(
        "offset",
        F.col("value.after.id").alias("payment_id"),
        old.alias("old_user_id"),
        new.alias("new_user_id"),
        F.timestamp_millis("value.source.ts_ms").alias("changed_at"),
    )


def delivery_counts(records: DataFrame, log: str) -> DataFrame:
    """Deliveries, distinct records and surplus copies per topic, partition and UTC day.

    ``records`` has the columns topic, partition, offset and timestamp.  Rows are
    counted per offset first, so that a busy day is spread over all tasks.
    """
    place = ["topic", "partition", "day"]
    per_record = (
        records.withColumn("day", utc_date(F.col("timestamp"))).groupBy(*place, "offset").agg(F.count("*").alias("_rows"))
    )
    counts = per_record.groupBy(*place).agg(F.sum("_rows").alias("deliveries"), F.count("*").alias("records"))
    return counts.select(
        F.lit(log).alias("log"), *place, "deliveries", "records", (F.col("deliveries") - F.col("records")).alias("copies")
    )


def current_state(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rebuild the source table from its change log.

    Per row id the record last in ``(source.lsn, offset)`` order wins; a
    winning delete removes the row.  ``max_by`` is a partial aggregate, so a
    hot id is combined map-side before the shuffle.  Redelivered copies are
    identical and change nothing.
    """
    winner = (
        log.where(row_id().isNotNull())
        .groupBy(row_id().alias("_row_id"))
        .agg(
            F.max_by(
                F.struct(F.col("value.op").alias("op"), F.col("value.after").alias("after")),
                log_order(),
            ).alias("_w")
        )
    )
    columns = [F.col("_row_id").alias("id")] + [
        F.col(f"_w.after.{f}").alias(f) for f in fields if f != "id"
    ]
    return winner.where(~F.col("_w.op").eqNullSafe("d")).select(*columns)


def snapshot_events(snapshots: DataFrame, fields: Sequence[str], ts: str = "snapshot_ts") -> DataFrame:
    """Wrap extract rows as snapshot-read change events (``op = 'r'``)."""
    after = F.struct(*[F.col(f) for f in fields])
    before = F.lit(None).cast(after_type(snapshots, fields))
    return snapshots.select(
        F.lit("r").alias("op"),
        before.alias("before"),
        after.alias("after"),
        F.unix_millis(F.col(ts)).alias("ts_ms"),
    )


def after_type(df: DataFrame, fields: Sequence[str]) -> StructType:
    """The struct type of the row image made of ``fields`` of ``df``."""
    return StructType([df.schema[f] for f in fields])


def snapshot_diff(
    snapshots: DataFrame, fields: Sequence[str], key: str = "id", ts: str = "snapshot_ts"
) -> DataFrame:
    """Derive insert, update and delete events between consecutive extracts.

    Each extract is read as the set of its distinct rows.  Per pair of
    consecutive extracts and per id: exactly one differing row on each side
    gives one ``u``; otherwise rows only in the old extract give ``d`` and rows
    only in the new one give ``c``.  Applying the events to the old extract
    yields the new one as a set.

    The pairing of extracts works on the distinct extract times only (one row
    per extract); everything else is aggregates and joins keyed on
    ``(pair, id, row)``, so no group is collected into one task.
    """
    row = F.struct(*[F.col(f) for f in fields])
    rows = snapshots.select(F.col(ts).alias("_ts"), row.alias("_row")).distinct()

    extract_times = snapshots.select(F.col(ts).alias("_ts")).distinct()
    # One row per extract: the list of extract times is small next to the rows.
    following = extract_times.withColumn(
        "_next", F.lead("_ts").over(Window.orderBy("_ts"))
    ).where(F.col("_next").isNotNull())
    # Broadcast, because a shuffle on the extract time would send each extract to one task.
    following = F.broadcast(following)

    old_side = rows.join(following, "_ts").select(
        F.col("_next").alias("_pair"), "_row", F.lit(1).alias("_old"), F.lit(0).alias("_new")
    )
    new_side = rows.join(F.broadcast(following.select(F.col("_next").alias("_ts"))), "_ts").select(
        F.col("_ts").alias("_pair"), "_row", F.lit(0).alias("_old"), F.lit(1).alias("_new")
    )
    sides = (
        old_side.unionByName(new_side)
        .groupBy("_pair", "_row")
        .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        .withColumn("_id", F.col(f"_row.{key}"))
    )
    per_id = sides.groupBy("_pair", "_id").agg(
        F.sum("_old").alias("_n_old"),
        F.sum("_new").alias("_n_new"),
        F.sum(F.col("_old") * F.col("_new")).alias("_n_both"),
        F.max_by("_row", F.col("_old")).alias("_old_row"),
        F.max_by("_row", F.col("_new")).alias("_new_row"),
    )
    is_update = (F.col("_n_old") == 1) & (F.col("_n_new") == 1) & (F.col("_n_both") == 0)
    updates = per_id.where(is_update).select(
        F.col("_pair").alias(ts),
        F.lit("u").alias("op"),
        F.col("_id").alias(key),
        F.col("_old_row").alias("before"),
        F.col("_new_row").alias("after"),
    )
    update_keys = per_id.where(is_update).select("_pair", "_id")
    one_sided = sides.where(F.col("_old") + F.col("_new") == 1).join(
        update_keys, ["_pair", "_id"], "left_anti"
    )
    null_row = F.lit(None).cast(rows.schema["_row"].dataType)
    inserts_deletes = one_sided.select(
        F.col("_pair").alias(ts),
        F.when(F.col("_old") == 1, F.lit("d")).otherwise(F.lit("c")).alias("op"),
        F.col("_id").alias(key),
        F.when(F.col("_old") == 1, F.col("_row")).otherwise(null_row).alias("before"),
        F.when(F.col("_new") == 1, F.col("_row")).otherwise(null_row).alias("after"),
    )
    return updates.unionByName(inserts_deletes)


def landed_sla(
    log: DataFrame,
    name: str,
    as_of: Column,
    max_staleness_seconds: int = 3600,
    min_rows_last_day: int = 1,
    min_completeness: float = 1.0,
) -> DataFrame:
    """Freshness, volume and completeness of one landed log at ``as_of``, in one aggregate."""
    in_last_day = (F.col("timestamp") >= shift_days(as_of, -1)) & (
        F.col("timestamp") < as_of
    )
    not_delete = ~F.col("value.op").eqNullSafe("d")
    stats = log.agg(
        F.max("timestamp").alias("last_record_ts"),
        F.count_if(in_last_day).alias("rows_last_day"),
        F.try_divide(
            F.count_if(not_delete & F.col("value.after.id").isNotNull()).cast("double"),
            F.count_if(not_delete).cast("double"),
        ).alias("completeness"),
    )
    freshness = F.floor(
        (F.unix_micros(as_of) - F.unix_micros(F.col("last_record_ts"))) / F.lit(1_000_000)
    ).cast("bigint")
    passed = (
        (F.col("freshness_seconds") <= max_staleness_seconds)
        & (F.col("rows_last_day") >= min_rows_last_day)
        & (F.col("completeness") >= min_completeness)
    )
    return stats.select(
        F.lit(name).alias("log"),
        "last_record_ts",
        freshness.alias("freshness_seconds"),
        F.col("rows_last_day").cast("bigint").alias("rows_last_day"),
        "completeness",
    ).withColumn("status", F.when(F.coalesce(passed, F.lit(False)), "pass").otherwise("fail"))


def daily_count_anomalies(
    df: DataFrame,
    ts: str = "timestamp",
    z: float = 3.0,
    lookback_days: int = 7,
    metric: str | None = None,
) -> DataFrame:
    """Flag days whose row count (or summed ``metric``) departs from the preceding dates.

    Per UTC day the value is the row count, or the sum of ``metric`` when
    given; a day is an anomaly when it lies more than ``z`` sample deviations
    from the mean of the days among the ``lookback_days`` calendar days before
    it.  Counting per day is a partial aggregate; the trailing statistics run
    over the daily series, one row per calendar day, which stays small however
    large the log grows.
    """
    value = F.count("*") if metric is None else F.sum(metric)
    daily = df.groupBy(utc_day_number(F.col(ts)).alias("_day")).agg(value.alias("row_count"))
    trailing = Window.orderBy("_day").rangeBetween(-lookback_days, -1)
    out_type = "bigint" if metric is None else "double"
    return (
        daily.select(
            F.date_from_unix_date("_day").alias("day"),
            F.col("row_count").cast(out_type).alias("row_count"),
            F.avg("row_count").over(trailing).alias("mean_prev"),
            F.stddev_samp("row_count").over(trailing).alias("sd_prev"),
        )
        .withColumn(
            "anomaly",
            F.coalesce(
                F.abs(F.col("row_count") - F.col("mean_prev")) > F.lit(z) * F.col("sd_prev"),
                F.lit(False),
            ),
        )
    )


__all__ = [
    "latest_n_per_key",
    "user_latest_payments",
    "flatten_envelope",
    "project_after_image",
    "count_after_images",
    "current_state",
    "snapshot_events",
    "snapshot_diff",
    "landed_sla",
    "daily_count_anomalies",
]
