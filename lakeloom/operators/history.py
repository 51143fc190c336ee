"""What rows looked like at other times: as-of lookups, validity intervals, and replays compared with extracts.

Times are milliseconds since 1970 (``value.source.ts_ms``, the commit time of a
change).  Keys with very many rows are handled day by day: only one row per
key and day is ordered along a key's whole life.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import utc_date
from lakeloom.operators.cdc import log_order, row_id

MILLIS_PER_DAY = 86_400_000


def _day(at: str) -> Column:
    return F.floor(F.col(at) / MILLIS_PER_DAY)


def user_versions(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rows (id, at, state): the state of a row from each commit time on, NULL once deleted.

    Of changes committed at the same time, the last in log order counts.
    """
    state = F.when(~F.col("value.op").eqNullSafe("d"), F.struct(*[F.col(f"value.after.{f}") for f in fields]))
    known = log.where(row_id().isNotNull() & F.col("value.source.ts_ms").isNotNull())
    # max_by skips no NULL inside a struct, so a delete is wrapped like any other state.
    last = F.max_by(F.struct(state.alias("state")), log_order())["state"]
    return known.groupBy(row_id().alias("id"), F.col("value.source.ts_ms").alias("at")).agg(last.alias("state"))


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Each event with ``state``: that of ``versions`` (id, at, state) for its key at its time.

    The columns ``key`` and ``at`` name an event's key and time.  ``state`` is NULL where the
    key has no version yet, is deleted, or either column is NULL.  One row comes out per event.

    An event meets only the versions that began on its own day and the one in force when
    that day began, joined on key and day.  Events are never sorted or collected by key, so
    adaptive execution can split a key that owns a large share of them.
    """
    versions = versions.withColumn("day", _day("at"))
    own_day = Window.partitionBy("id", "day").orderBy("at")
    during = versions.select("id", "day", F.col("at").alias("since"), F.lead("at").over(own_day).alias("until"), "state")
    closing = versions.groupBy("id", "day").agg(
        F.min("at").alias("first"), F.max_by(F.struct("state"), "at").alias("last")
    )
    asked = events.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    asked = asked.select(F.col(key).alias("id"), _day(at).alias("day")).distinct().withColumn("asked", F.lit(True))
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = closing.join(asked, ["id", "day"], "full").withColumn("before", F.last("last", ignorenulls=True).over(earlier))
    at_start = days.where("asked AND before IS NOT NULL").select(
        "id", "day", F.lit(None).cast("bigint").alias("since"), F.col("first").alias("until"), "before.state"
    )
    choices = during.unionByName(at_start).select(*[F.col(c).alias(f"_{c}") for c in ("id", "day", "since", "until", "state")])
    in_force = (F.col("_since").isNull() | (F.col("_since") <= F.col(at))) & (F.col("_until").isNull() | (F.col("_until") > F.col(at)))
    joined = events.join(choices, (F.col(key) == F.col("_id")) & (_day(at) == F.col("_day")) & in_force, "left")
    return joined.select(*[events[c] for c in events.columns], F.col("_state").alias("state"))


def payments_with_users(payment_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Each payment record with its user's name and address when the payment was committed.

    Records without an after image are left out, redelivered copies (same offset) count once.
    """
    after = F.col("value.after")
    payments = payment_log.where(after["id"].isNotNull()).select(
        "offset",
        after["id"].alias("payment_id"),
        after["user_id"].alias("user_id"),
        after["amount"].alias("amount"),
        F.col("value.source.ts_ms").alias("at"),
    )
    found = as_of(payments.dropDuplicates(["offset"]), user_versions(user_log, ["name", "address"]), "user_id", "at")
    return found.select(
        "offset",
        "payment_id",
        "user_id",
        "amount",
        F.timestamp_millis("at").alias("committed_at"),
        F.col("state.name").alias("user_name"),
        F.col("state.address").alias("user_address"),
    )


def extract_times(extracts: DataFrame, ts: str = "extract_ts") -> list[int]:
    """Times of the full extracts in ascending order, one number per extract."""
    return sorted(row[0] for row in extracts.select(F.unix_millis(ts)).distinct().collect())


def _next_extract(times: list[int], at: Column) -> Column:
    return F.get(F.filter(F.lit(times).cast("array<bigint>"), lambda t: t > at), F.lit(0))


def validity_intervals(extracts: DataFrame, log: DataFrame, fields: Sequence[str], ts: str = "extract_ts") -> DataFrame:
    """Periods during which each row was part of the table, from full extracts and its change log.

    An extract sets the rows of every id, those it lacks included; a change sets the
    row of its own id.  At equal times the change counts.  A row that a later
    extract or change confirms goes on; one that leaves and returns has two periods.
    ``valid_to`` is exclusive, and NULL while the row holds.
    """
    times = extract_times(extracts, ts)
    row = F.struct(*fields)
    extracted = extracts.select("id", F.unix_millis(ts).alias("at"), row.alias("row")).where("id IS NOT NULL").distinct()
    changed = user_versions(log, fields).withColumnRenamed("state", "row")
    changes = changed.select("id", "at")
    held = extracted.join(changes, ["id", "at"], "left_anti").unionByName(changed.where("row IS NOT NULL"))

    # The times at which an id's rows were set; extracts that lack the id are added by `_next_extract`.
    moments = extracted.select("id", "at").unionByName(changes).distinct().withColumn("day", _day("at"))
    first = moments.groupBy("id", "day").agg(F.min("at").alias("first"))
    later_day = first.select("id", "day", F.lead("first").over(Window.partitionBy("id").orderBy("day")).alias("later"))
    same_day = F.lead("at").over(Window.partitionBy("id", "day").orderBy("at"))
    following = moments.withColumn("soon", same_day).join(later_day, ["id", "day"])
    until = F.least(F.coalesce("soon", "later"), _next_extract(times, F.col("at")))  # skips NULLs
    spans = held.join(following.select("id", "at", until.alias("until")), ["id", "at"])

    # A span that begins where the one before it ends continues the same period.
    in_order = Window.partitionBy("id", "row").orderBy("at")
    starts = F.coalesce(F.lag("until").over(in_order) != F.col("at"), F.lit(True))
    periods = spans.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_order))
    merged = periods.groupBy("id", "row", "period").agg(F.min("at").alias("since"), F.max_by(F.struct("until"), "at").alias("last"))
    return merged.select(
        "row.*", F.timestamp_millis("since").alias("valid_from"), F.timestamp_millis("last.until").alias("valid_to")
    )


def rows_at(intervals: DataFrame, at: Column) -> DataFrame:
    """The rows that were part of the table at a time, from their validity intervals."""
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return intervals.where(holds).drop("valid_from", "valid_to")


def reconcile(extracts: DataFrame, log: DataFrame, fields: Sequence[str], ts: str = "extract_ts") -> DataFrame:
    """Ids whose rows in an extract differ from the replay of the change log up to that moment.

    ``kind`` is ``missing_in_log``, ``missing_in_extract`` or ``different``.  Extracts
    not later than the log's first change are left out.

    The log is read once for all extracts: each change belongs to the first extract
    after it, the last change per id and extract is found by a partial aggregate,
    and it stands for the following extracts until a later one in log order replaces it.
    """
    commit = F.col("value.source.ts_ms")
    begin = log.agg(F.min(commit)).first()[0]
    times = [t for t in extract_times(extracts, ts) if begin is not None and t > begin]
    at_extract = F.lit(times).cast("array<bigint>")
    state = F.struct(*[F.col(f"value.after.{f}") for f in fields])
    known = log.where(row_id().isNotNull() & commit.isNotNull())
    changes = known.select(
        row_id().alias("id"),
        F.size(F.filter(at_extract, lambda t: t <= commit)).alias("place"),
        F.struct(
            log_order().alias("order"), F.col("value.op").eqNullSafe("d").alias("gone"), state.alias("row")
        ).alias("change"),
    ).where(F.col("place") < len(times))
    last = changes.groupBy("id", "place").agg(F.max_by("change", "change.order").alias("change"))
    by_place = Window.partitionBy("id").orderBy("place")  # at most one row per id and extract
    so_far = last.select(
        "id", "place", F.max_by("change", "change.order").over(by_place).alias("change"), F.lead("place", 1, len(times)).over(by_place).alias("next")
    )
    replayed = so_far.where("NOT change.gone").select(
        "id", F.col("change.row").alias("logged"), F.explode(F.sequence("place", F.col("next") - 1)).alias("place")
    )
    replayed = replayed.select(F.get(at_extract, F.col("place")).alias("at"), "id", "logged")
    listed = extracts.select(F.unix_millis(ts).alias("at"), "id", F.struct(*fields).alias("row"))
    listed = listed.where(F.col("id").isNotNull() & F.col("at").isin(times)).distinct()
    listed = listed.groupBy("at", "id").agg(F.count("*").alias("rows"), F.max("row").alias("listed"))
    same = (F.col("rows") == 1) & F.col("listed").eqNullSafe(F.col("logged"))
    kind = (
        F.when(F.col("logged").isNull(), "missing_in_log").when(F.col("rows").isNull(), "missing_in_extract").when(~same, "different")
    )
    compared = listed.join(replayed, ["at", "id"], "full").withColumn("kind", kind)
    return compared.where("kind IS NOT NULL").select(F.timestamp_millis("at").alias(ts), "id", "kind")


def daily_live_totals(payment_log: DataFrame) -> DataFrame:
    """Live payments, their amount and their users at the end of every UTC day with a commit.

    A day's book holds what the log says when read up to that day's midnight; later records
    never alter it.  Records without a commit time are ignored, redelivered copies change nothing.

    Only the last record of a payment on each day can be in force when a day ends.  It stays so
    until the first day that brings a record with a later place in the log.  Payments entering and
    leaving the book are summed per user and day and then added up over the days, so no
    day is replayed and no user's payments are collected.
    """
    day = utc_date(F.timestamp_millis("value.source.ts_ms"))
    log = payment_log.where(F.col("value.source.ts_ms").isNotNull()).withColumn("day", day)
    record = F.struct("value.op", "value.after.user_id", "value.after.amount")
    last = log.where(row_id().isNotNull()).groupBy(row_id().alias("id"), "day")
    last = last.agg(F.max(log_order()).alias("place"), F.max_by(record, log_order()).alias("last"))
    later = Window.partitionBy("id").orderBy(F.col("place").desc()).rowsBetween(Window.unboundedPreceding, -1)
    in_force = last.withColumn("until", F.min("day").over(later)).where("until IS NULL OR until > day")
    in_force = in_force.where(~F.col("last.op").eqNullSafe("d"))

    amount = F.coalesce(F.col("last.amount").cast("bigint"), F.lit(0).cast("bigint"))
    enters = F.struct("day", F.lit(1).alias("payments"), amount.alias("amount"))
    leaves = F.struct(F.col("until").alias("day"), F.lit(-1).alias("payments"), (-amount).alias("amount"))
    moves = in_force.select(F.col("last.user_id").alias("user_id"), F.inline(F.array(enters, leaves))).where("day IS NOT NULL")
    moves = moves.groupBy("user_id", "day").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))

    held = F.sum("payments").over(Window.partitionBy("user_id").orderBy("day"))
    paying = (held > 0).cast("int") - (held - F.col("payments") > 0).cast("int")
    moves = moves.withColumn("users", F.when(F.col("user_id").isNotNull(), paying).otherwise(0))
    names = {"payments": "live_payments", "amount": "live_amount", "users": "paying_users"}
    changes = moves.groupBy("day").agg(*[F.sum(c).alias(c) for c in names])
    so_far = Window.orderBy("day")  # one row per day
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(name) for c, name in names.items()]
    return log.select("day").distinct().join(changes, "day", "left").select("day", *totals)


def deleted_ids(log: DataFrame) -> DataFrame:
    """Ids whose last record in the log is a delete: one column, ``id``."""
    last = log.where(row_id().isNotNull()).groupBy(row_id().alias("id")).agg(F.max_by(F.struct("value.op"), log_order()).alias("last"))
    return last.where("last.op = 'd'").select("id")


def _place(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))


def erase(rows: DataFrame, ids: DataFrame, fields: Sequence[str], images: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``fields`` set to NULL wherever they belong to one of ``ids``; all else stays as it is.

    The fields are columns of the table, or, with ``images``, of each of these structs, which are
    looked up by their own ``id``.  Columns, their order, repeated rows and row counts are kept.

    Most log records lack one of their images.  Joined on the id alone, all of them would meet in
    one task, so the join also uses a place: the id's hash, or any number for rows without an id.
    """
    known = ids.select("id").distinct()
    out = rows
    for number, image in enumerate(images or [None]):
        key = F.col(f"{image}.id" if image else "id")
        mark = f"_erased_{number}"
        own_id, place, own_place = f"_id_{number}", f"_place_{number}", f"_id_place_{number}"
        found = known.select(F.col("id").alias(own_id), _place(F.col("id")).alias(own_place), F.lit(True).alias(mark))
        out = out.withColumn(place, F.when(key.isNull(), F.monotonically_increasing_id()).otherwise(_place(key)))
        out = out.join(found, (key == F.col(own_id)) & (F.col(place) == F.col(own_place)), "left")
        is_erased = F.coalesce(F.col(mark), F.lit(False))
        if image is None:
            out = out.withColumns({f: F.when(~is_erased, F.col(f)) for f in fields})
            continue
        outer, inner = image.split(".")
        cleared = F.col(image)
        for f in fields:
            cleared = cleared.withField(f, F.when(~is_erased, F.col(image)[f]))
        out = out.withColumn(outer, F.col(outer).withField(inner, cleared))
    return out.select(*rows.columns)
