"""As-of lookups, validity intervals and reconciliation against replays in plain Python."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from lakeloom.operators.history import as_of, erase, payments_with_users, reconcile, rows_at, user_versions, validity_intervals
from lakeloom.plans import lakehouse

FIELDS = ["id", "name", "email", "address"]
DAY = 86_400_000
START = 1_709_251_200_000  # 2024-03-01


def _time(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def _record(offset, ms, op, before, after, lsn=None):
    source = (None, None, None, ms, None, None, None, None, None, None, offset if lsn is None else lsn, None)
    return (None, (before, after, source, op, None, None), offset, _time(START))


def _user(key, name):
    return (key, name, f"{name}@example.org", None)


def _random_log(rng, records, users=6, days=5):
    """Changes of made-up users over a few days, many at equal times, some with a log position out of order."""
    rows = []
    for offset in range(records):
        key, ms = f"u{rng.randrange(users)}", START + rng.randrange(days * 8) * DAY // 8
        gone = rng.random() < 0.2
        image = _user(key, f"name{rng.randrange(3)}")
        rows.append(_record(offset, ms, "d" if gone else "u", image if gone else None, None if gone else image, rng.randrange(records)))
    return rows + rows[:5]


def _replay(log, key, ms):
    """The user's row at a time, by commit time, then log position."""
    past = [
        (source[3], source[10], offset, after if op != "d" else None)
        for _, (before, after, source, op, *_), offset, _ in log
        if (after or before)[0] == key and source[3] <= ms
    ]
    return max(past, key=lambda change: change[:3])[3] if past else None


def test_as_of_keeps_event_columns_with_clashing_names(spark):
    versions = spark.createDataFrame([("a", 5, ("x",)), ("a", 9, None)], "id string, at long, state struct<v string>")
    events = spark.createDataFrame([("a", 4, 1), ("a", 5, 2), ("a", 9, 3), ("a", 5, 2)], "id string, at long, day int")
    found = as_of(events, versions, "id", "at").select("at", "day", "state.v").collect()
    assert sorted(map(tuple, found), key=str) == [(4, 1, None), (5, 2, "x"), (5, 2, "x"), (9, 3, None)]
    assert as_of(events, versions.limit(0), "id", "at").where("state IS NULL").count() == 4


def _extract(spark, rows):
    return spark.createDataFrame([(_time(ms), *user) for ms, user in rows], "extract_ts timestamp, " + ", ".join(f"{f} string" for f in FIELDS))


def _state(log, extracts, key, ms):
    """The user's rows at a time: those of the last extract, unless a change came with or after it."""
    times = [t for t, _ in extracts if t <= ms]
    last = max(times, default=None)
    listed = {user for t, user in extracts if t == last and user[0] == key}
    changed = [s[3] for _, (b, a, s, *_), *_ in log if (a or b)[0] == key and s[3] <= ms]
    if changed and (last is None or max(changed) >= last):
        row = _replay(log, key, ms)
        return {row} if row else set()
    return listed


def test_intervals_of_the_tables_end_in_the_replayed_state(spark, odd_dir):
    intervals = lakehouse.user_history(spark, odd_dir).checkpoint()
    assert intervals.groupBy("id", "name", "email", "address", "valid_from").count().where("count > 1").count() == 0
    assert intervals.where("valid_to <= valid_from").count() == 0
    last = F.to_timestamp(F.lit("2024-03-25"))
    listed = spark.read.parquet(f"{odd_dir}/user_extracts.parquet").where(F.col("extract_ts") == last).select(FIELDS).distinct()
    changed = user_versions(lakehouse.user_log(spark, odd_dir), FIELDS).where(F.timestamp_millis("at") == last).select("id")
    held = rows_at(intervals, last).join(changed, "id", "left_anti").select(FIELDS)
    listed = listed.join(changed, "id", "left_anti").select(FIELDS)
    assert held.exceptAll(listed).count() == 0 and listed.exceptAll(held).count() == 0


def test_erasing_spreads_rows_without_an_id(spark):
    rows = spark.range(4000).selectExpr("IF(id % 100 = 0, CAST(id AS STRING), NULL) AS id", "'Ann' AS name", "id AS place")
    ids = spark.createDataFrame([("0",), ("100",), (None,)], "id string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        erased = erase(rows, ids, ["name"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(erased) == 4000 and {r["place"] for r in erased if r["name"] is None} == {0, 100}
    assert max(Counter(r["task"] for r in erased).values()) < 1000
