"""Change-log operators on hand-built logs."""

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import cdc


def _apply(old_rows, events):
    state = set(old_rows)
    for e in events:
        if e["before"] is not None:
            state.discard(tuple(e["before"]))
        if e["after"] is not None:
            state.add(tuple(e["after"]))
    return state


def test_snapshot_diff_replays_old_extract_into_new(spark):
    # Made-up extracts: an update, a case-only change, a vanished user, a new user,
    # an exact repeat and an id holding two rows.
    rows = [
        ("2024-03-01", "a", "Ann", "a@x.test", "1 Road"),
        ("2024-03-01", "b", "Bo", "b@x.test", "2 Road"),
        ("2024-03-01", "b", "Bo", "b@x.test", "2 Road"),
        ("2024-03-01", "c", "Cy", "c@x.test", "3 Road"),
        ("2024-03-01", "d", "Di", "d@x.test", "4 Road"),
        ("2024-03-16", "a", "Ann", "A@x.test", "1 Road"),
        ("2024-03-16", "b", "Bo", "b@x.test", "2 Road"),
        ("2024-03-16", "d", "Di", "d@x.test", "4 Road"),
        ("2024-03-16", "d", "Dee", "d@x.test", "4 Road"),
        ("2024-03-16", "e", "Ed", "e@x.test", "5 Road"),
    ]
    snaps = spark.createDataFrame(rows, "day string, id string, name string, email string, address string").select(
        F.to_timestamp("day").alias("snapshot_ts"), "id", "name", "email", "address"
    )
    events = cdc.snapshot_diff(snaps, ("id", "name", "email", "address")).collect()
    old = {r[1:] for r in rows if r[0] == "2024-03-01"}
    new = {r[1:] for r in rows if r[0] == "2024-03-16"}
    assert _apply(old, events) == new
    ops = sorted((e["id"], e["op"]) for e in events)
    assert ops == [("a", "u"), ("c", "d"), ("d", "c"), ("e", "c")]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_snapshot_diff_law_on_the_extract_table(spark, small_dir, odd_dir, scale):
    from lakeloom.plans import lakehouse

    tables = small_dir if scale == "small" else odd_dir
    snaps = spark.read.parquet(f"{tables}/user_snapshots.parquet")
    events = lakehouse.user_snapshot_diff(spark, tables).collect()
    times = sorted({r["snapshot_ts"] for r in snaps.select("snapshot_ts").distinct().collect()})
    for old_ts, new_ts in zip(times, times[1:]):
        old = {tuple(r)[1:] for r in snaps.where(F.col("snapshot_ts") == old_ts).collect()}
        new = {tuple(r)[1:] for r in snaps.where(F.col("snapshot_ts") == new_ts).collect()}
        assert _apply(old, [e for e in events if e["snapshot_ts"] == new_ts]) == new


def test_snapshot_events_wrap_every_row(spark, small_dir):
    from lakeloom.plans import lakehouse

    events = lakehouse.user_snapshot_events(spark, small_dir)
    assert events.count() == spark.read.parquet(f"{small_dir}/user_snapshots.parquet").count()
    assert events.where("op <> 'r' OR before IS NOT NULL").count() == 0


def test_pruned_scan_reads_only_after_image_fields(spark, small_dir):
    from lakeloom.plans import lakehouse

    plan = lakehouse.after_image_count(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:struct<after:struct<id:string>>>" in plan


def test_after_image_projection_reads_only_those_fields(spark, small_dir):
    from lakeloom.plans import lakehouse

    plan = lakehouse.payment_after_image(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:struct<after:struct<id:string,user_id:string,amount:int>>,offset:bigint" in plan


def test_delivery_counts(spark):
    rows = [("t", 0, 5, 0), ("t", 0, 5, 0), ("t", 0, 5, 0), ("t", 0, 6, 86_399), ("t", 0, 7, 86_400), ("t", 1, 5, 0)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, s long")
    counts = cdc.delivery_counts(records.withColumn("timestamp", F.timestamp_seconds("s")), "log")
    got = {(r["partition"], r["day"].day): (r["deliveries"], r["records"], r["copies"]) for r in counts.collect()}
    assert got == {(0, 1): (4, 2, 2), (0, 2): (1, 1, 0), (1, 1): (1, 1, 0)}


def test_lakehouse_build_keeps_test_results(spark, small_dir, tmp_path):
    from lakeloom.plans import lakehouse

    built = lakehouse.lakehouse_build(spark, small_dir, str(tmp_path / "lake"))
    expected = lakehouse.lakehouse_data_tests(spark, small_dir)
    assert sorted(built["tests"].collect()) == sorted(expected.collect())
    assert sorted(built["pairs"].collect()) == sorted(lakehouse.user_latest_payments(spark, small_dir).collect())
    assert built["manifest"].count() == 4
