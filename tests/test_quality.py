"""Quality checks, profiles and drift statistics on small made-up tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import monitor, quality


@pytest.fixture
def letters(spark):
    return spark.createDataFrame([("a", "p", 1), ("a", "q", 2), ("b", "p", 3), ("b", "q", 4)], "x string, z string, n int")


def test_entropy_and_mutual_information(spark, letters):
    ent = quality.check_entropy(letters, "t", ["x"]).first()
    assert ent["metric"] == pytest.approx(math.log(2), abs=1e-9)
    mi = {r["column_name"]: r["metric"] for r in quality.check_mutual_information(
        letters.withColumn("x2", F.col("x")), "t", [("x", "x2"), ("x", "z")]).collect()}
    assert mi["x,x2"] == pytest.approx(math.log(2), abs=1e-9)
    assert mi["x,z"] == pytest.approx(0.0, abs=1e-9)


def test_undefined_metrics_are_errors(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.0), (None, 1.0)], "s string, c double")
    assert quality.check_entropy(df, "t", ["s"]).first()["status"] == "error"
    corr = quality.check_correlation(df.withColumn("d", F.col("c") * 2), "t", [("c", "d")]).first()
    assert corr["metric"] is None and corr["status"] == "error"
    assert quality.check_completeness(df.limit(0), "t", ["s"]).first()["status"] == "error"


def test_regex_is_anchored_at_the_very_end(spark):
    df = spark.createDataFrame([("ok",), ("ok\n",), ("",), (None,), ("Ok",)], "s string")
    assert quality.check_regex(df, "t", {"s": r"\A[a-z]+\z"}).first()["failures"] == 3


def test_approx_unique_is_close_to_exact(spark):
    df = spark.range(0, 20000).select((F.col("id") % 15000).alias("v"))
    metric = quality.check_approx_unique(df, "t", ["v"]).first()["metric"]
    assert abs(metric - 0.75) / 0.75 <= 0.05


def test_unique_and_relationship_ignore_nulls(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (7,), (7,)], "k bigint")
    parent = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    assert quality.check_unique(child, "c", ["k"]).first()["failures"] == 2
    rel = quality.check_relationship(child, "k", parent, "k", "c.k", "p.k").first()
    assert rel["failures"] == 2 and rel["status"] == "fail"


def test_suite_covers_every_column_and_pair(spark, letters):
    rows = quality.run_suite(letters, "t").collect()
    names = {(r["check_name"], r["column_name"]) for r in rows}
    assert ("mutual_information", "x,z") in names and ("range", "n") in names and ("range", "x") not in names
    assert len(rows) == 3 * 3 + 1 + 3


def test_js_distance_of_known_shares(spark):
    binned = spark.createDataFrame(
        [("c", "current", "a"), ("c", "current", "b"), ("c", "reference", "a"), ("c", "reference", "a")],
        "g string, _win string, _bin string",
    )
    assert monitor.js_distance(binned, ["g"]).first()["distance"] == pytest.approx(0.557923, abs=1e-6)


def test_drift_flags_planted_shift_and_not_stable_data(spark):
    import datetime as dt

    base = dt.datetime(2024, 3, 24, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(hours=h), float(h % 10), "c") for h in range(7 * 24)]
    stable = rows + [(base + dt.timedelta(days=7, hours=h), float(h % 10), "c") for h in range(24)]
    shifted = rows + [(base + dt.timedelta(days=7, hours=h), 100.0 + h, "u") for h in range(24)]
    as_of = F.lit(dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    for data, expected in ((stable, False), (shifted, True)):
        df = spark.createDataFrame(data, "ts timestamp, v double, k string")
        out = {r["column_name"]: r["drifted"] for r in monitor.column_drift(
            df, F.col("ts"), {"v": F.col("v")}, {"k": F.col("k")}, as_of).collect()}
        assert out == {"v": expected, "k": expected}


def test_daily_anomalies_flag_a_planted_spike(spark):
    import datetime as dt

    from lakeloom.operators.cdc import daily_count_anomalies

    base = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    counts = [10, 11, 9, 10, 12, 10, 11, 60, 10]
    rows = [(base + dt.timedelta(days=d), 1.0) for d, n in enumerate(counts) for _ in range(n)]
    df = spark.createDataFrame(rows, "timestamp timestamp, v double")
    flagged = {r["day"].day: r["anomaly"] for r in daily_count_anomalies(df).collect()}
    assert flagged[8] is True and not any(v for d, v in flagged.items() if d != 8)
    by_metric = {r["day"].day: r["row_count"] for r in daily_count_anomalies(df, metric="v").collect()}
    assert by_metric[8] == 60.0


def test_sweep_continues_past_a_failing_table(spark, letters):
    from lakeloom.plans.checks import sweep_tables

    def broken():
        raise FileNotFoundError("no such table")

    out = sweep_tables(spark, {"bad": broken, "good": lambda: letters}, "2024-04-01 00:00:00").collect()
    bad = [r for r in out if r["table_name"] == "bad"]
    assert len(bad) == 1 and bad[0]["check_name"] == "suite" and bad[0]["status"] == "error"
    assert "no such table" in bad[0]["message"]
    assert {r["table_name"] for r in out} == {"bad", "good"} and len(out) == 1 + 13


def test_columns_exist_ignores_case(spark):
    df = spark.createDataFrame([(1, "x")], "ID int, Status string")
    rows = {r["column_name"]: (r["present"], r["status"]) for r in quality.check_columns_exist(df, ["id", "status", "amount"]).collect()}
    assert rows == {"id": (True, "pass"), "status": (True, "pass"), "amount": (False, "fail")}


def test_sweep_results_append_and_return_only_this_run(spark, letters, tmp_path):
    from lakeloom.plans.checks import read_results, store_results, sweep_tables

    target = str(tmp_path / "results")
    for day in ("2024-03-31 00:00:00", "2024-04-01 00:00:00"):
        store_results(sweep_tables(spark, {"t": lambda: letters}, day), target)
    stored = read_results(spark, target)
    assert stored.count() == 2 * 13 and "run_date" not in stored.columns
    assert os.path.isdir(os.path.join(target, "run_date=2024-04-01"))


def test_daily_results_on_made_up_rows(spark):
    import datetime as dt

    from lakeloom.operators.quality import check_days

    first, second = dt.datetime(2024, 3, 1, 23, 59), dt.datetime(2024, 3, 2)
    rows = [(first, 1, 5), (first, 1, None), (first, 2, 101), (second, 1, 0), (second, None, 100), (second, None, 7)]
    found = check_days(spark.createDataFrame(rows, "t timestamp, k int, v int"), "t", "t", ["v"], "k", {"v": (0, 100)})
    results = {(r["day"].day, r["check_name"]): (r["row_count"], r["failures"], r["status"]) for r in found.collect()}
    assert results == {
        (1, "not_null"): (3, 1, "fail"),
        (1, "range"): (3, 1, "fail"),
        (1, "unique"): (3, 1, "fail"),
        (2, "not_null"): (3, 0, "pass"),
        (2, "range"): (3, 0, "pass"),
        (2, "unique"): (3, 0, "pass"),
    }


def test_runs_share_one_lasting_table_without_doubling(spark, small_dir, tmp_path):
    from lakeloom.plans.checks import daily_quality_run, quality_sweep
    from lakeloom.sources.results import read_results

    target = str(tmp_path / "results")
    sweep = quality_sweep(spark, small_dir, target).count()
    daily = daily_quality_run(spark, small_dir, target).count()
    assert read_results(spark, target).count() == sweep + daily > 0
    quality_sweep(spark, small_dir, target)  # the same runs again
    daily_quality_run(spark, small_dir, target)
    assert read_results(spark, target).count() == sweep + daily
    later = daily_quality_run(spark, small_dir, target, run_ts="2024-04-02 00:00:00")
    assert later.count() == daily and read_results(spark, target).count() == sweep + 2 * daily
