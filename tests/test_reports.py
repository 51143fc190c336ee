"""Reports on check results and landed logs, and partial exports, on small made-up rows with the results written out."""

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import cdc, quality
from lakeloom.plans import checks, lakehouse

AS_OF = "2024-04-01 00:00:00"


@pytest.fixture
def results(spark):
    rows = [
        ("t", "not_null", "a", "pass", None, "2024-03-31 10:00:00"),
        ("t", "not_null", "a", "pass", None, "2024-03-31 10:00:00"),  # stored twice, counts once
        ("t", "not_null", "a", "fail", "2 rows", "2024-03-31 12:00:00"),
        ("t", "not_null", "a", "fail", "too old", "2024-03-24 23:00:00"),
        ("t", "range", "b", "error", "no rows", "2024-03-30 00:00:00"),
        ("t", "range", "b", "fail", "too new", AS_OF),
    ]
    table = spark.createDataFrame(rows, "table_name string, check_name string, column_name string, status string, message string, ts string")
    return table.withColumn("run_ts", F.to_timestamp("ts")).drop("ts")


def test_history_counts_each_run_of_the_last_week_once(results):
    report = checks.history_report(results, AS_OF).withColumn("last_run_ts", F.date_format("last_run_ts", "MM-dd HH"))
    assert sorted(map(tuple, report.collect())) == [
        ("t", "not_null", 2, 0.5, "fail", "03-31 12"),
        ("t", "range", 1, 0.0, "error", "03-30 00"),
    ]


def test_alerts_show_the_last_failure_of_the_last_day(results):
    report = checks.alert_report(results, AS_OF).withColumn("last_failure_ts", F.date_format("last_failure_ts", "MM-dd HH"))
    assert list(map(tuple, report.collect())) == [("t", "not_null", 1, "03-31 12", "fail", "2 rows")]


def test_landed_log_is_judged_by_age_volume_and_completeness(spark):
    log = spark.sql(
        "SELECT TIMESTAMP'2024-03-31 23:30:00' AS timestamp, named_struct('op', 'c', 'after', named_struct('id', 'x')) AS value UNION ALL "
        "SELECT TIMESTAMP'2024-03-31 10:00:00', named_struct('op', 'u', 'after', named_struct('id', CAST(NULL AS STRING))) UNION ALL "
        "SELECT TIMESTAMP'2024-03-30 10:00:00', named_struct('op', 'd', 'after', named_struct('id', CAST(NULL AS STRING)))"
    )
    as_of = F.lit(AS_OF).cast("timestamp")
    for least, status in ((1.0, "fail"), (0.5, "pass")):
        row = cdc.landed_sla(log, "log", as_of, min_completeness=least).first()
        assert (row["freshness_seconds"], row["rows_last_day"], row["completeness"], row["status"]) == (1800, 2, 0.5, status)
    assert cdc.landed_sla(log.limit(0), "log", as_of).first()["status"] == "fail"


def test_accepted_values_ignore_null_and_custom_checks_count_rows(spark):
    rows = spark.createDataFrame([("a",), ("c",), (None,)], "s string")
    found = quality.run_scalar_checks(rows, "t", quality.accepted_values_checks({"s": ["a", "b"]})).first()
    assert (found["failures"], found["status"]) == (1, "fail")
    assert [quality.check_custom(x, "rule").first()["status"] for x in (rows, rows.limit(0))] == ["fail", "pass"]


@pytest.mark.parametrize("pattern", ["%", "user_latest%"])
def test_exported_pairs_are_the_same_with_and_without_the_stored_latest_payments(spark, small_dir, tmp_path, pattern):
    manifest = lakehouse.relation_export(spark, small_dir, str(tmp_path), table_pattern=pattern).collect()
    assert len(manifest) == (4 if pattern == "%" else 1)
    target = next(row["target"] for row in manifest if row["relation"] == "user_latest_payments")
    expected = lakehouse.user_latest_payments(spark, small_dir)
    assert sorted(map(tuple, spark.read.parquet(target).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
