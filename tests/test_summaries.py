"""Profiles merged from daily summaries against the records themselves."""

import datetime as dt

from pyspark.sql import functions as F

from lakeloom.operators.summaries import read_summaries, rolling_profile, store_summaries, summarise_days


def _day(number):
    return dt.date(2024, 3, number)


def _log(spark, days):
    """Made-up rows: on day d, the values from 100 * d on; every tenth is NULL."""
    rows = spark.range(1000).select("id", F.explode(F.array(*[F.lit(d) for d in days])).alias("d"))
    value = F.when(F.col("id") % 10 != 0, F.col("id") + 100 * F.col("d"))
    ts = F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit("2024-03-01"))) + (F.col("d") - 1) * 86_400_000_000 + F.col("id"))
    return rows.select(ts.alias("ts"), value.alias("value"), F.struct(value.cast("string").alias("text")).alias("inner"))


COLUMNS = {"value": "value", "text": "inner.text"}


def test_window_merges_days_and_leaves_gaps_out(spark, tmp_path):
    target = str(tmp_path / "summaries")
    store_summaries(summarise_days(_log(spark, [1, 2, 9]), "ts", COLUMNS), target)
    found = {(r.column_name, r.day): r for r in rolling_profile(read_summaries(spark, target)).collect()}
    assert set(found) == {(c, _day(d)) for c in COLUMNS for d in (1, 2, 9)}
    two = found["value", _day(2)]
    assert (two.row_count, two.null_count) == (2000, 200)
    assert abs(two.distinct_values / 1000 - 1) < 0.05  # 100 ... 1199 less every tenth, most of them on both days
    assert abs(two.median - 650) < 40
    assert found["value", _day(9)].row_count == 1000  # day 2 is seven days earlier
    assert found["text", _day(2)].median is None
    assert found["text", _day(2)].distinct_values == two.distinct_values


def test_a_new_day_needs_no_earlier_records(spark, tmp_path):
    apart, whole = str(tmp_path / "apart"), str(tmp_path / "whole")
    for days in ([1, 2], [3], [3]):  # the last one is repeated
        store_summaries(summarise_days(_log(spark, days), "ts", COLUMNS), apart)
    store_summaries(summarise_days(_log(spark, [1, 2, 3]), "ts", COLUMNS), whole)
    exact = ["column_name", "day", "row_count", "null_count", "distinct_values"]
    rows = [sorted(rolling_profile(read_summaries(spark, t)).select(exact).collect()) for t in (apart, whole)]
    assert rows[0] == rows[1] and len(rows[0]) == 6


def test_columns_without_values(spark, tmp_path):
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 5), None), (None, 3)], "ts timestamp, value int")
    store_summaries(summarise_days(rows, "ts", {"value": "value"}), str(tmp_path / "s"))
    (row,) = rolling_profile(read_summaries(spark, str(tmp_path / "s"))).collect()
    assert tuple(row) == ("value", _day(5), 1, 1, 0.0, None)
