"""Streams over folders of part files, damaged stored data, and NULLs inside nested values."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import quality
from lakeloom.plans import checks
from lakeloom.streaming import labels


def _as_folders(spark, source, target, names, parts=3):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_labels_pair_in_any_order_of_arrival(spark, tmp_path):
    order = list(range(40))
    random.Random(3).shuffle(order)
    for name, extra in (("p", "'m' AS model, 1 AS prediction"), ("g", "1 AS label")):
        for day in order:
            row = spark.sql(f"SELECT {day}L AS id, timestamp_seconds({day} * 86400) AS ts, {extra}")
            row.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    one_by_one = [
        spark.readStream.schema(spark.read.parquet(str(tmp_path / name)).schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / name))
        for name in "pg"
    ]
    labels.start_pairing(*one_by_one, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert labels.PairingStore(spark, str(tmp_path / "out")).pairs().select("id").distinct().count() == 40


def test_mutual_information_without_common_rows_is_an_error(spark):
    rows = spark.createDataFrame([(1, None), (None, 2)], "a int, b int")
    result = quality.check_mutual_information(rows, "t", [("a", "b")]).first()
    assert result["metric"] is None and result["status"] == "error"


def test_sweep_stores_the_other_tables_when_one_is_damaged(spark, tmp_path):
    good = spark.range(20).select((F.col("id") % 3).alias("a"), (F.col("id") % 4).alias("b"))

    def broken():
        return good.select(F.raise_error(F.lit("unreadable page" + "!" * 1200)).cast("int").alias("a"), "b")

    target = str(tmp_path / "results")
    for run in ("2024-03-01 00:00:00", "2024-03-02 00:00:00"):
        checks.store_sweep(spark, {"broken": broken, "good": lambda: good}, run, target)
    stored = checks.read_results(spark, target)
    assert stored.select("run_ts").distinct().count() == 2
    errors = stored.filter("table_name = 'broken'").collect()
    assert len(errors) == 2 and all("!" * 1200 in row["message"] for row in errors)
    assert stored.filter("table_name = 'good' AND status <> 'error'").count() > 0
