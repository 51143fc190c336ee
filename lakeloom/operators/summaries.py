"""Column profiles over any window of days, merged from one small stored summary per column and day.

A summary holds exact counts and two sketches: HyperLogLog for the number of distinct
values and KLL for quantiles.  Both merge without loss, so a week's profile reads seven
rows per column however many records the days hold.  With the sizes below, distinct counts
are off by about 0.8% (one standard deviation) and a quantile's rank by under 1%.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import utc_date

DISTINCT_BITS = 14
QUANTILE_SIZE = 400
_INTEGERS = ("tinyint", "smallint", "int", "bigint")
SCHEMA = "column_name string, row_count bigint, null_count bigint, distinct_sketch binary, quantile_sketch binary, day date"


def summarise_days(rows: DataFrame, ts: str, columns: Mapping[str, str]) -> DataFrame:
    """One summary per column and UTC day of ``ts``, in one pass over the rows.

    ``columns`` maps the name of each profiled column to its path, nested fields allowed.
    Integer columns also get a sketch of their quantiles.  Rows without a time belong to no day.
    """
    kept = rows.where(F.col(ts).isNotNull()).select(
        utc_date(F.col(ts)).alias("day"), *[F.col(path).alias(f"c{i}") for i, path in enumerate(columns.values())]
    )
    totals, parts = [], []
    for i, name in enumerate(columns):
        value = F.col(f"c{i}")
        is_integer = kept.schema[f"c{i}"].dataType.simpleString() in _INTEGERS
        totals += [F.count(value).alias(f"n{i}"), F.hll_sketch_agg(value.cast("string"), DISTINCT_BITS).alias(f"d{i}")]
        quantiles = F.lit(None).cast("binary")
        if is_integer:
            totals.append(F.kll_sketch_agg_bigint(value.cast("bigint"), QUANTILE_SIZE).alias(f"q{i}"))
            quantiles = F.when(F.col(f"n{i}") > 0, F.col(f"q{i}"))
        parts.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("row_count"),
                (F.col("row_count") - F.col(f"n{i}")).alias("null_count"),
                F.col(f"d{i}").alias("distinct_sketch"),
                quantiles.alias("quantile_sketch"),
            )
        )
    days = kept.groupBy("day").agg(F.count("*").alias("row_count"), *totals)
    return days.select(F.inline(F.array(*parts)), "day")


def store_summaries(summaries: DataFrame, target: str) -> None:
    """Store the summaries of whole days below ``target``; a day stored before is replaced, others stay untouched."""
    writer = summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(target)


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    """All stored summaries; a filter on ``day`` opens only those days' files."""
    return spark.read.schema(SCHEMA).parquet(target)


def _median(sketch: Column) -> Column:
    return F.when(sketch.isNotNull(), F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5)).cast("double"))


def rolling_profile(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every column and stored day, the profile of the ``days`` calendar days that end with it.

    A value that occurs on several days counts once.  ``median`` is NULL for columns that
    are not integers and for windows without a value.
    """
    ends = summaries.select(F.col("column_name"), F.col("day").alias("last_day"))
    reached = summaries.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    reached = reached.withColumn("last_day", F.date_add("day", F.col("later"))).join(ends, ["column_name", "last_day"], "left_semi")
    merged = reached.groupBy("column_name", F.col("last_day").alias("day")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).cast("double").alias("distinct_values"),
        F.count("quantile_sketch").alias("_sketches"),
        F.kll_merge_agg_bigint("quantile_sketch").alias("_quantiles"),
    )
    median = _median(F.when(F.col("_sketches") > 0, F.col("_quantiles")))
    return merged.select("column_name", "day", "row_count", "null_count", "distinct_values", median.alias("median"))
