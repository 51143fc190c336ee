"""Monitoring: data drift, prediction drift and model performance.

The current window is ``[as_of - 1 day, as_of)`` and the reference window
the seven days before it.  Drift is the base-2 Jensen-Shannon distance (the
square root of the divergence; Lin, IEEE Trans. Inf. Theory 37(1), 1991)
between the two windows' bin shares.  Numeric columns use 10 equal-width
bins over the reference range plus one bin below and one above; categorical
columns use one bin per value; NULL is its own bin.  No operator reads the
clock: ``as_of`` is always a parameter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import shift_days, utc_day_number

NUMERIC_BINS = 10
CURRENT = "current"
REFERENCE = "reference"


def window_of(ts: Column, as_of: Column, reference_days: int = 7) -> Column:
    """``current``, ``reference`` or NULL for a timestamp relative to ``as_of``."""
    day_start = shift_days(as_of, -1)
    ref_start = shift_days(as_of, -1 - reference_days)
    return F.when((ts >= day_start) & (ts < as_of), F.lit(CURRENT)).when(
        (ts >= ref_start) & (ts < day_start), F.lit(REFERENCE)
    )


def numeric_bin(value: Column, lo, hi, bins: int = NUMERIC_BINS) -> Column:
    """Bin label of a numeric value against the reference range [lo, hi]."""
    if lo is None or hi is None:
        return F.when(value.isNull(), F.lit("null")).otherwise(F.lit("value"))
    v = value.cast("double")
    span = float(hi) - float(lo)
    index = (
        F.lit(bins - 1)
        if span == 0
        else F.least(F.floor((v - F.lit(float(lo))) * F.lit(bins) / F.lit(span)), F.lit(bins - 1))
    )
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v < F.lit(float(lo)), F.lit("below"))
        .when(v > F.lit(float(hi)), F.lit("above"))
        .otherwise(F.concat(F.lit("bin"), index.cast("int").cast("string")))
    )


def categorical_bin(value: Column) -> Column:
    """Bin label of a categorical value: the value itself, NULL in its own bin."""
    return F.when(value.isNull(), F.lit("null")).otherwise(F.concat(F.lit("v:"), value.cast("string")))


def js_distance(binned: DataFrame, group: Sequence[str]) -> DataFrame:
    """Jensen-Shannon distance per group from rows of (group..., ``_bin``, ``_win``).

    Bin counts per window are one aggregate; totals per group come from
    those counts.  An empty window gives a NULL distance.
    """
    counts = binned.groupBy(*group, "_bin").agg(
        F.count_if(F.col("_win") == CURRENT).alias("_c"),
        F.count_if(F.col("_win") == REFERENCE).alias("_r"),
    )
    totals = counts.groupBy(*group).agg(F.sum("_c").alias("_total_c"), F.sum("_r").alias("_total_r"))
    p = F.try_divide(F.col("_c").cast("double"), F.col("_total_c").cast("double"))
    q = F.try_divide(F.col("_r").cast("double"), F.col("_total_r").cast("double"))
    m = (p + q) / 2
    term = F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0)) + F.when(q > 0, q * F.log2(q / m)).otherwise(
        F.lit(0.0)
    )
    divergence = counts.join(totals, list(group)).groupBy(*group).agg(
        (F.sum(term) / 2).alias("_js"), F.first("_total_c").alias("_total_c"), F.first("_total_r").alias("_total_r")
    )
    return divergence.select(
        *group,
        F.when((F.col("_total_c") > 0) & (F.col("_total_r") > 0), F.sqrt(F.greatest(F.col("_js"), F.lit(0.0)))).alias("distance"),
    )


def column_drift(
    df: DataFrame,
    ts: Column,
    numeric: Mapping[str, Column],
    categorical: Mapping[str, Column],
    as_of: Column,
    threshold: float = 0.1,
) -> DataFrame:
    """Drift of each monitored column between the last day and the 7 days before it.

    The reference range of numeric columns is one small aggregate read back
    as literals; every column is then binned and counted in one shuffle.
    """
    spark = df.sparkSession
    rows = df.select(
        window_of(ts, as_of).alias("_win"),
        *[c.alias(f"_n_{name}") for name, c in numeric.items()],
        *[c.alias(f"_c_{name}") for name, c in categorical.items()],
    ).where(F.col("_win").isNotNull())
    ranges = {}
    if numeric:
        stats = (
            rows.where(F.col("_win") == REFERENCE)
            .agg(*[F.min(f"_n_{n}").alias(f"lo_{i}") for i, n in enumerate(numeric)],
                 *[F.max(f"_n_{n}").alias(f"hi_{i}") for i, n in enumerate(numeric)])
            .first()
        )
        ranges = {n: (stats[f"lo_{i}"], stats[f"hi_{i}"]) for i, n in enumerate(numeric)}
    bins = [F.struct(F.lit(n).alias("column_name"), numeric_bin(F.col(f"_n_{n}"), *ranges[n]).alias("_bin")) for n in numeric]
    bins += [F.struct(F.lit(n).alias("column_name"), categorical_bin(F.col(f"_c_{n}")).alias("_bin")) for n in categorical]
    binned = rows.select("_win", F.inline(F.array(*bins)))
    names = spark.createDataFrame([(n,) for n in [*numeric, *categorical]], "column_name string")
    distances = names.join(js_distance(binned, ["column_name"]), "column_name", "left")
    return distances.select(
        "column_name", "distance", F.when(F.col("distance").isNotNull(), F.col("distance") > threshold).alias("drifted")
    )


def dataset_drift(drift: DataFrame, share: float = 0.3) -> DataFrame:
    """Flag the dataset when the share of drifted columns (with a verdict) reaches ``share``."""
    judged = drift.where(F.col("drifted").isNotNull())
    stats = judged.agg(
        F.count(F.lit(1)).cast("bigint").alias("columns"),
        F.count_if(F.col("drifted")).cast("bigint").alias("drifted_columns"),
    )
    ratio = F.try_divide(F.col("drifted_columns").cast("double"), F.col("columns").cast("double"))
    return stats.select(
        "columns", "drifted_columns", ratio.alias("share"), (ratio >= share).alias("dataset_drift")
    )


def prediction_drift(preds: DataFrame, as_of: Column, threshold: float = 0.15, model: str = "model",
                     prediction: str = "prediction", ts: str = "ts") -> DataFrame:
    """Drift of each model's prediction distribution; one row per model seen in either window."""
    binned = preds.select(
        F.col(model).alias("model"), window_of(F.col(ts), as_of).alias("_win"), categorical_bin(F.col(prediction)).alias("_bin")
    ).where(F.col("_win").isNotNull())
    return js_distance(binned, ["model"]).select(
        "model", "distance", F.when(F.col("distance").isNotNull(), F.col("distance") > threshold).alias("drifted")
    )


def latest_labels(truth: DataFrame) -> DataFrame:
    """One label per request id: the latest arrival (exact repeats are one row)."""
    return truth.groupBy("id").agg(F.max_by("label", F.struct("ts", "label")).alias("label"))


def model_performance(preds: DataFrame, truth: DataFrame, drop: float = 0.05, lookback_days: int = 7) -> DataFrame:
    """Daily accuracy and F1 (class 1) per model, alerting on a drop below the trailing mean.

    Labels are reduced to one per id before the join, so each prediction
    pairs with at most one label.  The trailing mean runs per model over its
    daily rows (one row per day), a range frame on the day number.
    """
    labels = latest_labels(truth)
    paired = preds.where(F.col("prediction").isNotNull()).join(labels, "id")
    pred, label = F.col("prediction"), F.col("label")
    daily = paired.groupBy("model", utc_day_number(F.col("ts")).alias("_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(pred == label).alias("_correct"),
        F.count_if((pred == 1) & (label == 1)).alias("_tp"),
        F.count_if((pred == 1) & (label != 1)).alias("_fp"),
        F.count_if((pred != 1) & (label == 1)).alias("_fn"),
    )
    scored = daily.select(
        "model",
        "_day",
        "n",
        (F.col("_correct") / F.col("n")).alias("accuracy"),
        F.try_divide(
            (2 * F.col("_tp")).cast("double"), (2 * F.col("_tp") + F.col("_fp") + F.col("_fn")).cast("double")
        ).alias("f1"),
    )
    scored = scored.withColumn("f1", F.when(F.col("f1").isNotNull() & ~F.isnan("f1"), F.col("f1")))
    trailing = Window.partitionBy("model").orderBy("_day").rangeBetween(-lookback_days, -1)
    with_means = scored.withColumn("_acc_mean", F.avg("accuracy").over(trailing)).withColumn(
        "_f1_mean", F.avg("f1").over(trailing)
    )
    alert = F.coalesce(F.col("_acc_mean") - F.col("accuracy") > drop, F.lit(False)) | F.coalesce(
        F.col("_f1_mean") - F.col("f1") > drop, F.lit(False)
    )
    return with_means.select(
        "model", F.date_from_unix_date("_day").alias("day"), "n", "accuracy", "f1", alert.alias("alert")
    )
