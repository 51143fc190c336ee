"""Pairing streamed predictions with ground truth that arrives within a maximum delay.

Both streams are kept by the UTC day of their event times.  A batch is paired with itself and with the
days that its records can reach, so neither memory nor reading grows with the history,
and no pair is lost however late or out of order its two records arrive.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import MICROS_PER_DAY, utc_day_number
from lakeloom.sources.tables import read_if_stored
from lakeloom.streaming.capture import write_batch
from lakeloom.streaming.store import run_until_caught_up

_RECORD = "id bigint, model string, ts timestamp, value int"


def pair(predictions: DataFrame, truth: DataFrame, max_delay_days: float = 3) -> DataFrame:
    """Each prediction with each label of the same id from its own time up to ``max_delay_days`` later.

    A day is exactly 24 hours.  Repeated and corrected labels each pair; every model's
    prediction pairs on its own.
    """
    p = predictions.select(F.col("id").alias("_id"), "model", F.col("ts").alias("prediction_ts"), F.col("value").alias("prediction"))
    g = truth.select("id", F.col("ts").alias("label_ts"), F.col("value").alias("label"))
    delay = F.unix_micros("label_ts") - F.unix_micros("prediction_ts")
    in_time = delay.between(0, int(round(max_delay_days * MICROS_PER_DAY)))
    return p.join(g, (F.col("_id") == F.col("id")) & in_time).select("id", "model", "prediction_ts", "prediction", "label_ts", "label")


class PairingStore:
    """Predictions, labels and their pairs below one folder, the first two by day of event time."""

    def __init__(self, spark: SparkSession, dest: str, max_delay_days: float = 3):
        self.spark = spark
        self.dest = dest.rstrip("/")
        self.max_delay_days = max_delay_days

    def earlier(self, kind: str, days: set[int], batch_id: int) -> DataFrame:
        """Records of a kind on some days from the batches before ``batch_id``; other days' files are not listed."""
        stored = None
        if days:
            folders = ",".join(f"day={day}" for day in sorted(days))
            stored = read_if_stored(self.spark, f"{self.dest}/{kind}/{{{folders}}}/batch=*", f"{_RECORD}, batch_id bigint")
        if stored is None:
            return self.spark.createDataFrame([], _RECORD)
        return stored.where(F.col("batch_id") < batch_id).drop("batch_id")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of records (kind, id, model, ts, value) and its pairs; a replayed batch changes nothing."""
        batch = batch.where("id IS NOT NULL AND ts IS NOT NULL").withColumn("day", utc_day_number(F.col("ts"))).persist()
        try:
            days = [(row["kind"], row["day"]) for row in batch.select("kind", "day").distinct().collect()]
            reach = range(math.ceil(self.max_delay_days) + 1)
            label_days = {day + later for kind, day in days if kind == "predictions" for later in reach}
            prediction_days = {day - later for kind, day in days if kind == "labels" for later in reach}
            new = {kind: batch.where(F.col("kind") == kind).drop("kind", "day") for kind in ("predictions", "labels")}
            known_labels = self.earlier("labels", label_days, batch_id).unionByName(new["labels"])
            known_predictions = self.earlier("predictions", prediction_days, batch_id)
            pairs = pair(new["predictions"], known_labels, self.max_delay_days)
            write_batch(pairs.unionByName(pair(known_predictions, new["labels"], self.max_delay_days)), f"{self.dest}/pairs", batch_id)
            for kind in {kind for kind, _ in days}:
                records = batch.where(F.col("kind") == kind).drop("kind")
                records.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("batch", F.lit(batch_id)).write.mode(
                    "overwrite"
                ).option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{self.dest}/{kind}")
        finally:
            batch.unpersist()

    def pairs(self) -> DataFrame:
        """All pairs found so far."""
        return self.spark.read.parquet(f"{self.dest}/pairs").drop("batch_id")


def start_pairing(predictions: DataFrame, truth: DataFrame, dest: str, checkpoint: str, max_delay_days: float = 3) -> PairingStore:
    """Pair a stream of predictions (id, model, ts, prediction) with one of labels (id, ts, label) below ``dest``."""
    records = predictions.select(F.lit("predictions").alias("kind"), "id", "model", "ts", F.col("prediction").alias("value")).unionByName(
        truth.select(F.lit("labels").alias("kind"), "id", F.lit(None).cast("string").alias("model"), "ts", F.col("label").alias("value"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        PairingStore(batch.sparkSession, dest, max_delay_days).add(batch, batch_id)

    run_until_caught_up(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))
    return PairingStore(predictions.sparkSession, dest, max_delay_days)
