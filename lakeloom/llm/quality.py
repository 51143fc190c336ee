"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted, one over texts of the
wanted quality and one over all raw text.  The log of their ratio is a
document's importance weight; adding Gumbel noise to the log weights and taking
the k largest draws k documents without replacement in proportion to weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.labelled import sample_labels
from lakeloom.llm.shingles import AS_IS, mix, word_hashes
from lakeloom.llm.textbytes import SMALL_BLOCK, padded_blocks, segment_sums
from lakeloom.session import ensure_checkpoint_dir

BUCKETS = 1 << 14
_REPEAT = np.uint64(1)  # stands for a word that equals the one before it


def _piece_classes() -> np.ndarray:
    """Runs of letters and digits are words, runs of other visible characters are words of their own."""
    classes = np.full(256, 2, dtype=np.int8)
    classes[[32, 9, 10, 11, 12, 13]] = 0
    classes[48:58] = classes[65:91] = classes[97:123] = classes[128:] = 1
    return classes


_CLASSES = _piece_classes()


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words and word pairs of runs of texts, with each text's end."""
    for data, _, ends in padded_blocks(texts, 1, SMALL_BLOCK):
        start, words = word_hashes(data, _CLASSES, AS_IS)
        cuts = np.searchsorted(start, ends)
        first = np.zeros(len(words) + 1, dtype=bool)
        first[np.concatenate(([0], cuts))] = True
        before = np.concatenate((np.zeros(1, np.uint64), words[:-1]))[: len(words)]
        before[first[:-1]] = 0
        words = np.where(words == before, _REPEAT, words)
        pairs = mix(words + np.uint64(3) * before)
        buckets = np.stack((words, pairs), axis=1).ravel() & np.uint64(BUCKETS - 1)
        yield buckets.astype(np.int32), 2 * cuts


@dataclass
class ImportanceModel:
    """Log ratio of target to raw probability for each n-gram bucket, and the cut between labelled texts."""

    log_ratio: np.ndarray
    cut: float = 0.0

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        """Log importance weight of each text; 0 for NULL and for texts without words."""
        parts = []
        for buckets, ends in _features(texts):
            starts = np.concatenate(([0], ends[:-1]))
            parts.append(segment_sums(self.log_ratio[buckets], starts, ends))
        return np.concatenate(parts) if parts else np.zeros(0)

    def log_weight(self, text: Column) -> Column:
        """Log importance weight of a text column."""

        @F.arrow_udf("double")
        def weigh(texts: pa.Array) -> pa.Array:
            return pa.array(self.log_weights(texts))

        return weigh(text)


def _count(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bucket counts of target texts and of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            target = batch.column(1).fill_null(False)
            for i, texts in enumerate((batch.column(0).filter(target), batch.column(0))):
                for buckets, _ in _features(texts):
                    total[i] += np.bincount(buckets, minlength=BUCKETS)
        bucket = pa.array(np.arange(BUCKETS, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([bucket, *map(pa.array, total)], names=["bucket", "target", "raw"])

    counted = rows.mapInArrow(count, "bucket int, target long, raw long")
    found = counted.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas()
    target, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    target[found["bucket"]], raw[found["bucket"]] = found["target"], found["raw"]
    return target, raw


def train_importance(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_class: int = 10_000,
) -> ImportanceModel:
    """Count both models over whole texts and find the cut between labelled good and poor texts.

    At most ``per_class`` labelled documents of each class are used; the raw
    model covers every document.  The cut is the log weight that best separates
    the two classes (mean of both recalls), moved to the middle of the gap found
    there; without labels of both classes it is 0.
    """
    sample = F.broadcast(sample_labels(labels, id_col, label_col, per_class))
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(sample, "key", "left")
    target, raw = _count(rows.select("text", (F.col("label") == 1).alias("target")))
    model = ImportanceModel(np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS)))
    if not target.any():
        return ImportanceModel(np.zeros(BUCKETS))
    weighed = rows.filter("label IS NOT NULL").select("label", model.log_weight(F.col("text")).alias("w")).toPandas()
    good, poor = (np.sort(weighed["w"][weighed["label"] == value].to_numpy()) for value in (1, 0))
    if len(good) and len(poor):
        cuts = np.unique(np.concatenate((good, poor)))
        lost, caught = np.searchsorted(good, cuts) / len(good), np.searchsorted(poor, cuts) / len(poor)
        best = int(np.argmax(caught - 2 * lost))  # losing a good text counts double
        model.cut = float((cuts[best] + cuts[max(best - 1, 0)]) / 2)
    return model


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a one-column table of doubles, found by narrowing a histogram.

    Infinity if k is below 1, minus infinity if there are fewer than k values.
    """
    if k < 1:
        return float("inf")
    v = F.col(values.columns[0])
    low, high = values.agg(F.min(v), F.max(v)).first()
    rest = k
    while low is not None and low < high:
        place = F.least(F.floor((v - low) / ((high - low) / bins)), F.lit(bins - 1))
        found = values.filter(v.between(low, high)).groupBy(place.alias("bin"))
        for row in found.agg(F.count("*").alias("n"), F.min(v).alias("low"), F.max(v).alias("high")).orderBy(F.desc("bin")).collect():
            if row["n"] >= rest:
                low, high = row["low"], row["high"]
                break
            rest -= row["n"]
        else:
            return float("-inf")
    return float("-inf") if low is None or values.count() < k else low


def gumbel(text: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise drawn from a text's hash: the same on every run, and for equal texts."""
    uniform = (F.pmod(F.xxhash64(F.coalesce(text, F.lit("")), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample(
    docs: DataFrame, model: ImportanceModel, id_col: str = "doc_id", text_col: str = "text", k: int | None = None, seed: int = 0
) -> DataFrame:
    """Every document's ``log_weight``, ``sampling_key`` and whether it is among the k largest keys (``selected``).

    Without ``k``, as many documents are drawn as have a log weight above the
    model's cut.  Documents with the same text as the last one drawn are drawn,
    too.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    weighed = docs.select(F.col(id_col), model.log_weight(text).alias("log_weight"), gumbel(text, seed).alias("noise"))
    keyed = weighed.select(id_col, "log_weight", (F.col("log_weight") + F.col("noise")).alias("sampling_key")).checkpoint()
    if k is None:
        k = keyed.filter(F.col("log_weight") > model.cut).count()
    return keyed.withColumn("selected", F.col("sampling_key") >= kth_largest(keyed.select("sampling_key"), k))


def keep_selected(
    docs: DataFrame, model: ImportanceModel, text_col: str = "text", k: int | None = None, seed: int = 0
) -> DataFrame:
    """The rows of ``docs`` that ``resample`` selects, with their columns unchanged."""
    text = F.col(text_col)
    keyed = resample(docs.select(F.lit(0).alias("id"), text.alias("text")), model, "id", "text", k, seed)
    least = keyed.filter("selected").agg(F.min("sampling_key")).first()[0]
    if least is None:
        return docs.limit(0)
    return docs.filter(model.log_weight(text) + gumbel(text, seed) >= least)
