"""Labelled rows for fitting classifiers, whole or as a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_in_part(key: Column, parts: int, part: int) -> Column:
    """Whether a key's CRC-32, taken of its text form, leaves the given remainder; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts == part


def known_labels(labels: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """The 0/1 label of every key as (key, label).

    Rows with a NULL key or label are left out; a key with both labels counts as 1.
    """
    rows = labels.select(F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label"))
    return rows.filter("key IS NOT NULL AND label IN (0, 1)").groupBy("key").agg(F.max("label").alias("label"))


def sample_labels(labels: DataFrame, key_col: str, label_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` keys of each label in ``known_labels``, the same ones on every run."""
    rows = known_labels(labels, key_col, label_col)
    order = [F.xxhash64("key"), F.col("key")]
    one, zero = (rows.filter(F.col("label") == value).orderBy(*order).limit(per_class) for value in (1, 0))
    return one.unionAll(zero)
