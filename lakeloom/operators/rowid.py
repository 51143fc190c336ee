"""Dense, gap-free row positions in a total order, without a single-task window.

A window with an ORDER BY and no PARTITION BY sends every row to one task.
Instead rows are range-partitioned on the order, sorted within each
partition and numbered there; per-partition counts (one small row per
partition) give each partition's starting offset.  The numbered data is
checkpointed first, so the counts and the rows always describe the same
partitioning, even when executors are lost and tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties in any order).

    Equal sort keys may all land in one range partition; callers that expect
    a heavily repeated key should add a tie-breaking column to ``order``.
    ``partitions`` defaults to the session's number of shuffle partitions.
    The per-partition offset table has one row per range partition, so its
    broadcast is bounded by the partition count.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_rowid_pid", F.spark_partition_id())
        .withColumn("_rowid_local", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    numbered = numbered.withColumn(
        "_rowid_local", F.col("_rowid_local") - F.shiftleft(F.col("_rowid_pid").cast("bigint"), _LOCAL_BITS)
    )
    # One row per partition: a bounded table, safe to broadcast.
    offsets = (
        numbered.groupBy("_rowid_pid")
        .agg(F.count(F.lit(1)).alias("_rowid_n"))
        .withColumn("_rowid_start", F.sum("_rowid_n").over(Window.orderBy("_rowid_pid")) - F.col("_rowid_n"))
        .select("_rowid_pid", "_rowid_start")
    )
    return (
        numbered.join(F.broadcast(offsets), "_rowid_pid")
        .withColumn(name, F.col("_rowid_start") + F.col("_rowid_local") + F.lit(1))
        .drop("_rowid_pid", "_rowid_local", "_rowid_start")
    )


def dense_row_id(df: DataFrame, order: Sequence[str], name: str = "row_id") -> DataFrame:
    """A gap-free id from 1 in ``order`` (which should be unique for a repeatable result)."""
    return with_position(df, order, name)
