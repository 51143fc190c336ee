"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to a common exponent and normalised:
1 keeps the natural mix, 0 gives every source the same weight.  The exponent is
found by bisection, so that the mix reaches a target entropy or no source is
repeated more than a limit.  The weights are realised as blocks of equal token
budget: every source is laid out in random order, pass after pass, up to its own
budget, and cut into as many parts as there are blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BINS = 1024  # steps in which a source's running token count is kept
BROADCAST_ROWS = 1_000_000  # small rows that are sent to every executor; beyond that they are shuffled


@dataclass
class Mixture:
    """Sources (None for rows without one), their tokens, their weights and how often each is passed over."""

    sources: list[str | None]
    tokens: np.ndarray
    exponent: float
    weights: np.ndarray
    passes: np.ndarray


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent between 0 and 1 for which a condition holds that larger ones keep; 1 if none does."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def plan_mixture(
    totals: dict[str | None, int], max_repeats: float | None = None, entropy: float | None = None, budget: float | None = None
) -> Mixture:
    """Weights and passes for sources with the given token counts.

    ``entropy`` (bits) asks for a mix no more even than that; ``max_repeats``
    asks that no source is passed over more often than that.  Both may be given.
    Without a ``budget`` in tokens, the smallest one is taken in which every
    source is used in full at least once.  Sources without tokens get weight 0
    and one pass.
    """
    names = sorted(totals, key=lambda name: (name is not None, name or ""))
    tokens = np.array([totals[name] for name in names], dtype=float)
    full = tokens > 0

    def weights(exponent: float) -> np.ndarray:
        powered = np.where(full, np.where(full, tokens, 1.0) / max(tokens.sum(), 1), 0.0)
        powered[full] **= exponent
        return powered / max(powered.sum(), 1e-300)

    def passes(exponent: float) -> np.ndarray:
        rates = np.ones(len(tokens))
        rates[full] = weights(exponent)[full] / tokens[full]
        if budget is not None:
            rates[full] *= budget
        elif full.any():
            rates[full] /= rates[full].min()
        return rates

    def holds(exponent: float) -> bool:
        own = weights(exponent)[full]
        even_enough = entropy is None or -(own * np.log2(own)).sum() <= entropy
        return even_enough and (max_repeats is None or passes(exponent)[full].max(initial=0) <= max_repeats)

    exponent = _bisect(holds)
    return Mixture(names, tokens, exponent, weights(exponent), passes(exponent))


def source_tokens(docs: DataFrame, source_col: str, size: Column) -> dict[str | None, int]:
    """Tokens of each source, NULL sources together."""
    rows = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(size).alias("n")).collect()
    return {row["source"]: int(row["n"] or 0) for row in rows}


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    blocks: int = 64,
    seed: int = 0,
    result_col: str = "mix",
) -> DataFrame:
    """The rows of ``docs`` as the mixture uses them, each with struct column ``mix`` (or named otherwise by ``result_col``).

    ``mix`` holds the ``block``, the ``pass`` (from 0) and ``place``, a random
    order within the block.  Writing the rows block by block gives every block
    the target weights; the running token count of a source is kept in 1024
    steps, so a share is met to about a thousandth of the source, or one document.
    Tokens are counted as bytes of text.  Documents with the same
    text have places of their own; rows that are equal in id and text share theirs.
    A column of the input with the result's name is replaced.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    mixture = plan_mixture(source_tokens(docs, source_col, size), max_repeats, entropy, budget)
    spark = docs.sparkSession
    plan = [
        (name, float(p), max(1, int(np.ceil(p)))) for name, p in zip(mixture.sources, mixture.passes.tolist(), strict=True)
    ]
    few = sum(rounds for _, _, rounds in plan) * BINS <= BROADCAST_ROWS
    small = F.broadcast if few else (lambda table: table)
    plan = small(spark.createDataFrame(plan, "_source string, _passes double, _rounds int"))
    key = F.xxhash64(id_col, F.coalesce(F.col(text_col), F.lit("")), F.lit(seed))
    packed = docs.select(
        F.struct(*[c for c in docs.columns if c != result_col]).alias("row"),
        F.col(source_col).cast("string").alias("source"),
        key.alias("key"),
        size.alias("size"),
    )

    def laid_out(rows: DataFrame) -> DataFrame:
        """One row for each document and pass, with its random bin in that pass."""
        rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("_rounds") - 1)))
        rows = rows.withColumn("place", F.xxhash64("key", "pass"))
        return rows.withColumn("bin", F.pmod("place", F.lit(BINS)).cast("int"))

    # Share of the source's tokens that lie before each bin of each pass: at most 1024 rows a source and pass.
    filled = laid_out(packed.select("source", "key", "size")).groupBy("source", "pass", "bin").agg(F.sum("size").alias("n"))
    group = Window.partitionBy("source", "pass")
    before = F.coalesce(F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = filled.select(
        F.col("source").alias("_step_source"),
        F.col("pass").alias("_step_pass"),
        F.col("bin").alias("_step_bin"),
        (before / F.greatest(F.sum("n").over(group), F.lit(1))).alias("before"),
    )
    same = F.col("source").eqNullSafe(F.col("_step_source")) & (F.col("pass") == F.col("_step_pass"))
    placed = laid_out(packed).join(small(steps), same & (F.col("bin") == F.col("_step_bin")))
    share = (F.col("pass") + F.col("before")) / F.col("_passes")
    used = placed.filter((F.col("pass") == 0) & (F.col("_passes") >= 1) | (share < 1))
    block = F.least(F.floor(share * blocks), F.lit(blocks - 1)).cast("int").alias("block")
    return used.select("row.*", F.struct(block, "pass", "place").alias(result_col))
