"""How text filters interact: what each removes, in every order in which they can be applied.

Every text gets a bit mask of the filters that it fails.  Rows of one part and
mask are counted first, so that a part has at most 2**filters cells.  Each cell
is then folded along all orders of the filters, one struct of counts per order
and step, and the cells of a part are added up element by element.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import ensure_checkpoint_dir

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
REPEATS = "repeats"  # marks the filter that an earlier row with the same text makes a row fail
_SPACE = r"[\x20\x09-\x0D]+"


def text_filters() -> dict[str, Column | str]:
    """Five usual filters of a column ``text``; a row fails where the condition holds."""
    words = F.filter(F.split("text", _SPACE), lambda word: word != "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
        "E": REPEATS,
    }


def failed_filters(docs: DataFrame, filters: Mapping[str, Column | str], id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Rows (id, part, mask): bit i of the mask is set where the i-th filter fails the row.

    A row fails a ``REPEATS`` filter if a row with a smaller id has the same text,
    told by its MD5 sum.  A NULL id counts as greater than all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    bits = [
        F.when(condition, 1 << i).otherwise(0) if isinstance(condition, Column) else F.lit(0)
        for i, condition in enumerate(filters.values())
    ]
    rows = texts.select("id", "part", sum(bits[1:], bits[0]).alias("mask"), F.md5("text").alias("sum"))
    repeats = sum(1 << i for i, condition in enumerate(filters.values()) if isinstance(condition, str))
    if not repeats:
        return rows.drop("sum")
    rows = rows.checkpoint()
    # The first row of a text is found by its own id, so that thousands of copies never meet in one task.
    first = rows.groupBy("sum").agg(F.min("id").alias("id")).select("sum", "id", F.lit(True).alias("first"))
    named = rows.join(first.select(F.col("sum").alias("s"), F.col("id").alias("i"), "first"), F.expr("sum = s AND id <=> i"), "left")
    return named.select("id", "part", F.when(F.col("first"), F.col("mask")).otherwise(F.col("mask") + repeats).alias("mask"))


def _order_steps(names: list[str]) -> Column:
    """All orders of the filters, each an array of (letter, bit) in the order of application."""
    step = {name: F.struct(F.lit(name).alias("letter"), F.lit(1 << i).alias("bit")) for i, name in enumerate(names)}
    return F.array(*[F.array(*[step[name] for name in order]) for order in permutations(names)])


def _fold(cell: Column, orders: Column) -> Column:
    """The cell's counts at each step of each order, as one array."""
    counted = "array<struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">>"

    def count(condition: Column, weight: Column) -> Column:
        return F.when(condition, weight).otherwise(F.lit(0).cast("long"))

    def step(state: Column, at: Column) -> Column:
        fails = cell["mask"].bitwiseAND(at["bit"]) != 0
        gone = state["failed"]
        counts = F.struct(
            count(~gone & ~fails, cell["rows"]).alias("kept"),
            count(~gone & fails, cell["rows"]).alias("removed"),
            count(gone & fails, cell["rows"]).alias("redundant"),
            count(cell["mask"] == at["bit"], cell["rows"]).alias("unique_fails"),
            count(~gone & fails, cell["good"]).alias("good_lost"),
            count(~gone & fails, cell["toxic"]).alias("toxic_lost"),
        )
        return F.struct((gone | fails).alias("failed"), F.array_append(state["steps"], counts).alias("steps"))

    start = F.struct(F.lit(False).alias("failed"), F.array().cast(counted).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(*[(x[name] + y[name]).alias(name) for name in COUNTS]))


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column | str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``filters`` maps one-letter names to conditions on a column ``text`` under which
    a row fails, or to ``REPEATS``; all orders are listed, so give six at most.
    ``labels`` has the id column, ``quality`` and ``toxic``, both 0 or 1.

    Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing its filter but gone before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed rows labelled so) and ``shapley``, the filter's removals summed over all
    orders.  A NULL text is empty, a NULL part is the empty string, a row without a
    label is neither good nor toxic, and an id labelled twice is what either says.
    Repeated rows count each; an empty table gives no rows.
    """
    filters = text_filters() if filters is None else filters
    names = list(filters)
    marks = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    marks = marks.agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = failed_filters(docs, filters, id_col, text_col, part_col).join(marks, "id", "left")
    counts = [F.count("*").alias("rows"), *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in ("good", "toxic")]]
    cells = rows.groupBy("part", "mask").agg(*counts)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "good", "toxic")).alias("cells"))
    parts = parts.withColumn("orders", _order_steps(names))
    zero = F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS])
    steps = F.flatten("orders")
    nothing = F.transform(steps, lambda _: zero)
    summed = parts.withColumn("counts", F.aggregate("cells", nothing, lambda total, cell: _add(total, _fold(cell, F.col("orders")))))
    summed = summed.select("part", F.posexplode(F.arrays_zip(steps.alias("at"), F.col("counts"))).alias("place", "row"))
    letters = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    table = summed.select(
        "part",
        F.get(letters, F.floor(F.col("place") / len(names)).cast("int")).alias("filter_order"),
        (F.col("place") % len(names) + 1).cast("int").alias("step"),
        F.col("row.at.letter").alias("letter"),
        "row.counts.*",
    )
    # A part has as many rows as there are orders and steps, whatever the number of its documents.
    over_orders = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return table.select("part", "filter_order", "step", *COUNTS, over_orders.alias("shapley"))
