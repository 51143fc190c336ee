"""Character spans of regular expression matches, built from Spark's own functions.

Spark returns what a pattern matches but not where.  The texts between the
matches give the places: a match starts after all earlier pieces and matches.
Positions count code points from 0; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"
KIND_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
_BLOCK = 256


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states that a fold over an array passes through, one after each item.

    States are gathered in blocks of ``_BLOCK``: appending to one array would copy
    all earlier states at each item.
    """
    none = F.filter(F.array(start), lambda _: F.lit(False))

    def add(seen: Column, item: Column) -> Column:
        state = step(seen["last"], item)
        return F.struct(state.alias("last"), F.concat(seen["states"], F.array(state)).alias("states"))

    def add_block(seen: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(seen["last"].alias("last"), none.alias("states")),
            add,
            lambda own: F.struct(own["last"].alias("last"), F.concat(seen["blocks"], F.array(own["states"])).alias("blocks")),
        )

    def fold(bound: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(bound), F.lit(1)), F.lit(_BLOCK))
        begin = F.struct(start.alias("last"), F.filter(F.array(none), lambda _: F.lit(False)).alias("blocks"))
        blocks = F.transform(firsts, lambda first: F.slice(bound, first, _BLOCK))
        return F.aggregate(blocks, begin, add_block, lambda seen: F.flatten(seen["blocks"]))

    # Binding the items to a lambda's variable keeps them from being worked out again for each block.
    return F.transform(F.array(items), fold)[0]


def match_spans(text: Column, pattern: str | Column, needs: str | None = None) -> Column:
    """Leftmost non-overlapping matches of a pattern in a non-NULL text, in order.

    The pattern may be a column, so that each text is searched for its own words.
    ``needs`` may name a quicker pattern that every text with a wanted match
    contains; other texts then give no spans without being cut up.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def move(seen: Column, piece: Column) -> Column:
        start = seen["end"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        return F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))

    # The last piece follows the last match and has no value of its own.
    begin = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(None).cast("string").alias("value")).cast(SPAN)
    found = F.filter(running(pieces, begin, move), lambda x: x["value"].isNotNull())
    wanted = pattern if needs is None else needs
    return F.when(F.rlike(text, F.lit(wanted)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def of_kind(spans: Column, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans that pass a test on their text, marked with a kind; ``rank`` orders kinds that start together."""
    if keep is not None:
        spans = F.filter(spans, lambda x: keep(x["value"]))
    return F.transform(
        spans,
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")
        ),
    )


def in_order(*spans: Column) -> Column:
    """Spans of several kinds in one array, by start and then by rank of kind."""
    return F.array_sort(F.concat(*spans))


def listed(spans: Column) -> Column:
    """Spans as comma-joined text "kind:start:end"."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; a span that begins inside another joins it."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, span: Column) -> Column:
        tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(span["start"] >= seen["at"], F.concat(seen["out"], gap, tag)).otherwise(seen["out"]).alias("out"),
        )

    rest = F.aggregate(spans, begin, step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
