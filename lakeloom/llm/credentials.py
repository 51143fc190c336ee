"""Secret scanning with linked parts of multipart credentials.

Three patterns are strong enough to report alone: assignments of passwords and
keys, access key identifiers, and long hexadecimal strings.  Other parts are
weak: names of accounts, random-looking tokens and endpoints turn up in harmless
text.  They are reported only when a complementary part (a secret for an
identifier or endpoint, and either of these for a secret) lies within reach in
the same block of lines, found by an interval join of the parts of each text.
Blank lines and section headers such as ``[production]`` end a block: settings
files put the parts of one credential on neighbouring lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.spans import in_order, match_spans, of_kind, running

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?:(?<![0-9a-f])|\G)[0-9a-f]{24,}"
STRONG_KINDS = ("assign", "access", "hex")

# Weak parts: "account = name" pairs, tokens of 20 and more characters that mix cases and digits, and URLs.
IDENTIFIER = r"""(?i:(client_?id|account|user(?:name)?|login))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})"""
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
ENDPOINT = r"""(?<![A-Za-z])[A-Za-z]{2,10}://[^\s"'<>]{3,}"""
REACH = 200  # characters between linked parts
BLOCK_END = r"\n[\x20\t\r]*(?:\[[^\n]*\][\x20\t\r]*(?:[#;][^\n]*)?)?(?=\n)"  # a blank line or a section header

_ROLES = {"access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}  # all other kinds are secrets


def strong_spans(text: Column) -> Column:
    """Spans of the three strong kinds in a non-NULL text."""
    return in_order(
        of_kind(match_spans(text, ASSIGN), "assign", 0, lambda x: F.length(F.regexp_extract(x, ASSIGN, 2)) >= 6),
        of_kind(match_spans(text, ACCESS), "access", 1),
        of_kind(match_spans(text, HEX, "[0-9a-f]{24}"), "hex", 2),
    )


def weak_spans(text: Column) -> Column:
    """Spans that are reported only beside a complementary part."""
    def mixed(x: Column) -> Column:
        return x.rlike("[0-9]") & x.rlike("[A-Z]") & x.rlike("[a-z]")

    return in_order(
        of_kind(match_spans(text, IDENTIFIER), "identifier", 3),
        of_kind(match_spans(text, TOKEN), "token", 4, mixed),
        of_kind(match_spans(text, ENDPOINT, "://"), "endpoint", 5),
    )


def _is_secret(span: Column) -> Column:
    return ~span["kind"].isin(*_ROLES)


def _apart(strong: Column, weak: Column) -> Column:
    """Weak spans that overlap no strong one."""

    def strong_only(x: Column, field: str) -> Column:
        return F.when(x["kind"].isin(*STRONG_KINDS), x[field])

    def compare(spans: Column) -> Column:
        none = F.lit(None).cast("int")
        last_end = running(spans, none, lambda seen, x: F.greatest(seen, strong_only(x, "end")))
        next_start = running(F.reverse(spans), none, lambda seen, x: F.coalesce(strong_only(x, "start"), seen))
        around = F.arrays_zip(spans.alias("span"), last_end.alias("last_end"), F.reverse(next_start).alias("next_start"))
        free = F.filter(
            around,
            lambda x: strong_only(x["span"], "end").isNull()
            & F.coalesce(x["last_end"] <= x["span"]["start"], F.lit(True))
            & F.coalesce(x["next_start"] >= x["span"]["end"], F.lit(True)),
        )
        return F.transform(free, lambda x: x["span"])

    return F.when(F.size(strong) > 0, F.transform(F.array(in_order(strong, weak)), compare)[0]).otherwise(weak)


def _mirrored(spans: Column) -> Column:
    """Spans as they stand in the text read backwards from position 0; mirroring again restores them."""
    return F.transform(spans, lambda x: x.withField("start", -x["end"]).withField("end", -x["start"]))


def _linked_before(weak: Column, parts: Column, borders: Column, reach: int) -> Column:
    """Weak spans with a complementary part within reach before them and no border of blocks between.

    One sweep over the text's places carries the nearest end of a secret and of
    any other part; a border forgets those that lie before it.
    """

    def marks(spans: Column, at: str, event: int) -> Column:
        return F.transform(spans, lambda x: F.struct(x[at].alias("at"), F.lit(event).alias("event"), x.alias("span")))

    def step(seen: Column, mark: Column) -> Column:
        def newest(name: str, own: Column) -> Column:
            kept = F.when((mark["event"] > 0) | (seen[name] > mark["span"]["start"]), seen[name])
            return F.when((mark["event"] == 1) & own, mark["at"]).otherwise(kept).alias(name)

        secret = _is_secret(mark["span"])
        return F.struct(newest("secret", secret), newest("other", ~secret))

    def sweep(ordered: Column) -> Column:
        none = F.lit(None).cast("int")
        states = running(ordered, F.struct(none.alias("secret"), none.alias("other")), step)

        def is_linked(x: Column) -> Column:
            partner = F.when(_is_secret(x["mark"]["span"]), x["state"]["other"]).otherwise(x["state"]["secret"])
            return (x["mark"]["event"] == 2) & (x["mark"]["at"] - partner <= reach)

        found = F.filter(F.arrays_zip(ordered.alias("mark"), states.alias("state")), is_linked)
        return F.transform(found, lambda x: x["mark"]["span"])

    ordered = F.array_sort(F.concat(marks(borders, "end", 0), marks(parts, "end", 1), marks(weak, "start", 2)))
    return F.transform(F.array(ordered), sweep)[0]


def _borders(text: Column) -> Column:
    """Blank lines and section headers, from the line break before to the one after."""
    found = of_kind(match_spans(text, BLOCK_END), "border", 0)
    return F.transform(found, lambda x: x.withField("end", x["end"] + 1))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """One row per document: its id, ``strong`` spans, and all ``spans`` with the linked weak ones.

    Spans are structs of start, rank, end, kind and value.  NULL and empty texts
    have none.  Only built-in functions run, one scan without a shuffle.
    """
    strong, weak, apart = F.col("strong"), F.col("_weak"), F.col("_apart")
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("strong", strong_spans(F.col("_text"))).withColumn("_weak", weak_spans(F.col("_text")))
    rows = rows.withColumn("_apart", _apart(strong, weak))
    # A weak span needs a partner: texts with fewer than two parts are done.
    several = F.size(apart) + F.size(strong) > 1
    rows = rows.withColumn("_parts", F.when(several, F.concat(strong, apart))).withColumn("_borders", F.when(several, _borders(F.col("_text"))))
    before = _linked_before(apart, F.col("_parts"), F.col("_borders"), reach)
    after = _mirrored(_linked_before(*map(_mirrored, (apart, F.col("_parts"), F.col("_borders"))), reach))
    rows = rows.withColumn("_all", F.when(several & (F.size(apart) > 0), in_order(strong, before, after)))
    once = F.filter(F.col("_all"), lambda x, i: (i == 0) | (x != F.get(F.col("_all"), i - 1)))
    return rows.select(F.col(id_col), "strong", F.coalesce(once, strong).alias("spans"))
