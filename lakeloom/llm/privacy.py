"""Personal data and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Other terms can reveal a protected value as well: a name that keeps
appearing beside the same address says as much as the address.  For each term
near a protected value, corpus counts give the share of the value's information
that the term discloses,

    log(p(term, value) / (p(term) p(value))) / -log(p(value)),

and terms at or above a threshold are generalised along with the value, wherever
they stand in a text that holds the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.columns import free_name
from lakeloom.llm.spans import in_order, match_spans, of_kind, replace_spans
from lakeloom.session import work_dir

_MAILBOX = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_MAILBOX})|\G){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ("email", "ip", "card", "phone")

TERM = r"\p{L}[\p{L}\p{M}'-]+"
REACH = 64  # characters on either side of a protected value in which terms can reveal it


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    back = F.reverse(_digits(value))
    doubled = F.translate(F.regexp_replace(back, ".(.?)", "$1"), "0123456789", "0246813579")
    checked = F.concat(F.regexp_replace(back, "(.).?", "$1"), doubled)
    total = F.aggregate(F.regexp_extract_all(checked, F.lit("[0-9]"), F.lit(0)), F.lit(0), lambda a, x: a + x.cast("int"))
    return total % 10 == 0


def protected_spans(text: Column) -> Column:
    """Spans of the four kinds of personal data in a non-NULL text."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return in_order(
        of_kind(match_spans(text, EMAIL, "@"), "email", 0),
        of_kind(match_spans(text, IP), "ip", 1, lambda x: x.rlike(rf"^{part}(?:\.{part}){{3}}$")),
        of_kind(
            match_spans(text, CARD, r"[0-9](?:[\x20-]?[0-9]){11}"),
            "card",
            2,
            lambda x: F.length(_digits(x)).between(12, 19) & passes_luhn(x),
        ),
        of_kind(match_spans(text, PHONE), "phone", 3, lambda x: F.length(_digits(x)).between(9, 15)),
    )


def _nearby_terms(rows: DataFrame, reach: int) -> DataFrame:
    """One row per protected value and term near it: (key, value, context, term).

    A side of a value without terms gives one row whose term is NULL, so that every text is listed with all its values.
    """
    spans = rows.filter(F.size("spans") > 0).select("key", "text", F.explode("spans").alias("x"))
    low = F.greatest(F.col("x.start") - reach, F.lit(0))
    sides = F.array(
        F.struct(low.alias("at"), F.substring(F.col("text"), low + 1, F.col("x.start") - low).alias("part")),
        F.struct(F.col("x.end").alias("at"), F.substring(F.col("text"), F.col("x.end") + 1, F.lit(reach)).alias("part")),
    )
    near = spans.select("key", F.lower("x.value").alias("value"), F.explode(sides).alias("side"), F.xxhash64(sides["part"]).alias("context"))

    def whole(term: Column) -> Column:
        """A term cut off by the edge of the reach is no whole word."""
        cut_left = (F.col("side.at") > 0) & (term["start"] == 0)
        cut_right = (term["end"] == F.length("side.part")) & (F.length("side.part") == reach)
        return ~(cut_left | cut_right)

    terms = F.transform(F.filter(match_spans(F.col("side.part"), TERM), whole), lambda t: F.lower(t["value"]))
    return near.select("key", "value", "context", F.explode_outer(terms).alias("term"))


def term_spans(text: Column, terms: Column) -> Column:
    """Spans of all places where a text holds one of the given lower-case terms, also as part of a compound or possessive."""
    # The text's own spellings are added for letters whose lower case does not match them.
    spelled = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))), lambda x: F.array_contains(terms, F.lower(x)))
    words = F.transform(F.array_union(terms, spelled), lambda x: F.struct((-F.length(x)).alias("size"), x.alias("word")))
    longest_first = F.array_join(F.array_sort(words)["word"], "|")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), longest_first, F.lit(r")(?![\p{L}\p{M}])"))
    return of_kind(match_spans(text, pattern), "term", 4)


def disclosing_terms(near: DataFrame, texts: DataFrame, threshold: float, support: int) -> DataFrame:
    """Pairs (value, term) whose term discloses at least ``threshold`` of the value's information.

    A pair must be found together in ``support`` different surroundings, so that
    copies of one text prove nothing.  Term counts cover all documents.
    """
    near = near.filter("term IS NOT NULL")
    pairs = near.groupBy("value", "term").agg(F.count_distinct("context").alias("together")).filter(F.col("together") >= support)
    values = near.groupBy("value").agg(F.count_distinct("context").alias("n_value"))
    words = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    frequency = words.groupBy("term").agg(F.count("*").alias("n_term"))  # combined before the join and the shuffle
    found = pairs.join(values, "value").join(frequency, "term")
    # A term can be near a value more often than it has documents when one document repeats it.
    n_term = F.greatest("n_term", "together")
    total = F.log(F.greatest(F.lit(texts.count()), n_term, "n_value") + 1)
    information = total - F.log("n_value")
    disclosed = total + F.log("together") - F.log(n_term) - F.log("n_value")
    return found.filter(disclosed >= threshold * information).select("value", "term")


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    threshold: float = 0.7,
    support: int = 3,
    reach: int = REACH,
    result_col: str = "found",
) -> DataFrame:
    """The rows of ``docs`` with a struct column ``found`` (or named otherwise by ``result_col``): ``protected`` spans, and all ``spans`` with disclosing terms.

    Spans are structs of start, rank, end, kind and value; terms have the kind
    ``term`` and are marked in the whole text, except inside protected values.  NULL and empty texts have none, and equal texts have equal spans.
    Only built-in functions run.  A column of the input with the
    result's name is replaced.  Terms near protected values, and those found to disclose them, are
    written to the session's shared work folder: they are used several times, and
    their measured size decides how they are joined.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text"), F.xxhash64(text).alias("key")).withColumn("spans", protected_spans(F.col("text")))
    folder = work_dir(spark, "disclosing-terms")
    _nearby_terms(rows, reach).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    telling = disclosing_terms(near, rows.select("text"), threshold, support).groupBy("value").agg(F.collect_set("term").alias("terms"))
    holders = near.select("key", "value").distinct().join(telling, "value")
    holders = holders.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
    holders.write.parquet(f"{folder}/holders")
    terms = spark.read.parquet(f"{folder}/holders").select(F.col("key").alias("_key"), "terms")
    packed = docs.select(F.struct(*[c for c in docs.columns if c != result_col]).alias("row"), text.alias("text"))
    packed = packed.withColumn("protected", protected_spans(F.col("text")))
    joined = packed.join(terms, F.xxhash64("text") == F.col("_key"), "left")

    def outside(term: Column) -> Column:
        return ~F.exists("protected", lambda p: (p["start"] <= term["start"]) & (term["end"] <= p["end"]))

    marked = in_order(F.col("protected"), F.filter(term_spans(F.col("text"), F.col("terms")), outside))
    spans = F.when(F.col("terms").isNull(), F.col("protected")).otherwise(marked)
    return joined.select("row.*", F.struct("protected", spans.alias("spans")).alias(result_col))


def sanitise(docs: DataFrame, text_col: str = "text", threshold: float = 0.7, support: int = 3, reach: int = REACH) -> DataFrame:
    """The rows of ``docs`` with personal data and disclosing terms in the text replaced by their kind, as in ``<EMAIL>``."""
    result = free_name(docs, "found")
    found = find_personal_data(docs, text_col, threshold, support, reach, result)
    columns = [replace_spans(F.col(c), F.col(f"{result}.spans")).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return found.select(*columns)
