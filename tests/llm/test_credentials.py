"""Linked parts of credentials against a plain comparison of all parts.  All credentials here are made up."""

import random
import re

from pyspark.sql import functions as F

from lakeloom.llm import credentials as c

WORDS = [
    "AKIA" + "Q7" * 9, "user=bob", "account: amy.lee", "Ab3" * 8, "https://api.example.com/v1", "0af3" * 7, "password = hunter22",
    "plain", "text " * 30, "\n", "\n\n", "\n[prod]\n", "\n \t\n", "xY9" * 9 + "-user=joe", "s3://Ab3Ab3Ab3Ab3Ab3Ab3Ab3/k", "token=abc", "é",
]


def all_pairs(text, strong, weak):
    """Weak parts outside strong ones with a complementary part near by, by comparing every two parts."""
    apart = [w for w in weak if not any(s.start < w.end and w.start < s.end for s in strong)]
    secret = {x: x.kind not in ("access", "identifier", "endpoint") for x in strong + apart}
    border = re.compile(r"\n[ \t\r]*(?:\[[^\n]*\][ \t\r]*(?:[#;][^\n]*)?)?\n")

    def joins(a, b):
        low, high = min(a.end, b.end), max(a.start, b.start)
        return 0 <= high - low <= c.REACH and secret[a] != secret[b] and not border.search(text[low:high])

    return sorted(strong + [w for w in apart if any(joins(w, p) for p in strong + apart)])


def test_links_equal_comparison_of_all_parts(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(WORDS) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "", None])], "doc_id long, text string").cache()
    text = F.coalesce("text", F.lit(""))
    parts = {r.doc_id: r for r in docs.select("doc_id", text.alias("text"), c.strong_spans(text).alias("s"), c.weak_spans(text).alias("w")).collect()}
    found = {r.doc_id: r.spans for r in c.find_secrets(docs).collect()}
    assert len(found) == len(texts) + 2
    linked = 0
    for i, row in parts.items():
        assert found[i] == all_pairs(row.text, row.s, row.w), row.text
        linked += len(found[i]) - len(row.s)
    assert linked > 100


def test_text_with_very_many_parts(spark):
    docs = spark.range(1).select("id", F.repeat(F.lit("user=bob " + "Ab3" * 8 + "\n"), 50_000).alias("text"))
    row = c.find_secrets(docs, "id").select(F.size("spans").alias("n"), F.element_at("spans", -1)["end"].alias("end")).first()
    assert (row.n, row.end) == (100_000, 50_000 * 34 - 1)
