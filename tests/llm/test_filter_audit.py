"""The filter audit against applying every order to every text in plain Python."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from lakeloom.llm.filter_audit import COUNTS, audit_filters

LONG = " ".join(f"word{i}" for i in range(60))
# Texts made up for the test.
ROWS = [
    (1, LONG, "a"),
    (2, LONG, "b"),
    (3, LONG, None),
    (4, None, "a"),
    (5, "", "b"),
    (6, "same " * 80, "a"),
    (7, "same " * 80, "a"),
    (8, LONG.upper() + " $", ""),
    (9, "ÄÖÜ $ " + LONG, "b"),
    (10, "A\x0bB\tC D " * 3000, "a"),
    (11, LONG + "\n" + LONG, "a"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (6, 0, 1), (7, 1, None), (8, 1, 0), (8, 0, 1), (None, 1, 1)]


def _fails(rows):
    first = {}
    for key, text, _ in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    for key, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield key, part or "", {
            name
            for name, fails in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": first[text] < key,
            }.items()
            if fails
        }


def _expected(rows, labels):
    good = {key for key, quality, _ in labels if quality == 1}
    toxic = {key for key, _, mark in labels if mark == 1}
    table, shapley = defaultdict(Counter), Counter()
    for key, part, failed in _fails(rows):
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = table[part, "".join(order), step]
                removed = not gone and name in failed
                row["redundant"] += gone and name in failed
                gone = gone or removed
                row["kept"] += not gone
                row["removed"] += removed
                row["unique_fails"] += failed == {name}
                row["good_lost"] += removed and key in good
                row["toxic_lost"] += removed and key in toxic
                shapley[part, name] += removed
    return {(*key, *[row[c] for c in COUNTS], shapley[key[0], key[1][key[2] - 1]]) for key, row in table.items()}


def _tables(spark, rows, labels):
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, source string, mask string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_equals_applying_each_order(spark):
    found = audit_filters(*_tables(spark, ROWS, LABELS)).collect()
    assert len(found) == 3 * 600
    assert {tuple(row) for row in found} == _expected(ROWS, LABELS)


def test_repeated_and_missing_ids(spark):
    rows = [(1, LONG, "a"), (1, LONG, "a"), (None, LONG, "a"), (None, "x", "a")]
    found = audit_filters(*_tables(spark, rows, []))
    # Equal ids are not smaller than each other; a row without an id comes last.
    assert found.filter("filter_order = 'EABCD' AND step = 1").select("kept", "removed").collect() == [(3, 1)]


def test_empty_tables(spark):
    assert audit_filters(*_tables(spark, [], [])).count() == 0
