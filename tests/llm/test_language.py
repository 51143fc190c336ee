"""Code lengths against a plain-Python model of the same contexts."""

import math
from collections import Counter, defaultdict

import pytest

from lakeloom.llm.language import predict_language, train_language_model

TAUGHT = [
    ("the cat sat on the mat and the dog ran to the sea", "en"),
    ("what is this and where are they going with that", "en"),
    ("der hund und die katze sitzen auf dem dach", "de"),
    ("собака и кошка сидят на крыше и смотрят на море", "ru"),
    ("кіт і собака сидять на даху і їдять їжу", "uk"),
    ("我们今天去海边看日出", "zh"),
    ("", "en"),
    (None, "en"),
    ("not taught", None),
]


def plain_bits(texts):
    """A function from a text to its code length under a model of the given texts."""

    def pairs(text):
        data = text.encode()
        data = b"   " + bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in data)
        return [(data[i - 3 : i], data[i]) for i in range(3, len(data))]

    after = defaultdict(Counter)
    for text in texts:
        for context, byte in pairs(text):
            for size in range(4):
                after[context[3 - size :]][byte] += 1

    def share(context, byte):
        counts = after.get(context, {})
        weight = sum(counts.values()) + len(counts)
        if byte in counts:
            return counts[byte] / weight
        shorter = share(context[1:], byte) if context else 1 / 256
        return shorter * (len(counts) / weight if counts else 1)

    return lambda text: sum(-math.log2(share(*pair)) for pair in pairs(text))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(spark.createDataFrame(TAUGHT, "text string, lang string"))


def test_code_lengths_equal_plain_model(spark, model):
    plain = {x: plain_bits([t for t, lang in TAUGHT if lang == x and t]) for x in ("de", "en", "ru", "uk", "zh")}
    texts = ["The dog\tand the CAT", "собака на море", "їжа і кіт", "今天看海", "katze", "ß¿ŋ x", "the sea " * 20_000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    found = {r.doc_id: r for r in predict_language(docs, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        bits = {x: f(text) for x, f in plain.items()}
        best = min(sorted(bits), key=bits.get)
        assert found[i].lang_pred == best
        assert found[i].bits_per_byte * len(text.encode()) == pytest.approx(bits[best], rel=1e-5)
        assert found[i].score == pytest.approx(1 / sum(2 ** (bits[best] - b) for b in bits.values()), rel=1e-3)
    assert [found[i].lang_pred for i in range(5)] == ["en", "ru", "uk", "zh", "de"]
    assert found[6].lang_pred == "en"


def test_odd_rows_and_empty_tables(spark, model):
    rows = [(1, None), (2, ""), (3, "12 34 !"), (None, "the cat"), (None, "the cat"), (4, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.lang_pred) for r in predict_language(docs, model).collect())
    assert found == [(0, "en"), (0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en")]
    assert predict_language(docs.limit(0), model).count() == 0
    untaught = train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {(r.lang_pred, r.score) for r in predict_language(docs, untaught).collect()} == {("und", 0.0)}
