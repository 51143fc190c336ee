"""Packing against the tokenizer's own result for whole texts, and the laws of a packing."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeloom.llm import packing
from lakeloom.llm.packing import WordEncoder, cut_documents, pack_pieces, place_pieces, training_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None,
    "",
    " \n\t ",
    "It's a test, isn't it?  12 3a b\x1cc\x85d",
    "é ́e Å ΑΣ ΑΣ. İstanbul 你好，世界 🙂🙂",
    "<|endoftext|> a<|startoftext|>b",
    "long words and " * 3000,
    "x" * 5000,
    "It's a test, isn't it?  12 3a b\x1cc\x85d",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 0) for i, text in enumerate(TEXTS)] + [(0, TEXTS[3], 1), (None, "no id", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int")


def _whole(text):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_word_by_word_equals_whole_texts(spark, small_dir):
    texts = [row["text"] for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()] + TEXTS
    encoder = WordEncoder(PATH)
    for start in range(0, len(texts), 50):
        part = [text or "" for text in texts[start : start + 50]]
        assert [[*ids.tolist(), 0] for ids in encoder.encode(part)] == [_whole(text) for text in part]


def test_frequent_words_stay_known_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(packing, "_KNOWN", 6)
    encoder = WordEncoder(PATH)
    texts = ["the same one", "the same two", f"{encoder._mark} the\t{encoder._mark}. other words", "", "a b c d e f g h", "the same"]
    for at, text in enumerate(texts):
        assert [*encoder.encode([text])[0].tolist(), 0] == _whole(text)
        if at == 2:
            assert {"the", "same"} <= encoder._number.keys() and "one" not in encoder._number


def test_pieces_hold_whole_documents(docs):
    rows = cut_documents(docs, PATH, capacity=512).filter("doc_id > 0").orderBy("doc_id", "piece").collect()
    for key, text in list(enumerate(TEXTS))[1:]:
        own = [row for row in rows if row["doc_id"] == key]
        assert [i for row in own for i in row["ids"]] == _whole(text)
        assert [row["start"] for row in own] == list(range(0, len(_whole(text)), 512))
        assert all(row["length"] == len(row["ids"]) for row in own)
        assert all(row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes()) for row in own)


def test_sequences_have_no_gaps(docs):
    packed = pack_pieces(cut_documents(docs, PATH, capacity=512, with_ids=False), capacity=512, group=4).toPandas()
    assert len(packed) == cut_documents(docs, PATH, capacity=512).count()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 512


def test_sequences_hold_all_ids(docs):
    rows = training_sequences(docs, PATH, capacity=512).collect()
    assert sum(len(row["ids"]) for row in rows) == sum(len(_whole(text)) for text in [*TEXTS, TEXTS[3], "no id"])
    assert training_sequences(docs.limit(0), PATH).count() == 0


def test_few_sequences():
    lengths = np.random.default_rng(1).integers(1, 2048, 20_000)
    sequence, offset = place_pieces(lengths, 2048)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 2048 and len(used) <= 1.005 * np.ceil(lengths.sum() / 2048)
    # A piece goes to the gap that most sequences share: 900 + 900 leave 248 twice, 1000 + 1000 leave 48 once.
    sequence, _ = place_pieces(np.array([1000, 1000, 900, 900, 900, 900, 40]), 2048)
    assert sequence[6] in sequence[2:6]
