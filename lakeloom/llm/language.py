"""Language identification by prediction by partial matching.

For each language, byte contexts of up to three preceding bytes hold the counts
of the byte that followed them in training text.  A byte unseen in a context
costs that context's escape probability and is then coded in the next shorter
one (escape method C: distinct / (total + distinct)).  The statistics are frozen
after training, so the code length of a byte depends only on its context, and a
text's exact code length under a language is a sum of table entries.  The
language with the shortest code wins.

All counts stay in a table, however rare.  Documents are dealt into groups of
bounded size, and each group is joined with the code lengths of just the byte
sequences that occur in it, so that no task and no broadcast holds the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.textbytes import padded_blocks, segment_sums
from lakeloom.session import ensure_checkpoint_dir

ORDER = 3
UNKNOWN = "und"
GROUP_BYTES = 16 << 20  # text scored together
_CELLS = 1 << 22  # sequences times languages worked on at once


def _fold_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[9:14] = 32
    return table


_FOLD = _fold_case()


def _grams(data: np.ndarray) -> np.ndarray:
    """For each byte of the texts, the byte and its three predecessors packed into one number."""
    symbols = _FOLD[data]
    out = symbols.copy()
    for back in range(1, ORDER + 1):
        out[back:] |= symbols[:-back] << np.uint32(8 * back)
    return out


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte four-grams of the texts in rising order, and how often each occurs."""
    grams, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for data, starts, _ in padded_blocks(texts, ORDER):
        real = np.ones(len(data), dtype=bool)
        real[(starts[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
        places, found = pd.factorize(_grams(data)[real])
        grams.append(found)
        counts.append(np.bincount(places, minlength=len(found)))
    return _merged(np.concatenate(grams), np.concatenate(counts))


def _merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(grams, return_inverse=True)
    return found, np.bincount(place, weights=counts, minlength=len(found)).astype(np.int64)


def gram_counts(rows: DataFrame) -> DataFrame:
    """Counts of byte four-grams for each ``label`` over all whole texts of ``text``: (label, gram, n)."""
    kind = rows.schema["label"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[object, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            for label in set(labels.tolist()):
                new = _counted(batch.column("text").filter(pa.array(labels == label)))
                if label in held:
                    new = _merged(*(np.concatenate(pair) for pair in zip(held[label], new)))
                held[label] = new
        for label, (grams, n) in held.items():
            for i in range(0, len(grams), 100_000):
                part = grams[i : i + 100_000].astype(np.int64)
                names = pa.array([label] * len(part), batch.schema.field("label").type)
                yield pa.RecordBatch.from_arrays([names, pa.array(part), pa.array(n[i : i + 100_000])], names=["label", "gram", "n"])

    counts = rows.mapInArrow(count, f"label {kind}, gram long, n long")
    return counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def _escaped(counts: np.ndarray, total: np.ndarray, distinct: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of bytes in contexts, given those in the next shorter contexts."""
    weight = np.maximum(total + distinct, 1)
    escape = np.where(total > 0, distinct / weight, 1.0)
    return np.where(counts > 0, counts / weight, escape * shorter)


def _sums(values: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Row-wise sums of the columns that share a place."""
    return np.stack([np.bincount(place, weights=row, minlength=size) for row in values])


@dataclass
class LanguageModel:
    """Counts of all byte sequences, with the probabilities of bytes after a single byte."""

    languages: list[str]
    counts: DataFrame  # label, gram, n
    pairs: np.ndarray  # (language, preceding byte * 256 + byte)

    def bits(self, grams: np.ndarray, language: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct sequences and their code lengths (sequence, language), from all counts of their last two contexts."""
        found, place = np.unique(grams, return_inverse=True)
        size = len(self.languages)
        cells = np.bincount(language * len(found) + place, weights=n, minlength=size * len(found))
        four = cells.reshape(size, len(found))
        three_grams, of_four = np.unique(found & 0xFFFFFF, return_inverse=True)
        three = _sums(four, of_four, len(three_grams))
        contexts, at = np.unique(three_grams >> 8, return_inverse=True)
        total, distinct = (_sums(x, at, len(contexts))[:, at] for x in (three, three > 0))
        short = _escaped(three, total, distinct, self.pairs[:, three_grams & 0xFFFF])
        contexts, at = np.unique(found >> 8, return_inverse=True)
        total, distinct = (_sums(x, at, len(contexts))[:, at] for x in (four, four > 0))
        return found, -np.log2(_escaped(four, total, distinct, short[:, of_four])).T.astype(np.float32)


def train_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Count contexts over all labelled texts; every count is kept.

    The driver gets at most 65,536 byte pairs for each language.  Rows without
    text or label teach nothing; with no labelled rows the model has no languages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    counts = gram_counts(rows.filter("text IS NOT NULL AND label IS NOT NULL")).checkpoint()
    pairs = counts.groupBy("label", F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(pairs["label"].unique().tolist())
    table = np.zeros((len(languages), 256, 256))
    place = pairs["pair"].to_numpy(np.int64)
    table[pd.Index(languages).get_indexer(pairs["label"]), place >> 8, place & 255] = pairs["n"]
    single = table.sum(axis=1, keepdims=True)
    single = _escaped(single, single.sum(axis=2, keepdims=True), (single > 0).sum(axis=2, keepdims=True), 1 / 256)
    table = _escaped(table, table.sum(axis=2, keepdims=True), (table > 0).sum(axis=2, keepdims=True), single)
    return LanguageModel(languages, counts, table.reshape(len(languages), 1 << 16))


def code_lengths(model: LanguageModel, grams: DataFrame) -> DataFrame:
    """Bits for the last byte of each distinct ``gram`` under every language: (gram, bits).

    Sequences that share the two bytes before the last are worked out together:
    that decides all their longer contexts, and there are at most 65,536 of them.
    """
    languages = model.languages
    shared = grams.sparkSession.sparkContext.broadcast(LanguageModel(languages, None, model.pairs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if not parts:
            return
        gram, language, n = (np.concatenate(column) for column in zip(*parts))
        context = (gram >> 8) & 0xFFFF
        order = np.argsort(context, kind="stable")
        gram, language, n, context = gram[order], language[order], n[order], context[order]
        ends = np.append(np.flatnonzero(np.diff(context)) + 1, len(context))
        first = 0
        while first < len(gram):
            reach = np.searchsorted(ends, first + _CELLS // len(own.languages), side="right") - 1
            last = int(ends[max(reach, np.searchsorted(ends, first, side="right"))])
            block = slice(first, last)
            found, bits = own.bits(gram[block], language[block], n[block])
            wanted = np.isin(found, gram[block][n[block] == 0])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bits[wanted].ravel()), len(own.languages))
            yield pa.RecordBatch.from_arrays([pa.array(found[wanted]), lists.cast(pa.list_(pa.float32()))], names=["gram", "bits"])
            first = last

    number = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("label")) - 1
    known = model.counts.select("gram", number.alias("language"), "n")
    asked = grams.select("gram").distinct().select("gram", F.lit(0).cast("long").alias("language"), F.lit(0).cast("long").alias("n"))
    together = known.unionAll(asked).repartition(F.shiftright("gram", 8).bitwiseAND(0xFFFF))
    return together.mapInArrow(measure, "gram long, bits array<float>")


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the language's share of probability when all languages are
    equally likely beforehand; equal code lengths go to the first language in
    order of name.  A text that is NULL or has no letter gets ``und`` with score
    0, as does every text when the model knows no language.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    unknown = [F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")]
    if not model.languages:
        return docs.select(F.col(id_col), *unknown)
    names = np.array(model.languages, dtype=object)
    text = F.col(text_col)
    spelled = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    rows = docs.filter(spelled).select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("label", F.pmod(F.xxhash64("id", "text"), F.lit(groups))).repartition(groups, "label")

    def score(texts: pa.Table, lengths: pa.Table) -> pa.Table:
        grams = lengths["gram"].to_numpy()
        order = np.argsort(grams)
        grams = grams[order]
        bits = lengths["bits"].combine_chunks().flatten().to_numpy().reshape(len(grams), -1)[order]
        sums, sizes = [], []
        for chunk in texts["text"].chunks:
            for data, starts, ends in padded_blocks(chunk, ORDER):
                places, found = pd.factorize(_grams(data))
                # Only padding before a text can be missing from the table; it is not summed.
                own = bits[np.minimum(np.searchsorted(grams, found), len(grams) - 1)]
                sums.append(np.stack([segment_sums(column[places], starts, ends) for column in own.T], axis=1))
                sizes.append(ends - starts)
        total = np.concatenate(sums)
        best = total.argmin(axis=1)
        least = total[np.arange(len(best)), best]
        share = 1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(axis=1)
        return pa.table(
            {
                id_col: texts["id"],
                "lang_pred": pa.array(names[best].tolist(), pa.string()),
                "score": share,
                "bits_per_byte": least / np.concatenate(sizes),
            }
        )

    occurring = gram_counts(rows)  # the same shuffled texts serve this and the scoring
    lengths = occurring.join(code_lengths(model, occurring), "gram")
    found = rows.groupBy("label").cogroup(lengths.groupBy("label")).applyInArrow(
        score, f"`{id_col}` {kind}, lang_pred string, score double, bits_per_byte double"
    )
    return found.unionAll(docs.filter(~spelled).select(F.col(id_col), *unknown))
