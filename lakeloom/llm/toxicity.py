"""A convolutional text classifier for toxic documents, trained on all labelled texts.

Words are looked up in hashed embedding tables (two places each, so that a rare
word seldom shares both with a toxic one), filters of several widths slide over
the word vectors, and the largest response of each filter anywhere in the text
feeds a logistic layer.  Scores are shifted so that 0.3 is the best single
threshold; each language also gets its own.

Training texts are dealt into parts of bounded size.  In every round each part
trains the current model on its own texts, and the results are averaged.  Words
of texts without a label are never shuffled, and those of labelled ones once: they
meet their labels in their part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.labelled import known_labels
from lakeloom.llm.shingles import LOWER, word_hashes
from lakeloom.llm.textbytes import padded_blocks
from lakeloom.session import ensure_checkpoint_dir

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1  # silent words after each text
THRESHOLD = 0.3
PART_WORDS = 1 << 23  # words of training texts in one part
ROW_WORDS = 1 << 19  # words of a part stored in one row, so that a task can read them bit by bit
ROUNDS = 4  # how often the parts' models are averaged
BATCH = 64
_SLOTS = 1 << 26  # words are counted, and labelled ids marked, by so many hashes
_FIXED = 1 << 24  # averages are taken of whole numbers, so that their order doesn't matter
_BLOCK = 1 << 10  # rows of the model that are averaged together
FEWEST = 50  # held-back texts of each class that a threshold needs
_STEP = 0.01  # scores are counted in steps of this size to find thresholds


def _letter_classes() -> np.ndarray:
    """Runs of letters and digits are words; all other bytes separate them."""
    classes = np.zeros(256, dtype=np.int8)
    classes[48:58] = classes[65:91] = classes[97:123] = classes[128:] = 1
    return classes


_CLASSES = _letter_classes()


def _packed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: their words, each as its two table places in one number, and the number of words in each text."""
    for data, _, ends in padded_blocks(texts, 1):
        start, words = word_hashes(data, _CLASSES, LOWER)
        low, high = words & np.uint64(BUCKETS - 1), (words >> np.uint64(32)) & np.uint64(BUCKETS - 1)
        yield (low | high << np.uint64(16)).astype(np.uint32), np.diff(np.searchsorted(start, ends), prepend=0)


def _places(words: np.ndarray, own: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The two table places of each word, with silent words after each text, and text bounds.

    Place ``BUCKETS`` holds the silent word.  With a bitmap of ``common`` words, all others are silent too.
    """
    bounds = np.concatenate(([0], np.cumsum(own + PAD)))
    places = np.full((bounds[-1], 2), BUCKETS, dtype=np.int32)
    at = np.arange(len(words)) + np.repeat(np.arange(len(own)) * PAD, own)
    places[at, 0] = words & (BUCKETS - 1)
    places[at, 1] = words >> 16
    if common is not None:
        places[at[~_is_marked(common, words & np.uint32(_SLOTS - 1))]] = BUCKETS
    return places, bounds


@dataclass
class ToxicityModel:
    """Embedding tables, filters and output layer; ``thresholds`` by language."""

    tables: np.ndarray  # (2, BUCKETS + 1, dims)
    filters: list[np.ndarray]  # for each width: (width, dims, filters)
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray  # one number
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)
    training: bool = False  # whether pooled() also says where each filter responds most

    def pooled(self, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each text and the word where it begins."""
        vectors = self.tables[0][places[:, 0]] + self.tables[1][places[:, 1]]
        vectors = np.concatenate((vectors, np.zeros((PAD, vectors.shape[1]), np.float32)))
        best, where = [], []
        for filters in self.filters:
            response = sum(vectors[i : i + len(places)] @ filters[i] for i in range(len(filters)))
            top = np.maximum.reduceat(response, bounds[:-1], axis=0)
            best.append(top)
            if self.training:
                hit = response == np.repeat(top, np.diff(bounds), axis=0)
                index = np.where(hit, np.arange(len(places))[:, None], len(places))
                where.append(np.minimum.reduceat(index, bounds[:-1], axis=0))
        return np.concatenate(best, axis=1), np.concatenate(where, axis=1) if where else np.zeros(0)

    def word_logits(self, words: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Output for texts given as packed words."""
        best, _ = self.pooled(*_places(words, own))
        return np.maximum(best + self.filter_bias, 0) @ self.output + self.output_bias

    def logits(self, texts: pa.Array) -> np.ndarray:
        parts = [self.word_logits(words, own) for words, own in _packed_words(texts)]
        return np.concatenate(parts).astype(np.float64) if parts else np.zeros(0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; NULL counts as an empty text."""
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) * slope + shift, -40, 40)))


def _view(state: np.ndarray, filters: int) -> tuple[ToxicityModel, np.ndarray, list[np.ndarray]]:
    """A model whose numbers lie in ``state``, and the sums of squared slopes for table rows and for all else.

    Each table row is a row of ``state`` with its sum at the end; the other numbers fill the last rows.
    """
    dims, rows = state.shape[1] - 1, 2 * (BUCKETS + 1)
    tables = state[:rows].reshape(2, BUCKETS + 1, dims + 1)
    shapes = [*[(width, dims, filters) for width in WIDTHS], (filters * len(WIDTHS),), (filters * len(WIDTHS),), (1,)]
    ends = np.cumsum([np.prod(shape) for shape in shapes * 2])
    parts = [x.reshape(shape) for x, shape in zip(np.split(state[rows:].ravel(), ends), shapes * 2, strict=False)]
    *kernels, filter_bias, output, output_bias = parts[: len(shapes)]
    model = ToxicityModel(tables[..., :dims], kernels, filter_bias, output, output_bias, training=True)
    return model, tables[..., dims], parts[len(shapes) : -1]


def _first_state(dims: int, filters: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    numbers = 2 * (sum(WIDTHS) * dims * filters + 2 * filters * len(WIDTHS) + 1)
    state = np.zeros((2 * (BUCKETS + 1) + -(-numbers // (dims + 1)), dims + 1), np.float32)
    model, table_squares, squares = _view(state, filters)
    model.tables[:, :BUCKETS] = rng.normal(0, 0.01, (2, BUCKETS, dims))
    for values in (*model.filters, model.output):
        values[:] = rng.normal(0, 0.3, values.shape)
    for values in (table_squares, *squares):
        values[:] = 1e-2
    return state


def _fit(
    state: np.ndarray, filters: int, texts: tuple[np.ndarray, np.ndarray], labels: np.ndarray, common: np.ndarray, passes: int, seed: int
) -> None:
    """Train the model in ``state`` on texts given as packed words, by Adagrad in batches, in whole passes over all.

    Places of words take several times the room of the words, so they are looked up for one batch at a time.
    """
    rng = np.random.default_rng(seed)
    packed, own = texts
    bounds = np.concatenate(([0], np.cumsum(own)))
    model, table_squares, squares = _view(state, filters)
    rate = 0.01
    # The rarer class counts as much as the other.
    share = np.clip(labels.mean(), 1 / len(labels), 1 - 1 / len(labels))
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            words, cuts = _places(np.concatenate([packed[bounds[i] : bounds[i + 1]] for i in batch]), own[batch], common)
            best, where = model.pooled(words, cuts)
            hidden = np.maximum(best + model.filter_bias, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ model.output + model.output_bias, -30, 30))) - labels[batch]
            error *= weights[batch]
            back = (error[:, None] * model.output) * (hidden > 0)
            slopes = []
            closed = np.concatenate((words, np.full((PAD, 2), BUCKETS, np.int32)))
            touched, changes = [], []
            for w, kernel in enumerate(model.filters):
                part = back[:, w * filters : (w + 1) * filters]
                at = where[:, w * filters : (w + 1) * filters]
                step = np.zeros_like(kernel)
                for i in range(len(kernel)):
                    rows = closed[at + i]  # (text, filter, 2)
                    vectors = model.tables[0][rows[..., 0]] + model.tables[1][rows[..., 1]]
                    step[i] = np.einsum("tf,tfd->df", part, vectors)
                    touched.append(rows.reshape(-1, 2))
                    changes.append((part[..., None] * kernel[i].T).reshape(-1, kernel.shape[1]))
                slopes.append(step)
            rows, change = np.concatenate(touched), np.concatenate(changes).astype(np.float32)
            real = (rows[:, 0] != BUCKETS) & (np.abs(change).sum(axis=1) > 0)
            for table in range(2):
                hit, at = np.unique(rows[real, table], return_inverse=True)
                total = np.zeros((len(hit), change.shape[1]), np.float32)
                np.add.at(total, at, change[real])
                table_squares[table, hit] += (total**2).mean(axis=1)
                model.tables[table, hit] -= rate * total / np.sqrt(table_squares[table, hit])[:, None]
            dense = [*model.filters, model.filter_bias, model.output]
            for value, step, square in zip(dense, [*slopes, back.sum(axis=0), error @ hidden], squares, strict=True):
                square += step**2
                value -= rate * step / np.sqrt(square)
            model.output_bias -= rate * error.mean()


def _best_threshold(scores: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the highest F1, in the middle between the two scores around it.

    ``texts`` and ``toxic`` count all and the toxic texts with each score.
    """
    scores, at = np.unique(-scores, return_inverse=True)
    scores, taken, hits = -scores, np.cumsum(np.bincount(at, texts)), np.cumsum(np.bincount(at, toxic))
    best = int(np.argmax(2 * hits / (taken + hits[-1])))
    return float((scores[best] + (scores[best + 1] if best + 1 < len(scores) else scores[best] - 1)) / 2)


def _bitmap(slots: DataFrame) -> np.ndarray:
    """A bitmap of the numbers from 0 to ``_SLOTS`` - 1 in column ``slot``."""
    at = F.col("slot") + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    out = np.zeros((_SLOTS >> 15, 1 << 12), np.uint8)
    for row in slots.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(bits).collect():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _is_marked(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (key, lang, words, n, mark, held): packed words, their number, a hash of them, and whether it holds the text back.

    All labelled texts are there, and the few others whose key shares its hash with a labelled one.
    """
    slot = F.pmod(F.xxhash64("key"), F.lit(_SLOTS)).alias("slot")
    labelled = docs.sparkSession.sparkContext.broadcast(_bitmap(labels.select(slot)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_is_marked(labelled.value, batch.column(3).to_numpy())))
            done = 0
            for words, own in _packed_words(batch.column(2)):
                texts = pa.array([x.tobytes() for x in np.split(words, np.cumsum(own)[:-1])], pa.binary())
                same = batch.slice(done, len(own))
                done += len(own)
                yield pa.RecordBatch.from_arrays([same.column(0), same.column(1), texts], names=["key", "lang", "words"])

    rows = docs.filter("key IS NOT NULL").select("key", "lang", "text", slot)
    words = rows.mapInArrow(packed, f"key {docs.schema['key'].dataType.simpleString()}, lang string, words binary")
    words = words.withColumns({"n": (F.octet_length("words") / 4).cast("long"), "mark": F.xxhash64("words")})
    return words.withColumn("held", F.pmod("mark", F.lit(5)) == 0)


def _one_part(part: tuple[pa.Scalar, ...], texts: pa.Table, labels: pa.Table) -> pa.Table:
    """The labelled texts of a part in few rows, then those held back, in an order that depends on nothing but the texts."""
    label = labels["label"].take(pc.index_in(texts["key"], value_set=labels["key"]))
    order = texts.select(["held", "mark", "n"]).append_column("label", label).append_column("at", pa.array(range(len(texts)), pa.int64()))
    order = order.filter(pc.is_valid(label)).sort_by([("held", "ascending"), ("mark", "ascending"), ("label", "ascending")])
    held, n, own_labels, at = (order[name].to_numpy() for name in ("held", "n", "label", "at"))
    words, langs = texts["words"].combine_chunks(), texts["lang"].combine_chunks()
    kinds = {"part": pa.int32(), "held": pa.bool_(), "words": pa.binary(), "own": pa.binary(), "labels": pa.binary()}
    schema = pa.schema({**kinds, "langs": pa.list_(pa.string())})
    cuts = np.flatnonzero((np.diff(np.cumsum(n) // ROW_WORDS) > 0) | np.diff(held)) + 1
    rows = []
    for some in np.split(np.arange(len(at)), cuts) if len(at) else []:
        row = {
            "part": part[0].as_py(),
            "held": bool(held[some[0]]),
            "words": b"".join(words.take(pa.array(at[some])).to_pylist()),
            "own": n[some].astype("<i8").tobytes(),
            "labels": own_labels[some].astype("<i4").tobytes(),
            "langs": langs.take(pa.array(at[some])).to_pylist(),
        }
        rows.append(pa.RecordBatch.from_pylist([row], schema))
    return pa.Table.from_batches(rows, schema)


def _dealt(words: DataFrame, labels: DataFrame, count: int) -> DataFrame:
    """Texts with their labels in ``count`` parts, as rows (part, held, words, own, labels, langs).

    The rows of a part follow one another.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(count)).cast("int").alias("part")
    texts = words.select(part, "key", "lang", "words", "n", "mark", "held").groupBy("part")
    together = texts.cogroup(labels.select(part, "key", "label").groupBy("part"))
    schema = "part int, held boolean, words binary, own binary, labels binary, langs array<string>"
    return together.applyInArrow(_one_part, schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, _, *stored, langs = (column[row] for column in batch.columns)
            arrays = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(stored, ("<u4", "<i8", "<i4"), strict=True))
            yield part.as_py(), *arrays, langs.values


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for part, rows in groupby(_parts(batches), itemgetter(0)):
        _, words, own, labels, _ = zip(*rows)
        yield part, np.concatenate(words), np.concatenate(own), np.concatenate(labels)


def _common_words(parts: DataFrame, least: int) -> np.ndarray:
    """A bitmap over word hashes: those found in at least ``least`` training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, own, *_ in _parts(batches):
            slots = words.astype(np.int64) & (_SLOTS - 1)
            once = np.unique(np.repeat(np.arange(len(own)), own) * _SLOTS + slots) & (_SLOTS - 1)
            slots, texts = np.unique(once, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(texts)], names=["slot", "texts"])

    common = parts.mapInArrow(count, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    return _bitmap(common.filter(F.col("texts") >= least))


def _whole(numbers: np.ndarray) -> np.ndarray:
    return np.rint(numbers.astype(np.float64) * _FIXED).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Small whole numbers, compressed: their first bytes come together, then their second ones, and so on.

    The sign becomes the lowest bit, so that the upper bytes of negative numbers are 0 as well.
    """
    numbers = numbers << 1 ^ numbers >> 63
    return pa.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: pa.Scalar, shape: tuple[int, int]) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * shape[0] * shape[1], codec="zstd"), np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(shape)
    return numbers >> 1 ^ -(numbers & 1)


def _average_round(parts: DataFrame, state: np.ndarray, common: Broadcast, filters: int, passes: int, seed: int) -> np.ndarray:
    """Train ``state`` on every part by itself; each changed row becomes the average over the parts that changed it."""
    shared = parts.sparkSession.sparkContext.broadcast(state)
    rows, width = state.shape

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows + -rows % _BLOCK, width + 1), np.int64)  # the last column counts the parts that changed the row
        for part, words, own, labels in _whole_parts(batches):
            new = shared.value.copy()
            _fit(new, filters, (words, own), labels, common.value, passes, seed + part)
            changed = np.flatnonzero((new != shared.value).any(axis=1))
            total[changed, :width] += _whole(new[changed]) - _whole(shared.value[changed])  # changes are smaller than the numbers
            total[changed, width] += 1
        if total[:, width].any():
            blocks = [_pack(total[i : i + _BLOCK]) for i in range(0, rows, _BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks)], names=["block", "sums"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_BLOCK, width + 1), np.int64)
        for batch in batches:
            block = batch.column(0)[:1]
            first = block[0].as_py() * _BLOCK
            for packed in batch.column(1):
                total += _unpack(packed, total.shape)
        before = _whole(shared.value[first : first + _BLOCK])
        total[: len(before), :width] += before * total[: len(before), width:]
        means = total[:, :width] / np.maximum(total[:, width:], 1) / _FIXED
        means[total[:, width] == 0] = np.nan
        yield pa.RecordBatch.from_arrays([block, pa.array([means.astype("<f4").tobytes()])], names=["block", "means"])

    trained = parts.mapInArrow(train, "block int, sums binary").groupBy("block")
    found = trained.applyInArrow(average, "block int, means binary").toArrow().sort_by("block")
    means = np.frombuffer(b"".join(found["means"].to_pylist()), "<f4").reshape(-1, width)[:rows]
    shared.unpersist()
    return np.where(np.isnan(means), state, means)


def _set_thresholds(model: ToxicityModel, parts: DataFrame) -> None:
    """Shift scores so that 0.3 is the best threshold for the texts of ``parts``, and find one for each language."""
    shared = parts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, own, labels, langs in _parts(batches):
            texts = np.split(words, np.cumsum(own)[:-1])
            steps = [round(float(shared.value.word_logits(x, np.array([len(x)]))[0]) / _STEP) for x in texts]
            yield pa.RecordBatch.from_arrays([pa.array(steps, pa.int64()), langs, pa.array(labels)], names=["step", "lang", "label"])

    scored = parts.mapInArrow(score, "step long, lang string, label int")
    counts = scored.groupBy("lang", "step").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic")).toPandas()
    scores, texts, toxic = counts["step"].to_numpy() * _STEP, counts["texts"].to_numpy(), counts["toxic"].to_numpy()
    model.scale = 1.0, float(np.log(THRESHOLD / (1 - THRESHOLD))) - _best_threshold(scores, texts, toxic)
    for name, at in counts.groupby("lang").indices.items():
        if min(toxic[at].sum(), (texts - toxic)[at].sum()) >= FEWEST:
            best = _best_threshold(scores[at], texts[at], toxic[at])
            model.thresholds[name] = float(1 / (1 + np.exp(-best - model.scale[1])))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lang_col: str | None = "lang",
    dims: int = 12,
    filters: int = 8,
    steps: int = 1500,
    least_texts: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the classifier on all labelled documents, whole texts each, with at least ``steps`` batches in every part.

    Words found in fewer than ``least_texts`` of them carry no meaning.  A fifth is held back to set the thresholds: the overall one becomes
    a score of 0.3, and each language with at least 50 such texts of both classes
    gets its own.  With fewer than 50 of both classes in all, the other texts help to set
    the overall one.  Without documents of both classes every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), lang.alias("lang"))
    # Equal keys must have equal hashes, so labels take the type of the documents' keys.
    same = F.col("key").try_cast(texts.schema["key"].dataType)
    labels = known_labels(labels, id_col, label_col).filter(same == F.col("key")).withColumn("key", same)
    words = _labelled_words(texts, labels)
    known = words.select("key", "n", "held").join(labels, "key")
    sums = known.groupBy("held").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"), F.sum("n").alias("words"))
    sums = {row["held"]: row for row in sums.collect()}
    rarer = {held: min(row["toxic"], row["texts"] - row["toxic"]) for held, row in sums.items()}
    if not rarer.get(False):
        nothing = np.zeros(1, np.float32)
        return ToxicityModel(np.zeros((2, BUCKETS + 1, 1), np.float32), [nothing.reshape(1, 1, 1)], nothing, nothing, nothing - 40)

    count = max(1, math.ceil(sums[False]["words"] / PART_WORDS))
    parts = _dealt(words, labels, count).checkpoint()
    training = parts.filter("NOT held")
    common = docs.sparkSession.sparkContext.broadcast(_common_words(training, least_texts))
    rounds = ROUNDS if count > 1 else 1
    passes = math.ceil(steps * BATCH * count / sums[False]["texts"] / rounds)
    first = state = _first_state(dims, filters, seed)
    for i in range(rounds):
        state = _average_round(training, state, common, filters, passes, seed + i * count)
    state[: 2 * (BUCKETS + 1)][(state == first).all(axis=1)[: 2 * (BUCKETS + 1)]] = 0  # places that no training word uses stay silent
    model, _, _ = _view(state, filters)
    model.training = False
    _set_thresholds(model, parts.filter("held") if rarer.get(True, 0) >= FEWEST else parts)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang"
) -> DataFrame:
    """One row per document: id, ``score`` from the text alone, and ``flagged`` by the threshold of its language.

    Languages without an own threshold, and documents without a language, use
    0.3.  NULL and empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1))
            least = [shared.value.thresholds.get(x, THRESHOLD) for x in batch.column(2).to_pylist()]
            flagged = pa.array(scores >= np.array(least, dtype=float))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), flagged], names=names)

    names = [id_col, "score", "flagged"]
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), lang.alias("lang"))
    return rows.mapInArrow(score, f"`{id_col}` {kind}, score double, flagged boolean")
