"""Packing of tokenised documents into training sequences of fixed length by the sum-of-squares rule.

Documents are cut into pieces only where they are longer than a sequence.  Full
pieces are sequences of their own.  The others are dealt to groups of bounded size, and
each group is packed in one task from its longest piece on: a piece goes where the sum
of the squared numbers of open sequences per remaining gap becomes smallest, and a new
sequence is opened only where it fits nowhere.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import ensure_checkpoint_dir

GROUP = 32_768  # pieces packed together; fewer waste more, more take longer
_KNOWN = 1_000_000  # words whose ids a worker remembers, from one task to the next
_BLOCK = 1 << 21  # characters of whole texts encoded together
_TOGETHER = 512  # new words encoded as one text


class WordEncoder:
    """Token ids of texts under a ``tokenizers`` file whose tokens never reach over white space.

    Texts are cut at blanks, tabs and line feeds, and each distinct piece is encoded once.
    Names of special tokens are ordinary text.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._mark, self._mark_id = self._rare_word()
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._again = np.zeros(0, bool)  # words met in more than one block

    def _forget_rare(self) -> None:
        """Keep only the words met again since the last time."""
        self._ids, ends = self._ids_of(np.flatnonzero(self._again))
        self._ends = np.concatenate(([0], ends))
        self._number = {word: number for number, word in enumerate(compress(self._number, self._again.tolist()))}
        self._again = np.zeros(len(self._number), bool)

    def _ids_of(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and where each word ends."""
        start = self._ends[number]
        length = self._ends[number + 1] - start
        ends = np.cumsum(length)
        return self._ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - ends + length, length)], ends

    def _rare_word(self) -> tuple[str, int]:
        """The word with the highest id of its own; in vocabularies made by merging, that is a rare one."""
        for number in range(self._tokenizer.get_vocab_size() - 1, -1, -1):
            word = (self._tokenizer.id_to_token(number) or "").removesuffix("</w>")
            if word.isascii() and word.isalpha() and self._encode_apart([word]) == [[number]]:
                return word, number
        return "", -1

    def _encode_apart(self, texts: list[str]) -> list[list[int]]:
        return [one.ids for one in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has.

        One long text takes less time than many short ones.  The marks between the words
        show where each ends, unless a word has the mark's id itself.
        """
        ids = np.array(self._encode_apart([f" {self._mark} ".join(words)])[0], np.uint32)
        marks = np.flatnonzero(ids == self._mark_id)
        if len(marks) == len(words) - 1:
            return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1
        apart = self._encode_apart(words)
        return np.fromiter(chain.from_iterable(apart), np.uint32), np.array([len(ids) for ids in apart])

    def _learn(self, words: list[str]) -> int:
        """Learn the words that are new; returns how many were known before."""
        for forget in (self._forget_rare, self._forget):
            new = [word for word in words if word not in self._number]
            if len(self._number) + len(new) <= _KNOWN:
                break
            forget()
        else:
            new = words
        known = len(self._number)
        if not new:
            return known
        ids, lengths = zip(*(self._encode_words(new[i : i + _TOGETHER]) for i in range(0, len(new), _TOGETHER)))
        self._number.update(zip(new, range(len(self._number), len(self._number) + len(new))))
        self._again = np.concatenate((self._again, np.zeros(len(new), bool)))
        self._ids = np.concatenate((self._ids, *ids))
        self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(np.concatenate(lengths), dtype=np.int64)))
        return known

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not texts:
            return []
        split = pc.split_pattern(pa.array([text.replace("\n", " ").replace("\t", " ") for text in texts], pa.string()), " ")
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._learn(distinct)
        number = np.fromiter(map(self._number.__getitem__, distinct), np.int64, len(distinct))
        self._again[number[number < known]] = True
        ids, ends = self._ids_of(number[words.indices.to_numpy()])
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1] - 1])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= _BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: the document's id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A document is the ids of its whole text and then ``end_id``.  All pieces but the
    last hold ``capacity`` ids.  A NULL or empty text is ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            low = 0
            for block in _blocks(texts):
                rows, pieces = [], []
                for number, ids in enumerate(encoder.encode(block), low):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((number, piece, start, len(part), zlib.crc32(part.tobytes())))
                        pieces.append(part.view(np.int32) if with_ids else None)
                low += len(block)
                number, piece, start, length, crc = zip(*rows)
                columns = [
                    batch.column(0).take(pa.array(number)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                    pa.array(pieces, pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "piece", "start", "length", "ids_crc32", "ids"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    pieces = docs.select(id_col, text_col).mapInArrow(cut, schema)
    return pieces if with_ids else pieces.drop("ids")


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule from the longest piece on."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    opened = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        before = count[size:capacity]  # open sequences with a gap of size, size + 1, ...
        # Moving one sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
        change = np.where(before > 0, count[: capacity - size] - before, np.iinfo(np.int64).max)
        best = int(np.argmin(change)) if len(change) else 0
        if len(change) and before[best] > 0:
            gap = size + best
            chosen = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen = capacity, opened
            opened += 1
        sequence[at], offset[at] = chosen, capacity - gap
        if gap > size:  # full sequences are closed and no longer count
            open_by_gap[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group: int = GROUP) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: the sequence that each goes to and its place there.

    ``length`` is from 1 to ``capacity``.  Each sequence is filled without gaps from offset 0.
    Numbers of sequences are unique but not consecutive.  Equal rows are packed
    each for itself; an empty table stays empty.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    rows = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    short = rows.filter(F.col("length") < capacity).select("_row", "length")
    groups = max(1, -(-short.count() // group))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_row", ignore_index=True)
        sequence, offset = place_pieces(frame["length"].to_numpy(), capacity)
        first = frame["_row"].to_numpy()[np.unique(sequence, return_index=True)[1]]
        return pd.DataFrame({"_row": frame["_row"], "sequence_id": first[sequence], "offset": offset})

    dealt = short.withColumn("group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    placed = dealt.groupBy("group").applyInPandas(pack, "_row long, sequence_id long, offset long")
    # A sequence is named by one of its own rows; a full piece has no place and names itself.
    placed = rows.join(placed, "_row", "left").withColumn("sequence_id", F.coalesce("sequence_id", "_row"))
    return placed.withColumn("offset", F.coalesce("offset", F.lit(0).cast("long"))).drop("_row")


def training_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (sequence_id, ids): the documents' ids, packed into sequences of up to ``capacity`` ids."""
    packed = pack_pieces(cut_documents(docs, tokenizer_path, capacity, end_id, id_col, text_col), capacity)
    filled = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return filled.select("sequence_id", F.flatten("parts.ids").alias("ids"))
