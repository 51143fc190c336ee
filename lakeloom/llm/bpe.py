"""Byte-level BPE encoding in linear time, and decoding.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over
the vocabulary finds the longest token at every position in one pass.  The
encoder takes the longest token and falls back to shorter ones, or steps back,
until each token may follow its predecessor.  Two adjacent tokens are compatible
if merging by rank would never join or split them differently; the answer is
remembered for each pair.  The result equals that of merging by rank.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_KEPT = 1 << 18  # encoded pieces remembered by a worker before it starts afresh
LONG_PIECE = 64  # longer pieces are encoded each time


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairEncoder(dict):
    """Encodes and decodes texts; as a mapping, it holds the ids of pieces met so far as 32-bit little-endian bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = list(map(len, self.tokens))
        self.split = regex.compile(pattern).findall
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            parts = self._last_two(token, rank)
            if parts is None:
                continue  # merging never produces this token
            if len(parts) == 2:
                self.halves[rank] = parts
                self.joined[parts] = rank
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter = {rank: self._next_shorter(self.tokens[rank]) for rank in self.automaton.values()}
        self.compatible = lru_cache(maxsize=1 << 18)(self._compatible)

    def _last_two(self, token: bytes, rank: int) -> tuple[int, ...] | None:
        """The two tokens whose merge yields this one; itself for a single byte; None if merging ends elsewhere."""
        if len(token) == 1:
            return (rank,)
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            least, i = min(ranked)
            if least >= rank:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _next_shorter(self, token: bytes) -> int | None:
        """The longest vocabulary token that is a proper prefix of this one."""
        text = token.decode("latin-1")
        for end in range(len(text) - 1, 0, -1):
            if text[:end] in self.automaton:
                return self.automaton.get(text[:end])
        return None

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves the border between two adjacent tokens in place.

        Unmakes the merges next to the border from the latest to the earliest.
        If at some moment the two parts at the border could have merged before
        the later of them was used up, the border would not have survived.
        """
        before = None  # parts at the border exist until the merge of this rank
        while True:
            merged = self.joined.get((left, right))
            if merged is not None and (before is None or merged < before[0] or (merged == before[0] and before[1])):
                return False
            can_left, can_right = left in self.halves, right in self.halves
            if not can_left and not can_right:
                return True
            # Merges of equal rank happen from left to right, so the right token is unmade first.
            if can_right and (not can_left or right >= left):
                before = (right, True)
                right = self.halves[right][0]
            else:
                before = (left, False)
                left = self.halves[left][1]

    def _encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest: list[int | None] = [None] * (len(piece) + 1)
        sizes, shorter, compatible = self.sizes, self.shorter, self.compatible
        for end, rank in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - sizes[rank]] = rank
        open_at = bytearray(b"\x01") * (len(piece) + 1)  # 0: no valid encoding goes through here
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token is not None:
                end = at + sizes[token]
                if open_at[end] and (not out or compatible(out[-1], token)):
                    break
                token = shorter[token]
            if token is None:
                if not out:
                    raise ValueError("the vocabulary lacks a byte of the text")
                open_at[at] = 0
                token = out.pop()
                at -= sizes[token]
            else:
                out.append(token)
                at, token = end, longest[end]
        return out

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encode_piece(piece.encode("utf-8")), dtype="<u4").tobytes()
        if len(piece) <= LONG_PIECE:
            if len(self) >= PIECES_KEPT:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> BytePairEncoder:
    lines = (line.split() for line in ranks.splitlines() if line.strip())
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    with_ids: bool = True,
) -> DataFrame:
    """One row per document: its id, token ids, and digests of the ids and of the text decoded from them.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (over the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` and, if ``with_ids``, ``token_ids``.
    A NULL text counts as empty and has no tokens.  The file of ranks is read
    where the job is started and sent to the workers.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(x.as_py() or "") for x in part.column(1)]
                columns = [
                    part.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string()),
                ]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * with_ids]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(encode, schema)
