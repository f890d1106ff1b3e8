"""Token ids of documents, packed into rows of equal length for training.

Each task packs its own documents, so nothing is shuffled. Pieces go, longest
first, into the row with the least room that still holds them; a segment tree
over the amounts of room finds it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixprep.llm.workers import map_batches

#: How the vocabulary's byte pairs were split into words: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class PackSettings:
    """Rows have ``length`` ids. A task packs ``pool_tokens`` at a time, which bounds its memory."""

    length: int = 2_048
    pool_tokens: int = 4_000_000
    cached_words: int = 300_000


class Encoder:
    """Encodes texts to bytes of 32-bit ids, with an end id after each; words are remembered."""

    def __init__(self, vocabulary: bytes, cached_words: int):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_id = max(ranks.values()) + 1
        self.end = np.int32(self.end_id).tobytes()
        self.words: dict[str, bytes] = {}
        self.cached_words = cached_words
        self.joined_spaces = re.compile(r"\s ")

    def ids(self, text: str) -> bytes:
        """A single space after a word always starts a new token, so words can be encoded one by one."""
        if self.joined_spaces.search(text):
            return self._encode(text) + self.end
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        if len(self.words) > self.cached_words:
            self.words.clear()
        found = self.words
        for word in set(words).difference(found):
            found[word] = self._encode(word)
        return b"".join(map(found.__getitem__, words)) + self.end

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), np.int32).tobytes()


class Rooms:
    """Rows by the room left in them, in a segment tree over all amounts of room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``size``, and that room."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        while node:
            self.filled[node] -= 1
            node >>= 1
        return self.rows[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Pieces of each row, by best fit in order of falling size; ties in the order given."""
    rooms, rows = Rooms(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = rooms.take(size)
        if found is None:
            found = len(rows), length
            rows.append([])
        row, room = found
        rows[row].append(piece)
        rooms.put(row, room - size)
    return rows


_SCHEMA = "ids binary, cumulative_lengths array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"


def _packed(pool: list[tuple[int | None, int, bytes]], length: int, pad: int) -> pa.RecordBatch:
    rows = best_fit(np.array([len(ids) // 4 for _, _, ids in pool]), length)
    matrix = np.full((len(rows), length), pad, np.uint16 if pad < 1 << 16 else np.uint32)
    ends = []
    for k, pieces in enumerate(rows):
        ends.append(np.cumsum([0, *(len(pool[p][2]) // 4 for p in pieces)]).tolist())
        matrix[k, : ends[-1][-1]] = np.frombuffer(b"".join(pool[p][2] for p in pieces), np.int32)
    columns = [
        pa.array([row.tobytes() for row in matrix], pa.binary()),
        pa.array(ends, pa.list_(pa.int32())),
        pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
        pa.array([[pool[p][0] for p in pieces] for pieces in rows], pa.list_(pa.int64())),
        pa.array([[pool[p][1] for p in pieces] for pieces in rows], pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"])


def pack_documents(docs: DataFrame, vocabulary: str | Path, settings: PackSettings = PackSettings()) -> DataFrame:
    """Rows of ``length`` token ids that hold every document once.

    ``vocabulary`` is a file of byte-pair ranks. ``ids`` are little-endian, of 16
    bits if the vocabulary fits, else 32; together they are a matrix. Segment
    i of a row runs from ``cumulative_lengths[i]`` to the next; positions restart
    at 0 at each of ``position_resets``. It holds ``doc_ids[i]`` from token
    ``doc_offsets[i]`` on: documents longer than a row are split there and lose
    nothing. The end id follows each document and fills up rows. Null and empty texts give no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, settings.cached_words)
        pool, tokens, step = [], 0, settings.length * 4
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.ids(text.as_py())
                for start in range(0, len(ids), step):
                    pool.append((doc_id.as_py(), start // 4, ids[start : start + step]))
                    tokens += len(pool[-1][2]) // 4
                    if tokens >= settings.pool_tokens:
                        yield _packed(pool, settings.length, encoder.end_id)
                        pool, tokens = [], 0
        if pool:
            yield _packed(pool, settings.length, encoder.end_id)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text").where("length(text) > 0"), pack, _SCHEMA)
