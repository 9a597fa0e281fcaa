"""Packing token sequences: best-fit decreasing into windows of fixed length.

A document longer than a window is first cut into full windows; what is left goes,
longest first, to the open window with the least room that still holds it. A
segment tree over the room left finds that window in logarithmic time.

Each task packs the documents of its input split in groups of ``group_size`` pieces, right
after tokenising them, so nothing is shuffled and a task's memory is bounded. A group leaves
only its last few windows partly empty; input in very small splits is best merged first.

Defined results: a null or empty text holds the end token alone. Repeated rows are
packed once each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space runs from this length on are left to ``tokenizers``, as ``tiktoken`` fails on runs near 1,000,000.
LONG_SPACE = 500_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


class ByteEncoder:
    """The ids that the ``tokenizers`` library gives for a byte-level vocabulary stored as JSON.

    Most texts go through ``tiktoken``, which is several times as fast. Texts that hold an added
    token, which has an id of its own, or a very long run of white space go through ``tokenizers``."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.vocabulary = Tokenizer.from_file(path)
        self.added = {t.content for t in self.vocabulary.get_added_tokens_decoder().values()}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.vocabulary.get_vocab().items() if token not in self.added}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added) or len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return self.vocabulary.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class OpenWindows:
    """A segment tree over room left: each leaf holds the windows with that room."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, number: int) -> None:
        self.windows[room].append(number)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of a window with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: everything to its right hangs higher up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += by
            node >>= 1


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """The window and the offset in it of each piece, for lengths in falling order."""
    free, opened, numbers, offsets = OpenWindows(window), 0, [], []
    for length in lengths:
        found = free.take_tightest(length)
        room, number = found or (window, opened)
        opened += found is None
        numbers.append(number)
        offsets.append(window - room)
        if room > length:
            free.put(room - length, number)
    return numbers, offsets


_FIELDS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def place_pieces(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, int]:
    """The window number and the offset of each piece, in the given order, and the number of windows."""
    order = np.argsort(-lengths, kind="stable")
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    numbers[order], offsets[order] = best_fit(lengths[order].tolist(), window)
    return numbers, offsets, int(numbers.max()) + 1


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
                   end_token: int = 1, group_size: int = 8192, with_ids: bool = False) -> DataFrame:
    """Tokenise every text, end it with ``end_token`` and pack the pieces into windows.

    ``tokenizer`` is the path of a byte-level vocabulary that every worker can read. Each row is a
    piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids
    as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` (its window) and ``offset`` (its
    place there). ``with_ids`` adds those bytes as ``ids``.
    """
    names = [field.split()[0] for field in _FIELDS.split(", ")] + ["ids"] * with_ids
    types = [pa.int64()] * 7 + [pa.binary()] * with_ids

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ByteEncoder(tokenizer), np.array([end_token], "<u4")
        sequence = TaskContext.get().partitionId() << 33

        def placed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            columns = list(zip(*pieces))
            numbers, offsets, used = place_pieces(np.array(columns[2]), window)
            columns[5:5] = [numbers + sequence, offsets]
            sequence += used
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

        pieces: list[tuple] = []
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                ids = np.concatenate([np.asarray(encoder.encode(text.as_py() or ""), "<u4"), end])
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window].tobytes()
                    pieces.append((number.as_py(), start, len(piece) // 4, zlib.crc32(piece), len(ids), piece)[: 5 + with_ids])
                    if len(pieces) == group_size:
                        yield placed(pieces)
                        pieces = []
        if pieces:
            yield placed(pieces)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(packed, _FIELDS + ", ids binary" * with_ids)
