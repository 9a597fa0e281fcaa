"""Finding test items of a benchmark inside documents, small edits included.

An item may differ from the text by ``error_share`` of its length, but by less than one edit
for every ``SEED_LENGTHS[-1]`` bytes. It is split into one
piece more than that many edits, so at least one piece stands in the text unchanged.
Every place where a piece occurs exactly is then checked by the bit-parallel edit
distance of Myers, over the part of the text where the whole item would lie.

Texts are compared with A-Z in lower case and each run of ASCII white space as one blank;
lengths and edits count UTF-8 bytes. Items are shipped to the workers in blocks of
``BLOCK_BYTES``, with one pass over the documents for each block.

Defined results: null and empty texts match nothing, nor do items of fewer than
``SEED_LENGTHS[-1]`` bytes. Rows that repeat an id are searched each, with one result for
each item that they hold together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Item text held by one worker at a time.
BLOCK_BYTES = 4 << 20
#: A piece is looked up by its first bytes: as many as fit of these.
SEED_LENGTHS = (16, 8, 4)
_FACTOR = 0x9E3779B97F4A7C15
_TABLE_BITS = np.uint64(21)
_TEXT_BYTES = 1 << 21


def normal_form(text: str | None) -> bytes:
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The least number of edits that turn ``item`` into some part of ``text``."""
    size = len(item)
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = every, 0, size
    best = size
    for byte in text:
        match = masks.get(byte, 0)
        level = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (every & ~(level | up)), up & level
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(level | rise)), rise & level
    return best


def seed_hashes(text: np.ndarray) -> dict[int, np.ndarray]:
    """For each seed length, the hash of that many bytes from every place of ``text``."""
    out, h, factor, length = {}, text.astype(np.uint64) + np.uint64(1), _FACTOR, 1
    while length < SEED_LENGTHS[0]:
        h = h[: max(0, len(h) - length)] * np.uint64(factor) + h[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
        if length in SEED_LENGTHS:
            out[length] = h
    return out


class ItemIndex:
    """The pieces of a block of items, found by the hash of their first bytes."""

    def __init__(self, items: list[tuple[int, bytes]], error_share: float):
        shortest = SEED_LENGTHS[-1]
        self.items = [(number, item, min(int(len(item) * error_share), len(item) // shortest - 1)) for number, item in items if len(item) >= shortest]
        pieces: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in SEED_LENGTHS}
        for at, (_, item, edits) in enumerate(self.items):
            cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seed = next(length for length in SEED_LENGTHS if length <= end - start)
                value = seed_hashes(np.frombuffer(item[start : start + seed], np.uint8))[seed][0]
                pieces[seed].append((int(value), at, start, end))
        self.seeds = {}
        for seed, found in pieces.items():
            if found:
                found.sort()
                hashes = np.array([piece[0] for piece in found], np.uint64)
                table = np.zeros(1 << int(_TABLE_BITS), bool)
                table[hashes >> (np.uint64(64) - _TABLE_BITS)] = True
                self.seeds[seed] = hashes, table, found

    def piece_hits(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(place in the text, item, place in the item) of every exact piece."""
        hashes = seed_hashes(np.frombuffer(text, np.uint8))
        for seed, (known, table, pieces) in self.seeds.items():
            here = hashes[seed]
            places = np.flatnonzero(table[here >> (np.uint64(64) - _TABLE_BITS)])
            first, last = np.searchsorted(known, here[places], "left"), np.searchsorted(known, here[places], "right")
            for i in np.flatnonzero(last > first):
                place = int(places[i])
                for _, at, start, end in pieces[first[i] : last[i]]:
                    if text.startswith(self.items[at][1][start:end], place):
                        yield place, at, start

    def search(self, texts: list[bytes]) -> dict[tuple[int, int], int]:
        """(text, item) -> least distance, for the items within their error budget."""
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        found: dict[tuple[int, int], int] = {}
        tried: set[tuple[int, int, int]] = set()
        for place, at, offset in self.piece_hits(b"\n".join(texts)):
            row = int(np.searchsorted(starts, place, "right")) - 1
            _, item, edits = self.items[at]
            begin = place - int(starts[row]) - offset
            if found.get((row, at)) == 0 or (row, at, begin) in tried:
                continue
            tried.add((row, at, begin))
            part = texts[row][max(0, begin - edits) : max(0, begin + len(item) + edits)]
            distance = 0 if item in part else edit_distance_within(item, part)
            if distance <= min(edits, found.get((row, at), edits)):
                found[row, at] = distance
        return found


def find_items(docs: DataFrame, items: DataFrame, error_share: float = 0.05) -> DataFrame:
    """One row per document and test item that it holds: ``doc_id``, ``item_id`` and ``distance``, the edits between them.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(row[0], normal_form(row[1])) for row in rows])
        found.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_searcher(shared, error_share), "doc_id long, item_id long, distance int"))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def _searcher(shared, error_share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value, error_share)

        def matches(numbers, texts):
            rows = [(numbers[row], index.items[at][0], distance) for (row, at), distance in index.search(texts).items()]
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "distance"])

        numbers, texts, held = [], [], 0
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                numbers.append(number.as_py())
                texts.append(normal_form(text.as_py()))
                held += len(texts[-1])
                if held > _TEXT_BYTES:
                    yield matches(numbers, texts)
                    numbers, texts, held = [], [], 0
        yield matches(numbers, texts)

    return search


def line_runs(text: str, least: int) -> list[str]:
    """The shortest runs of whole lines of ``text`` that have at least ``least`` bytes. Blank lines do not count."""
    lines = [line for line in text.split("\n") if normal_form(line)]
    sizes = [len(normal_form(line)) + 1 for line in lines]
    runs, start, size = [], 0, -1
    for end, more in enumerate(sizes, 1):
        size += more
        if size >= least:
            while size - sizes[start] >= least:
                size -= sizes[start]
                start += 1
            runs.append("\n".join(lines[start:end]))
            size -= sizes[start]
            start += 1
    return runs


def with_line_runs(items: DataFrame, least: int = 50) -> DataFrame:
    """``item_id`` and ``text`` of the test items and, under the same ids, of their runs of lines.

    These also find an item in a document that has lost some of its lines. Runs under ``least``
    bytes are left out, since clean documents may hold them too."""
    runs = F.udf(lambda text: line_runs(text or "", least), "array<string>")
    return items.select("item_id", "text").unionByName(items.select("item_id", F.explode(runs("text")).alias("text"))).distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, error_share: float = 0.05) -> DataFrame:
    """``docs`` without the rows that hold a test item. Rows are told apart by id and text, so one without an id goes only for its own text."""
    row = F.xxhash64(docs["doc_id"], docs["text"])
    found = find_items(docs.select(row.alias("doc_id"), "text"), items, error_share).select(F.col("doc_id").alias("__row")).distinct()
    return docs.join(found, row == found["__row"], "left_anti")
