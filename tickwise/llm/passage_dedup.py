r"""Removing passages that an earlier document already has.

A window is ``window`` consecutive words. Every word covered by a window that also stands in a
document with a smaller id goes; windows are judged on the texts as they came.

Windows are compared by suffix automata over words. An automaton reads the passages of earlier documents,
and a later passage that runs through it gives, word by word, the length of the longest known
stretch that ends there. One automaton for a whole corpus would fit no worker, so the corpus is cut into
reference shards, which need not be compared with each other:

- Each window belongs to the lowest hash among its runs of ``GRAM`` words, its anchor. Equal
  windows have equal anchors, and an anchor stands for several neighbouring windows.
- Anchors of a single text are dropped. Around the others, the words of their windows are
  sent to the shard of the anchor, where they pass the automaton in the order of ids.
- Anchors with more than ``SHARD_ROWS`` places would make a shard too large. Their windows are counted
  one by one by their hash instead, each with the smallest id that holds it.

Words are separated by ASCII white space. Equal texts are compared once.

Defined results: null and empty texts have no words. A null id counts as an id above all others.
Rows that repeat an id are one document, so they take nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import store

GRAM = 5
SHARD_ROWS = 10_000
#: Words that a worker handles at once.
BLOCK_WORDS = 200_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All stretches of the word lists added so far."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, to: int) -> int:
        """The state for the stretches that ``at`` and ``word`` make, apart from longer ones in ``to``."""
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._state(self.length[at] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, at = self._state(self.length[last] + 1, 0, {}), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word, self.next[at][word])
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known stretch that ends with it."""
        at = size = 0
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                size = self.length[at]
            if word in self.next[at]:
                at = self.next[at][word]
                size += 1
            yield size


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def anchors(texts: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all texts: hash, place, and the first and the number of the windows that each stands for.
    Places count through the words of all texts."""
    words = np.fromiter(map(crc32, chain.from_iterable(texts)), np.uint64)
    count = len(words) - window + 1
    if count < 1:
        return np.zeros(0, np.int64), *[np.zeros(0, np.intp)] * 3
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = (grams ^ words[i : i + len(grams)]) * _FACTOR
        grams ^= grams >> np.uint64(31)
    offsets = range(window - GRAM + 1)
    lowest = reduce(np.minimum, (grams[i : i + count] for i in offsets))
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    whole = text[:count] == text[window - 1 :]
    first, windows = np.zeros(len(grams), np.intp), np.zeros(len(grams), np.intp)
    for i in offsets:
        held = np.flatnonzero((grams[i : i + count] == lowest) & whole)
        first[held + i] = held
        windows[held + i] += 1
    places = np.flatnonzero(windows)
    return grams[places].view(np.int64), places, first[places], windows[places]


def _in_blocks(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[tuple[list[tuple], list[list[bytes]], np.ndarray]]:
    """Rows in blocks of about ``BLOCK_WORDS`` words, with their texts as words and where each begins."""
    rows, texts, held = [], [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            rows.append(row)
            texts.append(split_words(row[text_at].as_py()))
            held += len(texts[-1])
            if held > BLOCK_WORDS:
                yield rows, texts, np.cumsum([0, *map(len, texts)])
                rows, texts, held = [], [], 0
    if rows:
        yield rows, texts, np.cumsum([0, *map(len, texts)])


def _find_anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # a task's copies of one text are read once

        def unseen():
            for batch in batches:
                new = [row for row, name in enumerate(batch.column(0).to_pylist()) if name not in seen and not seen.add(name)]
                yield batch.take(pa.array(new, pa.int64()))

        for rows, texts, begins in _in_blocks(unseen(), 1):
            hashes, places, _, _ = anchors(texts, window)
            text = np.searchsorted(begins, places, "right") - 1
            names = pa.array([row[0].as_py() for row in rows], pa.binary()).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), names, pa.array(places - begins[text], pa.int32())], ["anchor", "text_id", "place"])

    return find


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of anchors that several texts have, from one range of anchors. The first and the last anchor
    may go on in the next range, so they are taken for shared and ``hot``."""
    table = pa.Table.from_batches(batches, pa.schema([("anchor", pa.int64()), ("text_id", pa.binary()), ("place", pa.int32())]))
    if not table.num_rows:
        return
    names = table["text_id"].combine_chunks().dictionary_encode()
    rows = np.stack([table["anchor"].to_numpy(), names.indices.to_numpy(zero_copy_only=False), table["place"].to_numpy()])
    rows = rows[:, np.lexsort(rows[::-1])]
    rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(0)]]
    starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
    sizes = np.diff(np.r_[starts, rows.shape[1]])
    hot = sizes > SHARD_ROWS
    hot[[0, -1]] = True
    shared = hot | (rows[1, starts] != rows[1, starts + sizes - 1])
    keep = np.repeat(shared, sizes)
    yield pa.RecordBatch.from_arrays(
        [names.dictionary.take(pa.array(rows[1, keep])), pa.array(rows[2, keep], pa.int32()), pa.array(np.repeat(hot, sizes)[keep])],
        ["text_id", "place", "hot"])


def _cut_passages(window: int):
    """The words of the windows of each marked anchor. A ``hot`` one gets a row without words for all its windows and one
    for each of them, both without the anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, begins in _in_blocks(batches, 2):
            mark = np.zeros(begins[-1] + 1, np.int8)
            for begin, row in zip(begins, rows):
                mark[begin + row[3].values.field("place").to_numpy()] = 1 + row[3].values.field("hot").to_numpy(zero_copy_only=False)
            words, out = list(chain.from_iterable(texts)), []
            found = anchors(texts, window)
            chosen = np.flatnonzero(mark[found[1]])
            text = np.searchsorted(begins, found[1][chosen], "right") - 1
            for at, anchor, place, first, count in zip(text.tolist(), *(x[chosen].tolist() for x in found)):
                begin = first - int(begins[at])
                if mark[place] == 1:
                    out.append((at, anchor, begin, count, b" ".join(words[first : first + count + window - 1])))
                else:
                    out.append((at, None, begin, count, None))
                    out += [(at, None, begin + i, 1, b" ".join(words[first + i : first + i + window])) for i in range(count)]
            columns = list(zip(*out)) or [()] * 5
            at = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0].as_py() for row in rows], pa.binary()).take(at), pa.array([row[1].as_py() for row in rows], pa.int64()).take(at),
                 *(pa.array(x, t) for x, t in zip(columns[1:], (pa.int64(), pa.int32(), pa.int32(), pa.binary())))],
                ["text_id", "id", "anchor", "start", "windows", "words"])

    return cut


def _match_passages(window: int):
    """Runs the passages of each anchor through an automaton of the earlier ones. Rows come by anchor and id."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for _, shard in groupby(rows(batches), lambda row: row[0]):
            automaton, waiting = SuffixAutomaton(), []
            for _, same in groupby(shard, lambda row: row[1]):
                for words in waiting:
                    automaton.add(words)
                waiting = []
                for _, _, name, start, passage in same:
                    words = passage.split(b" ")
                    sizes = list(automaton.matches(words)) if len(automaton.next) > 1 else [0]
                    known += _runs(name, [start + end + 1 - window for end, size in enumerate(sizes) if size >= window])
                    if sizes[-1] < len(words):
                        waiting.append(words)
            if len(known) > 50_000:
                yield _as_batch(known)
                known = []
        yield _as_batch(known)

    return match


def _runs(name: bytes, starts: list[int]) -> list[tuple[bytes, int, int]]:
    """Windows next to each other as one row: text, start and number of windows."""
    if starts and starts[-1] - starts[0] == len(starts) - 1:
        return [(name, starts[0], len(starts))]
    return [(name, start, 1) for start in starts]


def _as_batch(known: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*known)) or [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, (pa.binary(), pa.int32(), pa.int32()))], ["text_id", "start", "windows"])


def _text_id(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def known_windows(docs: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """The windows that a text shares with one of smaller id, as ``text_id``, ``start`` and the number of ``windows``; rows with
    0 windows take the one at ``start`` out again. ``docs`` has ``text_id``, ``id`` and ``text``, ``firsts`` the smallest ``id`` of each text."""
    places = store(docs.select("text_id", "text").mapInArrow(_find_anchors(window), "anchor long, text_id binary, place int"), "anchors")
    shared = places.repartitionByRange("anchor", "text_id", "place").mapInArrow(_shared_anchors, "text_id binary, place int, hot boolean")
    marks = shared.groupBy("text_id").agg(F.collect_set(F.struct("place", "hot")).alias("marks"))
    marked = docs.join(marks.join(firsts, "text_id").withColumnRenamed("id", "first"), "text_id").where(F.col("id").eqNullSafe(F.col("first")))
    passages = store(marked.select("text_id", "id", "text", "marks").mapInArrow(
        _cut_passages(window), "text_id binary, id long, anchor long, start int, windows int, words binary"), "passages")

    by_anchor = passages.where("anchor IS NOT NULL").select("anchor", "id", "text_id", "start", "words").repartition("anchor")
    in_order = by_anchor.sortWithinPartitions("anchor", F.asc_nulls_last("id"))
    matched = in_order.mapInArrow(_match_passages(window), "text_id binary, start int, windows int")

    # Windows of hot anchors are known, except where they stand in the first document that has them.
    hot = passages.where("anchor IS NULL")
    single = hot.where("words IS NOT NULL").select(F.unhex(F.md5("words")).alias("key"), "id", "text_id", "start")
    least = single.groupBy("key").agg(F.min("id").alias("least")).withColumnRenamed("key", "of")
    new = single.join(least, (F.col("key") == F.col("of")) & F.col("id").eqNullSafe(F.col("least"))).select("text_id", "start", F.lit(0).alias("windows"))
    return matched.unionByName(hot.where("words IS NULL").select("text_id", "start", "windows")).unionByName(new)


def _remove(window: int, text_at: int, schema: pa.Schema):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, copied, runs in zip(batch.column(text_at), *batch.columns[-2:]):
                words = split_words(text.as_py())
                keep = np.ones(len(words), bool)
                if copied.as_py():
                    keep[:] = len(words) < window
                elif runs.is_valid:
                    start, windows = (runs.values.field(i).to_numpy() for i in (0, 1))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start, windows > 0)
                    np.subtract.at(change, start + windows, windows > 0)
                    known = np.cumsum(change) > 0
                    known[start[windows == 0]] = False
                    begin, change = np.flatnonzero(known), np.zeros(len(words) + 1, np.int64)
                    change[begin] += 1
                    change[begin + window] -= 1
                    keep = np.cumsum(change[:-1]) == 0
                left = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                texts.append(b" ".join(left).decode("utf-8", "surrogatepass"))
                counts.append(len(words))
                removed.append(len(words) - len(left))
            columns = [*batch.columns[:-2], pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return remove


def remove_known_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the words that are left in ``text_column``, joined by one blank each, and the longs ``n_words`` (before)
    and ``n_removed``. Other columns stay, but for those of these two names."""
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.select(_text_id(F.col(text_column)).alias("text_id"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    firsts = store(keyed.groupBy("text_id").agg(F.min("id").alias("id")), "first-ids")
    windows = known_windows(keyed, firsts, window).groupBy("text_id").agg(F.collect_list(F.struct("start", "windows")).alias("__runs"))
    known = firsts.join(windows, "text_id", "left").select(F.col("text_id").alias("__text_id"), F.col("id").alias("__first"), "__runs")

    joined = docs.join(known, _text_id(docs[text_column]) == known["__text_id"])
    number = docs[id_column].cast("long")
    copied = known["__first"].isNotNull() & (number.isNull() | (number > known["__first"]))
    out = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    names = pa.schema([(name, pa.null()) for name in out.names])
    return joined.select(*[docs[c] for c in docs.columns], copied, known["__runs"]).mapInArrow(
        _remove(window, docs.columns.index(text_column), names), out)
