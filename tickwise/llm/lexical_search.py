"""Ranked search for whole texts by the words they share with the documents.

Every document has a sketch: its terms are hashed to a row of bytes, each of which holds the highest
count of the terms that fall there. Looking up the terms of a query in it gives counts that are
never too low, and with them a score that the document cannot exceed. A search therefore works
through the documents by descending bound: it scores the most promising ones exactly, takes the
score that the last place then needs, and scores exactly whatever may still reach it.

A term is a run of ASCII letters, digits and non-ASCII characters, A-Z in lower case. With N
documents that have terms, L terms in all of them, n terms in a document, df documents that hold a
term and tf times in this one, the term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and a
document's length factor ``m = 50 + (50 * n * N) div L``. A document scores the sum of
``weight * (10**9 * tf div (1000 * tf + 20 * m))`` over the query's terms.

Queries are sent to the workers in blocks of ``BLOCK_BYTES`` of text.

Defined results: a null or empty text has no terms and is never found; such an item finds nothing.
Rows that repeat an item id are one item with all their terms. Rows that repeat a document id
are ranked each. A null id comes after the others with the same score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import store

#: Query text held by one worker at a time.
BLOCK_BYTES = 1 << 20
#: Bytes of a sketch for each different term of a document.
WIDTH = 8
#: How many times the wanted number of documents sets the first threshold.
FIRST_ROUND = 4
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def sketch(counts: Counter[bytes]) -> bytes:
    """The highest count, up to 255, of the terms in each place; the number of places is a power of two."""
    if not counts:
        return b""
    size = 1 << (WIDTH * len(counts) - 1).bit_length()
    places = np.fromiter(map(crc32, counts), np.int64, len(counts)) & (size - 1)
    highest = np.zeros(size, np.uint8)
    np.maximum.at(highest, places, np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), 255).astype(np.uint8))
    return highest.tobytes()


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs``: ``place`` (a number for each row), ``doc_id``, ``text``, ``n_terms`` and ``sketch``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text.as_py()) for text in batch.column(1)]
            columns = [*batch.columns, pa.array(map(len, found), pa.int64()), pa.array([sketch(Counter(f)) for f in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_terms", "sketch"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, "doc_id long, text string, n_terms long, sketch binary")
    return store(rows.withColumn("place", F.monotonically_increasing_id()), "search-index")


class Queries:
    """The terms of a block of items and, once known, their weights and the score that each item asks for."""

    def __init__(self, items: dict[int | None, set[bytes]]):
        self.items = [item for item, held in items.items() if held]
        self.held = [sorted(items[item]) for item in self.items]
        self.terms = sorted(set().union(*self.held))
        number = {term: i for i, term in enumerate(self.terms)}
        self.slots = np.array([number[term] for held in self.held for term in held], np.int64)
        self.starts = np.cumsum([0, *map(len, self.held)])[:-1]
        self.hashes = np.fromiter(map(crc32, self.terms), np.int64, len(self.terms))
        self.least = np.ones(len(self.items), np.int64)

    def weigh(self, holders: dict[int, int], documents: int, total: int) -> None:
        self.documents, self.total = documents, total
        ratios = ((2 * documents + 2) / (2 * holders.get(i, 0) + 1) for i in range(len(self.terms)))
        self.weights = np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)
        self.weight = dict(zip(self.terms, self.weights.tolist()))

    def factor(self, n_terms: int) -> int:
        return 50 + 50 * n_terms * self.documents // self.total

    def bounds(self, n_terms: int, places: bytes) -> np.ndarray:
        """For each item, a score that a document with this sketch cannot exceed."""
        counts = np.arange(256)
        parts = 10**9 * counts // (1000 * counts + 20 * self.factor(n_terms))
        parts[255] = 10**6  # stands for any higher count
        highest = np.frombuffer(places, np.uint8)
        values = parts[highest[self.hashes & (len(highest) - 1)]] * self.weights
        return np.add.reduceat(values[self.slots], self.starts)

    def scores(self, text: str, chosen: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, exact score) of the ``chosen`` items."""
        counts = Counter(terms(text))
        m = 20 * self.factor(counts.total())
        for at in chosen.tolist():
            held = ((self.weight[term], counts[term]) for term in self.held[at] if term in counts)
            yield at, sum(weight * (10**9 * tf // (1000 * tf + m)) for weight, tf in held)


def _count_holders(queries: Queries):
    """How many of a task's documents hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holders = {term: i for i, term in enumerate(queries.terms)}, Counter()
        for batch in batches:
            for text in batch.column(0):
                holders.update(known.keys() & set(terms(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array([known[t] for t in holders], pa.int32()), pa.array(list(holders.values()), pa.int64())], ["term", "holders"])

    return count


def _most_promising(queries: Queries, k: int):
    """A task's ``k`` documents of highest bound for each item."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, places = np.zeros((0, len(queries.items)), np.int64), np.zeros((0, len(queries.items)), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                more = np.array([queries.bounds(n.as_py(), s.as_py()) for n, s in zip(part.column(1), part.column(2))])
                here = np.broadcast_to(part.column(0).to_numpy()[:, None], more.shape)
                best, places = np.concatenate([best, more]), np.concatenate([places, here])
                if len(best) > k:
                    top = np.argpartition(-best, k, axis=0)[:k]
                    best, places = np.take_along_axis(best, top, 0), np.take_along_axis(places, top, 0)
        items = np.broadcast_to(np.arange(best.shape[1], dtype=np.int32), best.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (items, places, best)], ["item", "place", "bound"])

    return bound


def _score(queries: Queries):
    """Exact scores of the documents whose bound reaches what an item asks for."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, (n, places) in enumerate(zip(batch.column(2), batch.column(3))):
                chosen = np.flatnonzero(queries.bounds(n.as_py(), places.as_py()) >= queries.least)
                if len(chosen):
                    rows += [(at, row, s) for at, s in queries.scores(batch.column(1)[row].as_py(), chosen) if s >= queries.least[at]]
            items, found, scores = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int32()), batch.column(0).take(pa.array(found, pa.int64())), pa.array(scores, pa.int64())],
                ["item", "doc_id", "score"])

    return score


def _top(rows: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows of each item, first within parts of the table and then of all."""
    parts = Window.partitionBy("item", "part").orderBy(*order)
    best = rows.withColumn("part", F.spark_partition_id() % 256).withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of highest score above 0 for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``index`` comes from :func:`index_documents`; ``items`` has ``item_id`` and ``text``."""
    spark = index.sparkSession
    documents, total = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    named = index.where("n_terms > 0")
    results = []
    for block in range(blocks):
        held: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            held.setdefault(item, set()).update(terms(text))
        queries = Queries(held)
        if not (documents and queries.items):
            continue
        holders = named.select("text").mapInArrow(_count_holders(queries), "term int, holders long")
        queries.weigh(dict(holders.groupBy("term").agg(F.sum("holders")).collect()), documents, total)

        first = named.select("place", "n_terms", "sketch").mapInArrow(
            _most_promising(queries, FIRST_ROUND * k), "item int, place long, bound long")
        first = F.broadcast(_top(first, FIRST_ROUND * k, F.desc("bound"), "place").select("place").distinct())  # at most items * k * FIRST_ROUND
        columns = ["doc_id", "text", "n_terms", "sketch"]
        scored = named.join(first, "place", "left_semi").select(*columns).mapInArrow(_score(queries), "item int, doc_id long, score long")
        for at, least in _top(scored, k, F.desc("score")).where(F.col("rank") == k).select("item", "score").collect():
            queries.least[at] = least

        scored = named.select(*columns).mapInArrow(_score(queries), "item int, doc_id long, score long")
        numbers = spark.createDataFrame(list(enumerate(queries.items)), "item int, item_id long")
        best = _top(scored, k, F.desc("score"), F.asc_nulls_last("doc_id"))
        results.append(best.join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results, spark.createDataFrame([], "item_id long, rank int, doc_id long, score long"))
