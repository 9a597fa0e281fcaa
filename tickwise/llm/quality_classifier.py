"""A text-quality score from word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed random vector of +1 and -1, and
its meaning is the sum of the random vectors of its neighbours over the whole corpus. Words are
hashed to ``ROWS`` rows, so the table has one size for any corpus. A document is pooled as the
mean and the spread of its word vectors, a two-layer network turns that into log-odds, and a
temperature fitted on documents held back from training makes them probabilities.

Defined results: a text without words (null or empty too) has the pooled vector zero and gets the
score that the network gives to it. With no labelled document all scores are one half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS, SIZE = 1 << 16, 32
#: Labelled documents that the network learns from at most, those of the least hash.
MAX_LABELLED = 20_000
#: Bytes that are cut into words at a time. A run of more bytes without a space counts as several words.
BLOCK = 1 << 17
# What bytes belong together: spaces, letters, digits, signs; a line end and a gap between texts stand alone.
_SPACE, _LETTER, _DIGIT, _SIGN, _LINE_END, _GAP = range(6)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[list(b" \t\r\f\v")], _KIND[ord("\n")], _KIND[0xFF] = _SPACE, _LINE_END, _GAP
_KIND[[*range(65, 91), *range(97, 123), *range(128, 255)]], _KIND[48:58] = _LETTER, _DIGIT
_FACTOR = 0x9E3779B97F4A7C15
_VECTORS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (ROWS + 1, SIZE))
_VECTORS[ROWS] = 0  # the gap between texts


def token_rows(data: bytes) -> np.ndarray:
    """The table row of each word, number, run of signs and line end in UTF-8 ``data``, and ``ROWS``
    for each gap byte 0xFF. Words in capitals differ from others.

    A word's hash is the polynomial of its bytes, taken for all words at once: powers count from
    the start of ``data``, and the inverse power of a word's own start removes that offset.
    """
    if not data:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(data, np.uint8)
    kinds = _KIND[codes]
    starts = np.flatnonzero(np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] >= _LINE_END)]))
    starts_kind = kinds[starts]
    power = np.cumprod(np.full(len(codes), _FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(codes), pow(_FACTOR, -1, 1 << 64), np.uint64))
    sums = np.add.reduceat(power * (codes + np.uint64(1)), starts) * inverse[starts]
    rows = ((sums ^ (sums >> np.uint64(29))) * np.uint64(_FACTOR) >> np.uint64(48)).astype(np.int64)
    return np.where(starts_kind == _GAP, ROWS, rows)[starts_kind != _SPACE]


def text_blocks(texts: Iterable[str | None]) -> Iterator[bytes]:
    """The texts in UTF-8, a gap byte after each, in blocks of about ``BLOCK`` bytes. Short texts share
    a block; a long one has blocks of its own, so where it is cut depends on nothing but itself."""
    waiting, held = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and held + len(data) > BLOCK:
            yield b"".join(waiting)
            waiting, held = [], 0
        at = 0
        while len(data) - at > BLOCK:
            end = data.rfind(b" ", at, at + BLOCK) + 1 or at + BLOCK
            yield data[at:end]
            at = end
        waiting += [data[at:], b"\xff"]
        held += len(data) - at + 1
    if waiting:
        yield b"".join(waiting)


def neighbour_sums(blocks: Iterable[np.ndarray]) -> np.ndarray:
    """For each table row, how often it occurs and the sum of the random vectors up to two places away."""
    total, ends = np.zeros((ROWS + 1, 1 + SIZE), np.int64), np.full(2, ROWS)
    last = ends
    for block in chain(blocks, [ends]):
        rows = np.concatenate([last, block])
        last = rows[-4:]  # two that still lack neighbours, and two before them
        middle = rows[2:-2]
        if not len(middle):
            continue
        order = np.argsort(middle, kind="stable")
        starts = np.flatnonzero(np.diff(middle[order], prepend=-1))
        near = sum(_VECTORS[rows[i : i + len(middle)]] for i in (0, 1, 3, 4))  # at most 4, which fits a byte
        found = middle[order[starts]]
        total[found, 0] += np.diff(starts, append=len(middle))
        total[found, 1:] += np.add.reduceat(near[order], starts, axis=0, dtype=np.int64)
    return total[:ROWS]


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The (``ROWS``, ``SIZE``) table of word vectors over all of ``docs``, each of length one
    or zero, scaled down for frequent words."""
    names = [f"c{i}" for i in range(1 + SIZE)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch.column(0))
        total = neighbour_sums(map(token_rows, text_blocks(texts)))
        seen = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].T)], ["row", *names])

    parts = docs.select(text_column).mapInArrow(count, "row long, " + ", ".join(f"{n} long" for n in names))
    sums = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    table = np.zeros((ROWS, 1 + SIZE))
    table[sums["row"].to_numpy(int)] = sums[names].to_numpy(float)
    often, vectors = table[:, :1], table[:, 1:]
    vectors = vectors - often * vectors.sum(0) / max(often.sum(), 1)  # what every word shares says nothing
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return (vectors * 1e-2 / (1e-2 + often / max(often.sum(), 1))).astype(np.float32)


def pooled(texts: Iterable[str | None], vectors: np.ndarray) -> Iterator[np.ndarray]:
    """The mean and the standard deviation of each text's word vectors."""
    table, sums, words = np.hstack([vectors, vectors**2]), np.zeros(2 * SIZE), 0
    for block in text_blocks(texts):
        rows, start = token_rows(block), 0
        found = table[np.minimum(rows, ROWS - 1)]  # gaps are never added
        for end in np.flatnonzero(rows == ROWS).tolist():
            sums, words = sums + found[start:end].sum(0, dtype=float), words + end - start
            mean, square = np.split(sums / max(words, 1), 2)
            yield np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0))]).astype(np.float32)
            sums, words, start = np.zeros(2 * SIZE), 0, end + 1
        sums, words = sums + found[start:].sum(0, dtype=float), words + len(rows) - start


@dataclass
class Network:
    """Two layers of weights over standardised inputs, and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    temperature: float = 1.0

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        inner = np.maximum((rows - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.out + self.out_bias[0]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows) / self.temperature, -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray, units: int = 32, passes: int = 150, seed: int = 7) -> Network:
    """Fit a network to 0/1 ``labels``; every fifth row only serves to fit the temperature."""
    random, inputs = np.random.default_rng(seed), 2 * SIZE
    rows = rows.reshape(-1, inputs)
    net = Network(
        rows.mean(0) if len(rows) else np.zeros(inputs), (rows.std(0) if len(rows) else np.ones(inputs)) + 1e-4,
        random.normal(0, np.sqrt(2 / inputs), (inputs, units)), np.zeros(units), np.zeros(units), np.zeros(1),
    )
    if not len(rows):
        return net
    held = np.arange(len(rows)) % 5 == 4
    x, y = (rows[~held] - net.centre) / net.scale, labels[~held]
    weights = [net.hidden, net.hidden_bias, net.out, net.out_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        for part in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            inner = np.maximum(x[part] @ net.hidden + net.hidden_bias, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ net.out + net.out_bias[0], -30, 30))) - y[part]) / len(part)
            back = np.outer(error, net.out) * (inner > 0)
            slopes = [x[part].T @ back + 1e-3 * net.hidden, back.sum(0), inner.T @ error + 1e-3 * net.out, np.array([error.sum()])]
            step += 1
            for w, slope, m, v in zip(weights, slopes, first, second):  # Adam
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= 3e-3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held.any():
        odds = net.log_odds(rows[held])
        grid = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, -np.where(labels[held] == 1, odds, -odds) / t).mean() for t in grid]
        net.temperature = float(grid[int(np.argmin(loss))])
    return net


def score_documents(docs: DataFrame, labelled: DataFrame, label_column: str = "quality") -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``.

    ``labelled`` holds the rows to learn from: ``doc_id`` and a 0/1 column. Word vectors use all texts.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in pooled((text.as_py() for text in batch.column(1)), vectors)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], [batch.schema.names[0], "pooled"])

    known = labelled.where(F.col(label_column).isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("__id"), F.col(label_column).cast("int").alias("__label"))
    chosen = known.orderBy(F.xxhash64("__id"), "__id", "__label").limit(MAX_LABELLED)
    # At most MAX_LABELLED ids and labels, so every task can have them and no text moves.
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("__id")).select(F.col("__label").alias("label"), docs["text"])
    sample = texts.mapInArrow(pool, "label int, pooled binary").orderBy(F.xxhash64("pooled"), "pooled", "label").limit(MAX_LABELLED).toPandas()
    net = train(np.frombuffer(b"".join(sample["pooled"]), np.float32), sample["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([*pooled((text.as_py() for text in batch.column(1)), vectors)], np.float32).reshape(-1, 2 * SIZE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.probability(rows))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
