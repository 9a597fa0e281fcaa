"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A fingerprint bit is 1 when it is set in more than half of the hashes of the text's
word shingles. To find all pairs of fingerprints within ``max_bits``, the bits are split into
partitions, and each partition gets a threshold of its own such that a close pair must meet
at least one of them (the generalised pigeonhole principle: with m partitions the thresholds
add up to ``max_bits - m + 1``, and -1 leaves a partition out).

- Bits that tend to agree go into the same segment of 16, so that the other segments are
  as even as they can be.
- Exact counts of each segment's values over all fingerprints give the number of pairs at
  each distance, and from these the expected candidates of each partition and threshold.
- Dynamic programming picks the partitions and thresholds of the least total cost.
- Fingerprints meet in buckets, where the compared distance decides. Only links that tie a
  bucket together are kept, never all of its pairs, and a large bucket is compared in blocks.

Equal fingerprints are one node throughout, so exact copies cost nothing.

Defined results: a text with fewer words than a shingle is one shingle, and one without words
(null or empty too) has fingerprint zero. A null id belongs to its component but never names it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import roots
from tickwise.session import store

SEGMENTS, WIDTH = 4, 16
#: Fingerprints of one bucket that are compared at once.
BLOCK = 4096
#: What a bucket entry costs, in compared pairs.
_ENTRY_COST = 20
Plan = list[tuple[list[int], int]]  # the bits of a partition and its threshold


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text, over words between ASCII white space with A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count, joined = max(1, len(words) - shingle + 1), memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text",
                 with_text_id: bool = False) -> DataFrame:
    """``doc_id`` and the signed long ``fingerprint`` of every row. ``with_text_id`` adds a hash of the text as ``text_id``."""
    names = ["doc_id", "fingerprint"] + ["text_id"] * with_text_id

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]], names)

    columns = [F.col(id_column).cast("long"), F.col(text_column)] + [F.xxhash64(text_column)] * with_text_id
    return docs.select(*columns).mapInArrow(mark, ", ".join(f"{name} long" for name in names))


def _prints(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)


def _summed(nodes: DataFrame, width: int, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all fingerprints of a small table of longs, ``width`` columns wide."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count(_prints(batch)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            row = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(row), *map(pa.array, total[row].T)], ["row", *names])

    names = [f"c{i}" for i in range(width)]
    rows = nodes.select("fingerprint").mapInArrow(part, "row long, " + ", ".join(f"{n} long" for n in names))
    sums = rows.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas().sort_values("row")
    out = np.zeros(((1 << WIDTH) if width == SEGMENTS else 64, width))
    out[sums["row"].to_numpy(int)] = sums[names].to_numpy(float)
    return out


def _values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    out = np.zeros(len(prints), np.uint64)
    for place, bit in enumerate(bits):
        out |= (prints >> np.uint64(bit) & np.uint64(1)) << np.uint64(place)
    return out


def _agreeing_pairs(prints: np.ndarray) -> np.ndarray:
    bits = (prints[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
    return np.rint(bits.T @ bits).astype(np.int64)


def group_bits(both: np.ndarray, total: int) -> list[list[int]]:
    """Four segments of 16 bits, each grown by the bit that correlates most with it.
    ``both[i, j]`` counts the fingerprints with bits i and j set."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    free, segments = set(range(64)), []
    for _ in range(SEGMENTS):
        segment = [max(sorted(free), key=lambda b: tie[b, sorted(free)].max())]
        free -= {*segment}
        while len(segment) < WIDTH:
            segment.append(max(sorted(free), key=lambda b: tie[b, segment].sum()))
            free.remove(segment[-1])
        segments.append(sorted(segment))
    return segments


def pairs_by_distance(counts: np.ndarray) -> np.ndarray:
    """The share of ordered pairs at each distance 0 to 16, from how often each 16-bit value occurs."""
    h = counts.astype(float)
    for step in (1 << i for i in range(WIDTH)):  # Walsh-Hadamard: squaring then counts pairs by their XOR
        h = h.reshape(-1, 2, step)
        h = np.stack([h[:, 0] + h[:, 1], h[:, 0] - h[:, 1]], 1).reshape(-1)
    h = h**2
    for step in (1 << i for i in range(WIDTH)):
        h = h.reshape(-1, 2, step)
        h = np.stack([h[:, 0] + h[:, 1], h[:, 0] - h[:, 1]], 1).reshape(-1)
    by_distance = np.bincount(np.bitwise_count(np.arange(1 << WIDTH)), h / (1 << WIDTH))
    return np.maximum(by_distance, 0) / max(by_distance.sum(), 1)


def choose_plan(segments: list[list[int]], near: list[np.ndarray], total: int, max_bits: int) -> Plan:
    """The partitions and thresholds of the least expected cost. ``near`` holds each segment's
    share of pairs by distance; a partition of several segments combines theirs."""
    best = (float("inf"), [])
    for groups in ([[0], [1], [2], [3]], [[0, 1], [2], [3]], [[0, 1], [2, 3]], [[0, 1, 2, 3]]):
        budget = max_bits - len(groups) + 1
        if budget < -len(groups):
            continue
        plans: dict[int, tuple[float, Plan]] = {0: (0.0, [])}  # thresholds handed out so far -> cost and plan
        for group in groups:
            bits, shares = [b for s in group for b in segments[s]], np.ones(1)
            for s in group:
                shares = np.convolve(shares, near[s])
            step: dict[int, tuple[float, Plan]] = {}
            for used, (cost, plan) in plans.items():
                for threshold in range(-1, min(max_bits, len(bits)) + 1):
                    more = 0.0
                    if threshold >= 0:
                        keys = comb(len(bits), threshold)
                        more = _ENTRY_COST * total * keys + total**2 * shares[: threshold + 1].sum() / 2
                    new = (cost + more, [*plan, (bits, threshold)])
                    if used + threshold not in step or new[0] < step[used + threshold][0]:
                        step[used + threshold] = new
            plans = step
        best = min(best, plans.get(budget, best), key=lambda x: x[0])
    return [(bits, threshold) for bits, threshold in best[1] if threshold >= 0]


def _entries(nodes: DataFrame, plan: Plan) -> DataFrame:
    """One row per fingerprint and bucket. Two fingerprints share a bucket of a partition
    exactly when they differ there in no more bits than the bucket leaves out."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, number = _prints(batch), 0
            for bits, threshold in plan:
                for left_out in combinations(bits, threshold):
                    kept = sum(1 << b for b in bits if b not in left_out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(prints), number, np.int32)), pa.array((prints & np.uint64(kept)).view(np.int64)), batch.column(0)],
                        ["mask", "value", "fingerprint"],
                    )
                    number += 1

    return nodes.select("fingerprint").mapInArrow(probe, "mask int, value long, fingerprint long")


def tie_together(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join exactly those of some different fingerprints that a chain of close pairs joins."""
    links, left = [], prints
    while len(left) > 1:
        root, waiting, left = left[0], [left[0]], left[1:]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links.append((np.full(len(found), root), found))
                waiting.extend(found)
    return links


def _bucket_links(entries: DataFrame, max_bits: int) -> DataFrame:
    sizes = entries.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = entries.join(sizes, ["mask", "value"]).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meet = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = shared.withColumn("own", own).select("fingerprint", "mask", "value", "own", meet.alias("other"))
    group = ["mask", "value", "low", "high"]
    dealt = dealt.select("mask", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                columns = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)
                columns = np.concatenate([*rest, columns])
                last = int(np.argmax((columns[:, :4] == columns[-1, :4]).all(1)))  # the last group may go on
                yield linked(columns[:last])
                rest = [columns[last:]]
        if rest:
            yield linked(rest[0])

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
        prints, found = np.ascontiguousarray(rows[:, 4]).view(np.uint64), []
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(rows)]])
        small = ends - starts <= 8
        group = np.repeat(np.arange(len(starts)), ends - starts)
        for lag in range(1, 8):
            a, b = prints[:-lag], prints[lag:]
            close = (group[:-lag] == group[lag:]) & small[group[:-lag]] & (np.bitwise_count(a ^ b) <= max_bits)
            found.append((a[close], b[close]))
        for i in np.flatnonzero(~small):
            found.extend(tie_together(prints[starts[i] : ends[i]], max_bits))
        a, b = (np.concatenate([pair[side] for pair in found]).view(np.int64) for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group, "fingerprint").mapInArrow(compare, "a long, b long")


def _components(marked: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``root`` (a fingerprint that names its component) and ``least``, the smallest id that has it."""
    nodes = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-nodes")
    total = nodes.count()
    segments = group_bits(_summed(nodes, 64, _agreeing_pairs), total)
    counts = _summed(nodes, SEGMENTS, lambda prints: np.stack(
        [np.bincount(_values(prints, bits).astype(np.int64), minlength=1 << WIDTH) for bits in segments], 1))
    plan = choose_plan(segments, [pairs_by_distance(column) for column in counts.T], total, max_bits)
    links = roots(_bucket_links(store(_entries(nodes, plan), "fingerprint-buckets"), max_bits))
    return nodes.join(links, nodes["fingerprint"] == links["a"], "left").select(
        "fingerprint", "least", F.coalesce("b", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, max_bits: int = 3, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` for every row: the smallest id
    that a chain of fingerprints within ``max_bits`` of each other reaches, its own included."""
    marked = store(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    linked = _components(marked, max_bits)
    named = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = linked.join(named, "root").select(F.col("fingerprint").alias("__print"), "component_id")
    return marked.join(classes, F.col("fingerprint") == F.col("__print")).select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, max_bits: int = 3, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, null ids last.

    Of rows that share this id, the text with the smallest hash stays, and of rows that
    share the text too, any one. A component with only null ids keeps one row as well."""
    marked = store(fingerprints(docs, shingle, with_text_id=True), "fingerprints")
    links = _components(marked, max_bits).select(F.col("fingerprint").alias("__print"), "root")
    key = {"__no_id": F.col("doc_id").isNull(), "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "__text_id": F.col("text_id")}
    least = F.min(F.struct(*[column.alias(name) for name, column in key.items()]))
    kept = marked.join(links, F.col("fingerprint") == F.col("__print")).groupBy("root").agg(least.alias("row")).select("row.*")
    # Repeated rows are merged before they are dealt out, so many copies of one row do not meet in one task.
    rows = docs.withColumns(key | {"__text_id": F.xxhash64("text")}).dropDuplicates([*key])
    return rows.join(kept, [*key]).select(docs.columns)
