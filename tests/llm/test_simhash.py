import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from corpus import TEXTS, documents, prose
from tickwise.llm import simhash
from tickwise.llm.components import roots
from tickwise.llm.simhash import choose_plan, fingerprint, keep_one_each, near_duplicates, pairs_by_distance


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=3):
    """The least id that each (id, fingerprint) reaches."""
    groups: list[list[tuple]] = []
    for item in prints:
        near = [g for g in groups if any((item[1] ^ p).bit_count() <= max_bits for _, p in g)]
        groups = [g for g in groups if g not in near] + [sum(near, [item])]
    return Counter((i, p, min((j for j, _ in g if j is not None), default=None)) for g in groups for i, p in g)


def unsigned(rows):
    return Counter((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows)


def test_odd_rows_equal_brute_force(spark):
    assert all(fingerprint(t) == plain_fingerprint(t) for _, t in TEXTS)
    found = near_duplicates(documents(spark, fingerprint=1, least="x", root=2).repartition(3)).collect()
    assert unsigned(found) == plain_groups([(i, plain_fingerprint(t)) for i, t in TEXTS])
    kept = keep_one_each(documents(spark)).select("doc_id").collect()
    assert {r[0] for r in kept} == {r["doc_id"] for r in found if r["doc_id"] == r["component_id"]}
    assert near_duplicates(documents(spark, [])).collect() == []


def test_one_row_stays_of_repeated_rows_and_of_null_ids(spark):
    texts = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(4)), (None, prose(1)), (None, prose(5)), (None, prose(5)), (None, prose(6))]
    kept = keep_one_each(documents(spark, texts).repartition(3)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(set(texts) - {(2, prose(1)), (None, prose(1))})


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_clusters_chains_and_large_buckets_equal_brute_force(spark, monkeypatch, max_bits):
    random = np.random.default_rng(max_bits)
    centres = random.integers(0, 1 << 63, 12, np.uint64)
    prints = {int(c) for c in centres}
    for centre in centres[:6]:  # near copies of near copies
        current = int(centre)
        for _ in range(60):
            current ^= sum(1 << int(b) for b in random.choice(64, random.integers(1, 6), replace=False))
            prints.add(current)
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    signed = spark.createDataFrame([(i, p - (1 << 64) * (p >> 63)) for i, p in rows], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: signed)
    monkeypatch.setattr(simhash, "BLOCK", 20)
    assert unsigned(near_duplicates(signed, max_bits).collect()) == plain_groups(rows, max_bits)


def test_plan_meets_the_pigeonhole_bound_and_grows_selective():
    segments, even = [list(range(i, i + 16)) for i in range(0, 64, 16)], pairs_by_distance(np.ones(1 << 16))
    assert abs(even[1] - 16 / (1 << 16)) < 1e-9
    skewed = np.zeros(1 << 16)
    skewed[0] = 1000
    plans = {n: choose_plan(segments, [even] * 4, n, 3) for n in (1000, 10**10)}
    assert len(plans[1000]) == 4 and len(plans[10**10]) < 4
    avoided = choose_plan(segments, [pairs_by_distance(skewed), even, even, even], 10**6, 3)
    assert all(bits != segments[0] for bits, _ in avoided)


def test_roots_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("(id * 37) % 201 AS a", "((id + 1) * 37) % 201 AS b")
    found = {(r["a"], r["b"]) for r in roots(links).collect()}
    assert found == {(i, 0) for i in range(1, 201)}
