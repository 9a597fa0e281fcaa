"""The ready-made jobs return what plain Python computes from the same small tables."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import test_lexical_search
import test_passage_dedup
import test_personal_data
import test_spelling
import xxhash
from corpus import TEXTS, documents, prose
from tickwise.llm import queries
from tokenizers import Tokenizer

BIG = "<p>é</p>" + "x" * 1500
ITEM = prose(500, 40)
DOCS = TEXTS + [
    (30, "write to a.b@example.com or +1 (212) 555-0100 from 10.0.0.1, card 4111 1111 1111 1111"), (31, f"{prose(31)} {ITEM} end"),
    (32, "# $ & a line\na line\na line\n" + "again and again " * 30), (33, prose(33, 3000)), (34, prose(12, 5000) + " tail"), (35, "morning mornings " * 9),
]
PAGES = [
    (1, "HTTP://Example.COM/en/a?x=/es/", BIG), (2, "https://www.example.com/en/", BIG), (3, "http://a.net/es/1", "small"), (4, "http://a.net/fr", "small"),
    (5, None, None), (6, "no scheme", BIG + "y"), (7, "http://casino.org/x", ""), (8, "http://good.org#f", BIG),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(1, 14)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, ITEM), (8, prose(501, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df, *columns):
    return Counter(tuple(row[c] for c in columns) for row in df.collect())


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_document_shards(spark, folder):
    found = queries.document_shards(spark, folder).collect()
    data = [(i, (text or "").encode()) for i, text in DOCS]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"], r["law"]) for r in found) == Counter((i, len(t) + 1, crc32(t), "key") for i, t in data)
    places, of_id = defaultdict(list), defaultdict(set)
    for r in found:
        places[r["shard"]].append(r["slot"])
        of_id[r["doc_id"]].add((r["shard"], r["grown_shard"]))
        assert 0 <= r["shard"] < 16 and r["grown_shard"] in (r["shard"], 16)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values()) and all(len(s) == 1 for s in of_id.values())


def test_benchmark_leaks(spark, folder):
    assert rows(queries.benchmark_leaks(spark, folder), "doc_id", "item_id", "distance") == Counter([(31, 7, 0)])


def test_repeated_lines(spark, folder):
    order, lower = lambda i: (i is None, i or 0), {c: c + 32 for c in range(65, 91)}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    first, expected = {}, Counter()
    for i, text in DOCS:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), order(i)), order(i))
    for i, text in DOCS:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == order(i)]
        expected[i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))] += 1
    assert rows(queries.repeated_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_quality_verdicts(spark, folder):
    expected = Counter()
    for i, text in DOCS:
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {at + k for at in range(len(found) - 2) if windows[tuple(found[at : at + 3])] > 1 for k in range(3)}
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        expected[i, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed] += 1
    judged = queries.quality_verdicts(spark, folder)
    assert rows(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert not judged.where("base_failed AND kept").collect()


def test_personal_data_spans(spark, folder):
    expected = Counter()
    for i, text in DOCS:
        spans = test_personal_data.plain_spans(text or "")
        kinds = Counter(kind for _, _, kind in spans)
        expected[i, *(kinds[k] for k in ("email", "ip", "card", "phone")), sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans))] += 1
    found = queries.personal_data_spans(spark, folder)
    assert rows(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected
    assert [r["spans"].count("email:") for r in found.where("doc_id = 30").collect()] == [1]


def test_url_verdicts(spark, folder):
    assert rows(queries.url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict") == Counter([
        (1, "example.com", "/en/a", "example.com/en/", "block"), (2, "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (3, "a.net", "/es/1", "net/es/", "block"), (4, "a.net", "/fr", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"),
        (7, "casino.org", "/x", None, "block"), (8, "good.org", "", None, "allow")])


def test_page_archives(spark, folder):
    expected = Counter()
    for i, _, html in PAGES:
        body = (html or "").encode()
        last = max(j for j, _, other in PAGES if (other or "") == (html or ""))
        revisit = len(body) >= 1000 and i != last
        expected[i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", last if revisit else None] += 1
    assert rows(queries.page_archives(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_packed_documents(spark, folder):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = [r.asDict() for r in queries.packed_documents(spark, folder).collect()]
    sequences, lengths = defaultdict(list), defaultdict(int)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        lengths[p["doc_id"]] += p["length"]
    for filled in sequences.values():
        ends = [offset + length for offset, length in sorted(filled)]
        assert [offset for offset, _ in sorted(filled)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for i, text in DOCS:
        if [j for j, _ in DOCS].count(i) > 1:
            continue
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert lengths[i] == len(ids)
        for p in pieces:
            if p["doc_id"] == i:
                part = b"".join(n.to_bytes(4, "little") for n in ids[p["start"] : p["start"] + p["length"]])
                assert (p["ids_crc32"], p["doc_tokens"]) == (crc32(part), len(ids))


def test_quality_scores(spark, folder):
    found = queries.quality_scores(spark, folder).collect()
    held = lambda i: i is not None and crc32(str(i).encode()) % 3 == 1
    assert Counter((r["doc_id"], r["held_out"]) for r in found) == Counter((i, held(i)) for i, _ in DOCS)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)


def test_near_duplicate_documents(spark, folder):
    def fingerprint(text):
        found = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(found[at : at + 3]).encode(), 42) for at in range(max(1, len(found) - 2))] if found else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = [(i, fingerprint(text)) for i, text in DOCS]
    group = list(range(len(marks)))
    for a in range(len(marks)):
        for b in range(a):
            if (marks[a][1] ^ marks[b][1]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(marks, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, f"{mark:016x}", least[g]) for (i, mark), g in zip(marks, group))
    assert rows(queries.near_duplicate_documents(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_repeated_passages(spark, folder):
    expected = Counter({(i, n, removed, sha256(text)): count for (i, text, n, removed), count in test_passage_dedup.expected(DOCS).items()})
    assert rows(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_spelling_variants(spark, folder):
    expected = test_spelling.plain_groups(test_spelling.plain_words(DOCS, 31))
    assert set(rows(queries.spelling_variants(spark, folder), "word", "n", "n_near", "form", "form_n", "root")) == expected


def test_documents_for_items(spark, folder):
    items = [(7, ITEM), (8, prose(501, 40))]
    assert rows(queries.documents_for_items(spark, folder), "item_id", "rank", "doc_id", "score") == test_lexical_search.expected(DOCS, items, 50)
