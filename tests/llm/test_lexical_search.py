import re
from collections import Counter
from math import floor, log

from corpus import TEXTS, documents, prose
from hypothesis import given
from hypothesis import strategies as st
from tickwise.llm import lexical_search
from tickwise.llm.lexical_search import Queries, index_documents, search, sketch, terms

LOWER = {i: i + 32 for i in range(65, 91)}
ITEMS = [(1, "the River bends"), (2, "seven old mills, seven!"), (3, "no-such-word xyzzy"), (4, None), (5, ""), (6, prose(12, 300)), (None, "an item without id: boats"),
         (2, "wide and quiet"), (7, "again")]


def plain_terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def expected(texts, items, k):
    """Every document scored for every item."""
    docs = [(i, Counter(plain_terms(text))) for i, text in texts]
    docs = [(i, counts) for i, counts in docs if counts]
    total, held = sum(c.total() for _, c in docs), Counter(term for _, c in docs for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    out = Counter()
    for item, query in wanted.items():
        found = []
        for i, counts in docs:
            m = 100 - 50 + 50 * counts.total() * len(docs) // total
            score = sum(floor(1000 * log((2 * len(docs) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in query if t in counts)
            found += [(-score, i is None, i or 0, i)] if score > 0 else []
        out.update((item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(found)[:k], 1))
    return out


@given(st.text())
def test_terms(text):
    assert [t.decode("utf-8", "surrogatepass") for t in terms(text)] == plain_terms(text)


@given(st.dictionaries(st.text("abcdef", min_size=1, max_size=3), st.integers(1, 400), min_size=1, max_size=40), st.text("abcdef ", min_size=1))
def test_a_bound_is_never_below_the_score(counts, query):
    text = " ".join(word for word, n in counts.items() for _ in range(n))
    queries = Queries({1: set(terms(query)) | {b"a"}})
    queries.weigh({0: 3}, 100, 5000)
    found = Counter(terms(text))
    ((_, score),) = queries.scores(text, queries.starts * 0)
    assert queries.bounds(found.total(), sketch(found))[0] >= score


def test_equals_scoring_everything(spark, monkeypatch):
    texts = TEXTS + [(100 + i, prose(i, 20 + 7 * (i % 40))) for i in range(300)]
    docs = documents(spark, texts, place=1, sketch="x", n_terms=5).repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for k, block in ((3, 1 << 20), (50, 64)):
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
        found = search(index_documents(docs), items, k).collect()
        assert Counter((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found) == expected(texts, ITEMS, k)


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(index_documents(documents(spark, [])), items).collect() == []
    assert search(index_documents(documents(spark)), items.limit(0)).collect() == []
