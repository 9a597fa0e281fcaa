from collections import Counter

import pytest
from corpus import TEXTS, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from tickwise.llm import passage_dedup
from tickwise.llm.passage_dedup import SuffixAutomaton, remove_known_passages

SHARED = "one two three four five six seven eight nine ten eleven twelve thirteen"


def order(number):
    return number is None, number or 0


def expected(texts, window=13):
    """Every window against the smallest id that holds it."""
    first, split = {}, [(i, (text or "").encode().split()) for i, text in texts]
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, order(i)), order(i))
    out = Counter()
    for i, words in split:
        keep = [True] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < order(i):
                keep[at : at + window] = [False] * window
        out[i, b" ".join(w for w, k in zip(words, keep) if k).decode(), len(words), keep.count(False)] += 1
    return out


def result(df):
    return Counter((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in df.collect())


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abc", max_size=12))
def test_automaton_gives_the_longest_known_stretch(known, text):
    automaton = SuffixAutomaton()
    for one in known:
        automaton.add(list(one))
    longest = [max(n for n in range(end + 1) if n == 0 or any(text[end - n : end] in k for k in known)) for end in range(1, len(text) + 1)]
    assert list(automaton.matches(list(text))) == longest


@pytest.mark.parametrize("shard_rows", [10_000, 2])
def test_equals_plain_rule_on_odd_rows(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(passage_dedup, "SHARD_ROWS", shard_rows)
    texts = TEXTS + [(20, f"before {SHARED} after"), (21, f"{SHARED}\n{SHARED}"), (22, SHARED.replace("six", "6")), (23, "a " * 60), (24, "a " * 40),
                     (3, f"here\t{SHARED} stays"), (None, f"no id {SHARED}"), (25, prose(1).upper())]
    docs = documents(spark, texts, id="x", n_words=1, place=2, __first="y", text_id="z").repartition(5)
    found = remove_known_passages(docs)
    assert result(found) == expected(texts)
    assert {"id", "place", "__first", "text_id", "source"} <= set(found.columns)


def test_one_passage_in_all_documents(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "SHARD_ROWS", 50)
    texts = [(i, f"document {i} begins {SHARED} document {i} ends") for i in range(300)] + [(500 + i, prose(5, 400)) for i in range(200)]
    assert result(remove_known_passages(documents(spark, texts).repartition(7))) == expected(texts)


def test_a_very_long_text_and_an_empty_table(spark):
    texts = [(1, prose(3, 60_000)), (2, prose(3, 60_000) + " more"), (3, "x" * 500_000)]
    assert result(remove_known_passages(documents(spark, texts))) == expected(texts)
    assert remove_known_passages(documents(spark, [])).collect() == []
