import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import TEXTS, documents, prose
from tickwise.llm import boosted_trees
from tickwise.llm.quality_rules import judge_documents, keep_good, text_counts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab #&\n\t\x0b\u00a0é\u2003"), max_size=60))
def test_counts_equal_the_plain_rules(text):
    assert text_counts(text)[:5] == plain_counts(text)


def labelled(spark):
    good = [(i, prose(i)) for i in range(100, 200)]
    bad = [(i, " ".join(w + "&&&" if k % 3 else w + "$$$" for k, w in enumerate(prose(i).split()))) for i in range(200, 300)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(100, 300, 2)] + [(None, 1), (7, None)], "doc_id long, quality int")
    return documents(spark, good + bad), labels


def test_trees_reject_what_the_labels_reject(spark):
    docs, labels = labelled(spark)
    rows = judge_documents(docs, labels).collect()
    assert all(row["kept"] == (row["doc_id"] < 200) for row in rows if row["doc_id"] % 2)
    assert {row["doc_id"] for row in keep_good(docs, labels).collect()} == set(range(100, 200))


def test_odd_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, chance=2, kept="x", text_id=1)
    rows = judge_documents(docs, none).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_repeat_words"]) for r in rows) == Counter((i, plain_counts(t)[0], plain_counts(t)[4]) for i, t in TEXTS)
    assert all(r["kept"] != r["base_failed"] for r in rows)
    assert keep_good(docs, none).columns == docs.columns
    assert judge_documents(documents(spark, []), none).collect() == []


def test_directions_hold_everywhere():
    random = np.random.default_rng(3)
    rows = random.normal(size=(3000, 3))
    labels = (rows[:, 0] + np.sin(3 * rows[:, 0]) - rows[:, 1] + random.normal(size=3000) > 0).astype(float)
    model = boosted_trees.fit(rows, labels, np.array([1, -1, 0]))
    assert ((model.probability(rows) > 0.5) == labels).mean() > 0.75
    for feature, direction in ((0, 1), (1, -1)):
        grid = np.repeat(rows[:50], 60, 0)
        grid[:, feature] = np.tile(np.linspace(-3, 3, 60), 50)
        steps = np.diff(model.log_odds(grid).reshape(50, 60), axis=1)
        assert (direction * steps >= -1e-9).all()
