import re
from collections import Counter
from zlib import crc32

from corpus import TEXTS, documents
from tickwise.llm.spelling import count_words, group_variants

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_words(texts, slip=None):
    """Words of the texts by the rule, without any shortcut."""
    found = Counter()
    for number, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = crc32(f"{'' if number is None else number}:{run}".encode())
            if slip and h % slip == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            found[run] += 1
    return {word: n for word, n in found.items() if len(word) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def plain_groups(counts, ratio=10):
    form, out = {}, set()
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        form[word] = near[0][1] if near and -near[0][0] >= ratio * n else None
        out.add((word, n, len(near), form[word]))
    for word, n, near, to in list(out):
        root = word
        while form[root]:
            root = form[root]
        out.remove((word, n, near, to))
        out.add((word, n, near, to, counts.get(to), root))
    return out


def groups(words):
    return {(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in group_variants(words).collect()}


def test_counts_words_with_and_without_slips(spark):
    texts = TEXTS + [(30, "straße naïvetés ×÷ÉÀtranćais İstanbul " * 3), (None, "without an identity " * 40), (31, "longword" * 50_000 + " and " * 9)]
    for slip in (None, 3):
        found = {r["word"]: r["n"] for r in count_words(documents(spark, texts, n=1, word="x").repartition(3), slip=slip).collect()}
        assert found == plain_words(texts, slip)


def test_equals_comparing_all_words(spark):
    counts = {
        "morning": 5000, "mornings": 300, "mornins": 20, "mornin": 2, "morninng": 3, "orning": 4, "mrning": 4, "morningg": 2, "norning": 500, "nornibg": 7,
        "aaaaaaa": 900, "aaaaaaaa": 90, "aaaaaaaaa": 9, "aabaaaa": 8, "aaaabaaa": 3, "baaaaaa": 2, "aaaaaab": 2, "lettres": 40, "lettreés": 4,
        "léttres": 4, "lettred": 40, "zettres": 3, "lonelyword": 5, "w" * 30: 60, "w" * 29 + "v": 6, "v" + "w" * 30: 5, "abcdefg": 10, "bcdefgh": 10,
    }
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert groups(words) == plain_groups(counts)


def test_no_words(spark):
    assert group_variants(count_words(documents(spark, []))).collect() == []
    assert groups(spark.createDataFrame([("singular", 2)], "word string, n long")) == {("singular", 2, 0, None, None, "singular")}
