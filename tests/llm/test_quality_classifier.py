import numpy as np

from corpus import TEXTS, documents, prose
from tickwise.llm.quality_classifier import BLOCK, ROWS, SIZE, _VECTORS, neighbour_sums, pooled, score_documents, text_blocks, token_rows


def test_neighbour_sums_equal_a_plain_loop():
    rows = np.random.default_rng(1).integers(0, 50, 400)
    sums = np.zeros((ROWS, 1 + SIZE), int)
    for i, row in enumerate(rows):
        sums[row, 0] += 1
        for k in (i - 2, i - 1, i + 1, i + 2):
            if 0 <= k < len(rows):
                sums[row, 1:] += _VECTORS[rows[k]]
    assert (neighbour_sums([rows[:1], rows[1:150], rows[150:]]) == sums).all()


def test_a_word_has_one_row_wherever_it_stands():
    words = token_rows("Ab 12!? ab\n\nAb\xffé é 12".encode("latin-1").replace(b"\xe9", "é".encode()))
    assert len(words) == 11 and len(set(words)) == 7
    assert words[0] == words[6] != words[3] and words[1] == words[10] and words[4] == words[5] and words[8] == words[9]
    assert (words == ROWS).tolist() == [False] * 7 + [True] + [False] * 3


def test_texts_are_pooled_whatever_stands_beside_them():
    texts = ["one two", None, "", "x " * BLOCK + "end", "y" * (2 * BLOCK + 5), "one two"]
    vectors = np.random.default_rng(3).normal(size=(ROWS, SIZE)).astype(np.float32)
    rows = [*pooled(texts, vectors)]
    assert len(rows) == len(texts) and all(len(block) <= 2 * BLOCK for block in text_blocks(texts))
    assert all((row == next(pooled([text], vectors))).all() for row, text in zip(rows, texts))
    assert not rows[1].any() and not rows[2].any()
    ends = vectors[token_rows(b"x end")]
    assert np.allclose(rows[3][:SIZE], (ends[0] * BLOCK + ends[1]) / (BLOCK + 1), atol=1e-4)


def test_held_out_documents_are_told_apart(spark):
    good = [(i, prose(i)) for i in range(100, 250)]
    bad = [(i, prose(i).upper().replace(" ", "!! ")) for i in range(250, 400)]
    labels = spark.createDataFrame([(i, int(i < 250)) for i in range(100, 400) if i % 3], "doc_id long, quality int")
    rows = score_documents(documents(spark, good + bad, score="x", label=1), labels).collect()
    held = [row for row in rows if row["doc_id"] % 3 == 0]
    assert len(rows) == 300 and np.mean([(row["score"] >= 0.5) == (row["doc_id"] < 250) for row in held]) > 0.95


def test_odd_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_documents(documents(spark), none).collect()
    assert len(rows) == len(TEXTS) and all(row["score"] == 0.5 for row in rows)
    assert score_documents(documents(spark, []), none).collect() == []
