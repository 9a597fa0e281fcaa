from collections import Counter, defaultdict

from corpus import TEXTS, documents
from tickwise.llm.line_dedup import drop_repeated_lines, keep_bitmaps

SPACE = " \t\n\x0b\f\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def expected(texts):
    order = lambda i: (i is None, i or 0)
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(LOWER)].add(order(i))
    out = []
    for i, text in texts:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or order(i) == min(holders[key])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def result(df):
    return Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect())


def test_equals_plain_rule_on_odd_rows(spark):
    docs = documents(spark, id="x", keep="y", n_lines=3, split=1, __lost="z").repartition(3)
    assert result(drop_repeated_lines(docs)) == expected(TEXTS)


def test_one_line_in_all_documents_and_many_lines_in_one(spark):
    texts = [(i, f"the same line everywhere\nonly in document {i}") for i in range(400)]
    texts += [(1000, "\n".join(f"line number {i % 150}" for i in range(300))), (1001, "\n".join(f"LINE number {i}" for i in range(70, 200)))]
    assert result(drop_repeated_lines(documents(spark, texts).repartition(7))) == expected(texts)


def test_bitmaps_hold_only_blocks_with_a_dropped_line(spark):
    texts = [(1, "a line worth keeping"), (2, "\n".join(["x"] * 130 + ["a line worth keeping"]))]
    (row,) = keep_bitmaps(documents(spark, texts)).collect()
    assert row["id"] == 2 and [(b["block"], b["bits"]) for b in row["keep"]] == [(2, ~(1 << 2))]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
