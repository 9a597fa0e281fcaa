from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import documents, prose
from tickwise.llm import decontamination
from tickwise.llm.decontamination import ItemIndex, drop_contaminated, edit_distance_within, find_items, line_runs, with_line_runs


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


letters = st.text("abc", max_size=40).map(str.encode)


@settings(max_examples=300, deadline=None)
@given(letters.filter(bool), letters)
def test_distance_equals_the_plain_table(item, text):
    assert edit_distance_within(item, text) == plain_distance(item, text)


@settings(max_examples=300, deadline=None)
@given(st.text("ab", min_size=8, max_size=24).map(str.encode), st.lists(st.text("ab", max_size=50).map(str.encode), max_size=4))
def test_search_finds_exactly_what_lies_within_the_budget(item, texts):
    budget = min(int(len(item) * 0.2), len(item) // 4 - 1)
    found = ItemIndex([(1, item)], 0.2).search(texts)
    assert found == {(i, 0): d for i, t in enumerate(texts) if (d := plain_distance(item, t)) <= budget}


def test_edited_items_are_found_and_other_documents_stay(spark, monkeypatch):
    item = prose(50, 30)
    edited = item.replace("mills", "mill", 1).replace("wide", "wyde", 1).upper().replace(" ", " \n")
    texts = [(1, prose(1)), (2, prose(2) + " " + item), (3, f"x {edited} y"), (4, None), (5, ""), (6, prose(6, 3000)), (None, item), (2, item)]
    items = spark.createDataFrame([(7, item), (7, item), (8, prose(60, 30)), (9, None), (None, "x"), (10, "ab"), (11, "")], "item_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 100):  # the small blocks take several passes
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = {(r["doc_id"], r["item_id"]): r["distance"] for r in find_items(documents(spark, texts), items).collect()}
        assert set(rows) == {(2, 7), (3, 7), (None, 7)} and rows[2, 7] == 0 and 0 < rows[3, 7] <= 4
    kept = drop_contaminated(documents(spark, texts, distance="x"), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6]
    assert drop_contaminated(documents(spark, []), items).collect() == []
    assert drop_contaminated(documents(spark, texts), items.limit(0)).count() == len(texts)


def test_runs_of_lines_are_the_shortest_that_are_long_enough():
    assert line_runs("aaaa\nbb\n\ncc\ndddddd\nee", 5) == ["aaaa\nbb", "bb\ncc", "dddddd"]
    assert line_runs("aaaa\nbb", 8) == line_runs("", 1) == []


def test_an_item_that_lost_a_line_is_found_by_the_others(spark):
    lines = [prose(50, 12), prose(51, 12), "short one", prose(52, 12)]
    items = spark.createDataFrame([(7, "\n".join(lines)), (8, None)], "item_id long, text string")
    texts = [(i, "\n".join([prose(i), *lines[:i], *lines[i + 1 :]])) for i in range(4)] + [(4, prose(4) + "\nshort one"), (5, prose(5))]
    kept = drop_contaminated(documents(spark, texts), with_line_runs(items))
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5]
