"""Keyed merge: new keys inserted, existing ones replaced, repeats change nothing."""

import os
import tempfile

from tickwise.operators.merge import key_counts, merge_into


def test_merge_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    first = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("b", 0, 3.0)], "symbol string, k bigint, v double")
    merge_into(spark, table, first, ["symbol", "k"])
    again = merge_into(spark, table, first, ["symbol", "k"])
    assert sorted(again.collect()) == sorted(first.collect())
    update = spark.createDataFrame([("a", 1, 9.0), ("c", 0, 4.0)], "symbol string, k bigint, v double")
    merged = merge_into(spark, table, update, ["symbol", "k"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 0, 1.0), ("a", 1, 9.0), ("b", 0, 3.0), ("c", 0, 4.0)]
    assert key_counts(merged, ["symbol", "k"]).count() == 0


def test_the_latest_row_wins_in_any_order_of_pieces(spark, tmp_path):
    schema = "k string, at long, v string"
    pieces = [[("a", 3, "new"), ("a", 1, "old")], [("a", 2, "late"), ("b", 1, "x")], [("b", 1, "x"), ("a", 3, "new")]]
    for n, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 0, 1)]):
        for i in order:
            merged = merge_into(spark, f"{tmp_path}/{n}", spark.createDataFrame(pieces[i], schema), ["k"], order=["at"])
        assert sorted(map(tuple, merged.collect())) == [("a", 3, "new"), ("b", 1, "x")]


def test_a_key_repeated_in_one_update_is_stored_once(spark, tmp_path):
    for _ in range(2):
        merged = merge_into(spark, f"{tmp_path}/t", spark.createDataFrame([("a", 1), ("a", 2)], "k string, v long"), ["k"])
        assert merged.collect() == [("a", 2)]
