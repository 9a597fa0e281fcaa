from collections import Counter

from pyspark.sql import functions as F

from corpus import documents
from tickwise.llm.sharding import assign_shards, even_tree, number_rows, with_new_region


def _shards(df, tree):
    return {row["id"]: row["shard"] for row in assign_shards(df, "id", tree).collect()}


def test_shards_follow_weights_and_a_new_shard_only_takes_rows(spark):
    ids = spark.range(20_000)
    tree = even_tree()
    before, after = _shards(ids, tree), _shards(ids, with_new_region(tree, 16))
    sizes = Counter(before.values())
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.2 * min(sizes.values())
    moved = [after[i] for i in after if after[i] != before[i]]
    assert set(moved) == {16} and 0.8 < len(moved) * 17 / 20_000 < 1.2


def test_a_changed_weight_moves_rows_only_within_changed_subtrees(spark):
    tree = even_tree()
    heavier = tree | {"region0": tree["region0"] | {"rack0": {0: 3.0, 1: 1.0, 2: 1.0, 3: 1.0}}}
    before, after = _shards(spark.range(5000), tree), _shards(spark.range(5000), heavier)
    for i, shard in before.items():
        if shard >= 8:  # from the other region: stays or enters the heavier region
            assert after[i] == shard or after[i] < 8
        elif shard >= 4:  # from the other rack: stays or enters the heavier rack
            assert after[i] == shard or after[i] < 4
        elif after[i] != shard:
            assert after[i] == 0


def test_slots_have_no_gaps_with_repeated_and_null_keys(spark):
    docs = documents(spark, slot=5, __split="x").repartition(3)
    rows = number_rows(assign_shards(docs, "doc_id", even_tree(1, 1, 3)), "shard", ["doc_id"]).collect()
    assert len(rows) == docs.count()
    for shard in {row["shard"] for row in rows}:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({row["shard"] for row in rows if row["doc_id"] is None}) == 1


def test_empty_table(spark):
    assert number_rows(assign_shards(documents(spark, []), "doc_id", even_tree()), "shard", ["doc_id"]).agg(F.count("*")).first()[0] == 0
