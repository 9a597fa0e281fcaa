"""The stages read what the stage before wrote, and odd numbers stop none of them."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators.ordering import max_before, position_within
from tickwise.session import read_table
from tickwise.sources import messages as msg
from tickwise.sources.topics import TOPIC_SCHEMA

HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"
# Made-up bars; the last ones hold numbers that are far too large or too small for a price or a volume.
PRICES = ["41.5", "42.25", "40", "41", "43", "1e13", "1e999", "0.0000004", "40", "41"]
VOLUMES = ["100", "200", "300", "400", "500", "1e30", "9223372036854775807", "9223372036854775807", "7", "-1e30"]


BAR = '{"timestamp":"2015-01-02","open":"1","high":2,"low":"1\\n","close":"41.5","volume":"%s"}'


@pytest.mark.parametrize("text, reason", [
    (BAR % "5", None), (f" \n{BAR % '5'}\t", None), (BAR % "5" + " junk", "bad json"), (BAR % "5" + BAR % "5", "bad json"),
    (f"{BAR % '5'},{BAR % '5'}", "bad json"), ("[" + BAR % "5" + "]", "bad json"), ("NaN", "bad json"), ("{}", "missing field"),
    ((BAR % "5").replace('"41.5"', "NaN"), "bad json"), ((BAR % "5")[:-1], "bad json"), ("5", "bad json"), ("", "bad json"), (None, "no value"),
])
def test_only_one_whole_json_object_is_a_bar_message(spark, text, reason):
    row = [(b"aa", None if text is None else text.encode(), "prices", 0, 1, None)]
    found = msg.classify_bar_messages(spark.createDataFrame(row, TOPIC_SCHEMA)).first()
    assert found["reason"] == reason
    if reason is None:
        assert found["low"] == 0 and found["high"] == 2 and found["volume"] == 5


def test_volumes_beyond_a_bigint_read_as_its_ends(spark):
    rows = [(b"aa", (BAR % v).encode(), "prices", 0, i, None) for i, v in enumerate(["1e30", "-1e30", "9" * 30, "12.7", "9223372036854775807"])]
    found = msg.classify_bar_messages(spark.createDataFrame(rows, TOPIC_SCHEMA)).orderBy("offset").select("volume").collect()
    assert [r[0] for r in found] == [2**63 - 1, -(2**63), 2**63 - 1, 12, 2**63 - 1]


def test_one_key_with_many_copies_is_cut_into_even_ranges(spark, monkeypatch):
    from tickwise.operators import ordering

    kept = []
    monkeypatch.setattr(ordering, "store", lambda df, name, store=ordering.store: kept.append(store(df, name)) or kept[-1])
    rows = spark.range(4000).selectExpr("'demo' AS key", "CASE WHEN id < 3000 THEN 5 WHEN id < 3010 THEN NULL ELSE id END AS at").repartition(4)
    ranked = position_within(rows, ["key"], [F.col("at")], ranges=8)
    assert sorted(r["position"] for r in ranked.collect()) == list(range(4000))
    sizes = [r["count"] for r in kept[0].groupBy("_chunk").count().collect()]
    assert max(sizes) < 2 * 4000 / 8
    earlier = max_before(rows.fillna(0), ["key"], [F.col("at")], None, "at", "before", ranges=8)
    assert earlier.where("at > 5 AND before > at").count() == 0 and earlier.count() == 4000


def test_split_messages_equal_separate_decoding_and_quarantine(spark, sf0001):
    broken = spark.createDataFrame([(b"a", b"junk", "t", 0, 1, None)], TOPIC_SCHEMA)  # made up
    bars, stats = (read_table(spark, sf0001, t).select(*TOPIC_SCHEMA.names).union(broken) for t in ("bar_messages", "stat_messages"))
    for messages, split, decode, reject in [(bars, msg.split_bar_messages, msg.decode_bar_messages, msg.reject_bar_messages),
                                            (stats, msg.split_stat_messages, msg.decode_stat_messages, msg.reject_stat_messages)]:
        for found, expected in zip(split(messages), (decode(messages), reject(messages))):
            assert found.columns == expected.columns and found.count() == expected.count() > 0
            assert not found.exceptAll(expected).count()
            assert "from_json" not in found._jdf.queryExecution().toString()
