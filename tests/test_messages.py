"""Decoding and quarantining bar and statistics messages."""

from pyspark.sql import functions as F

from tickwise.functions.codec import encode_stat_json, encode_typed_bar_json, is_written_bar_json
from tickwise.sources.messages import (
    classify_bar_messages,
    decode_bar_messages,
    decode_stat_messages,
    reject_bar_messages,
    reject_stat_messages,
)
from tickwise.sources.topics import TOPIC_SCHEMA, subscribe_pattern, subscribe_topic

FULL = ('{"timestamp":"2014-05-09","open":"41.040001","high":"41.689999","low":"40.900002",'
        '"close":"41.560001","volume":"23294900","lastClose":"39.876543"}')


def messages(spark, rows, topic="prices"):
    return spark.createDataFrame(
        [(k.encode() if k is not None else None, v.encode() if v is not None else None, topic, 0, i, None)
         for i, (k, v) in enumerate(rows)], TOPIC_SCHEMA)


def test_bar_reasons_and_coercions(spark):
    # Made-up payloads covering every reject reason and the lenient number rules.
    rows = [
        ("a", FULL),
        ("a", None),
        ("a", '{"timestamp":"2014-05-09","open":"41.0'),
        ("a", '[1,2]'),
        ("a", ""),
        ("a", '{"timestamp":"2014-05-09","open":"1","high":"2"}'),
        ("a", '{"timestamp":"2014-05-09","open":null,"high":"2","low":"1","close":"2","volume":"5"}'),
        (None, FULL),
        ("a", '{"timestamp":"d","open":"-","high":"N/A","low":"nan","close":"1,2","volume":"12.7","lastClose":""}'),
        ("a", '{"timestamp":"d","open":"null","high":"null","low":"null","close":"null","volume":"null",'
              '"lastClose":"null"}'),
        ("a", '{"timestamp":"d","open":1,"high":2,"low":1,"close":2,"volume":7,"src":"x"}'),
        *[("a", FULL + more) for more in ("] junk {}", '][{"a":1}', ",{}", ',{"timestamp":"d"}] {}')],
    ]
    df = messages(spark, rows)
    reasons = {r.offset: r.reason for r in reject_bar_messages(df).collect()}
    assert reasons == {1: "no value", 2: "bad json", 3: "bad json", 4: "bad json", 5: "missing field",
                       6: "missing field", 7: "no key", **{i: "bad json" for i in range(11, 15)}}
    bars = {r.offset: r for r in decode_bar_messages(df).collect()}
    assert set(bars) == {0, 8, 9, 10}
    assert (bars[0].open, bars[0].volume, bars[0].adj_close) == (41.040001, 23294900, 39.876543)
    assert (bars[8].open, bars[8].high, bars[8].low, bars[8].close, bars[8].volume, bars[8].adj_close) == (
        0.0, 0.0, 0.0, 0.0, 12, 0.0)
    assert (bars[10].close, bars[10].adj_close, bars[10].volume) == (2.0, 2.0, 7)
    zero = {r.offset: list(r.zero_fields) for r in classify_bar_messages(df).filter("reason is null").collect()}
    assert zero == {0: [], 8: ["open", "high", "low", "close", "lastClose"],
                    9: ["open", "high", "low", "close", "volume", "lastClose"], 10: []}


def test_topic_pattern_is_whole_name_and_case_insensitive(spark):
    topics = ["prices", "PRICES", "Prices", "prices2", "price_test", "eod-prices"]
    df = spark.createDataFrame([(None, None, t, 0, i, None) for i, t in enumerate(topics)], TOPIC_SCHEMA)
    assert sorted(r.topic for r in subscribe_pattern(df, "prices").collect()) == ["PRICES", "Prices", "prices"]
    assert [r.topic for r in subscribe_topic(df, "PRICES").collect()] == ["PRICES"]


def test_stat_messages_truncate_volume_and_reject(spark):
    rows = [
        ("s", '{"lastTimestamp":"2012-12-11","meanHigh":1.5,"meanLow":1,"meanOpen":"1.25","meanClose":1,'
              '"meanVolume":2.4151585E7,"lastClose":32.34,"host":"h1"}'),
        ("s", '{"lastTimestamp":"2012-12-11","meanHigh":1.5,"meanLow":1,"meanOpen":1,"meanClose":1,'
              '"meanVolume":100.0}'),
        ("s", '{"lastTimestamp":"2012-12-11","meanHigh":1.5'),
        (None, '{"lastTimestamp":"x","meanHigh":1,"meanLow":1,"meanOpen":1,"meanClose":1,"meanVolume":1,'
               '"lastClose":1}'),
    ]
    df = messages(spark, rows, "stats")
    decoded = decode_stat_messages(df).collect()
    assert [(r.mean_volume, r.mean_open, r.last_close) for r in decoded] == [(24151585, 1.25, 32.34)]
    assert {r.offset: r.reason for r in reject_stat_messages(df).collect()} == {
        1: "missing field", 2: "bad json", 3: "no key"}


def test_encoders_round_trip(spark):
    bars = spark.createDataFrame(
        [("x", 1, "2012-01-30", 28.190001, 28.690001, 28.02, 28.6, 23294900, 41.0),
         ("x", 2, "2012-01-31", None, 1.0, 1.0, 1.0, 5, None)],
        "symbol string, seq bigint, timestamp string, open double, high double, low double, close double, "
        "volume bigint, adj_close double")
    encoded = bars.select("symbol", "seq", encode_typed_bar_json(
        F.col("timestamp"), F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume"),
        F.col("adj_close")).alias("value"))
    values = [r.value for r in encoded.orderBy("seq").collect()]
    assert values[0] == ('{"timestamp":"2012-01-30","open":"28.190001","high":"28.690001","low":"28.02",'
                         '"close":"28.6","volume":"23294900","lastClose":"41.0"}')
    assert '"open":null' in values[1] and '"lastClose":null' in values[1]
    back = decode_bar_messages(messages(spark, [("x", values[0])])).first()
    assert (back.open, back.high, back.low, back.close, back.volume, back.adj_close) == (
        28.190001, 28.690001, 28.02, 28.6, 23294900, 41.0)
    stat = spark.createDataFrame([("2012-12-11", 32.225999599999994, 31.783999799999997, 32.0380006, 32.0719998,
                                   24151580, 32.34)], "t string, h double, l double, o double, c double, "
                                                      "v bigint, lc double")
    text = stat.select(encode_stat_json(*[F.col(c) for c in ["t", "h", "l", "o", "c", "v", "lc"]])).first()[0]
    assert text == ('{"lastTimestamp":"2012-12-11","meanHigh":32.225999599999994,"meanLow":31.783999799999997,'
                    '"meanOpen":32.0380006,"meanClose":32.0719998,"meanVolume":2.415158E7,"lastClose":32.34}')


def test_complete_messages_are_not_parsed_to_find_rejects(spark):
    # Payloads made up for the test: a whole message and near misses of its form.
    odd = [FULL[:-1], FULL + "x", FULL + "\n", FULL.replace('"41.040001"', "null"), FULL.replace("41.040001", "\x01"), FULL.replace("41.040001", "\\q"),
           FULL.replace('"open":"41.040001",', ""), FULL.replace('"41.040001"', "41.040001"), FULL.replace("41.040001", "9" * 200), None]
    df = messages(spark, [("a", FULL), (None, FULL), *[("a", v) for v in odd]])
    every = classify_bar_messages(df, ["reason"]).where("reason IS NOT NULL").select("offset", "reason")
    found = reject_bar_messages(df)
    assert sorted(map(tuple, found.select("offset", "reason").collect())) == sorted(map(tuple, every.collect()))
    assert df.where(is_written_bar_json(F.col("value").cast("string"))).count() == 2
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("RLIKE") > plan.rindex("from_json")  # the filter lies below the parser
