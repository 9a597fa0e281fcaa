"""Properties: partitioning and chunking change nothing, symbols are independent, decoding undoes encoding."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.functions.codec import encode_stat_json, encode_typed_bar_json
from tickwise.plans.history import price_signals_from_history
from tickwise.sources.messages import decode_bar_messages, decode_stat_messages
from tickwise.sources.topics import TOPIC_SCHEMA

HISTORY_SCHEMA = ("symbol string, seq bigint, timestamp string, open double, high double, low double, "
                  "close double, volume bigint, adj_close double")
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

price = st.integers(min_value=1, max_value=50_000_000).map(lambda v: v / 1_000_000)
bar = st.tuples(st.sampled_from(["aa", "bb", "cc"]), price, price, price, price,
                st.integers(min_value=0, max_value=10**7), st.one_of(st.none(), price), st.booleans())


def _history(spark, bars):
    rows = []
    for i, (sym, o, h, lo, c, v, a, twice) in enumerate(bars):
        row = (sym, 10 * i + 1, f"2016-{1 + i % 12:02d}-{1 + i % 28:02d}", o, h, lo, c, v, a)
        rows.append(row)
        if twice:
            rows.append(row)
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r))
    return sorted(out)


@SETTINGS
@given(bars=st.lists(bar, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=9),
       width=st.integers(min_value=1, max_value=60))
def test_partitioning_and_chunk_width_change_nothing(spark, bars, parts, width):
    history = _history(spark, bars)
    base = _rows(price_signals_from_history(history))
    assert base == _rows(price_signals_from_history(history.repartition(parts), chunk_width=width))


@SETTINGS
@given(bars=st.lists(bar, min_size=1, max_size=40))
def test_symbols_do_not_affect_each_other(spark, bars):
    history = _history(spark, bars)
    together = _rows(price_signals_from_history(history).filter(F.col("symbol") == "aa"))
    alone = _rows(price_signals_from_history(history.filter(F.col("symbol") == "aa")))
    assert together == alone


finite = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12)


@SETTINGS
@given(values=st.lists(st.tuples(finite, finite, finite, finite, st.integers(-2**62, 2**62), finite),
                       min_size=1, max_size=20))
def test_decoding_undoes_encoding(spark, values):
    rows = [("k", i, "2016-01-04", *v) for i, v in enumerate(values)]
    bars = spark.createDataFrame(rows, "symbol string, seq bigint, timestamp string, open double, high double, "
                                       "low double, close double, volume bigint, adj_close double")
    encoded = bars.select(F.col("symbol").cast("binary").alias("key"), encode_typed_bar_json(
        F.col("timestamp"), F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume"),
        F.col("adj_close")).cast("binary").alias("value"), F.lit("prices").alias("topic"),
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp"))
    decoded = decode_bar_messages(encoded.select(*TOPIC_SCHEMA.fieldNames()))
    got = sorted((r.offset, r.open, r.high, r.low, r.close, r.volume, r.adj_close) for r in decoded.collect())
    assert got == sorted((i, *v) for i, v in enumerate(values))
    stats = spark.createDataFrame([("2016-01-04", *v[:4], abs(v[4]), v[5]) for v in values],
                                  "t string, h double, l double, o double, c double, v bigint, lc double")
    messages = stats.select(F.lit("k").cast("binary").alias("key"), encode_stat_json(
        *[F.col(c) for c in ["t", "h", "l", "o", "c", "v", "lc"]]).cast("binary").alias("value"),
        F.lit("stats").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    back = decode_stat_messages(messages).collect()
    assert sorted((r.mean_high, r.mean_low, r.mean_open, r.mean_close, r.last_close) for r in back) == sorted(
        (v[0], v[1], v[2], v[3], v[5]) for v in values)
    # Mean volume travels as a double, so it reads back exactly up to 2**53.
    assert sorted(r.mean_volume for r in back) == sorted(int(float(abs(v[4]))) for v in values)
