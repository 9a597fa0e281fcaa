"""Streaming jobs give the batch answer, across triggers and restarts."""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tickwise.plans.messages import bar_statistics_from_bars
from tickwise.plans.statistics import signals_from_statistics
from tickwise.sources.messages import decode_bar_messages, decode_stat_messages
from tickwise.sources.topics import TOPIC_SCHEMA
from tickwise.streaming import jobs

HISTORY_SCHEMA = ("symbol string, seq bigint, timestamp string, open double, high double, low double, "
                  "close double, volume bigint, adj_close double")


def _bar_message_rows(n=260, seed=5):
    """Made-up bar messages for three symbols, one shared key and a few late and bad rows."""
    rng = random.Random(seed)
    start = datetime(2026, 11, 2, 9, 0, 0)
    rows = []
    day = {s: datetime(2014, 1, 1) for s in ["aaa", "bbb", "demo"]}
    for i in range(n):
        sym = rng.choice(["aaa", "bbb", "demo", "demo"])
        day[sym] += timedelta(days=1)
        d = day[sym] - timedelta(days=3) if rng.random() < 0.05 else day[sym]
        price = round(rng.uniform(10, 50), 6)
        value = (f'{{"timestamp":"{d:%Y-%m-%d}","open":"{price}","high":"{price + 1:.6f}",'
                 f'"low":"{price - 1:.6f}","close":"{price + 0.5:.6f}","volume":"{rng.randint(0, 9000)}",'
                 f'"lastClose":"{price:.6f}"}}')
        if rng.random() < 0.03:
            value = value[:25]
        rows.append((sym.encode(), value.encode(), "prices" if sym != "demo" else rng.choice(["prices", "PRICES"]),
                     hash(sym) % 2, i, start + timedelta(seconds=i)))
    return rows


def _write_slices(spark, rows, schema, folder, slices):
    step = -(-len(rows) // slices)
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i:i + step], schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    def norm(x):
        return "NaN" if isinstance(x, float) and x != x else x
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


def test_statistics_stream_with_restarts_equals_batch(spark, work):
    rows = _bar_message_rows()
    source = os.path.join(work, "bars")
    third = len(rows) // 3
    for part in (rows[:third], rows[third:2 * third], rows[2 * third:]):
        _write_slices(spark, part, TOPIC_SCHEMA, source, 2)
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.await_all(jobs.start_bar_statistics_job(spark, stream, f"{work}/stats", f"{work}/quarantine",
                                                     f"{work}/ckpt"))
    streamed = spark.read.parquet(f"{work}/stats")
    batch = bar_statistics_from_bars(decode_bar_messages(spark.createDataFrame(rows, TOPIC_SCHEMA)))
    complete = batch.filter("bar_count = 5")
    cols = ["symbol", "batch_id", "bar_count", "last_timestamp", "mean_open", "mean_high", "mean_low", "mean_close",
            "mean_volume", "last_close"]
    assert _rows(streamed, cols) == _rows(complete, cols)
    assert _rows(streamed.select("symbol", "batch_id", F.col("value").cast("string").alias("v")),
                 ["symbol", "batch_id", "v"]) == _rows(complete.select("symbol", "batch_id", F.col("value").alias("v")),
                                                       ["symbol", "batch_id", "v"])
    assert spark.read.parquet(f"{work}/quarantine").count() == sum(1 for r in rows if not r[1].endswith(b"}"))


def test_signal_stream_keeps_previous_statistic_across_restarts(spark, work):
    rng = random.Random(9)
    base = datetime(2026, 11, 2)
    rows = []
    for i in range(120):
        sym = rng.choice(["x", "y"])
        volume = 0 if rng.random() < 0.05 else rng.randint(1000, 90000)
        value = (f'{{"lastTimestamp":"2013-01-{1 + i % 28:02d}","meanHigh":{rng.uniform(10, 20)},'
                 f'"meanLow":{rng.uniform(5, 10)},"meanOpen":{rng.uniform(5, 20)},"meanClose":{rng.uniform(5, 20)},'
                 f'"meanVolume":{float(volume)},"lastClose":{rng.uniform(5, 20)}}}')
        rows.append((sym.encode(), value.encode(), "stats", 0, i, base + timedelta(seconds=5 * i)))
    source = os.path.join(work, "stats")
    for part in (rows[:50], rows[50:]):
        _write_slices(spark, part, TOPIC_SCHEMA, source, 3)
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        q = jobs.start_signal_job(spark, jobs.decoded_statistics_stream(stream), f"{work}/signals", f"{work}/lines",
                                  f"{work}/ckpt", order=jobs.STAT_ORDER)
        jobs.await_all([q])
    streamed = spark.read.schema(jobs.SIGNAL_TABLE_SCHEMA).parquet(f"{work}/signals")
    batch = signals_from_statistics(decode_stat_messages(spark.createDataFrame(rows, TOPIC_SCHEMA)))
    cols = ["symbol", "rollup_id", "last_timestamp", "last_close", "statistic", "delta_percentage", "position", "line"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert any("NaN" in r.line or "Infinity" in r.line for r in batch.collect())
    written = sorted(r.value for r in spark.read.text(f"{work}/lines").collect())
    assert written == sorted(r.line for r in batch.collect())


def test_poll_rollups_skip_empty_triggers(spark, work):
    rows = [(b"z", (f'{{"lastTimestamp":"d{i}","meanHigh":2.0,"meanLow":1.0,"meanOpen":1.5,"meanClose":1.5,'
                    f'"meanVolume":{100.0 * (i + 1)},"lastClose":1.5}}').encode(), "stats", 0, i,
             datetime(2026, 11, 2) + timedelta(seconds=i)) for i in range(6)]
    source = f"{work}/stats"
    _write_slices(spark, rows[:3], TOPIC_SCHEMA, source, 1)
    spark.createDataFrame([], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    _write_slices(spark, rows[3:], TOPIC_SCHEMA, source, 1)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    q = (jobs.poll_rollup_stream(jobs.decoded_statistics_stream(stream)).writeStream.format("parquet")
         .option("path", f"{work}/out").option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True)
         .start())
    jobs.await_all([q])
    out = spark.read.schema(jobs.SIGNAL_TABLE_SCHEMA).parquet(f"{work}/out").orderBy("rollup_id").collect()
    assert [(r.rollup_id, r.last_timestamp, r.mean_volume) for r in out] == [(0, "d2", 200), (1, "d5", 500)]
    assert out[1].delta_percentage == pytest.approx((500 * 1.5 - 200 * 1.5) / (100 * 500))


def test_weekly_stream_emits_closed_weeks_like_the_batch(spark, work):
    from datetime import date

    from tickwise.plans.history import weekly_statistics_from_history

    start = date(2015, 3, 2)
    rows = []
    for i in range(70):
        for j, sym in enumerate(["m", "n"]):
            d = start + timedelta(days=i)
            rows.append((sym, 2 * i + j, f"{d:%Y-%m-%d}", 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, 10 * i + j, 1.25 + i))
    _write_slices(spark, rows, HISTORY_SCHEMA, f"{work}/history", 7)
    stream = spark.readStream.schema(HISTORY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/history")
    q = (jobs.weekly_statistics_stream(stream).writeStream.format("parquet").option("path", f"{work}/weekly")
         .option("checkpointLocation", f"{work}/ckpt").outputMode("append").trigger(availableNow=True).start())
    jobs.await_all([q])
    streamed = spark.read.parquet(f"{work}/weekly")
    batch = weekly_statistics_from_history(spark.createDataFrame(rows, HISTORY_SCHEMA))
    cols = batch.columns
    got, want = _rows(streamed, cols), _rows(batch, cols)
    assert got and set(got) <= set(want)
    last_day = start + timedelta(days=69)
    watermark = last_day - timedelta(days=14)
    closed_early = [r for r in want if r[1] + timedelta(days=7) <= watermark - timedelta(days=7)]
    assert set(closed_early) <= set(got)
    assert all(r[1] + timedelta(days=7) <= watermark for r in got)


def test_per_trigger_statistics_group_each_trigger(spark, work):
    rows = _bar_message_rows(n=80, seed=8)
    rows = [r for r in rows if r[1].endswith(b"}")]
    half = len(rows) // 2
    _write_slices(spark, rows[:half], TOPIC_SCHEMA, f"{work}/bars", 1)
    _write_slices(spark, rows[half:], TOPIC_SCHEMA, f"{work}/bars", 1)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/bars")
    bars = decode_bar_messages(stream.filter(F.lower("topic") == "prices"))
    jobs.await_all([jobs.start_per_trigger_statistics(spark, bars, f"{work}/stats", f"{work}/ckpt")])
    got = spark.read.parquet(f"{work}/stats")
    for trigger, part in enumerate([rows[:half], rows[half:]]):
        expected = {}
        for key, _, _, _, _, _ in part:
            expected[key.decode()] = expected.get(key.decode(), 0) + 1
        counts = {r.symbol: r.bar_count for r in got.filter(F.col("trigger_id") == trigger).collect()}
        assert counts == expected


from hypothesis import HealthCheck, given, settings  # noqa: E402
from hypothesis import strategies as st  # noqa: E402


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.lists(st.integers(min_value=1, max_value=59), min_size=1, max_size=4, unique=True),
       restart=st.booleans())
def test_signal_stream_any_trigger_split_equals_batch(spark, cuts, restart):
    work = tempfile.mkdtemp(prefix="split-")
    base = datetime(2026, 11, 2)
    rows = []
    for i in range(60):
        sym = "x" if i % 3 else "y"
        value = (f'{{"lastTimestamp":"2013-02-{1 + i % 28:02d}","meanHigh":{10 + i % 7},"meanLow":{5 + i % 5},'
                 f'"meanOpen":{7 + i % 3},"meanClose":{8 + i % 4},"meanVolume":{float(1000 * (i % 9))},'
                 f'"lastClose":{8.5 + i % 2}}}')
        rows.append((sym.encode(), value.encode(), "stats", i % 2, i, base + timedelta(seconds=5 * i)))
    bounds = [0, *sorted(cuts), len(rows)]
    source = os.path.join(work, "stats")
    for n, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        _write_slices(spark, rows[lo:hi], TOPIC_SCHEMA, source, 1)
        if restart or n == len(bounds) - 2:
            stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
            q = jobs.start_signal_job(spark, jobs.decoded_statistics_stream(stream), f"{work}/signals",
                                      f"{work}/lines", f"{work}/ckpt", order=jobs.STAT_ORDER)
            jobs.await_all([q])
    streamed = spark.read.schema(jobs.SIGNAL_TABLE_SCHEMA).parquet(f"{work}/signals")
    batch = signals_from_statistics(decode_stat_messages(spark.createDataFrame(rows, TOPIC_SCHEMA)))
    cols = ["symbol", "rollup_id", "last_timestamp", "last_close", "statistic", "delta_percentage", "position", "line"]
    assert _rows(streamed, cols) == _rows(batch, cols)
