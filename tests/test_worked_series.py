"""A seven-bar series with answers worked out by hand, and the documented message samples."""

import pytest
from pyspark.sql import functions as F

from tickwise.functions import aggregated_statistic, delta_percentage, signal_line
from tickwise.plans.history import price_signals_from_history, rollup_signals_from_history
from tickwise.sources.messages import decode_bar_messages, decode_stat_messages
from tickwise.sources.topics import TOPIC_SCHEMA

# Daily bars of an invented symbol: date, open, high, low, close, volume, adjusted close.
SERIES = [
    ("2024-01-02", 10, 12, 9, 11, 100, 10.5),
    ("2024-01-03", 11, 13, 10, 12, 201, 11.5),
    ("2024-01-04", 11, 13, 10, 12, 150, 11.75),
    ("2024-01-05", 10, 12, 9, 11, 150, 10.75),
    ("2024-01-08", 12, 14, 11, 13, 50, 12.5),
    ("2024-01-09", 13, 15, 12, 14, 100, 13.5),
    ("2024-01-10", 9, 11, 8, 10, 300, 9.5),
]
HISTORY_SCHEMA = ("symbol string, seq bigint, timestamp string, open double, high double, low double, "
                  "close double, volume bigint, adj_close double")


@pytest.fixture(scope="module")
def bars(spark):
    rows = [("acme", i + 1, d, float(o), float(h), float(lo), float(c), v, a)
            for i, (d, o, h, lo, c, v, a) in enumerate(SERIES)]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_two_bar_batches(bars):
    got = price_signals_from_history(bars, size=2).orderBy("batch_id").collect()
    expected = [
        ("2024-01-03", 11.5, 150, 1650.0, 0.11, "sell"),
        ("2024-01-05", 10.75, 150, 1650.0, 0.0, "hold"),
        ("2024-01-09", 13.5, 75, 975.0, -0.09, "buy"),
        ("2024-01-10", 9.5, 300, 2850.0, 0.0625, "sell"),
    ]
    assert len(got) == len(expected)
    for row, (ts, close, volume, stat, delta, position) in zip(got, expected):
        assert (row.last_timestamp, row.last_close, row.mean_volume, row.position) == (ts, close, volume, position)
        assert row.statistic == pytest.approx(stat)
        assert row.delta_percentage == pytest.approx(delta)


def test_rollup_of_two_batches_is_unweighted(bars):
    got = rollup_signals_from_history(bars, size=2, per_rollup=2).orderBy("rollup_id").collect()
    assert [(r.last_timestamp, r.last_close, r.mean_volume, r.position) for r in got] == [
        ("2024-01-05", 10.75, 150, "sell"), ("2024-01-10", 9.5, 187, "sell")]
    assert got[1].statistic == pytest.approx(2103.75)
    assert got[1].delta_percentage == pytest.approx(0.02426470588235294)


def test_short_last_batch_and_repartitioning_change_nothing(bars):
    base = price_signals_from_history(bars, size=3).orderBy("batch_id").collect()
    spread = price_signals_from_history(bars.repartition(7), size=3, chunk_width=2).orderBy("batch_id").collect()
    assert base == spread
    assert [r.batch_id for r in base] == [0, 1, 2]


def _messages(spark, rows):
    return spark.createDataFrame(
        [(k.encode() if k else None, v.encode() if v is not None else None, t, 0, i, None)
         for i, (k, v, t) in enumerate(rows)], TOPIC_SCHEMA)


def test_documented_bar_sample_decodes_with_close_as_last_close(spark):
    sample = ('{"timestamp":"2012-01-30","open":28.190001,"high":28.690001,"low":28.02,'
              '"close":28.6,"volume":23294900}')
    bar = decode_bar_messages(_messages(spark, [("orcl", sample, "prices")])).first()
    assert (bar.timestamp, bar.open, bar.close, bar.volume, bar.adj_close) == (
        "2012-01-30", 28.190001, 28.6, 23294900, 28.6)


def test_documented_statistics_sample(spark):
    sample = ('{"lastTimestamp":"2012-12-11","meanHigh":32.225999599999994,"meanLow":31.783999799999997,'
              '"meanOpen":32.0380006,"meanClose":32.0719998,"meanVolume":2.415158E7,"lastClose":32.34}')
    stats = decode_stat_messages(_messages(spark, [("orcl", sample, "stats")]))
    stat = aggregated_statistic(F.col("mean_volume"), F.col("mean_high"), F.col("mean_low"),
                                F.col("mean_open"), F.col("mean_close"))
    row = stats.select("mean_volume", stat.alias("s"),
                       delta_percentage(stat, F.lit(0.0), F.col("mean_volume")).alias("d")).first()
    assert row.mean_volume == 24151580
    assert row.s == 773575106.1924211
    assert row.d == 0.32029999950000004


def test_documented_signal_lines(spark):
    samples = [
        ("2014-05-09", "orcl", 41.040001, -0.11007555956311095, "buy"),
        ("2014-05-16", "orcl", 41.689999, 0.10516324601700763, "sell"),
        ("2014-06-02", "orcl", 41.970001, 0.004958062178341045, "hold"),
    ]
    df = spark.createDataFrame(samples, "t string, s string, c double, d double, p string")
    lines = [r.line for r in df.select(signal_line(F.col("t"), F.col("s"), F.col("c"), F.col("d"),
                                                   F.col("p")).alias("line")).collect()]
    assert lines == ["2014-05-09,orcl,41.040001,-0.11007555956311095,buy",
                     "2014-05-16,orcl,41.689999,0.10516324601700763,sell",
                     "2014-06-02,orcl,41.970001,0.004958062178341045,hold"]


def test_split_dates_finds_a_two_for_one_split(spark):
    from tickwise.plans.history import split_dates_from_history

    # A made-up symbol whose close halves against its adjusted close on 2024-01-08.
    rows = []
    for i, day in enumerate(["2024-01-03", "2024-01-04", "2024-01-05", "2024-01-08", "2024-01-09"]):
        adj = 10.0 + i * 0.1
        close = adj * (2.0 if day < "2024-01-08" else 1.0)
        rows.append(("spl", i + 1, day, close, close, close, close, 100, adj))
    rows.append(("spl", 9, "2024-01-02", 20.0, 20.0, 20.0, 20.0, 100, 10.0))
    got = split_dates_from_history(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    assert [(r.symbol, r.timestamp) for r in got] == [("spl", "2024-01-08")]
    assert got[0].factor == pytest.approx(2.0)
