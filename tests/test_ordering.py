"""The two-level ordering operators agree with plain per-key windows, whatever the chunk width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.ordering import attach_previous, max_before, position_within, seq_chunk


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    seq = 0
    for _ in range(3000):
        seq += rng.randint(1, 3)
        # One key holds about two thirds of the rows; a few rows repeat exactly.
        key = "hot" if rng.random() < 0.66 else f"k{rng.randint(0, 20)}"
        date = f"2020-01-{rng.randint(1, 28):02d}"
        rows.append((key, seq, date))
        if rng.random() < 0.02:
            rows.append((key, seq, date))
    return spark.createDataFrame(rows, "key string, seq bigint, d string")


@pytest.mark.parametrize("width", [1, 7, 100, 1 << 22])
def test_position_within_equals_row_number(skewed, width):
    got = position_within(skewed, ["key"], [F.col("seq")], seq_chunk(F.col("seq"), width), "pos")
    want = skewed.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy("seq")) - 1)
    assert sorted(got.select("key", "seq", "pos").collect()) == sorted(want.select("key", "seq", "pos").collect())


def test_position_within_without_keys(skewed):
    got = position_within(skewed, [], [F.col("seq")], seq_chunk(F.col("seq"), 50), "pos")
    assert sorted(r.pos for r in got.collect()) == list(range(skewed.count()))
    ordered = got.orderBy("pos").collect()
    assert all(a.seq <= b.seq for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("width", [3, 1 << 22])
def test_max_before_equals_running_max(skewed, width):
    got = max_before(skewed, ["key"], [F.col("seq")], seq_chunk(F.col("seq"), width), "d", "m")
    frame = Window.partitionBy("key").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    want = skewed.withColumn("m", F.max("d").over(frame))
    late = lambda df: sorted(df.filter(F.col("d") < F.col("m")).select("key", "seq", "d", "m").collect())
    assert late(got) == late(want)


def test_attach_previous_equals_lag(spark):
    rows = [("a", i, float(i * i)) for i in range(50)] + [("b", i, -float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "key string, idx bigint, v double")
    got = attach_previous(df, ["key"], "idx", "v", "prev", 0.0)
    want = df.withColumn("prev", F.coalesce(F.lag("v").over(Window.partitionBy("key").orderBy("idx")), F.lit(0.0)))
    assert sorted(got.select("key", "idx", "prev").collect()) == sorted(want.select("key", "idx", "prev").collect())
