"""Approximate queries against brute force: distinct keys within 10%, quantile ranks within 1% of n."""

import math

from pyspark.sql import functions as F

from tickwise.plans import history, messages


def test_approx_symbols_per_topic(spark, sf0001):
    approx = {r.topic: (r.messages, r.approx_keys) for r in messages.approx_symbols_per_topic(spark, sf0001).collect()}
    raw = spark.read.parquet(f"{sf0001}/bar_messages.parquet")
    exact = {r.topic: (r.m, r.k) for r in raw.groupBy("topic").agg(F.count(F.lit(1)).alias("m"),
                                                                  F.countDistinct("key").alias("k")).collect()}
    assert set(approx) == set(exact)
    for topic, (m, k) in exact.items():
        assert approx[topic][0] == m
        assert abs(approx[topic][1] - k) <= 0.1 * k


def test_approx_delta_quantiles(spark, sf0001):
    deltas = sorted(r.delta_percentage for r in history.price_signals(spark, sf0001).collect()
                    if not math.isnan(r.delta_percentage) and not math.isinf(r.delta_percentage))
    n = len(deltas)
    got = history.approx_delta_quantiles(spark, sf0001).orderBy("q").collect()
    assert [r.q for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        ranks = [i + 1 for i, v in enumerate(deltas) if v == r.delta]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks), (r.q, r.delta)
    assert all(a.delta <= b.delta for a, b in zip(got, got[1:]))
