"""Column functions: number text, line splitting, headers, symbols, doubles as text, signal formulas."""

import math
import random

import pytest
from pyspark.sql import functions as F

from javafmt import java_double
from tickwise.functions import (
    classify_position,
    delta_percentage,
    double_text,
    is_header,
    price_from_text,
    split_fields,
    symbol_from_path,
    whole_from_text,
)


def _one_column(spark, values, schema="x string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_price_text_rule(spark):
    cases = {"41.040001": 41.040001, "-1.5": -1.5, "+2": 2.0, "1e3": 1000.0, "2.415158E7": 24151580.0,
             ".5": 0.5, "5.": 5.0, "null": 0.0, "-": 0.0, "N/A": 0.0, "nan": 0.0, "1,2": 0.0, "": 0.0,
             " 12": 0.0, "Infinity": 0.0}
    rows = _one_column(spark, list(cases)).select("x", price_from_text(F.col("x")).alias("v")).collect()
    assert {r.x: r.v for r in rows} == cases


def test_whole_text_rule(spark):
    cases = {"23294900": 23294900, "12.7": 12, "-12.7": -12, "2.4151585E7": 24151585, "1e3": 1000,
             "9223372036854775807": 9223372036854775807, "abc": 0, "": 0, "1,2": 0}
    rows = _one_column(spark, list(cases)).select("x", whole_from_text(F.col("x")).alias("v")).collect()
    assert {r.x: r.v for r in rows} == cases


def test_split_fields_on_every_comma(spark):
    cases = {
        "2024-01-15,1,2,1,2,10,": ["2024-01-15", "1", "2", "1", "2", "10"],
        "a,,b": ["a", "", "b"],
        "2024-01-12,1,2,1,2,12.7,2,extra": ["2024-01-12", "1", "2", "1", "2", "12.7", "2", "extra"],
        ",,,": [],
        "": [""],
        "abc": ["abc"],
        ",a": ["", "a"],
        "a,b, ": ["a", "b", " "],
    }
    rows = _one_column(spark, list(cases)).select("x", split_fields(F.col("x")).alias("f")).collect()
    assert {r.x: list(r.f) for r in rows} == cases


def test_header_is_exact_first_field(spark):
    cases = {"Date,Open,High,Low,Close,Volume,Adj Close": True, "Date": True,
             "date,open,high,low,close,volume,adj": False, " Date,1": False, "﻿Date,Open": False,
             "2024-01-02,10": False, "": False}
    rows = _one_column(spark, list(cases)).select("x", is_header(F.col("x")).alias("h")).collect()
    assert {r.x: r.h for r in rows} == cases


def test_symbol_from_path(spark):
    cases = {"/landing/eod/ABCDE.csv": "ABCDE", "/landing/eod/abcde.csv": "abcde", "x.csv.csv": "x.csv",
             "/a/b/noext": "noext", "/a/b/UP.CSV": "UP.CSV"}
    rows = _one_column(spark, list(cases)).select("x", symbol_from_path(F.col("x")).alias("s")).collect()
    assert {r.x: r.s for r in rows} == cases


def test_double_text_matches_jvm_shortest_form(spark):
    rng = random.Random(7)
    values = [2.415158e7, 32.34, 0.001, 1.0e-4, 1e7, 9999999.0, 41.0, 0.0, -0.0, 773575106.1924211,
              float("nan"), float("inf"), float("-inf"), -0.11007555956311095]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 12) for _ in range(2000)]
    rows = _one_column(spark, values, "d double").select("d", double_text(F.col("d")).alias("s")).collect()
    for r in rows:
        assert r.s == java_double(r.d), r.d


@pytest.mark.parametrize(
    "previous, price, volume, threshold, expected_delta, expected_position",
    [
        # Edge cases of the signal rule: zero volume, strict comparisons, unvalidated threshold.
        (0.0, 10.0, 0, 0.01, math.nan, "hold"),
        (1000.0, 10.0, 0, 0.01, -math.inf, "buy"),
        (900.0, 10.0, 100, 0.01, 0.01, "hold"),
        (1100.0, 10.0, 100, 0.01, -0.01, "hold"),
        (1000.0, 10.0, 100, 0.0, 0.0, "hold"),
        (1000.0, 10.0, 100, -0.01, 0.0, "sell"),
        (-1000.0, 10.0, 0, 0.01, math.inf, "sell"),
    ],
)
def test_delta_and_position(spark, previous, price, volume, threshold, expected_delta, expected_position):
    df = spark.createDataFrame([(previous, price, volume)], "previous double, price double, volume bigint")
    stat = (F.col("volume").cast("double") * (F.col("price") * 4)) / 4.0
    out = df.select(delta_percentage(stat, F.col("previous"), F.col("volume")).alias("d")).select(
        "d", classify_position(F.col("d"), threshold).alias("p")).first()
    if math.isnan(expected_delta):
        assert math.isnan(out.d)
    else:
        assert out.d == pytest.approx(expected_delta)
    assert out.p == expected_position


def test_raising_threshold_never_turns_hold_into_trade(spark):
    rng = random.Random(3)
    deltas = [rng.uniform(-0.2, 0.2) for _ in range(300)] + [0.0, math.nan, math.inf, -math.inf, 0.01, -0.01]
    df = spark.createDataFrame([(d,) for d in deltas], "d double")
    thresholds = [0.0, 0.005, 0.01, 0.02, 0.05, 0.1]
    cols = [classify_position(F.col("d"), t).alias(f"t{i}") for i, t in enumerate(thresholds)]
    for row in df.select(*cols).collect():
        seen_hold = False
        for p in row:
            if seen_hold:
                assert p == "hold"
            seen_hold = seen_hold or p == "hold"
