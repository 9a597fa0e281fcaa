"""What the signals are worth, and a forecast of the next close, over stored bars."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.signal import BUY, SELL, classify_position
from tickwise.operators.ordering import attach_previous, max_before, seq_chunk
from tickwise.plans.history import SWEEP_THRESHOLDS, batch_statistics, price_signals_from_history
from tickwise.session import read_table, run_folder, store

# Width, in batches, of one ordering chunk of a symbol's signals.
BATCH_CHUNK = 1 << 20
# Changes of a price beyond this logarithm count as this much, so single errors in the data don't steer the model.
LARGEST_CHANGE = 0.2
FEATURES = ["always", "last_change", "price_range"]


def _is_price(value: Column) -> Column:
    """True for a finite number above zero."""
    return F.coalesce((value > 0) & (value < F.lit(float("inf"))), F.lit(False))


# ---------------------------------------------------------------- backtest

def backtest(signals: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per symbol (or other ``keys``), what following ``signals`` would have earned beside holding the stock throughout.

    A follower starts without the stock, holds it from a buy to the next sell, and trades at the
    batch's last close without costs. Both growths are null for a symbol with a close that is not
    a finite number above zero.
    """
    trade = F.when(F.col("position") == BUY, 2 * F.col("batch_id") + 1).when(F.col("position") == SELL, 2 * F.col("batch_id"))
    marked = max_before(signals.select(*keys, "batch_id", "last_close", trade.alias("trade")), keys,
                        [F.col("batch_id")], seq_chunk(F.col("batch_id"), BATCH_CHUNK), "trade", "trade_before")
    paired = attach_previous(marked, keys, "batch_id", "last_close", "close_before", default=None)
    held = F.coalesce(F.col("trade_before") % 2 == 1, F.lit(False))
    holds = F.coalesce(F.col("trade") % 2 == 1, held)
    sound = F.min(_is_price(F.col("last_close")))
    factor = F.when(held, F.try_divide("last_close", "close_before"))
    return paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(F.when(holds & ~held, 1)).alias("buys"),
        F.count(F.when(held & ~holds, 1)).alias("sells"),
        F.when(sound, F.coalesce(F.product(factor), F.lit(1.0))).alias("growth"),
        F.when(sound, F.try_divide(F.max_by("last_close", "batch_id"), F.min_by("last_close", "batch_id"))).alias(
            "buy_and_hold_growth"),
    )


def backtest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, whether following the five-bar signals would have beaten holding the stock."""
    return backtest(store(price_signals_from_history(read_table(spark, folder, "bar_history")), "signals"))


def tune_settings(bars: DataFrame, split_date: str = "2016-01-01", sizes: Sequence[int] = (1, 5, 10, 20),
                  thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """What each number of bars per batch and threshold would have earned before and from ``split_date`` on, as mean
    growth over symbols. ``chosen`` marks the best settings of the earlier time, so the later growth tests the choice."""
    earlier = F.col("timestamp") < split_date
    signals = [
        price_signals_from_history(bars.where(earlier if part else ~earlier), size).select(
            F.lit(part).alias("earlier"), F.lit(size).alias("bars_per_batch"), "symbol", "batch_id", "last_close", "delta_percentage")
        for size in sizes for part in (True, False)]
    every = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    tried = store(reduce(DataFrame.unionByName, signals), "tried-signals").select("*", every).withColumn(
        "position", classify_position(F.col("delta_percentage"), F.col("threshold")))
    settings = ["bars_per_batch", "threshold"]
    earned = backtest(tried, ["earlier", *settings, "symbol"]).groupBy(*settings).agg(
        F.avg(F.when(F.col("earlier"), F.col("growth"))).alias("earlier_growth"),
        F.avg(F.when(~F.col("earlier"), F.col("growth"))).alias("later_growth"),
        F.avg(F.when(~F.col("earlier"), F.col("buy_and_hold_growth"))).alias("later_buy_and_hold_growth"))
    pairs = bars.sparkSession.createDataFrame([(s, float(t)) for s in sizes for t in thresholds], "bars_per_batch int, threshold double")
    table = pairs.join(earned, settings, "left")
    best = Window.partitionBy(F.lit(1))  # one row for each pair of settings
    ties = F.col("earlier_growth") >= F.max("earlier_growth").over(best) * (1 - 1e-9)
    first = F.min(F.when(F.col("ties"), F.struct(*settings))).over(best)
    return table.withColumn("ties", ties).withColumn("chosen", F.coalesce(F.struct(*settings) == first, F.lit(False))).drop("ties")


def tune_signal_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The batch size and threshold that would have earned most before 2016, tested on the prices since."""
    return tune_settings(read_table(spark, folder, "bar_history"))


# ---------------------------------------------------------------- forecast

def _change(now: Column, before: Column) -> Column:
    """The logarithm of ``now / before`` within the largest change, 0 where either is no price."""
    change = F.when(_is_price(now) & _is_price(before), F.ln(now) - F.ln(before))
    return F.coalesce(F.greatest(F.least(change, F.lit(LARGEST_CHANGE)), F.lit(-LARGEST_CHANGE)), F.lit(0.0))


def with_features(stats: DataFrame) -> DataFrame:
    """Add the model's inputs, taken from a symbol's own and preceding batch."""
    return add_inputs(attach_previous(stats, ["symbol"], "batch_id", "last_close", "close_before", default=None))


def add_inputs(paired: DataFrame) -> DataFrame:
    """Add the model's inputs to batches that carry ``close_before``, the last close of the batch before."""
    return paired.withColumns({
        "always": F.lit(1.0),
        "last_change": _change(F.col("last_close"), F.col("close_before")),
        "price_range": _change(F.col("mean_high"), F.col("mean_low")),
    })


def with_next(stats: DataFrame) -> DataFrame:
    """Add ``next_close`` and ``next_timestamp`` of the symbol's next batch, null for its final one."""
    turned = stats.withColumns({"turned": -F.col("batch_id"), "own": F.struct("last_close", "last_timestamp")})
    paired = attach_previous(turned, ["symbol"], "turned", "own", "next", default=None)
    return paired.withColumns({"next_close": F.col("next.last_close"), "next_timestamp": F.col("next.last_timestamp")}).drop(
        "turned", "own", "next")


def cutoff_timestamp(stats: DataFrame, tenths: int = 8) -> str | None:
    """The least ``last_timestamp`` that at least ``tenths`` tenths of the rows don't exceed. Rows are
    counted per date first, so the running total sees one row per date."""
    dates = stats.groupBy("last_timestamp").agg(F.count(F.lit(1)).alias("n"))
    running = dates.select("last_timestamp", F.sum("n").over(Window.orderBy("last_timestamp")).alias("up_to"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    return running.where(10 * F.col("up_to") >= tenths * F.col("total")).agg(F.min("last_timestamp")).first()[0]


def fit_next_close(known: DataFrame, model: str) -> None:
    """Fit the change to the next close by least squares over all of ``known`` and store the weights
    under ``model``. One aggregate gives the sums that the fit needs, however many rows there are."""
    target = _change(F.col("next_close"), F.col("last_close"))
    sums = [F.sum(F.col(a) * other) for a in FEATURES for other in [*map(F.col, FEATURES), target]]
    row = known.where(_is_price(F.col("next_close")) & _is_price(F.col("last_close"))).agg(*sums).first()
    table = np.array([value or 0.0 for value in row]).reshape(len(FEATURES), len(FEATURES) + 1)
    weights = np.linalg.solve(table[:, :-1] + np.eye(len(FEATURES)), table[:, -1])
    known.sparkSession.createDataFrame(
        list(zip(FEATURES, map(float, weights))), "feature string, weight double").coalesce(1).write.parquet(model)


def forecast(featured: DataFrame, model: str) -> DataFrame:
    """Add ``predicted_close`` by the stored ``model``. Where the last close is no price, the forecast
    is that number if it is finite, else the mean close, else 0."""
    weights = {row["feature"]: row["weight"] for row in featured.sparkSession.read.parquet(model).collect()}
    change = sum((F.col(name) * F.lit(weights[name]) for name in FEATURES), F.lit(0.0))
    moved = F.when(_is_price(F.col("last_close")), F.col("last_close") * F.exp(change))
    choices = [F.when(F.abs(c) < F.lit(float("inf")), c) for c in (moved, F.col("last_close"), F.col("mean_close"))]
    return featured.withColumn("predicted_close", F.coalesce(*choices, F.lit(0.0)))


def predict_next_close(spark: SparkSession, folder: str) -> DataFrame:
    """The next close of the latest fifth of all batches, forecast by a model of the batches before."""
    stats = store(with_next(with_features(batch_statistics(spark, folder))), "forecast-features")
    cutoff = F.lit(cutoff_timestamp(stats))
    model = os.path.join(run_folder(spark, "forecast-model"), "weights")
    fit_next_close(stats.where((F.col("last_timestamp") <= cutoff) & (F.col("next_timestamp") <= cutoff)), model)
    return forecast(stats.where(F.col("last_timestamp") > cutoff), model).select(
        "symbol", "batch_id", "last_timestamp", "last_close", "next_close", "predicted_close")
