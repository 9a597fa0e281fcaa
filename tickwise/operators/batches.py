"""Micro-batches of bars and their statistics.

Cutting a stream into batches by wall-clock interval lets two runs over one
file group bars differently. Here a batch is explicit:
every ``size`` bars of a symbol in arrival order (the repeatable form), or a
calendar window of the bar date (the event-time form). Statistics per batch
are one ``groupBy(...).agg(...)``; a rollup is the same again over batch
statistics, unweighted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numbers import exact_mean, whole_div, whole_sum
from tickwise.functions.signal import aggregated_statistic
from tickwise.operators.ordering import position_within

BARS_PER_BATCH = 5
BATCHES_PER_ROLLUP = 4
# Decimals carried by bar prices, and by the means of means in a rollup.
PRICE_SCALE = 6
MEAN_SCALE = 18

MEAN_COLUMNS = ["mean_open", "mean_high", "mean_low", "mean_close"]


def assign_batches(bars: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column | None = None,
                   size: int = BARS_PER_BATCH, position: str = "position",
                   batch: str = "batch_id") -> DataFrame:
    """Number each key's rows from 0 in ``order`` and cut them into batches
    of ``size`` rows (``batch = position div size``); a short last batch stays."""
    ranked = position_within(bars, keys, order, chunk, position)
    return ranked.withColumn(batch, whole_div(F.col(position), F.lit(int(size))))


def _bar_aggregates(rows: Column, last_by: str, count_name: str) -> list[Column]:
    """Batch statistics over the rows where ``rows`` holds."""
    n = F.count(F.when(rows, F.lit(1)))

    def mean(c: str) -> Column:
        return exact_mean(F.when(rows, F.col(c)), PRICE_SCALE)

    return [
        n.alias(count_name),
        mean("open").alias("mean_open"),
        mean("high").alias("mean_high"),
        mean("low").alias("mean_low"),
        mean("close").alias("mean_close"),
        whole_div(whole_sum(F.when(rows, F.col("volume"))), n).alias("mean_volume"),
        F.max_by(F.when(rows, F.col("timestamp")), F.when(rows, F.col(last_by))).alias("last_timestamp"),
        F.max_by(F.when(rows, F.col("adj_close")), F.when(rows, F.col(last_by))).alias("last_close"),
    ]


def _rollup_aggregates(rows: Column, last_by: str, count_name: str) -> list[Column]:
    """Rollup statistics over the statistics rows where ``rows`` holds."""
    n = F.count(F.when(rows, F.lit(1)))

    def mean(c: str) -> Column:
        return exact_mean(F.when(rows, F.col(c)), MEAN_SCALE)

    return [
        n.alias(count_name),
        *[mean(c).alias(c) for c in MEAN_COLUMNS],
        whole_div(whole_sum(F.when(rows, F.col("mean_volume"))), n).alias("mean_volume"),
        F.max_by(F.when(rows, F.col("last_timestamp")), F.when(rows, F.col(last_by))).alias("last_timestamp"),
        F.max_by(F.when(rows, F.col("last_close")), F.when(rows, F.col(last_by))).alias("last_close"),
    ]


def _with_previous_group(df: DataFrame, keys: Sequence[str], group: str, aggregates, last_by: str,
                         count_name: str) -> DataFrame:
    """Aggregate each ``(keys, group)`` and, in the same pass, the statistic of
    ``group - 1`` as ``previous`` (0.0 for a key's first group).

    Every row is counted in its own group and once more, as previous, in the
    next group, so one shuffle yields both without a join.
    """
    own = F.col("_shift") == 0
    shifted = df.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")).withColumn(
        group, F.col(group) + F.col("_shift"))
    # Count, four means and mean volume of the previous group, in that order; its last values are not needed.
    prior_names = [f"_prior_{i}" for i in range(6)]
    prior = [a.alias(n) for a, n in zip(aggregates(~own, last_by, "_prior_count")[:6], prior_names)]
    out = shifted.groupBy(*keys, group).agg(*aggregates(own, last_by, count_name), *prior)
    count, mean_open, mean_high, mean_low, mean_close, mean_volume = (F.col(n) for n in prior_names)
    previous = F.when(count > 0, aggregated_statistic(mean_volume, mean_high, mean_low, mean_open, mean_close))
    return out.filter(F.col(count_name) > 0).withColumn("previous", previous.otherwise(F.lit(0.0))).drop(
        *prior_names)


def summarise_bars(bars: DataFrame, keys: Sequence[str], group: str, last_by: str,
                   count_name: str = "bar_count", extra: Sequence[Column] = (),
                   previous: bool = False) -> DataFrame:
    """Statistics of each ``(keys, group)``: bar count, mean open, high, low and
    close, mean volume truncated to a whole number, and the timestamp and
    adjusted close of the bar that is last by ``last_by``.

    ``bars`` has ``timestamp, open, high, low, close, volume, adj_close`` with
    the adjusted close already filled. Means come from exact decimal sums, so
    they do not depend on how rows are split across tasks. ``extra`` adds
    further aggregate columns to the same pass. With ``previous``, ``group``
    is a dense whole number and the result also has ``previous``, the
    statistic of the key's preceding group.
    """
    if previous:
        if extra:
            raise ValueError("extra aggregates are not combined with previous")
        return _with_previous_group(bars, keys, group, _bar_aggregates, last_by, count_name)
    return bars.groupBy(*keys, group).agg(*_bar_aggregates(F.lit(True), last_by, count_name), *extra)


def roll_up(summaries: DataFrame, keys: Sequence[str], group: str, last_by: str,
            count_name: str = "batch_count", previous: bool = False) -> DataFrame:
    """Roll statistics rows up per ``(keys, group)``: unweighted means of the
    means (a short batch weighs as much as a full one), the whole mean volumes
    summed and divided by the row count, and the last values of the row that
    is last by ``last_by``. ``previous`` as in :func:`summarise_bars`."""
    if previous:
        return _with_previous_group(summaries, keys, group, _rollup_aggregates, last_by, count_name)
    return summaries.groupBy(*keys, group).agg(*_rollup_aggregates(F.lit(True), last_by, count_name))


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_trunc("week", date).cast("date")
