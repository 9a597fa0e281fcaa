"""The statistic, its change and the buy / sell / hold rule, as Column formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.numbers import double_text

SELL, BUY, HOLD = "sell", "buy", "hold"
POSITIONS = [SELL, BUY, HOLD]
DEFAULT_THRESHOLD = 0.01


def aggregated_statistic(mean_volume: Column, mean_high: Column, mean_low: Column,
                         mean_open: Column, mean_close: Column) -> Column:
    """``mean_volume * (mean_high + mean_low + mean_open + mean_close) / 4.0``,
    in that operand order, with the whole mean volume taken as a double."""
    return (mean_volume.cast("double") * (mean_high + mean_low + mean_open + mean_close)) / F.lit(4.0)


def delta_percentage(statistic: Column, previous: Column, mean_volume: Column) -> Column:
    """``(statistic - previous) / (100 * mean_volume)``.

    For a zero mean volume, double division gives NaN when the difference is
    0, else an infinity of the difference's sign; that is kept rather than
    turned into an error or a null.
    """
    diff = statistic - previous
    by_zero = (
        F.when(diff > 0, F.lit(float("inf")))
        .when(diff < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    scaled = diff / (F.lit(100.0) * mean_volume.cast("bigint").cast("double"))
    return F.when(mean_volume == 0, by_zero).otherwise(scaled)


def classify_position(delta: Column, threshold) -> Column:
    """``sell`` when delta >= 0 and delta > t, ``buy`` when delta < 0 and
    -delta > t, otherwise ``hold``; NaN holds. Comparisons are strict, and the
    threshold is not validated (a negative one turns a zero delta into sell)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (
        F.when(F.isnan(delta), F.lit(HOLD))
        .when((delta >= 0) & (delta > t), F.lit(SELL))
        .when((delta < 0) & (-delta > t), F.lit(BUY))
        .otherwise(F.lit(HOLD))
    )


def signal_line(last_timestamp: Column, symbol: Column, last_close: Column, delta: Column,
                position: Column) -> Column:
    """The signal output line: ``last_timestamp,symbol,last_close,delta,position``
    with doubles printed as the JVM prints them."""
    return F.concat_ws(",", last_timestamp, symbol, double_text(last_close), double_text(delta), position)
