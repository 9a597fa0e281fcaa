"""Daily bars derived from a generic event table, the smallest end-to-end slice.

Each ``(user_id, calendar date)`` of ``events(event_id, ts, user_id, value,
props)`` becomes one bar of symbol ``u<user_id>``: open and close are the
values of the first and last event by id, high and low the extremes, volume
the sum of the integer ``k`` in the JSON props, and the adjusted close half
the close, so that confusing the two shows. Events are ordered by id, then by
time where an id repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.signal import DEFAULT_THRESHOLD
from tickwise.plans.history import price_signals_from_history
from tickwise.session import read_table, store


def daily_bars_from_events(events: DataFrame) -> DataFrame:
    """One bar per user and calendar day of ``ts``."""
    valid = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    k = F.get_json_object(F.col("props"), "$.k").try_cast("bigint")
    day = F.to_date(F.col("ts"))
    # Event order is event_id, then ts where an id repeats, so open and close are well defined.
    order = F.struct("event_id", "ts")
    bars = valid.groupBy("user_id", day.alias("day")).agg(
        F.min("event_id").alias("seq"),
        F.min_by("value", order).alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", order).alias("close"),
        F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias("volume"),
    )
    return bars.select(
        F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("symbol"),
        "seq",
        F.col("day").cast("string").alias("timestamp"),
        "open", "high", "low", "close", "volume",
        (F.col("close") / 2).alias("adj_close"),
    )


def events_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price bars built from the events table."""
    return daily_bars_from_events(read_table(spark, folder, "events"))


def price_signals_from_events(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Five-bar signals at threshold 0.01 over the bars built from events. The
    bars are stored once, since the ordering pass reads them twice."""
    bars = store(events_daily_bars(spark, folder), "event-bars")
    return price_signals_from_history(bars, threshold=threshold)
