"""Queries over bar messages in topic layout (``bar_messages``).

Arrival order of a symbol's bars is message send time, then topic, partition
and offset. Batches follow that order, so a late bar that arrives last becomes
its batch's last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codec import encode_stat_json
from tickwise.functions.signal import DEFAULT_THRESHOLD
from tickwise.operators.batches import BARS_PER_BATCH, assign_batches, summarise_bars
from tickwise.operators.merge import latest_rows, merge_into
from tickwise.operators.ordering import max_before, position_within, seq_chunk, store_in_order
from tickwise.operators.signals import with_signals
from tickwise.plans.history import calendar_signals, weekly_statistics_from_history
from tickwise.session import read_table, run_folder, store
from tickwise.sources import messages as msg
from tickwise.sources.topics import BAR_TOPIC_PATTERN, STATS_TOPIC, subscribe_pattern, write_topic_table

STAT_OUTPUT = ["symbol", "batch_id", "bar_count", "last_timestamp", "mean_open", "mean_high", "mean_low",
               "mean_close", "mean_volume", "last_close"]
# Width, in offsets, of one ordering chunk within a topic partition.
OFFSET_CHUNK = 1 << 20
# Length of a live batch.
INTERVAL_MS = 5000


def bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_messages")


def price_topics(spark: SparkSession, folder: str, pattern: str = BAR_TOPIC_PATTERN) -> DataFrame:
    return subscribe_pattern(bar_messages(spark, folder), pattern)


def decode_bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars from the bar topics, one per accepted message."""
    return msg.decode_bar_messages(price_topics(spark, folder))


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded bars written once to the shared folder in ranges of their arrival, for the
    steps that order them: those read their input twice, and re-parsing every message
    for the second read would double the most expensive work."""
    return store_in_order(price_topics(spark, folder), msg.MESSAGE_ORDER, msg.decode_bar_messages, "decoded-bars")


def reject_bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Bar messages of the bar topics that cannot be decoded, with the reason."""
    return msg.reject_bar_messages(price_topics(spark, folder))


def subscribe_price_topics(spark: SparkSession, folder: str) -> DataFrame:
    """What each topic matching the bar pattern contributes."""
    return price_topics(spark, folder).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("key").alias("keys"),
        F.min("timestamp").alias("first_sent"),
        F.max("timestamp").alias("last_sent"),
    )


def topic_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic partition with missing keys and empty payloads."""
    return bar_messages(spark, folder).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("key").alias("keys"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_sent"),
        F.max("timestamp").alias("last_sent"),
    )


def approx_symbols_per_topic(spark: SparkSession, folder: str, relative_error: float = 0.02) -> DataFrame:
    """Exact message count and estimated distinct keys per topic, from a
    mergeable HyperLogLog sketch rather than an exact distinct."""
    return bar_messages(spark, folder).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("key", relative_error).alias("approx_keys"),
    )


def late_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that arrive after a bar of the same symbol with a later date."""
    bars = stored_bars(spark, folder)
    order = [F.col(c) for c in msg.ARRIVAL_ORDER]
    marked = max_before(bars, ["symbol"], order, None, "timestamp", "max_earlier")
    late = marked.filter(F.col("timestamp") < F.col("max_earlier"))
    return late.select("topic", "partition", "offset", "symbol", "timestamp", "max_earlier")


def repeated_bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once with the same topic, key and payload bytes."""
    present = bar_messages(spark, folder).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    groups = present.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    ).filter(F.col("copies") > 1)
    return groups.select("topic", F.col("key").cast("string").alias("symbol"),
                         F.col("value").cast("string").alias("value"), "copies", "first_offset", "last_offset")


def zero_filled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted bars in which some value was non-number text read as zero."""
    classified = msg.classify_bar_messages(price_topics(spark, folder))
    marked = classified.filter(F.col("reason").isNull() & (F.size("zero_fields") > 0))
    return marked.select("topic", "partition", "offset", F.col("key").cast("string").alias("symbol"), "zero_fields")


def bars_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: decoded bars, distinct dates, date and send-time ranges, topics."""
    return decode_bar_messages(spark, folder).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.countDistinct("timestamp").alias("dates"),
        F.min("timestamp").alias("first_date"),
        F.max("timestamp").alias("last_date"),
        F.min("timestamp_sent").alias("first_sent"),
        F.max("timestamp_sent").alias("last_sent"),
        F.countDistinct("topic").alias("topics"),
    )


def partition_batch_statistics(spark: SparkSession, folder: str, size: int = BARS_PER_BATCH) -> DataFrame:
    """Batches per topic partition in offset order rather than per symbol,
    blending whatever symbols share a partition under the last key."""
    bars = stored_bars(spark, folder)
    batched = assign_batches(bars, ["topic", "partition"], [F.col("offset")], seq_chunk(F.col("offset"), OFFSET_CHUNK),
                             size)
    stats = summarise_bars(batched, ["topic", "partition"], "batch_id", "position",
                           extra=[F.max_by("symbol", "position").alias("symbol")])
    return stats.select("topic", "partition", "batch_id", "symbol", "bar_count", "mean_open", "mean_high",
                         "mean_low", "mean_close", "mean_volume", "last_timestamp", "last_close")


def bar_statistics_from_bars(bars: DataFrame, size: int = BARS_PER_BATCH,
                             previous: bool = False) -> DataFrame:
    """Per symbol, every ``size`` decoded bars in arrival order: statistics and
    the JSON statistics message (``value``); with ``previous``, also the
    statistic of the batch before."""
    order = [F.col(c) for c in msg.ARRIVAL_ORDER]
    batched = assign_batches(bars, ["symbol"], order, size=size)
    stats = summarise_bars(batched, ["symbol"], "batch_id", "position", previous=previous)
    value = encode_stat_json(F.col("last_timestamp"), F.col("mean_high"), F.col("mean_low"), F.col("mean_open"),
                             F.col("mean_close"), F.col("mean_volume"), F.col("last_close"))
    return stats.select(*STAT_OUTPUT, value.alias("value"), *(["previous"] if previous else []))


def bar_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Five-bar statistics messages per symbol from the bar topics (batch form)."""
    return bar_statistics_from_bars(stored_bars(spark, folder))


def topic_signals(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Statistics and signal stages in one batch over stored bar messages."""
    stats = bar_statistics_from_bars(stored_bars(spark, folder), previous=True)
    signals = with_signals(stats, ["symbol"], "batch_id", threshold)
    return signals.select("symbol", "batch_id", "last_timestamp", "last_close", "statistic", "delta_percentage",
                          "position")


def bar_statistics_job(spark: SparkSession, folder: str, pattern: str = BAR_TOPIC_PATTERN) -> DataFrame:
    """The statistics job as one batch run: decode the bar topics matching
    ``pattern``, quarantine the messages that cannot be decoded, and publish
    one JSON statistics message per five-bar batch of each symbol to a
    statistics topic table keyed by symbol. Returns the published rows. The
    checkpointed streaming form is :func:`tickwise.streaming.jobs.start_bar_statistics_job`."""
    messages = price_topics(spark, folder, pattern)
    out = run_folder(spark, "bar-statistics")
    bars, rejects = msg.split_bar_messages(messages, in_order=True)
    rejects.write.parquet(f"{out}/quarantine")
    stats = bar_statistics_from_bars(bars)
    write_topic_table(stats, f"{out}/statistics", STATS_TOPIC, F.col("symbol"), F.col("value"), order=["symbol", "batch_id"], mode="overwrite")
    published = spark.read.parquet(f"{out}/statistics")
    return published.select(*STAT_OUTPUT, F.col("value").cast("string").alias("value"))


def reject_reasons_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined bar messages counted per topic and reason, with the
    share of the topic's messages they make up: a data-quality view that
    shows which feed breaks and how."""
    classified = msg.classify_bar_messages(price_topics(spark, folder))
    per_topic = classified.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_topic.groupBy("topic").agg(F.sum("messages").alias("topic_messages"))
    rejects = per_topic.filter(F.col("reason").isNotNull()).join(totals, "topic")
    return rejects.select("topic", "reason", "messages",
                          (F.col("messages") / F.col("topic_messages")).alias("share"))


def interval_statistics_from_bars(bars: DataFrame, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Statistics of decoded bars per symbol and interval of send time. Intervals start at whole
    multiples of ``interval_ms`` since 1970 in UTC, whatever the session's time zone."""
    sent = F.unix_millis("timestamp_sent")
    timed = bars.withColumns({"interval_start": F.timestamp_millis(sent - F.pmod(sent, F.lit(int(interval_ms)))),
                              "arrival": F.struct(*msg.ARRIVAL_ORDER)})
    return summarise_bars(timed, ["symbol"], "interval_start", "arrival")


def interval_signals(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Statistics and a signal per symbol and interval of send time. Publishes a statistics message per
    row to a topic table and quarantines the messages that cannot be decoded. The live form is
    :func:`tickwise.streaming.jobs.start_interval_statistics`."""
    out = run_folder(spark, "interval-signals")
    bars, rejects = msg.split_bar_messages(price_topics(spark, folder))
    rejects.write.parquet(f"{out}/quarantine")
    stats = interval_statistics_from_bars(bars, interval_ms)
    ranked = position_within(stats, ["symbol"], [F.col("interval_start")], name="interval_id")
    value = encode_stat_json(*[F.col(c) for c in ("last_timestamp", "mean_high", "mean_low", "mean_open", "mean_close",
                                                  "mean_volume", "last_close")])
    signals = with_signals(ranked, ["symbol"], "interval_id", threshold).withColumn("value", value)
    write_topic_table(signals, f"{out}/statistics", STATS_TOPIC, F.col("symbol"), F.col("value"), order=["interval_start"])
    return spark.read.parquet(f"{out}/statistics").select(
        "symbol", "interval_start", "bar_count", "mean_open", "mean_high", "mean_low", "mean_close", "mean_volume",
        "last_timestamp", "last_close", "statistic", "delta_percentage", "position")


def load_bar_history(spark: SparkSession, table: str, bars: DataFrame) -> DataFrame:
    """Merge decoded bars into the stored history ``table``, which has one bar per symbol and date: the
    one sent last. Pieces may come in any order and more than once. Returns the history."""
    return merge_into(spark, table, bars, ["symbol", "timestamp"], order=msg.ARRIVAL_ORDER)


def build_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """A history with one bar per symbol and date from all bar messages; re-sent and corrected bars
    replace earlier ones. Messages that cannot be decoded are quarantined beside the table."""
    out = run_folder(spark, "bar-history")
    bars, rejects = msg.split_bar_messages(price_topics(spark, folder))
    rejects.write.parquet(f"{out}/quarantine")
    return load_bar_history(spark, f"{out}/history", bars).select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume", "adj_close", "timestamp_sent", "topic",
        "partition", "offset")


def signals_changed_by_bad_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly signals that repeated, corrected or unreadable bars have turned, beside the signal of the clean bars.

    Clean bars have a number in every field and are the last one sent for their symbol and date."""
    classified = store(msg.classify_bar_messages(price_topics(spark, folder)).where("reason IS NULL").select(
        F.struct(F.col("timestamp").alias("timestamp_sent"), "topic", "partition", "offset").alias("sent"),
        F.col("key").cast("string").alias("symbol"), F.col("bar_timestamp").alias("timestamp"),
        "open", "high", "low", "close", "volume", "adj_close", (F.size("zero_fields") > 0).alias("unread")), "accepted-bars")
    clean = latest_rows(classified.where("NOT unread"), ["symbol", "timestamp"], ["sent"])

    def weekly(bars: DataFrame, name: str) -> DataFrame:
        signals = calendar_signals(weekly_statistics_from_history(bars, "sent"), "week_start", DEFAULT_THRESHOLD)
        return signals.select("symbol", "week_start", F.col("bar_count").alias(f"{name}_bars"),
                              F.col("delta_percentage").alias(f"{name}_delta"), F.col("position").alias(f"{name}_position"))

    both = weekly(classified, "raw").join(weekly(clean, "clean"), ["symbol", "week_start"], "left")
    turned = both.where(~F.col("raw_position").eqNullSafe(F.col("clean_position")))
    return turned.select("symbol", "week_start", "raw_bars", F.coalesce("clean_bars", F.lit(0)).alias("clean_bars"),
                         "raw_delta", "clean_delta", "raw_position", "clean_position")
