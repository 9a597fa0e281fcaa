"""Queries over statistics messages (``stat_messages``): the signal stage.

Each statistics message is one rollup by default. A symbol's messages are
ordered by send time, then partition and offset; redelivered messages count
again, as they would for a consumer that reads them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.signal import DEFAULT_THRESHOLD
from tickwise.operators.batches import BATCHES_PER_ROLLUP, roll_up
from tickwise.operators.merge import merge_into
from tickwise.operators.ordering import attach_previous, position_within, store_in_order
from tickwise.operators.signals import with_signal_line, with_signals, with_statistic
from tickwise.session import read_table, run_folder, store
from tickwise.sources import messages as msg
from tickwise.sources.topics import STATS_TOPIC, subscribe_topic

STAT_ORDER = ["timestamp_sent", "partition", "offset"]
SIGNAL_OUTPUT = ["last_timestamp", "last_close", "statistic", "delta_percentage", "position"]


def stat_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stat_messages")


def stats_topic(spark: SparkSession, folder: str, topic: str = STATS_TOPIC) -> DataFrame:
    return subscribe_topic(stat_messages(spark, folder), topic)


def subscribe_stats_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the statistics topic, by exact name, nothing else filtered."""
    return stats_topic(spark, folder).select("partition", "offset", F.col("key").cast("string").alias("symbol"),
                                             F.col("value").cast("string").alias("value"), "timestamp")


def decode_stat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed statistics rows from the statistics topic."""
    return msg.decode_stat_messages(stats_topic(spark, folder))


def stored_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded statistics rows written once to the shared folder in ranges of their
    arrival, for the steps that order them (which read their input twice)."""
    return store_in_order(stats_topic(spark, folder), msg.STAT_MESSAGE_ORDER, msg.decode_stat_messages, "decoded-statistics")


def reject_stat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics messages that cannot be decoded, with the reason."""
    return msg.reject_stat_messages(stats_topic(spark, folder))


def aggregated_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """The volume-scaled price statistic of every statistics message."""
    return with_statistic(decode_stat_messages(spark, folder)).select("partition", "offset", "symbol", "statistic")


def ranked_statistics(stats: DataFrame, keys: list[str] | None = None, name: str = "rollup_id") -> DataFrame:
    """Decoded statistics with their 0-based rank per key in message order."""
    keys = ["symbol"] if keys is None else keys
    return position_within(stats, keys, [F.col(c) for c in STAT_ORDER], name=name)


def signals_from_statistics(stats: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The signal stage with one message per rollup: statistic, previous, delta,
    position and the output line, per symbol and rollup."""
    ranked = ranked_statistics(stats)
    signals = with_signal_line(with_signals(ranked, ["symbol"], "rollup_id", threshold))
    return signals.select("symbol", "rollup_id", *SIGNAL_OUTPUT, "line")


def previous_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """Every statistics message with the statistic of the symbol's preceding one."""
    ranked = with_statistic(ranked_statistics(stored_statistics(spark, folder)))
    return attach_previous(ranked, ["symbol"], "rollup_id", "statistic").select(
        "symbol", "rollup_id", "statistic", "previous")


def delta_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """The change of the statistic scaled by the current mean volume."""
    signals = with_signals(ranked_statistics(stored_statistics(spark, folder)), ["symbol"], "rollup_id")
    return signals.select("symbol", "rollup_id", "mean_volume", "delta_percentage")


def signal_job(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The signal stage as a batch job: statistics messages of the topic that
    cannot be decoded are quarantined, the signals are stored, and their
    output lines are written as a text folder. Returns the stored signals.
    The checkpointed streaming form is :func:`tickwise.streaming.jobs.start_signal_job`."""
    out = run_folder(spark, "signal-job")
    stats, rejects = msg.split_stat_messages(stats_topic(spark, folder), in_order=True)
    rejects.write.parquet(f"{out}/quarantine")
    signals_from_statistics(stats, threshold).write.parquet(f"{out}/signals")
    stored = spark.read.parquet(f"{out}/signals")
    write_signal_lines_to(stored, f"{out}/lines")
    return stored


def format_signal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every signal as its comma-separated output line."""
    return signals_from_statistics(stored_statistics(spark, folder)).select("symbol", "rollup_id", "line")


def write_signal_lines_to(signals: DataFrame, path: str) -> None:
    """Write the signal lines as a text folder, one line per signal, replacing
    what the folder held."""
    signals.select("line").write.mode("overwrite").text(path)


def write_signal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the signal lines to a text folder and return what was written."""
    signals = store(format_signal_lines(spark, folder), "signals")
    target = run_folder(spark, "signal-lines")
    write_signal_lines_to(signals, target)
    return signals


def rollup_statistics_from(stats: DataFrame, per_rollup: int = BATCHES_PER_ROLLUP,
                           previous: bool = False) -> DataFrame:
    """Consecutive statistics messages of a symbol rolled up ``per_rollup`` at
    a time, averaged unweighted; with ``previous``, also the statistic of the
    rollup before."""
    ranked = ranked_statistics(stats, name="position").withColumn(
        "rollup_id", F.call_function("div", F.col("position"), F.lit(int(per_rollup))))
    rolled = roll_up(ranked, ["symbol"], "rollup_id", "position", "message_count", previous=previous)
    return rolled.select("symbol", "rollup_id", "message_count", "mean_open", "mean_high", "mean_low", "mean_close",
                         "mean_volume", "last_timestamp", "last_close", *(["previous"] if previous else []))


def rollup_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics messages rolled up four at a time per symbol."""
    return rollup_statistics_from(stored_statistics(spark, folder))


def rollup_signal_job(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Signals from statistics messages rolled up four at a time per symbol."""
    rolled = rollup_statistics_from(stored_statistics(spark, folder), previous=True)
    signals = with_signals(rolled, ["symbol"], "rollup_id", threshold)
    return signals.select("symbol", "rollup_id", *SIGNAL_OUTPUT)


def single_state_signals(spark: SparkSession, folder: str, label: str = "all",
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One running state across every message of the topic, keys ignored,
    each line labelled with the caller's symbol: the single-reader form."""
    ranked = ranked_statistics(stored_statistics(spark, folder), keys=[], name="seq_no")
    signals = with_signals(ranked, [], "seq_no", threshold)
    return signals.select("seq_no", F.lit(label).alias("symbol"), *SIGNAL_OUTPUT)


def upsert_signals(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Merge the signals into a table keyed by symbol and rollup,
    ``runs`` times (a re-delivered run must leave the table unchanged), and
    return the table."""
    table = run_folder(spark, "signals-table")
    current = None
    for _ in range(runs):
        updates = signals_from_statistics(stored_statistics(spark, folder)).select("symbol", "rollup_id",
                                                                                    *SIGNAL_OUTPUT)
        current = merge_into(spark, table, updates, ["symbol", "rollup_id"])
    return current
