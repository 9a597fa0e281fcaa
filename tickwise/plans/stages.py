"""The three stages as separate programs that meet only in topics.

Each stage takes the messages that the one before published, as a DataFrame in topic layout, and
publishes its own to a topic table, or to a live broker when ``bootstrap_servers`` is given. A stage
can therefore run long after the one before, and on another cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.functions.signal import DEFAULT_THRESHOLD
from tickwise.operators.batches import BARS_PER_BATCH
from tickwise.plans.files import lines
from tickwise.plans.messages import bar_statistics_from_bars
from tickwise.plans.statistics import SIGNAL_OUTPUT, signals_from_statistics, write_signal_lines_to
from tickwise.session import run_folder
from tickwise.sources import messages as msg
from tickwise.sources.price_files import bar_messages_from_lines, reject_lines
from tickwise.sources.topics import (
    BAR_TOPIC_PATTERN,
    STATS_TOPIC,
    publish,
    subscribe_pattern,
    subscribe_topic,
)


def publish_bars(price_lines: DataFrame, out: str, topic: str = BAR_TOPIC_PATTERN,
                 bootstrap_servers: str | None = None) -> None:
    """First stage: a bar message for every kept line, in the order of files and lines. The topic table
    is ``<out>/topic``; rejected lines go to ``<out>/quarantine``."""
    reject_lines(price_lines).write.parquet(f"{out}/quarantine")
    publish(bar_messages_from_lines(price_lines), f"{out}/topic", topic, ["file_path", "line_no"], bootstrap_servers)


def publish_statistics(messages: DataFrame, out: str, pattern: str = BAR_TOPIC_PATTERN, topic: str = STATS_TOPIC,
                       size: int = BARS_PER_BATCH, bootstrap_servers: str | None = None) -> None:
    """Second stage: a statistics message for every ``size`` bars of a symbol, a short last batch too."""
    bars, rejects = msg.split_bar_messages(subscribe_pattern(messages, pattern))
    rejects.write.parquet(f"{out}/quarantine")
    publish(bar_statistics_from_bars(bars, size), f"{out}/topic", topic, ["batch_id"], bootstrap_servers)


def write_signals(messages: DataFrame, out: str, topic: str = STATS_TOPIC,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Third stage: a signal for every statistics message, stored in ``<out>/signals`` and as text lines
    in ``<out>/lines``. Returns the stored signals."""
    stats, rejects = msg.split_stat_messages(subscribe_topic(messages, topic))
    rejects.write.parquet(f"{out}/quarantine")
    signals_from_statistics(stats, threshold).write.parquet(f"{out}/signals")
    stored = messages.sparkSession.read.parquet(f"{out}/signals")
    write_signal_lines_to(stored, f"{out}/lines")
    return stored


def linked_topic_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Price files to signals through a bar topic and a statistics topic."""
    out = run_folder(spark, "linked-stages")
    publish_bars(lines(spark, folder), f"{out}/bars")
    publish_statistics(spark.read.parquet(f"{out}/bars/topic"), f"{out}/statistics")
    signals = write_signals(spark.read.parquet(f"{out}/statistics/topic"), f"{out}/signals")
    return signals.select("symbol", "rollup_id", *SIGNAL_OUTPUT)
