"""Checkpointed streaming jobs.

Every job takes its source as a streaming DataFrame or a folder, a target
folder and a checkpoint folder. Offsets and keyed state live in the
checkpoint, so a stopped job restarts where it left off: nothing read before
the stop is read again and nothing is skipped. Sinks are exactly-once: the
Parquet file sink commits through its own log, and ``foreachBatch`` writers
replace the folder of their epoch, so a replayed epoch leaves the same files.

The pace of a job is set by its source (``maxFilesPerTrigger`` on folders,
``maxOffsetsPerTrigger`` on Kafka, see :mod:`tickwise.sources.topics`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwise.functions.codec import encode_stat_json
from tickwise.functions.lines import calendar_date
from tickwise.functions.numbers import exact_mean, truncated_mean
from tickwise.functions.signal import DEFAULT_THRESHOLD, classify_position, delta_percentage, signal_line
from tickwise.operators.batches import BARS_PER_BATCH, PRICE_SCALE, summarise_bars
from tickwise.operators.merge import latest_rows
from tickwise.plans.history import four_week_rollups_from_weeks, four_week_window
from tickwise.plans.messages import INTERVAL_MS
from tickwise.sources import messages as msg
from tickwise.session import path_has_files
from tickwise.sources.history import kept_bars, rejected_bars
from tickwise.sources.price_files import bar_messages_from_lines, parse_lines, reject_lines, source_path
from tickwise.sources.topics import (
    BAR_TOPIC_PATTERN,
    STATS_TOPIC,
    publish,
    subscribe_pattern,
    subscribe_topic,
)
from tickwise.streaming.state import (
    BATCH_STATS_SCHEMA,
    OPEN_BATCH_STATE,
    PREVIOUS_OF_SYMBOLS_STATE,
    PREVIOUS_STATE,
    STATISTIC_SCHEMA,
    delta_signaller,
    five_bar_batcher,
    poll_roller,
)

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# A cluster that has just started may not know all its cores yet.
LEAST_PARTITIONS = 4
# Symbols share their state in this many groups, since each group that a trigger touches costs some
# milliseconds, however few rows it has. Checkpoints depend on the number.
SYMBOL_GROUPS = 512
# A replay is paced by its rows, so its triggers have few of them.
REPLAY_GROUPS = 16
STAT_ORDER = ["timestamp_sent", "partition", "offset"]
# Columns of the signal tables the signal jobs write.
SIGNAL_TABLE_SCHEMA = T.StructType(STATISTIC_SCHEMA.fields + [
    T.StructField("delta_percentage", T.DoubleType()),
    T.StructField("position", T.StringType()),
    T.StructField("line", T.StringType()),
])


def start_query(session: SparkSession, writer: DataStreamWriter, available_now: bool, interval: str | None = None,
                tasks: int | None = None) -> StreamingQuery:
    """Start a query that stops after what is there now, or runs on: once per ``interval``
    (such as ``"5 seconds"``) or, without one, as fast as it can.

    Every trigger runs a task and saves a file for each partition of the keyed state, however few rows it
    brings. So a new query gets about as many of them as the cluster has cores, or ``tasks`` if its triggers need fewer; a restarted one keeps those of its checkpoint."""
    before = session.conf.get(PARTITIONS_SETTING)
    enough = min(tasks or int(before), max(LEAST_PARTITIONS, session.sparkContext.defaultParallelism))
    session.conf.set(PARTITIONS_SETTING, str(min(int(before), enough)))
    try:  # a query takes over the settings that hold when it starts
        if available_now:
            return writer.trigger(availableNow=True).start()
        return (writer.trigger(processingTime=interval) if interval else writer).start()
    finally:
        session.conf.set(PARTITIONS_SETTING, before)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow``; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def read_epoch_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """All epochs written by an epoch-folder sink (empty when none was)."""
    if path_has_files(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- statistics

def _symbol_group(groups: int) -> Column:
    """The group of symbols, one of ``groups``, in whose state a row's symbol is kept."""
    return F.pmod(F.xxhash64("symbol"), F.lit(int(groups))).alias("symbol_group")


def five_bar_statistics(bars: DataFrame, order: list[str], size: int = BARS_PER_BATCH, groups: int = SYMBOL_GROUPS) -> DataFrame:
    """Streaming statistics of every ``size`` bars of a symbol in ``order``; the open batches of each of ``groups``
    groups of symbols are held in state until they are complete."""
    columns = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "adj_close"]
    return bars.select(_symbol_group(groups), *columns, *[c for c in order if c not in columns]).groupBy("symbol_group").applyInPandasWithState(
        five_bar_batcher(order, size), BATCH_STATS_SCHEMA, OPEN_BATCH_STATE, "append", "NoTimeout")


def bar_statistics_stream(messages: DataFrame, pattern: str = BAR_TOPIC_PATTERN,
                          size: int = BARS_PER_BATCH) -> DataFrame:
    """Streaming five-bar statistics per symbol from bar messages: decoded
    bars in arrival order, the open batch of each symbol held in state until
    it is complete, and the JSON statistics message as ``value``."""
    bars = msg.decode_bar_messages(subscribe_pattern(messages, pattern))
    stats = five_bar_statistics(bars, msg.ARRIVAL_ORDER, size)
    value = encode_stat_json(F.col("last_timestamp"), F.col("mean_high"), F.col("mean_low"), F.col("mean_open"),
                             F.col("mean_close"), F.col("mean_volume"), F.col("last_close"))
    return stats.withColumn("value", value)


def start_bar_statistics_job(spark: SparkSession, messages: DataFrame, stats_table: str, quarantine: str,
                             checkpoint: str, pattern: str = BAR_TOPIC_PATTERN, size: int = BARS_PER_BATCH,
                             available_now: bool = True, interval: str | None = None,
                             bootstrap_servers: str | None = None) -> list[StreamingQuery]:
    """Start the statistics job: one query writes a statistics message per
    complete batch to ``stats_table`` (or to a live topic, see :func:`tickwise.sources.topics.publish`), another quarantines the bar messages
    that cannot be decoded. Each has its own checkpoint."""
    stats = bar_statistics_stream(messages, pattern, size)

    def write(batch: DataFrame, epoch: int) -> None:
        publish(batch, stats_table, STATS_TOPIC, ["symbol", "batch_id"], bootstrap_servers, epoch)

    stats_writer = (stats.writeStream.foreachBatch(write)
                    .option("checkpointLocation", os.path.join(checkpoint, "statistics")).outputMode("append"))
    rejects = msg.reject_bar_messages(subscribe_pattern(messages, pattern))
    rejects_writer = (rejects.writeStream.format("parquet").option("path", quarantine)
                      .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).outputMode("append"))
    return [start_query(spark, stats_writer, available_now, interval), start_query(spark, rejects_writer, available_now, interval)]


def start_interval_statistics(messages: DataFrame, stats_table: str, quarantine: str, checkpoint: str,
                              interval_ms: int = INTERVAL_MS, lateness: str = "1 minute", pattern: str = BAR_TOPIC_PATTERN,
                              available_now: bool = True, bootstrap_servers: str | None = None) -> list[StreamingQuery]:
    """Statistics per symbol and interval of send time, published once per interval to ``stats_table`` or a live topic.

    The live form of :func:`tickwise.plans.messages.interval_signals`, with the same values. An interval
    is published when a message is sent more than ``lateness`` after its end, so the last ones stay open;
    messages that arrive later than that are left out. A second query quarantines undecodable messages.
    """
    chosen, length = subscribe_pattern(messages, pattern), f"{int(interval_ms)} milliseconds"
    bars = msg.decode_bar_messages(chosen).withWatermark("timestamp_sent", lateness).withColumns(
        {"interval": F.window("timestamp_sent", length), "arrival": F.struct(*msg.ARRIVAL_ORDER)})
    stats = summarise_bars(bars, ["symbol"], "interval", "arrival").withColumn("interval_start", F.col("interval.start")).drop("interval")
    value = encode_stat_json(F.col("last_timestamp"), F.col("mean_high"), F.col("mean_low"), F.col("mean_open"),
                             F.col("mean_close"), F.col("mean_volume"), F.col("last_close"))

    def write(batch: DataFrame, epoch: int) -> None:
        publish(batch, stats_table, STATS_TOPIC, ["symbol", "interval_start"], bootstrap_servers, epoch)

    stats_writer = (stats.withColumn("value", value).writeStream.foreachBatch(write)
                    .option("checkpointLocation", os.path.join(checkpoint, "interval-statistics")).outputMode("append"))
    rejects_writer = (msg.reject_bar_messages(chosen).writeStream.format("parquet").option("path", quarantine)
                      .option("checkpointLocation", os.path.join(checkpoint, "interval-quarantine")).outputMode("append"))
    return [start_query(messages.sparkSession, stats_writer, available_now, length), start_query(messages.sparkSession, rejects_writer, available_now, length)]


# ---------------------------------------------------------------- signals

def signal_stream(stats: DataFrame, order: list[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Streaming signals: each statistics row in ``order`` per symbol gets the
    symbol's previous statistic from keyed state (0 for its first), its
    change, a position and the output line."""
    columns = ["symbol", "last_timestamp", "last_close", "mean_volume", "mean_high", "mean_low", "mean_open",
               "mean_close", *[c for c in order if c != "symbol"]]
    paired = stats.select(_symbol_group(SYMBOL_GROUPS), *columns).groupBy("symbol_group").applyInPandasWithState(
        delta_signaller(order), STATISTIC_SCHEMA, PREVIOUS_OF_SYMBOLS_STATE, "append", "NoTimeout")
    return signals_from_pairs(paired, threshold)


def signals_from_pairs(paired: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Change, position and output line of rows that carry their statistic
    and the previous one, with the same Column formulas as the batch plans."""
    delta = delta_percentage(F.col("statistic"), F.col("previous"), F.col("mean_volume"))
    signals = paired.withColumn("delta_percentage", delta).withColumn(
        "position", classify_position(F.col("delta_percentage"), threshold))
    return signals.withColumn("line", signal_line(F.col("last_timestamp"), F.col("symbol"), F.col("last_close"),
                                                  F.col("delta_percentage"), F.col("position")))


def start_signal_job(spark: SparkSession, stats: DataFrame, signals_table: str, lines_folder: str,
                     checkpoint: str, order: list[str], threshold: float = DEFAULT_THRESHOLD,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start the signal job: per trigger, the new signals go to
    ``signals_table`` and their lines to ``lines_folder`` as text, one folder
    per epoch so a replayed epoch replaces its own output."""
    signals = signal_stream(stats, order, threshold)

    def write(batch: DataFrame, epoch: int) -> None:
        target = os.path.join(signals_table, f"epoch={epoch}")
        batch.write.mode("overwrite").parquet(target)
        # The lines come from what was written, so the stateful step runs once per epoch.
        written = batch.sparkSession.read.parquet(target)
        written.select("line").write.mode("overwrite").text(os.path.join(lines_folder, f"epoch={epoch}"))

    writer = (signals.writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(checkpoint, "signals")).outputMode("append"))
    return start_query(spark, writer, available_now, interval)


def decoded_statistics_stream(messages: DataFrame, topic: str = STATS_TOPIC) -> DataFrame:
    """Typed statistics rows from a stream of statistics messages of one topic."""
    return msg.decode_stat_messages(subscribe_topic(messages, topic))


def poll_rollup_stream(stats: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One rollup per symbol per trigger: whatever statistics rows a trigger
    brings for a symbol are averaged unweighted and signalled against the
    symbol's previous rollup, as a polling reader does per poll."""
    columns = ["symbol", "last_timestamp", "last_close", "mean_volume", "mean_high", "mean_low", "mean_open",
               "mean_close", *STAT_ORDER]
    paired = stats.select(*columns).groupBy("symbol").applyInPandasWithState(
        poll_roller(STAT_ORDER), STATISTIC_SCHEMA, PREVIOUS_STATE, "append", "NoTimeout")
    return signals_from_pairs(paired, threshold)


# ---------------------------------------------------------------- ingest and replay

def read_landing_stream(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    """Stream whole price files from a landing folder laid out as
    ``file_path=<original path>/<file>``, at most ``files_per_trigger`` files
    per trigger, as ``file_path, line_no, line``."""
    files = (spark.readStream.schema("value string, file_path string")
             .option("maxFilesPerTrigger", int(files_per_trigger)).text(landing, wholetext=True))
    body = F.regexp_replace(F.col("value"), r"(\r\n|\r|\n)\z", "")
    lines = files.filter(F.col("value") != "").select(
        "file_path", F.posexplode(F.split(body, r"\r\n|\r|\n", -1)).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_price_folder_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of ordinary CSV files in ``folder`` as ``file_path, part_start, line``. Large
    files are read in several parts, each from ``part_start`` on."""
    reader = spark.readStream.option("maxFilesPerTrigger", int(files_per_trigger)) if files_per_trigger else spark.readStream
    return reader.text(folder).select(source_path().alias("file_path"),
                                      F.col("_metadata.file_block_start").alias("part_start"), F.col("value").alias("line"))


def start_ingest(lines: DataFrame, topic_table: str, quarantine: str, checkpoint: str, topic: str = BAR_TOPIC_PATTERN,
                 available_now: bool = True, interval: str | None = None, bootstrap_servers: str | None = None) -> StreamingQuery:
    """Publish a stream of price file lines to a bar topic table or a live topic. Per trigger, kept lines become keyed
    JSON bar messages in line order within each file, and rejected lines, if any, go to the quarantine; both
    land in the epoch's own folder, so a replayed epoch replaces its own output.

    Lines without a ``line_no`` get their place in the file instead: its part, then the row there."""
    def write(batch: DataFrame, epoch: int) -> None:
        if "line_no" not in batch.columns:
            batch = batch.withColumn("line_no", F.struct("part_start", F.monotonically_increasing_id().alias("row")))
        messages = bar_messages_from_lines(batch)
        publish(messages, topic_table, topic, ["file_path", "line_no"], bootstrap_servers, epoch)
        rejects = reject_lines(batch)
        if epoch == 0 or not rejects.isEmpty():  # the first one makes the table, even without rows
            rejects.write.mode("overwrite").parquet(os.path.join(quarantine, f"epoch={epoch}"))

    writer = (lines.writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(checkpoint, "ingest")).outputMode("append"))
    return start_query(lines.sparkSession, writer, available_now, interval)


def start_paced_ingest(spark: SparkSession, landing: str, topic_table: str, quarantine: str, checkpoint: str,
                       files_per_trigger: int, topic: str = BAR_TOPIC_PATTERN,
                       available_now: bool = True) -> StreamingQuery:
    """Stream price files of a landing folder (see :func:`read_landing_stream`) into the bar topic
    table at a bounded number of files per trigger."""
    return start_ingest(read_landing_stream(spark, landing, files_per_trigger), topic_table, quarantine, checkpoint,
                        topic, available_now)


def history_statistics_stream(history: DataFrame, size: int = BARS_PER_BATCH) -> DataFrame:
    """Streaming five-bar statistics of stored bars replayed in seq order."""
    return five_bar_statistics(kept_bars(history), ["seq"], size, REPLAY_GROUPS)


def start_history_replay(spark: SparkSession, history: DataFrame, stats_table: str, checkpoint: str,
                         size: int = BARS_PER_BATCH, available_now: bool = True, tasks: int | None = None) -> StreamingQuery:
    """Replay stored bars (paced by the source) and write the five-bar
    statistics of every completed batch; open batches wait in state. ``tasks`` as in :func:`start_query`."""
    writer = (history_statistics_stream(history, size).writeStream.format("parquet").option("path", stats_table)
              .option("checkpointLocation", os.path.join(checkpoint, "replay")).outputMode("append"))
    return start_query(spark, writer, available_now, tasks=tasks)


def weekly_statistics_stream(history: DataFrame, lateness: str | None = "14 days", tasks: int | None = None) -> DataFrame:
    """Weekly statistics per symbol on a stream of stored bars, in event time
    (the bar date). The watermark trails the latest bar date by
    ``lateness``: a week is emitted once the watermark passes its end, and a
    bar older than the watermark is dropped. Without ``lateness`` no bar is too late, and
    the state keeps a row for every week.

    ``tasks`` is the number of tasks that a trigger's bars need. A watermark hides how its input is divided, so a
    trigger of one task is shuffled all the same unless its bars are brought together after it."""
    # Midnight in UTC, so that weeks start on Monday in every session time zone.
    dated = kept_bars(history).withColumn(
        "event_time", F.timestamp_seconds(F.unix_date(calendar_date(F.col("timestamp"))) * F.lit(86400).cast("long")))
    dated = dated.filter(F.col("event_time").isNotNull())
    dated = dated.withWatermark("event_time", lateness) if lateness else dated
    weekly = ((dated.coalesce(tasks) if tasks else dated)
              .groupBy("symbol", F.window("event_time", "7 days", startTime="4 days").alias("week"))
              .agg(F.count(F.lit(1)).alias("bar_count"),
                   exact_mean(F.col("open"), PRICE_SCALE).alias("mean_open"),
                   exact_mean(F.col("high"), PRICE_SCALE).alias("mean_high"),
                   exact_mean(F.col("low"), PRICE_SCALE).alias("mean_low"),
                   exact_mean(F.col("close"), PRICE_SCALE).alias("mean_close"),
                   truncated_mean(F.col("volume")).alias("mean_volume"),
                   F.max_by("timestamp", "seq").alias("last_timestamp"),
                   F.max_by("adj_close", "seq").alias("last_close")))
    start = F.date_from_unix_date((F.unix_seconds("week.start") / 86400).cast("int"))
    return weekly.select("symbol", start.alias("week_start"), "bar_count", "mean_open",
                         "mean_high", "mean_low", "mean_close", "mean_volume", "last_timestamp", "last_close")


def start_live_rollups(history: DataFrame, table: str, quarantine: str, checkpoint: str, threshold: float = DEFAULT_THRESHOLD,
                       available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
    """Keep the four-week rollups of every symbol, with their signals, up to date while stored bars stream in.

    The statistics of each week are kept in state, so a late bar changes its week at any time. Per trigger, the
    weeks that changed are added to ``<table>/weeks``, and the rollups from their windows on to
    ``<table>/rollups``; :func:`read_live_rollups` gives the current row of each. A replayed trigger replaces its own rows.
    A second query quarantines bars that lack a value."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark, weeks = batch.sparkSession, f"{table}/weeks"
        batch.write.mode("overwrite").parquet(f"{weeks}/epoch={epoch}")
        changed = spark.read.parquet(f"{weeks}/epoch={epoch}")
        since = changed.groupBy("symbol").agg(F.min(four_week_window(F.col("week_start"))).alias("since"))
        current = _newest(spark.read.parquet(weeks).where(F.col("epoch") <= epoch).join(since.select("symbol"), "symbol", "left_semi"), "week_start")
        rollups = four_week_rollups_from_weeks(current, threshold).join(since, "symbol").where(F.col("window_start") >= F.col("since"))
        rollups.drop("since").write.mode("overwrite").parquet(f"{table}/rollups/epoch={epoch}")

    weekly = weekly_statistics_stream(history, lateness=None)
    rollups_writer = (weekly.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(checkpoint, "rollups"))
                      .outputMode("update"))
    rejects_writer = (rejected_bars(history).writeStream.format("parquet").option("path", quarantine)
                      .option("checkpointLocation", os.path.join(checkpoint, "rollup-quarantine")).outputMode("append"))
    return [start_query(history.sparkSession, rollups_writer, available_now, interval), start_query(history.sparkSession, rejects_writer, available_now, interval)]


def _newest(rows: DataFrame, period: str) -> DataFrame:
    """The row of the last epoch for each symbol and ``period``."""
    return latest_rows(rows, ["symbol", period], ["epoch"]).drop("epoch")


def read_live_rollups(spark: SparkSession, table: str) -> DataFrame:
    """The current rollup of each symbol and window that :func:`start_live_rollups` has written."""
    return _newest(spark.read.parquet(f"{table}/rollups"), "window_start")


def start_per_trigger_statistics(spark: SparkSession, bars: DataFrame, table: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Statistics per symbol over whatever decoded bars each trigger brings,
    interval-based batches, numbered by epoch."""
    def write(batch: DataFrame, epoch: int) -> None:
        bars = batch.withColumns({"trigger_id": F.lit(epoch).cast("bigint"), "arrival": F.struct(*msg.ARRIVAL_ORDER)})
        stats = summarise_bars(bars, ["symbol"], "trigger_id", "arrival")
        stats.write.mode("overwrite").parquet(os.path.join(table, f"epoch={epoch}"))

    writer = (bars.writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(checkpoint, "per-trigger")).outputMode("append"))
    return start_query(spark, writer, available_now)


def file_statistics_stream(lines: DataFrame, size: int = BARS_PER_BATCH) -> DataFrame:
    """Streaming five-bar statistics per symbol from price file lines: kept
    lines parsed into bars, ordered by date text then line number, the open
    batch of each symbol held in state. A file arrives whole in one trigger,
    so its bars are ordered as in the batch plan."""
    bars = parse_lines(lines)
    return five_bar_statistics(bars, ["timestamp", "line_no"], size)


def start_file_statistics_job(spark: SparkSession, lines: DataFrame, stats_table: str, quarantine: str,
                              checkpoint: str, size: int = BARS_PER_BATCH,
                              available_now: bool = True) -> list[StreamingQuery]:
    """Start the file statistics job: one query writes the statistics of every
    completed batch, another quarantines the lines that cannot form a bar."""
    stats_writer = (file_statistics_stream(lines, size).writeStream.format("parquet").option("path", stats_table)
                    .option("checkpointLocation", os.path.join(checkpoint, "file-statistics")).outputMode("append"))
    rejects_writer = (reject_lines(lines).writeStream.format("parquet").option("path", quarantine)
                      .option("checkpointLocation", os.path.join(checkpoint, "file-quarantine")).outputMode("append"))
    return [start_query(spark, stats_writer, available_now), start_query(spark, rejects_writer, available_now)]
