"""Queries over stored daily bars (``bar_history``).

Each public function takes ``(spark, folder)`` and returns a DataFrame; the
``*_from_*`` functions take DataFrames so jobs can chain them. Batches are the
repeatable form of interval micro-batches: every five stored bars of a
symbol in arrival (``seq``) order, a short last batch kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codec import encode_stat_json, encode_typed_bar_json
from tickwise.functions.lines import calendar_date
from tickwise.functions.signal import BUY, DEFAULT_THRESHOLD, HOLD, POSITIONS, SELL, classify_position
from tickwise.operators.batches import (
    BARS_PER_BATCH,
    BATCHES_PER_ROLLUP,
    assign_batches,
    roll_up,
    summarise_bars,
    week_start,
)
from tickwise.operators.merge import merge_into
from tickwise.operators.ordering import attach_previous, max_before, position_within
from tickwise.operators.signals import with_signals
from tickwise.session import read_table, run_folder, store
from tickwise.sources.history import history_chunk, kept_bars, rejected_bars
from tickwise.sources.price_files import fits_price_file, price_file_lines, write_price_files
from tickwise.sources.topics import BAR_TOPIC_PATTERN, STATS_TOPIC, write_topic_table

BATCH_STAT_COLUMNS = ["symbol", "batch_id", "bar_count", "mean_open", "mean_high", "mean_low", "mean_close",
                      "mean_volume", "last_timestamp", "last_close"]
SIGNAL_OUTPUT = ["last_timestamp", "last_close", "mean_volume", "statistic", "delta_percentage", "position"]
# Thresholds compared by the threshold sweep.
SWEEP_THRESHOLDS = [0.0, 0.005, 0.01, 0.02, 0.05, 0.1]
# Quantiles reported for the signal delta.
DELTA_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Fixed four-week windows start on this Monday or a multiple of 28 days from it.
WINDOW_ORIGIN = "1970-01-05"
WINDOW_DAYS = 28


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_history")


# ---------------------------------------------------------------- batches

def batched_history(bars: DataFrame, size: int = BARS_PER_BATCH, chunk_width: int | None = None) -> DataFrame:
    """Kept bars with ``position`` (0-based, seq order, per symbol) and ``batch_id``."""
    chunk = history_chunk() if chunk_width is None else history_chunk(chunk_width)
    return assign_batches(kept_bars(bars), ["symbol"], [F.col("seq")], chunk, size)


def batch_statistics_from_history(bars: DataFrame, size: int = BARS_PER_BATCH,
                                  chunk_width: int | None = None, previous: bool = False) -> DataFrame:
    """Per symbol and batch: bar count, mean prices, truncated mean volume, and
    the date and adjusted close of the last-arrived bar (with ``previous``,
    also the statistic of the batch before)."""
    batched = batched_history(bars, size, chunk_width)
    stats = summarise_bars(batched, ["symbol"], "batch_id", "position", previous=previous)
    return stats.select(*BATCH_STAT_COLUMNS, *(["previous"] if previous else []))


def price_signals_from_history(bars: DataFrame, size: int = BARS_PER_BATCH,
                               threshold: float = DEFAULT_THRESHOLD, chunk_width: int | None = None) -> DataFrame:
    """Per symbol and batch: the statistic, its change from the previous batch
    and the buy / sell / hold position."""
    stats = batch_statistics_from_history(bars, size, chunk_width, previous=True)
    return with_signals(stats, ["symbol"], "batch_id", threshold).select("symbol", "batch_id", *SIGNAL_OUTPUT)


def batch_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Five-bar batch statistics of every symbol's stored history."""
    return batch_statistics_from_history(history(spark, folder))


def price_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Five-bar signals at threshold 0.01 from stored history; bars lacking a
    price or the volume are quarantined beside the run."""
    bars = history(spark, folder)
    rejected_bars(bars).write.mode("overwrite").parquet(run_folder(spark, "history-quarantine"))
    return price_signals_from_history(bars)


def history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars that cannot be summarised (a required value is null)."""
    return rejected_bars(history(spark, folder))


def row_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept stored bar with its five-bar batch number."""
    return batched_history(history(spark, folder)).select("symbol", "seq", "timestamp", "batch_id")


def batch_count(spark: SparkSession, folder: str) -> DataFrame:
    """Bars in every five-bar batch."""
    return batch_statistics(spark, folder).select("symbol", "batch_id", "bar_count")


def batch_mean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean open, high, low and (raw) close of every five-bar batch."""
    return batch_statistics(spark, folder).select("symbol", "batch_id", "mean_open", "mean_high", "mean_low",
                                                  "mean_close")


def batch_mean_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean volume of every five-bar batch."""
    return batch_statistics(spark, folder).select("symbol", "batch_id", "mean_volume")


def batch_last_values(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest seq, and the date and adjusted close of that bar, per batch."""
    batched = batched_history(history(spark, folder))
    return batched.groupBy("symbol", "batch_id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by("timestamp", "position").alias("last_timestamp"),
        F.max_by("adj_close", "position").alias("last_close"),
    )


# ---------------------------------------------------------------- signals

def classify_position_report(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """The deltas of the five-bar signals classified at a caller's threshold."""
    signals = price_signals_from_history(history(spark, folder))
    return signals.select("symbol", "batch_id", "delta_percentage",
                          classify_position(F.col("delta_percentage"), threshold).alias("position"))


def daily_signals(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Signals with one bar per batch: every kept bar gets a position."""
    ranked = position_within(kept_bars(history(spark, folder)), ["symbol"], [F.col("seq")], history_chunk(),
                             "batch_id")
    stats = ranked.select(
        "symbol", "batch_id",
        F.col("timestamp").alias("last_timestamp"),
        F.col("adj_close").alias("last_close"),
        F.col("volume").alias("mean_volume"),
        F.col("open").alias("mean_open"), F.col("high").alias("mean_high"),
        F.col("low").alias("mean_low"), F.col("close").alias("mean_close"),
    )
    return with_signals(stats, ["symbol"], "batch_id", threshold).select("symbol", "batch_id", *SIGNAL_OUTPUT)


def threshold_sweep(spark: SparkSession, folder: str, thresholds: list[float] | None = None) -> DataFrame:
    """Sell, buy and hold counts of the five-bar signals at several thresholds,
    in one pass: conditional counts per threshold, then unpivoted."""
    thresholds = SWEEP_THRESHOLDS if thresholds is None else thresholds
    delta = F.col("delta_percentage")
    counts = []
    for i, t in enumerate(thresholds):
        pos = classify_position(delta, t)
        for p in POSITIONS:
            counts.append(F.count(F.when(pos == p, F.lit(1))).alias(f"c{i}_{p}"))
    wide = price_signals_from_history(history(spark, folder)).agg(*counts)
    entries = []
    for i, t in enumerate(thresholds):
        for p in POSITIONS:
            entries.append(F.struct(F.lit(float(t)).alias("threshold"), F.lit(p).alias("position"),
                                    F.col(f"c{i}_{p}").alias("signals")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_delta_quantiles(spark: SparkSession, folder: str, quantiles: list[float] | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the finite signal deltas, rank error at most
    ``1 / accuracy`` of their number, from one mergeable sketch."""
    quantiles = DELTA_QUANTILES if quantiles is None else quantiles
    delta = F.col("delta_percentage")
    finite = price_signals_from_history(history(spark, folder)).filter(~F.isnan(delta) & (F.abs(delta) != F.lit(float("inf"))))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = finite.agg(F.percentile_approx(delta, qs, accuracy).alias("values"))
    pairs = sketch.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("delta"))).alias("p"))
    return pairs.select(F.col("p.q").alias("q"), F.col("p.delta").alias("delta"))


def latest_signal_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's most recent five-bar signal."""
    signals = price_signals_from_history(history(spark, folder))
    latest = signals.groupBy("symbol").agg(
        F.max_by(F.struct("batch_id", "last_timestamp", "last_close", "delta_percentage", "position"),
                 "batch_id").alias("s"))
    return latest.select("symbol", "s.*")


def signal_breadth_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sell, buy and hold counts across all symbols per signal date."""
    signals = price_signals_from_history(history(spark, folder))
    pos = F.col("position")
    return signals.groupBy("last_timestamp").agg(
        F.count(F.when(pos == SELL, 1)).alias("sells"),
        F.count(F.when(pos == BUY, 1)).alias("buys"),
        F.count(F.when(pos == HOLD, 1)).alias("holds"),
        F.countDistinct("symbol").alias("symbols"),
    )


def signal_counts_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's signal counts and first and last signal dates."""
    signals = price_signals_from_history(history(spark, folder))
    pos = F.col("position")
    return signals.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(F.when(pos == SELL, 1)).alias("sells"),
        F.count(F.when(pos == BUY, 1)).alias("buys"),
        F.count(F.when(pos == HOLD, 1)).alias("holds"),
        F.min_by("last_timestamp", "batch_id").alias("first_timestamp"),
        F.max_by("last_timestamp", "batch_id").alias("last_timestamp"),
    )


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Batches where a symbol's position differs from the batch before."""
    signals = price_signals_from_history(history(spark, folder)).select("symbol", "batch_id", "last_timestamp", "position")
    paired = attach_previous(signals, ["symbol"], "batch_id", "position", "from_position", default=None)
    changed = paired.filter(F.col("from_position").isNotNull() & (F.col("from_position") != F.col("position")))
    return changed.select("symbol", "batch_id", "last_timestamp", "from_position",
                          F.col("position").alias("to_position"))


# ---------------------------------------------------------------- data quality

def late_history_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars that arrived after a later-dated bar of the same symbol."""
    bars = history(spark, folder)
    marked = max_before(bars, ["symbol"], [F.col("seq")], history_chunk(), "timestamp", "max_earlier")
    late = marked.filter(F.col("timestamp") < F.col("max_earlier"))
    return late.select("symbol", "seq", "timestamp", "max_earlier")


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: rows, rejected rows, repeated rows, date range, zero-volume
    days and rows without an adjusted close. Copies are counted first (one
    row per distinct row with its multiplicity), so a heavily repeated row
    never concentrates in one task."""
    bars = history(spark, folder)
    distinct_rows = bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    incomplete = F.lit(False)
    for c in ["open", "high", "low", "close", "volume"]:
        incomplete = incomplete | F.col(c).isNull()
    return distinct_rows.groupBy("symbol").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(incomplete, n)), F.lit(0)).alias("rejected"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated"),
        F.min("timestamp").alias("first_date"),
        F.max("timestamp").alias("last_date"),
        F.coalesce(F.sum(F.when(F.col("volume") == 0, n)), F.lit(0)).alias("zero_volume"),
        F.coalesce(F.sum(F.when(F.col("adj_close").isNull(), n)), F.lit(0)).alias("null_adj_close"),
    ).select("symbol", F.col("rows").cast("bigint"), F.col("rejected").cast("bigint"),
             F.col("repeated").cast("bigint"), "first_date", "last_date",
             F.col("zero_volume").cast("bigint"), F.col("null_adj_close").cast("bigint"))


# ---------------------------------------------------------------- rollups and calendar batches

def rollup_signals_from_history(bars: DataFrame, size: int = BARS_PER_BATCH, per_rollup: int = BATCHES_PER_ROLLUP,
                                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Signals over rollups of ``per_rollup`` batches of ``size`` bars per
    symbol: unweighted means of the batch means, so a short batch weighs as
    much as a full one."""
    stats = batch_statistics_from_history(bars, size).withColumn(
        "rollup_id", F.call_function("div", F.col("batch_id"), F.lit(int(per_rollup))))
    rolled = roll_up(stats, ["symbol"], "rollup_id", "batch_id", previous=True)
    signals = with_signals(rolled, ["symbol"], "rollup_id", threshold)
    return signals.select("symbol", "rollup_id", *SIGNAL_OUTPUT)


def rollup_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Signals over rollups of four five-bar batches per symbol."""
    return rollup_signals_from_history(history(spark, folder))


def weekly_statistics_from_history(bars: DataFrame, last_by: str = "seq") -> DataFrame:
    """Batch statistics per symbol and calendar week (Monday start) of the bar
    date; the last values come from the bar with the greatest ``last_by``."""
    dated = kept_bars(bars).withColumn("bar_date", calendar_date(F.col("timestamp"))).filter(
        F.col("bar_date").isNotNull())
    weekly = summarise_bars(dated.withColumn("week_start", week_start(F.col("bar_date"))),
                            ["symbol"], "week_start", last_by)
    return weekly.select("symbol", "week_start", "bar_count", "mean_open", "mean_high", "mean_low", "mean_close",
                         "mean_volume", "last_timestamp", "last_close")


def weekly_bar_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per symbol and calendar week of stored bars."""
    return weekly_statistics_from_history(history(spark, folder))


def calendar_signals(stats: DataFrame, period: str, threshold: float) -> DataFrame:
    """Signals over calendar periods, comparing each with the symbol's previous
    period that has rows (empty periods are skipped, not zero)."""
    indexed = position_within(stats, ["symbol"], [F.col(period)], F.year(F.col(period)), "period_index")
    return with_signals(indexed, ["symbol"], "period_index", threshold)


def weekly_signals(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Buy, sell or hold per symbol and calendar week."""
    signals = calendar_signals(weekly_bar_statistics(spark, folder), "week_start", threshold)
    return signals.select("symbol", "week_start", "last_timestamp", "last_close", "statistic",
                          "delta_percentage", "position")


def four_week_rollups(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Weekly statistics rolled up into fixed 28-day windows, with a signal each."""
    return four_week_rollups_from_weeks(weekly_bar_statistics(spark, folder), threshold)


def four_week_window(week_start: Column) -> Column:
    """The first day of the 28-day window that holds a week."""
    origin = F.to_date(F.lit(WINDOW_ORIGIN))
    return F.date_add(origin, (F.floor(F.datediff(week_start, origin) / WINDOW_DAYS) * WINDOW_DAYS).cast("int"))


def four_week_rollups_from_weeks(weekly: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """:func:`four_week_rollups` over weekly statistics."""
    rolled = roll_up(weekly.withColumn("window_start", four_week_window(F.col("week_start"))), ["symbol"], "window_start", "week_start", "weeks")
    signals = calendar_signals(rolled, "window_start", threshold)
    return signals.select("symbol", "window_start", "weeks", "mean_open", "mean_high", "mean_low", "mean_close",
                          "mean_volume", "last_timestamp", "last_close", "statistic", "delta_percentage",
                          "position")


# ---------------------------------------------------------------- encoders

def encode_bar_messages(spark: SparkSession, folder: str, topic: str = BAR_TOPIC_PATTERN,
                        partitions: int | None = None) -> DataFrame:
    """Every stored bar as a JSON bar message as the ingest stage writes it (all fields strings),
    published to a bar topic table keyed by symbol in seq order. Returns the
    published messages."""
    bars = history(spark, folder)
    value = encode_typed_bar_json(F.col("timestamp"), F.col("open"), F.col("high"), F.col("low"), F.col("close"),
                                  F.col("volume"), F.col("adj_close"))
    target = run_folder(spark, "bar-topic")
    write_topic_table(bars.select("symbol", "seq", value.alias("value")), target, topic, F.col("symbol"),
                      F.col("value"), partitions, order=["seq"], mode="overwrite")
    return spark.read.parquet(target).select("symbol", "seq", F.col("value").cast("string").alias("value"))


def export_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history written back as one CSV price file per symbol, beside a quarantine of the bars that
    would not read back. Returns the written lines."""
    bars = history(spark, folder)
    out = run_folder(spark, "price-export")
    bars.where(~fits_price_file(F.col("timestamp"))).write.parquet(f"{out}/quarantine")
    lines = store(price_file_lines(bars), "price-file-lines")
    write_price_files(lines, f"{out}/files")
    return lines


def encode_stat_messages(spark: SparkSession, folder: str, topic: str = STATS_TOPIC,
                         partitions: int | None = None) -> DataFrame:
    """Every five-bar batch statistic as a JSON statistics message, as the signal stage reads it,
    published to a statistics topic table keyed by symbol in batch order.
    Returns the published messages."""
    stats = batch_statistics(spark, folder)
    value = encode_stat_json(F.col("last_timestamp"), F.col("mean_high"), F.col("mean_low"), F.col("mean_open"),
                             F.col("mean_close"), F.col("mean_volume"), F.col("last_close"))
    target = run_folder(spark, "stats-topic")
    write_topic_table(stats.select("symbol", "batch_id", value.alias("value")), target, topic, F.col("symbol"),
                      F.col("value"), partitions, order=["batch_id"], mode="overwrite")
    return spark.read.parquet(target).select("symbol", "batch_id", F.col("value").cast("string").alias("value"))


def upsert_statistics_by_batch(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Merge the five-bar batch statistics into a table keyed by symbol and
    batch, ``runs`` times over the same history (a repeated run must leave
    the table unchanged), and return the table."""
    table = run_folder(spark, "statistics-table")
    current = None
    for _ in range(runs):
        current = merge_into(spark, table, batch_statistics(spark, folder), ["symbol", "batch_id"])
    return current


# A two-for-one split halves the close relative to the adjusted close; these bound the accepted factor.
SPLIT_FACTOR_LOW = 1.8
SPLIT_FACTOR_HIGH = 2.2


def split_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates where a symbol's close parts from its adjusted close by about a
    factor of two relative to the bar before (in date order, then seq): a
    two-for-one split, before which raw-close means are not comparable with
    those after it."""
    return split_dates_from_history(history(spark, folder))


def split_dates_from_history(history_bars: DataFrame) -> DataFrame:
    """:func:`split_dates` over a DataFrame of stored bars."""
    bars = kept_bars(history_bars).filter(F.col("adj_close") > 0)
    ranked = position_within(bars.withColumn("ratio", F.col("close") / F.col("adj_close")), ["symbol"],
                             [F.col("timestamp"), F.col("seq")], name="bar_index")
    paired = attach_previous(ranked.select("symbol", "bar_index", "seq", "timestamp", "ratio"), ["symbol"],
                             "bar_index", "ratio", "ratio_before", default=None)
    factor = F.col("ratio_before") / F.col("ratio")
    splits = paired.filter(factor.between(SPLIT_FACTOR_LOW, SPLIT_FACTOR_HIGH))
    return splits.select("symbol", "seq", "timestamp", "ratio_before", F.col("ratio").alias("ratio_after"),
                         factor.alias("factor"))
