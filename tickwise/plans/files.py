"""Queries over raw price file lines (``price_lines``: file_path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.lines import calendar_date, symbol_from_path
from tickwise.functions.signal import DEFAULT_THRESHOLD
from tickwise.operators.batches import BARS_PER_BATCH, assign_batches, summarise_bars
from tickwise.operators.ordering import position_within
from tickwise.operators.signals import with_signals
from tickwise.session import read_table, run_folder, store
from tickwise.sources.topics import BAR_TOPIC_PATTERN, write_topic_table
from tickwise.sources.price_files import (
    bar_messages_from_lines,
    classify_lines,
    drop_headers,
    parse_lines,
    reject_lines,
    with_fields,
)




def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_lines")


def split_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into its comma-separated fields, as the ingest stage splits it."""
    return with_fields(lines(spark, folder)).select("file_path", "line_no", "fields", "n_fields")


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that is not a header line, wherever headers stand."""
    return drop_headers(lines(spark, folder)).select("file_path", "line_no", "line")


def parse_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily bars, with symbol, from kept lines."""
    return parse_lines(lines(spark, folder))


def reject_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot form a bar, with the reason."""
    return reject_lines(lines(spark, folder))


def tag_symbol_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's symbol and line count."""
    per_file = lines(spark, folder).groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.select("file_path", symbol_from_path(F.col("file_path")).alias("symbol"), "lines")


def ingest_price_files(spark: SparkSession, folder: str, topic: str = BAR_TOPIC_PATTERN,
                       partitions: int | None = None) -> DataFrame:
    """The ingest job: one keyed JSON bar message per kept line, written to a
    bar topic table (key = symbol, messages of a file in line order), with the
    rejected lines quarantined beside it. Returns the published messages."""
    price_lines = lines(spark, folder)
    out = run_folder(spark, "ingest")
    write_topic_table(bar_messages_from_lines(price_lines), f"{out}/bar-topic", topic, F.col("symbol"),
                      F.col("value"), partitions, order=["file_path", "line_no"], mode="overwrite")
    reject_lines(price_lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    published = spark.read.parquet(f"{out}/bar-topic")
    return published.select("file_path", "line_no", "symbol", F.col("value").cast("string").alias("value"))


def file_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, headers, rejects, bars and repeated bar dates, so every
    line is accounted for. Counted in two levels (file, kind, date) then file,
    so a large file never gathers all its lines in one task."""
    kinds = classify_lines(lines(spark, folder))
    date = F.when(F.col("kind") == "bar", F.col("fields").getItem(0))
    first = kinds.groupBy("file_path", "kind", date.alias("bar_date")).agg(F.count(F.lit(1)).alias("n"))
    n, kind = F.col("n"), F.col("kind")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    audit = first.groupBy("file_path").agg(
        F.sum(n).cast("bigint").alias("lines"),
        total(kind == "header").alias("headers"),
        total(kind == "reject").alias("rejects"),
        total(kind == "bar").alias("bars"),
        F.count(F.when(kind == "bar", 1)).alias("bar_dates"),
    )
    return audit.select("file_path", symbol_from_path(F.col("file_path")).alias("symbol"), "lines", "headers",
                        "rejects", "bars", (F.col("bars") - F.col("bar_dates")).alias("repeated_dates"))


def file_signals_from_lines(price_lines: DataFrame, size: int = BARS_PER_BATCH,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Price files to bars, five-bar statistics per symbol in date order (then
    line number), and signals. The parsed bars are stored once, since the
    ordering pass reads them twice."""
    bars = store(parse_lines(price_lines), "parsed-bars")
    batched = assign_batches(bars, ["symbol"], [F.col("timestamp"), F.col("line_no")], size=size)
    stats = summarise_bars(batched, ["symbol"], "batch_id", "position", previous=True)
    signals = with_signals(stats, ["symbol"], "batch_id", threshold)
    return signals.select("symbol", "batch_id", "last_timestamp", "last_close", "mean_volume", "statistic",
                          "delta_percentage", "position")


def file_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The three stages in one batch over the price files; rejected lines are
    quarantined beside the run."""
    price_lines = lines(spark, folder)
    reject_lines(price_lines).write.mode("overwrite").parquet(run_folder(spark, "file-quarantine"))
    return file_signals_from_lines(price_lines)


def missing_days(bars: DataFrame) -> DataFrame:
    """Per symbol, the trading days between its first and last bar on which it has none. A trading day
    is a date with a bar of any symbol; ``symbols`` says how many have one.

    Trading days are numbered, so a gap is a jump in a symbol's day numbers, and only the days within
    gaps are listed. A symbol has at most one row per calendar day here.
    """
    dated = bars.select("symbol", calendar_date(F.col("timestamp")).alias("day")).where(F.col("day").isNotNull())
    own = store(dated.distinct(), "bar-days")
    days = own.groupBy("day").agg(F.count(F.lit(1)).alias("symbols"))
    days = store(position_within(days, [], [F.col("day")], F.year("day"), "number"), "trading-days")
    before = F.lag("number").over(Window.partitionBy("symbol").orderBy("number"))
    gaps = own.join(days, "day").select("symbol", "number", before.alias("before")).where(F.col("number") - F.col("before") > 1)
    missing = gaps.select("symbol", F.explode(F.sequence(F.col("before") + 1, F.col("number") - 1)).alias("number"))
    return missing.join(days, "number").select("symbol", F.col("day").alias("missing_date"), "symbols")


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """The trading days that a symbol's price files lack, to be downloaded again."""
    return missing_days(parse_lines(lines(spark, folder)))
