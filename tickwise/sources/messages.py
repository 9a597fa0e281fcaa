"""Decoding bar and statistics messages, with a quarantine for the rest.

Every message ends up in exactly one of the decoded output or the rejects.
A bar message is rejected, first reason first, for ``no value`` (empty
payload), ``bad json`` (not a JSON object), ``missing field`` (timestamp, open,
high, low, close or volume missing or JSON null) or ``no key``. A statistics
message is rejected for ``bad json``, ``missing field`` (any of its seven
fields) or ``no key``. Numbers follow the rules of
:mod:`tickwise.functions.numbers`: non-number text reads as zero.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codec import (
    BAR_TEXT_SCHEMA,
    STAT_TEXT_SCHEMA,
    is_json_object,
    is_written_bar_json,
    parse_text_fields,
)
from tickwise.functions.numbers import is_number_text, price_from_text, whole_from_text
from tickwise.operators.ordering import CHUNK, store_in_order
from tickwise.session import store
from tickwise.sources.topics import TOPIC_SCHEMA

BAR_REQUIRED = ["timestamp", "open", "high", "low", "close", "volume"]
BAR_FIELDS = ["bar_timestamp", "open", "high", "low", "close", "volume", "adj_close"]
STAT_REQUIRED = ["lastTimestamp", "meanHigh", "meanLow", "meanOpen", "meanClose", "meanVolume", "lastClose"]
# The bar fields that can be read as zero when their text is not a number, in report order.
ZERO_FILL_FIELDS = ["open", "high", "low", "close", "volume", "lastClose"]

ARRIVAL_ORDER = ["timestamp_sent", "topic", "partition", "offset"]
# The columns of undecoded messages that give the order of bars and of statistics.
MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]
STAT_MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def _any_null(parsed: Column, fields: list[str]) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | parsed.getField(f).isNull()
    return cond


def _once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` computed from the parsed message, parsing it once.

    The optimizer pushes filters below projections by inlining column
    definitions, which would parse each message again for every field a filter
    reads. So the fields are computed in a plain projection (compiled, with
    the parse shared by all fields), then passed through a one-row generator,
    whose output later filters cannot be pushed beneath.
    """
    computed = df.select("*", *[c.alias(f"_{name}") for name, c in fields.items()])
    carried = F.explode(F.array(F.struct(*[f"_{name}" for name in fields]))).alias("_fields")
    passed = computed.select(*df.columns, carried)
    return passed.select(*df.columns, *[F.col(f"_fields._{name}").alias(name) for name in fields])


def classify_bar_messages(messages: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Add ``value_text``, ``reason`` (null when accepted), the typed bar
    fields and ``zero_fields``, parsing each payload once. ``only`` names the fields to
    compute, for callers that need few of them."""
    value_text = F.col("value").cast("string")
    parsed_df = messages.select(*TOPIC_SCHEMA.names).withColumn("value_text", value_text).withColumn(
        "parsed", parse_text_fields(F.col("value_text"), BAR_TEXT_SCHEMA))
    p = F.get("parsed", F.lit(0))
    reason = (
        F.when(F.col("value").isNull(), F.lit("no value"))
        .when(~is_json_object(F.col("value_text"), F.col("parsed"), BAR_TEXT_SCHEMA), F.lit("bad json"))
        .when(_any_null(p, BAR_REQUIRED), F.lit("missing field"))
        .when(F.col("key").isNull(), F.lit("no key"))
    )
    close = price_from_text(p.getField("close"))
    adj_close = F.when(p.getField("lastClose").isNull(), close).otherwise(price_from_text(p.getField("lastClose")))
    fields = {
        "reason": reason,
        "bar_timestamp": p.getField("timestamp"),
        "open": price_from_text(p.getField("open")),
        "high": price_from_text(p.getField("high")),
        "low": price_from_text(p.getField("low")),
        "close": close,
        "volume": whole_from_text(p.getField("volume")),
        "adj_close": adj_close,
        "zero_fields": zero_filled_fields(p),
    }
    return _once(parsed_df, {name: fields[name] for name in only or fields}).drop("parsed")


def decode_bar_messages(messages: DataFrame) -> DataFrame:
    """Typed bars from accepted bar messages, one per message, repeats kept."""
    return _accepted_bars(classify_bar_messages(messages, ["reason", *BAR_FIELDS]))


def _accepted_bars(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("timestamp_sent"),
        F.col("key").cast("string").alias("symbol"),
        F.col("bar_timestamp").alias("timestamp"),
        "open", "high", "low", "close", "volume", "adj_close", *_chunk_of(classified),
    )


def zero_filled_fields(parsed: Column) -> Column:
    """Names of the fields present with text that is not a number, in the
    order open, high, low, close, volume, lastClose."""
    names = [
        F.when(parsed.getField(f).isNotNull() & ~is_number_text(parsed.getField(f)), F.lit(f))
        for f in ZERO_FILL_FIELDS
    ]
    # unlike array_compact, array_except is compiled together with the parsed fields around it
    return F.array_except(F.array(*names), F.array(F.lit(None).cast("string")))


def reject_bar_messages(messages: DataFrame) -> DataFrame:
    """The bar quarantine: ``topic, partition, offset, value, reason``. Only messages that are not plainly
    complete are parsed."""
    complete = is_written_bar_json(F.col("value").cast("string")) & F.col("key").isNotNull()
    return _rejects(classify_bar_messages(messages.filter(~complete), ["reason"]), ["topic", "partition", "offset"])


def _rejects(classified: DataFrame, place: list[str]) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*place, F.col("value_text").alias("value"), "reason")


def _store_classified(messages: DataFrame, classify: Callable[[DataFrame], DataFrame], order: list[str] | None, name: str) -> DataFrame:
    """Store classified messages, with the payload of rejected ones only, cut into ranges if an ``order`` is given."""
    def work(rows: DataFrame) -> DataFrame:
        text = F.when(F.col("reason").isNotNull(), F.col("value_text"))
        return classify(rows).drop("value").withColumn("value_text", text)

    return store(work(messages), name) if order is None else store_in_order(messages, order, work, name)


def _chunk_of(df: DataFrame) -> list[str]:
    return [CHUNK] if CHUNK in df.columns else []


def split_bar_messages(messages: DataFrame, in_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """The results of :func:`decode_bar_messages` and :func:`reject_bar_messages`, for jobs that need
    both or read them more than once: every message is parsed once and stored. ``in_order`` stores them in
    ranges of their arrival, for jobs that number the bars."""
    classified = _store_classified(messages, classify_bar_messages, MESSAGE_ORDER if in_order else None, "classified-bars")
    return _accepted_bars(classified), _rejects(classified, ["topic", "partition", "offset"])


def classify_stat_messages(messages: DataFrame) -> DataFrame:
    """Add ``value_text``, ``reason`` and the typed statistics fields,
    parsing each payload once."""
    value_text = F.col("value").cast("string")
    parsed_df = messages.select(*TOPIC_SCHEMA.names).withColumn("value_text", value_text).withColumn(
        "parsed", parse_text_fields(F.col("value_text"), STAT_TEXT_SCHEMA))
    p = F.get("parsed", F.lit(0))
    reason = (
        F.when(F.col("value").isNull() | ~is_json_object(F.col("value_text"), F.col("parsed"), STAT_TEXT_SCHEMA), F.lit("bad json"))
        .when(_any_null(p, STAT_REQUIRED), F.lit("missing field"))
        .when(F.col("key").isNull(), F.lit("no key"))
    )
    fields = {
        "reason": reason,
        "last_timestamp": p.getField("lastTimestamp"),
        "mean_high": price_from_text(p.getField("meanHigh")),
        "mean_low": price_from_text(p.getField("meanLow")),
        "mean_open": price_from_text(p.getField("meanOpen")),
        "mean_close": price_from_text(p.getField("meanClose")),
        "mean_volume": whole_from_text(p.getField("meanVolume")),
        "last_close": price_from_text(p.getField("lastClose")),
    }
    return _once(parsed_df, fields).drop("parsed")


def decode_stat_messages(messages: DataFrame) -> DataFrame:
    """Typed statistics rows from accepted messages; the mean volume is read
    as a whole number truncated toward zero."""
    return _accepted_statistics(classify_stat_messages(messages))


def _accepted_statistics(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "partition", "offset",
        F.col("timestamp").alias("timestamp_sent"),
        F.col("key").cast("string").alias("symbol"),
        "last_timestamp", "mean_high", "mean_low", "mean_open", "mean_close", "mean_volume", "last_close", *_chunk_of(classified),
    )


def reject_stat_messages(messages: DataFrame) -> DataFrame:
    """The statistics quarantine: ``partition, offset, value, reason``."""
    return _rejects(classify_stat_messages(messages), ["partition", "offset"])


def split_stat_messages(messages: DataFrame, in_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Statistics rows and rejected messages, parsed once and stored (see :func:`split_bar_messages`)."""
    classified = _store_classified(messages, classify_stat_messages, STAT_MESSAGE_ORDER if in_order else None, "classified-statistics")
    return _accepted_statistics(classified), _rejects(classified, ["partition", "offset"])
