"""Forecasts of each symbol's next close while bar messages stream in.

The model is fitted beforehand on the stored history and stored as a small table; the stream only
applies it. Two chained streams do the work: bars to complete batches, then batches to forecasts. Both
write through Spark's Parquet sink, whose log lets the reader see each batch once, however often the
streams stop and restart.

Defined results: a symbol that the history lacks is forecast by the same model. A symbol's first batch
has no change before it, which counts as none. A last close that is no price gives a finite number too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.batches import BARS_PER_BATCH
from tickwise.plans.forecast import add_inputs, fit_next_close, forecast, with_features, with_next
from tickwise.plans.history import batch_statistics_from_history
from tickwise.session import store
from tickwise.sources import messages as msg
from tickwise.sources.topics import BAR_TOPIC_PATTERN, subscribe_pattern
from tickwise.streaming.jobs import bar_statistics_stream, start_query
from tickwise.streaming.state import BATCH_STATS_SCHEMA, CLOSE_STATE, CLOSES_SCHEMA, close_pairer

FORECAST_SCHEMA = "symbol string, batch_id bigint, last_timestamp string, last_close double, predicted_close double"


def fit_on_history(history: DataFrame, model: str, size: int = BARS_PER_BATCH) -> None:
    """Fit the next close of a batch on the whole stored history and store the weights in the new folder ``model``."""
    stats = store(with_next(with_features(batch_statistics_from_history(history, size))), "forecast-features")
    fit_next_close(stats, model)


def start_batches(messages: DataFrame, stats_table: str, quarantine: str, checkpoint: str, pattern: str = BAR_TOPIC_PATTERN,
                  size: int = BARS_PER_BATCH, available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
    """The first stream: complete batches of the bar topics to ``stats_table``, messages that cannot be decoded to ``quarantine``."""
    outputs = {"forecast-batches": (bar_statistics_stream(messages, pattern, size).select(BATCH_STATS_SCHEMA.names), stats_table),
               "forecast-quarantine": (msg.reject_bar_messages(subscribe_pattern(messages, pattern)), quarantine)}
    return [start_query(messages.sparkSession, rows.writeStream.format("parquet").option("path", path)
                        .option("checkpointLocation", os.path.join(checkpoint, name)), available_now, interval)
            for name, (rows, path) in outputs.items()]


def start_forecasts(spark: SparkSession, stats_table: str, model: str, table: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """The second stream: a forecast for every batch that :func:`start_batches` wrote, by the stored ``model``.
    A symbol's last close waits in keyed state for its next batch, so a forecast never changes later."""
    stats = spark.readStream.schema(BATCH_STATS_SCHEMA).parquet(stats_table)
    paired = stats.groupBy("symbol").applyInPandasWithState(close_pairer(), CLOSES_SCHEMA, CLOSE_STATE, "append", "NoTimeout")
    rows = forecast(add_inputs(paired), model).select("symbol", "batch_id", "last_timestamp", "last_close", "predicted_close")
    return start_query(spark, rows.writeStream.format("parquet").option("path", table)
                       .option("checkpointLocation", os.path.join(checkpoint, "forecasts")), available_now, interval)


def read_forecasts(spark: SparkSession, table: str) -> DataFrame:
    """All forecasts so far beside what happened: ``next_close`` is null until the symbol's next batch is complete."""
    return with_next(spark.read.schema(FORECAST_SCHEMA).parquet(table)).select(
        "symbol", "batch_id", "last_timestamp", "last_close", "next_close", "predicted_close")
