"""Streams with many small triggers: what a trigger costs follows the rows that it brings."""

import math
import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickwise.session import shared_folder
from tickwise.sources import topics
from tickwise.sources.messages import decode_bar_messages, reject_bar_messages
from tickwise.streaming import jobs

BARS = "symbol string, seq long, timestamp string, open double, high double, low double, close double, volume long, adj_close double"


def _bars(spark, n):
    return spark.range(n).selectExpr("concat('s', id % 3) AS symbol", "id AS seq", "'2015-01-02' AS timestamp", "1D AS open", "1D AS high",
                                     "1D AS low", "1D AS close", "id AS volume", "1D AS adj_close")


def test_a_small_trigger_is_written_by_one_task(spark, tmp_path):
    rows = spark.range(1_000).select(F.concat(F.lit("s"), F.col("id") % 40).alias("symbol"), "id", F.lit("{}").alias("value")).repartition(5)
    for epoch in (0, 1):
        topics.publish(rows, f"{tmp_path}/topic", "prices", ["id"], epoch=epoch)
    written = spark.read.parquet(f"{tmp_path}/topic")
    assert written.select("offset").distinct().count() == 2_000
    assert written.select("epoch", F.expr("offset >> 31")).distinct().count() == 2


def test_state_has_no_more_partitions_than_cores(spark, tmp_path):
    _bars(spark, 40).write.parquet(f"{tmp_path}/bars")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        query = jobs.start_history_replay(spark, spark.readStream.schema(BARS).parquet(f"{tmp_path}/bars"), f"{tmp_path}/stats", f"{tmp_path}/checkpoint")
        jobs.await_all([query])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([n for n in os.listdir(f"{tmp_path}/checkpoint/replay/state/0") if n.isdigit()]) == max(4, spark.sparkContext.defaultParallelism)
    assert spark.read.parquet(f"{tmp_path}/stats").count() == 6


def test_per_trigger_statistics_store_no_copy_of_the_bars(spark, tmp_path):
    bars = _bars(spark, 30).selectExpr("*", "timestamp_seconds(seq) AS timestamp_sent", "'prices' AS topic", "0 AS partition", "seq AS offset")
    bars.write.parquet(f"{tmp_path}/bars")
    runs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_folder(spark)}/runs/ordered-ranges-*")
    files = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = len(files.globStatus(runs))
    jobs.await_all([jobs.start_per_trigger_statistics(spark, spark.readStream.schema(bars.schema).parquet(f"{tmp_path}/bars"), f"{tmp_path}/stats", f"{tmp_path}/checkpoint")])
    assert len(files.globStatus(runs)) == before
    assert spark.read.parquet(f"{tmp_path}/stats").count() == 3


def test_a_paced_replay_needs_one_task_for_a_trigger(spark, tmp_path):
    _bars(spark, 40).coalesce(1).write.parquet(f"{tmp_path}/bars")
    stream = spark.readStream.schema(BARS).parquet(f"{tmp_path}/bars").coalesce(1)
    query = jobs.start_history_replay(spark, stream, f"{tmp_path}/stats", f"{tmp_path}/checkpoint", tasks=1)
    jobs.await_all([query])
    assert [n for n in os.listdir(f"{tmp_path}/checkpoint/replay/state/0") if n.isdigit()] == ["0"]
    assert "Exchange" not in query._jsq.explainInternal(False)
    assert spark.read.parquet(f"{tmp_path}/stats").count() == 6


def test_a_paced_weekly_stream_needs_one_task_for_a_trigger(spark, tmp_path):
    _bars(spark, 40).coalesce(1).write.parquet(f"{tmp_path}/bars")
    weekly = jobs.weekly_statistics_stream(spark.readStream.schema(BARS).parquet(f"{tmp_path}/bars").coalesce(1), lateness=None)
    query = jobs.start_query(spark, weekly.writeStream.foreachBatch(lambda batch, _: batch.write.parquet(f"{tmp_path}/weekly")).outputMode("update")
                             .option("checkpointLocation", f"{tmp_path}/checkpoint"), available_now=True, tasks=1)
    jobs.await_all([query])
    assert [n for n in os.listdir(f"{tmp_path}/checkpoint/state/0") if n.isdigit()] == ["0"]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/weekly").select("symbol", "bar_count").orderBy("symbol").collect()] == [("s0", 14), ("s1", 13), ("s2", 13)]


def test_a_watermark_adds_no_shuffle_to_a_trigger_of_one_task(spark, tmp_path):
    _bars(spark, 40).coalesce(1).write.parquet(f"{tmp_path}/bars")
    weekly = jobs.weekly_statistics_stream(spark.readStream.schema(BARS).parquet(f"{tmp_path}/bars").coalesce(1), tasks=1)
    query = jobs.start_query(spark, weekly.writeStream.format("parquet").option("path", f"{tmp_path}/weekly")
                             .option("checkpointLocation", f"{tmp_path}/checkpoint"), available_now=True, tasks=1)
    jobs.await_all([query])
    assert "Exchange" not in query._jsq.explainInternal(False)


class _Held:
    """State of one group, as a stream keeps it."""
    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_many_symbols_share_few_groups_of_state(spark, tmp_path):
    many = _bars(spark, 4_000).withColumn("symbol", F.concat(F.lit("s"), F.col("seq") % 2_000))
    many.coalesce(1).write.parquet(f"{tmp_path}/bars")
    query = jobs.start_history_replay(spark, spark.readStream.schema(BARS).parquet(f"{tmp_path}/bars"), f"{tmp_path}/stats", f"{tmp_path}/checkpoint")
    jobs.await_all([query])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= jobs.REPLAY_GROUPS


def test_many_symbols_share_few_groups_of_signal_state(spark, tmp_path):
    stats = spark.range(3_000).selectExpr("concat('s', id) AS symbol", "0L AS batch_id", "'d' AS last_timestamp", "1D AS last_close", "2L AS mean_volume",
                                          "1D AS mean_high", "1D AS mean_low", "1D AS mean_open", "1D AS mean_close")
    stats.coalesce(1).write.parquet(f"{tmp_path}/stats")
    stream = spark.readStream.schema(stats.schema).parquet(f"{tmp_path}/stats")
    query = jobs.start_signal_job(spark, stream, f"{tmp_path}/signals", f"{tmp_path}/lines", f"{tmp_path}/checkpoint", order=["batch_id"])
    jobs.await_all([query])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= jobs.SYMBOL_GROUPS
    assert spark.read.parquet(f"{tmp_path}/signals").count() == 3_000


def test_rejects_and_bars_compute_only_their_own_fields(spark):
    messages = spark.createDataFrame([], topics.TOPIC_SCHEMA)
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()
    assert "_open" not in plan(reject_bar_messages(messages))
    assert "zero_fields" not in plan(decode_bar_messages(messages))
