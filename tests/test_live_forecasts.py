"""Forecasts over streamed bar messages, stopped and restarted, against the same model in batch."""

from pyspark.sql import functions as F

from tickwise.plans.forecast import forecast, with_features, with_next
from tickwise.plans.messages import bar_statistics_from_bars
from tickwise.session import read_table
from tickwise.sources import messages as msg
from tickwise.sources.topics import TOPIC_SCHEMA, read_topic_stream, subscribe_pattern
from tickwise.streaming import forecasts, jobs


def test_streamed_forecasts_equal_the_batch_form(spark, sf0001, tmp_path):
    model, topic, table = f"{tmp_path}/model", f"{tmp_path}/bars", f"{tmp_path}/forecasts"
    forecasts.fit_on_history(read_table(spark, sf0001, "bar_history"), model)
    messages = subscribe_pattern(read_table(spark, sf0001, "bar_messages")).select(*TOPIC_SCHEMA.names)
    middle = F.lit(messages.agg(F.percentile_approx("timestamp", 0.4)).first()[0])
    for part in (F.col("timestamp") < middle, F.col("timestamp") >= middle):
        messages.where(part).write.mode("append").parquet(topic)
        for _ in range(2):  # the second run finds nothing new
            jobs.await_all(forecasts.start_batches(read_topic_stream(spark, topic), f"{tmp_path}/batches", f"{tmp_path}/rejects", f"{tmp_path}/state"))
            jobs.await_all([forecasts.start_forecasts(spark, f"{tmp_path}/batches", model, table, f"{tmp_path}/state")])
    live = forecasts.read_forecasts(spark, table)
    complete = bar_statistics_from_bars(msg.decode_bar_messages(messages)).where("bar_count = 5")
    batch = forecast(with_next(with_features(complete)), model).select(live.columns)
    rows = {(r["symbol"], r["batch_id"]): r for r in batch.collect()}
    found = live.collect()
    assert len(found) == len(rows) > 0
    for r in found:
        same = rows[r["symbol"], r["batch_id"]]
        assert r[:5] == same[:5] and abs(r["predicted_close"] - same["predicted_close"]) <= 1e-9 * abs(same["predicted_close"])
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == msg.reject_bar_messages(messages).count()
