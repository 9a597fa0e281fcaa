"""Live jobs on ordinary inputs: a folder of CSV files, intervals of send time, sessions in other time zones."""

import time

import pytest
from pyspark.sql import functions as F

from tickwise.plans.history import weekly_statistics_from_history
from tickwise.plans.messages import interval_statistics_from_bars
from tickwise.session import read_table
from tickwise.sources import messages as msg
from tickwise.sources.topics import TOPIC_SCHEMA
from tickwise.streaming import jobs

HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"


def test_files_that_appear_are_published_once_in_line_order(spark, tmp_path):
    folder, out = tmp_path / "prices", f"{tmp_path}/out"
    folder.mkdir()

    def add(name, end, days):  # made-up prices
        (folder / f"{name}.csv").write_bytes(end.join([HEADER, *(f"2015-01-{d:02d},1,2,3,4,5,6" for d in days), "short"]).encode())

    def ingest(**options):
        stream = jobs.read_price_folder_stream(spark, str(folder), files_per_trigger=1)
        return jobs.start_ingest(stream, f"{out}/topic", f"{out}/quarantine", f"{out}/checkpoint", **options)

    add("aa", "\n", range(9, 0, -1))
    jobs.await_all([ingest()])
    add("b b", "\r\n", range(1, 6))
    running = ingest(available_now=False, interval="1 second")
    add("cc", "\r", range(1, 4))
    for _ in range(60):
        if len([p for p in running.recentProgress if p["numInputRows"]]) >= 2:
            break
        time.sleep(1)
    running.stop()
    jobs.await_all([ingest()])
    rows = msg.decode_bar_messages(spark.read.parquet(f"{out}/topic")).orderBy("symbol", "offset").collect()
    found = {s: [int(r["timestamp"][-2:]) for r in rows if r["symbol"] == s] for s in ("aa", "b b", "cc")}
    assert found == {"aa": [9, 8, 7, 6, 5, 4, 3, 2, 1], "b b": [1, 2, 3, 4, 5], "cc": [1, 2, 3]}
    assert len(rows) == 17 and spark.read.parquet(f"{out}/quarantine").count() == 3


def test_live_intervals_equal_the_batch_form(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "bar_messages").where("topic = 'prices'")
    messages.select(*TOPIC_SCHEMA.names).write.parquet(f"{tmp_path}/bars")
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{tmp_path}/bars")
    jobs.await_all(jobs.start_interval_statistics(stream, f"{tmp_path}/stats", f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"))
    live = spark.read.parquet(f"{tmp_path}/stats")
    end = messages.agg(F.max("timestamp")).first()[0]
    batch = interval_statistics_from_bars(msg.decode_bar_messages(messages)).where(
        F.col("interval_start") < F.lit(end) - F.expr("interval 66 seconds"))
    columns = ["symbol", "interval_start", "bar_count", "mean_open", "mean_volume", "last_timestamp", "last_close"]
    assert batch.count() > 0 and not batch.select(columns).exceptAll(live.select(columns)).count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_weeks_start_on_monday_in_every_time_zone(spark, tmp_path, zone):
    days = [f"2015-03-{d:02d}" for d in range(2, 30)] + ["2015-06-01"]
    bars = spark.createDataFrame([("a", n, day, *[1.0] * 4, 5, 1.0) for n, day in enumerate(days)],
                                 "symbol string, seq long, timestamp string, open double, high double, low double, close double, "
                                 "volume long, adj_close double")
    bars.write.parquet(f"{tmp_path}/bars")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        weekly = jobs.weekly_statistics_stream(spark.readStream.schema(bars.schema).parquet(f"{tmp_path}/bars"))
        jobs.await_all([weekly.writeStream.format("parquet").option("path", f"{tmp_path}/weeks").option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()])
        columns = ["symbol", "week_start", "bar_count", "last_timestamp"]
        live = spark.read.parquet(f"{tmp_path}/weeks").select(columns).orderBy("week_start").collect()
        batch = weekly_statistics_from_history(bars).select(columns).orderBy("week_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [str(r["week_start"]) for r in live] == ["2015-03-02", "2015-03-09", "2015-03-16", "2015-03-23"]
    assert live == batch[:4]
