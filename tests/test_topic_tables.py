"""Topic tables: offsets follow the order of the messages however many tasks write them."""

from pyspark.sql import functions as F

from tickwise.functions.numbers import exact_mean
from tickwise.sources import topics


def test_a_dominant_key_is_written_by_several_tasks_in_order(spark, tmp_path):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("symbol"),
                                      (19_999 - F.col("id")).alias("seq"), F.lit("{}").alias("value")).repartition(5)
    for epoch in (0, 1, 1):
        topics.publish(rows, f"{tmp_path}/topic", "prices", ["seq"], epoch=epoch)
    written = spark.read.parquet(f"{tmp_path}/topic").withColumn("task", F.expr("offset >> 31"))
    assert written.count() == written.select("offset").distinct().count() == 40_000
    assert written.where("symbol = 'hot'").groupBy("epoch").agg(F.countDistinct("task").alias("n")).agg(F.min("n")).first()[0] >= 4
    for partition in written.groupBy("partition").agg(F.sort_array(F.collect_list(F.struct("offset", "epoch", "seq"))).alias("rows")).collect():
        places = [(row["epoch"], row["seq"]) for row in partition["rows"]]
        assert places == sorted(places)
    assert written.groupBy("symbol").agg(F.countDistinct("partition").alias("n")).agg(F.max("n")).first()[0] == 1


def test_a_live_topic_gets_each_symbol_from_one_task_in_order(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(topics, "write_kafka", lambda df, servers, topic: sent.append(
        (servers, topic, df.withColumn("task", F.spark_partition_id()).collect())))
    rows = spark.createDataFrame([("a" if i % 3 else "b", 100 - i, str(100 - i)) for i in range(100)], "symbol string, seq long, value string").repartition(4)
    topics.publish(rows, "unused", "stats", ["seq"], bootstrap_servers="broker:9092", epoch=3)
    ((servers, topic, messages),) = sent
    assert (servers, topic, len(messages)) == ("broker:9092", "stats", 100)
    for key in "ab":
        own = [m for m in messages if m["key"] == key]
        assert [int(m["value"]) for m in own] == sorted(int(m["value"]) for m in own) and len({m["task"] for m in own}) == 1


def test_means_whose_sum_is_too_large_for_a_decimal(spark):
    values = spark.createDataFrame([(9e19,), (9e19,), (3e19,)], "x double")
    assert values.agg(exact_mean(F.col("x"), 18)).first()[0] == 7e19


def test_a_redelivered_message_counts_once_when_asked_for(spark, tmp_path):
    columns = "'k' AS key, 'v' AS value, 'prices' AS topic, 0 AS partition, id AS offset, timestamp_seconds(1700000000 + id) AS timestamp"
    for start, end in ((0, 20), (10, 30)):  # half of the first ones come again
        rows = spark.range(start, end).selectExpr(*columns.split(", ")).withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
        rows.withColumn("partition", F.lit(0)).select(*topics.TOPIC_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    stream = topics.drop_redelivered(topics.read_topic_stream(spark, f"{tmp_path}/topic", 1))
    query = (stream.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r["offset"] for r in spark.read.parquet(f"{tmp_path}/out").collect()) == list(range(30))
