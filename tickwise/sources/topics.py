"""Message topics in the Kafka column layout.

A topic table has ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``: the columns of Spark's Kafka source. The
same functions select topics from a stored table (a Parquet folder in that
layout) or build the options of a live Kafka source or sink, so the jobs run
unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Default topic names: the bar topics (matched as a pattern) and the statistics topic.
BAR_TOPIC_PATTERN = "prices"
STATS_TOPIC = "stats"
# Offsets that one writing task may use up: more than the rows it can write.
OFFSETS_PER_TASK = 1 << 31
# A trigger with fewer messages than this for each task is written by fewer tasks.
ROWS_PER_TASK = 2_500


def topic_matches(topic: Column, pattern: str) -> Column:
    """Whole-name, case-insensitive regular-expression match, as a pattern
    subscription matches topic names."""
    return topic.rlike(f"(?i)^(?:{pattern})$")


def subscribe_pattern(messages: DataFrame, pattern: str = BAR_TOPIC_PATTERN) -> DataFrame:
    """Messages of every topic whose whole name matches ``pattern``, ignoring case."""
    return messages.filter(topic_matches(F.col("topic"), pattern))


def subscribe_topic(messages: DataFrame, topic: str = STATS_TOPIC) -> DataFrame:
    """Messages of exactly one topic, by case-sensitive name."""
    return messages.filter(F.col("topic") == F.lit(topic))


def drop_redelivered(messages: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """A stream of messages without those that come again, under the same topic, partition and offset, within
    ``lateness`` of send time. What was seen is kept in state for that long."""
    return messages.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])


def kafka_source_options(bootstrap_servers: str, pattern: str | None = None, topic: str | None = None,
                         max_offsets_per_trigger: int | None = None,
                         starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``: a case-insensitive
    pattern subscription or one exact topic, with an optional pace limit."""
    if (pattern is None) == (topic is None):
        raise ValueError("give exactly one of pattern or topic")
    options = {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": starting_offsets,
               "failOnDataLoss": "true"}
    if pattern is not None:
        options["subscribePattern"] = f"(?i){pattern}"
    else:
        options["subscribe"] = topic
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored topic table folder as new files arrive."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def with_topic_columns(df: DataFrame, topic: str, key: Column, value: Column, partitions: int) -> DataFrame:
    """Add the message columns of ``topic``: UTF-8 ``key`` and ``value`` and a
    ``partition`` chosen from the key, so a key always lands in one partition.
    Other columns stay, for writers that order by them."""
    return df.withColumns({
        "key": key.cast("binary"),
        "value": value.cast("binary"),
        "topic": F.lit(topic),
        "partition": F.pmod(F.xxhash64(key.cast("string")), F.lit(int(partitions))).cast("int"),
    })


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")`` or ``writeStream.format("kafka")``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, pattern: str | None = None,
                      topic: str | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A live topic stream in the same column layout as a stored topic table.
    Needs Spark's Kafka connector on the classpath."""
    options = kafka_source_options(bootstrap_servers, pattern, topic, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load()


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key`` and ``value`` columns to a Kafka topic (batch write)."""
    df.select("key", "value").write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save()


def publish(df: DataFrame, table: str, topic: str, order: list[str], bootstrap_servers: str | None = None,
            epoch: int | None = None) -> None:
    """Publish ``value`` under the key ``symbol``, each symbol's messages in ``order``: to the topic table ``table`` or,
    with ``bootstrap_servers``, to a live topic. An ``epoch`` has a folder of its own in the table, which a replay
    replaces; a broker gets replayed messages again."""
    if bootstrap_servers is not None:
        ordered = df.repartition("symbol").sortWithinPartitions("symbol", *order)
        write_kafka(ordered.select(F.col("symbol").alias("key"), "value"), bootstrap_servers, topic)
    elif epoch is None:
        write_topic_table(df, table, topic, F.col("symbol"), F.col("value"), order=order)
    else:
        df.persist()  # rows are counted and ranges measured before they are written, and stateful steps should run once
        write_topic_table(df, f"{table}/epoch={epoch}", topic, F.col("symbol"), F.col("value"), order=order, mode="overwrite", epoch=epoch,
                          tasks=max(1, df.count() // ROWS_PER_TASK))
        df.unpersist()


def write_topic_table(df: DataFrame, path: str, topic: str, key: Column, value: Column,
                      partitions: int | None = None, order: list[str] | None = None, mode: str = "append",
                      epoch: int = 0, tasks: int | None = None) -> None:
    """Write messages to a stored topic table: a key always in the same
    partition and, within a partition, offsets that follow ``order`` (for
    example a file's line order). The table has every column of a topic, so
    the next stage reads it like any other.

    Each of ``tasks`` tasks writes a range of (partition, ``order``), so one that holds
    most rows is shared by several, and later ranges have higher offsets. Both numbers are by
    default that of the session's shuffle partitions, and there are never more tasks than that. Offsets of a later ``epoch`` are higher, and a
    replayed epoch gets its own again."""
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks, place = min(int(tasks or default), default), ["partition", *(order or ["value"])]
    rows = with_topic_columns(df, topic, key, value, int(partitions or default))
    rows = rows.repartitionByRange(tasks, *place).sortWithinPartitions(*place)
    task = (F.spark_partition_id() + F.lit(epoch * default)).cast("long")
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit(OFFSETS_PER_TASK - 1))
    rows = rows.withColumns({"offset": task * OFFSETS_PER_TASK + in_task, "timestamp": F.current_timestamp()})
    rows.write.mode(mode).parquet(path)
