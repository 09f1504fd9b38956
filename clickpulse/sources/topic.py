"""Event-topic stream sources.

On a cluster the topic is read through Spark's Kafka source. The message
table (one row per landed message) is the batch form of the same topic and
is what the table-based jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import EVENT_MESSAGES


def read_event_stream(spark: SparkSession, servers: str, topic: str = "ecommerce-events",
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the event topic, tolerating offsets lost to retention.

    Returns the Kafka source's columns; :func:`decode_payload` keeps the
    partition, offset and UTF-8 text.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
            .load()
            .withColumnRenamed("partition", "partition_id")
            .withColumnRenamed("offset", "msg_offset")
            .withColumnRenamed("timestamp", "kafka_ts"))


def tail_event_stream(spark: SparkSession, servers: str, topic: str = "ecommerce-events",
                      max_per_trigger: int = 500) -> DataFrame:
    """Follow the topic from its latest offset with a bounded intake.

    ``max_per_trigger`` caps the messages of one micro-batch, which bounds
    the writes in flight the way the lenient consumer pauses its intake.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "latest")
            .option("maxOffsetsPerTrigger", str(max_per_trigger))
            .option("failOnDataLoss", "false")
            .load()
            .withColumnRenamed("partition", "partition_id")
            .withColumnRenamed("offset", "msg_offset")
            .withColumnRenamed("timestamp", "kafka_ts"))


def latest_offsets(messages: DataFrame) -> DataFrame:
    """The latest landed offset of each topic partition (one row per partition)."""
    return messages.groupBy("partition_id").agg(F.max("msg_offset").alias("start_offset"))


def tail_message_files(spark: SparkSession, path: str, start: DataFrame,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Follow a folder of landed topic messages from given offsets onward.

    The file form of :func:`tail_event_stream`: ``start`` holds one
    ``start_offset`` per partition (see :func:`latest_offsets`); only
    messages beyond it are passed on, and ``max_files_per_trigger`` bounds
    the intake of a micro-batch. The start table has one row per partition
    and joins each micro-batch as a static side.
    """
    stream = (spark.readStream.schema(EVENT_MESSAGES)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path))
    starts = start.select("partition_id", "start_offset")
    joined = stream.join(starts, "partition_id", "left")
    return (joined.filter(F.col("start_offset").isNull() | (F.col("msg_offset") > F.col("start_offset")))
            .drop("start_offset"))
