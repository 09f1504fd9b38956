"""Publishing events to the event topic as keyless JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ISO-8601 text of a UTC instant with milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def encode_events(frame: DataFrame) -> DataFrame:
    """Serialize each row to one JSON ``value``; NULL fields are left out."""
    return frame.select(
        F.to_json(F.struct(*frame.columns),
                  {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC",
                   "ignoreNullFields": "true"})
        .alias("value"))


def publish_events(values: DataFrame, servers: str, topic: str = "ecommerce-events") -> None:
    """Write keyless messages (a ``value`` column) to the topic with Kafka's sink."""
    (values.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def publish_to_folder(values: DataFrame, path: str) -> None:
    """Append keyless messages to a folder: the file form of the topic."""
    values.select("value").write.mode("append").parquet(path)
