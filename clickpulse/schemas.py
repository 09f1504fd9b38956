"""Explicit schemas for every table and message the package reads.

Schemas are declared rather than inferred so that a scan never runs an extra
inference job and dirty input can never change a column's type.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw messages of the shop event topic, one row per landed message.
EVENT_MESSAGES = _schema(
    ("partition_id", IntegerType()),
    ("msg_offset", LongType()),
    ("kafka_ts", TimestampType()),
    ("value", BinaryType()),
)

# Product dimension.
PRODUCTS = _schema(("product_id", StringType()), ("category", StringType()))

# JSON files dropped for bulk replay.
UPLOAD_FILES = _schema(
    ("file_id", LongType()),
    ("path", StringType()),
    ("uploaded_at", TimestampType()),
    ("body", StringType()),
)

# Documents written by the lenient consumer.
STORED_EVENTS = _schema(
    ("doc_id", StringType()),
    ("user_id", StringType()),
    ("event_type", StringType()),
    ("product_id", StringType()),
    ("timestamp", StringType()),
    ("price", DoubleType()),
    ("version", IntegerType()),
)

# One row per send of the load producer.
DELIVERY_LOG = _schema(
    ("event_id", LongType()),
    ("pipeline_id", LongType()),
    ("sent_ms", LongType()),
    ("send_ok", BooleanType()),
    ("processed_ms", LongType()),
)

# Scraped counters and histogram samples (cumulative values).
METRIC_SAMPLES = _schema(
    ("metric", StringType()),
    ("pipeline_id", LongType()),
    ("instance", StringType()),
    ("le", StringType()),
    ("ts", TimestampType()),
    ("value", DoubleType()),
)

# Consumer group offsets per pipeline topic partition.
GROUP_OFFSETS = _schema(
    ("pipeline_id", LongType()),
    ("tick_ms", LongType()),
    ("partition_id", IntegerType()),
    ("end_offset", LongType()),
    ("committed_offset", LongType()),
)

# Consumer replica counts sampled during experiment runs.
REPLICA_SAMPLES = _schema(
    ("pipeline_id", LongType()),
    ("tick_ms", LongType()),
    ("scenario", StringType()),
    ("method", StringType()),
    ("run", IntegerType()),
    ("replicas", IntegerType()),
)

TABLES = {
    "event_messages": EVENT_MESSAGES,
    "products": PRODUCTS,
    "upload_files": UPLOAD_FILES,
    "stored_events": STORED_EVENTS,
    "delivery_log": DELIVERY_LOG,
    "metric_samples": METRIC_SAMPLES,
    "group_offsets": GROUP_OFFSETS,
    "replica_samples": REPLICA_SAMPLES,
}

# The event as the Spark ingest types it: strings plus a 32-bit price.
STRICT_EVENT = _schema(
    ("user_id", StringType()),
    ("event_type", StringType()),
    ("product_id", StringType()),
    ("timestamp", StringType()),
    ("price", IntegerType()),
)

# Rows of the enriched event lake.
ENRICHED_EVENT = _schema(
    ("product_id", StringType()),
    ("user_id", StringType()),
    ("event_type", StringType()),
    ("timestamp", TimestampType()),
    ("price", IntegerType()),
    ("category", StringType()),
)

# Rows of the event lake: enriched events, the message that each comes from, and
# a number for the copies that a repeated catalog key makes of an event.
LANDED_EVENT = StructType([
    *ENRICHED_EVENT.fields,
    StructField("partition_id", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("copy", IntegerType()),
])

# Rows of the event store as the lenient consumer writes them.
ACCEPTED_EVENT = _schema(
    ("partition_id", IntegerType()),
    ("msg_offset", LongType()),
    ("user_id", StringType()),
    ("event_type", StringType()),
    ("product_id", StringType()),
    ("timestamp", StringType()),
    ("price", DoubleType()),
)

# Per-pipeline tick rows that feed the scaling decision rule.
SCORED_TICK = _schema(
    ("pipeline_id", LongType()),
    ("tick_ms", LongType()),
    ("risk", DoubleType()),
    ("replicas", IntegerType()),
)

DECISION = _schema(
    ("pipeline_id", LongType()),
    ("tick_ms", LongType()),
    ("risk", DoubleType()),
    ("replicas", IntegerType()),
    ("desired", IntegerType()),
    ("action", StringType()),
    ("up_hits", IntegerType()),
    ("down_hits", IntegerType()),
)
