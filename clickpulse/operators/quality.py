"""Data-quality findings on messages and the catalog.

These jobs explain why reports disagree with naive expectations: unknown
products, catalog keys that multiply events, payloads published twice,
messages landed twice and events that arrive too late for live counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.events import MESSAGE_KEY, parse_distinct, value_text
from clickpulse.operators.ordering import running_max_before
from clickpulse.session import materialize


def unmatched_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids of distinct events that match no catalog id exactly.

    Events are counted per product first (partial aggregation), then the
    small per-product result is anti-joined with the catalog ids.
    """
    per_product = (events.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("events")))
    ids = catalog.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return per_product.join(ids, on="product_id", how="left_anti")


def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Catalog ids listed more than once, and whether their categories conflict."""
    grouped = (catalog.filter(F.col("product_id").isNotNull())
               .groupBy("product_id")
               .agg(F.count(F.lit(1)).alias("catalog_rows"),
                    F.count_distinct("category").alias("categories"),
                    F.count("category").alias("_named")))
    return (grouped.filter(F.col("catalog_rows") >= 2)
            .select("product_id", "catalog_rows", "categories",
                    ((F.col("categories") > 1)
                     | ((F.col("_named") > 0) & (F.col("_named") < F.col("catalog_rows"))))
                    .alias("conflicting")))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """(partition_id, msg_offset) pairs that landed two or more times."""
    return (messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads whose exact bytes occur in two or more distinct messages.

    Payloads are told apart by their SHA-256 digest, so counting shuffles no
    payload. The text is then fetched for one message of each digest.
    """
    def digest(frame: DataFrame) -> DataFrame:
        return (frame.filter(F.col("value").isNotNull())
                .select(*MESSAGE_KEY, "kafka_ts", F.sha2(F.col("value"), 256).alias("digest")))

    repeated = (parse_distinct(messages, digest).groupBy("digest")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_kafka_ts"),
                     F.max("kafka_ts").alias("last_kafka_ts"), F.min(F.struct(*MESSAGE_KEY)).alias("example"))
                .filter(F.col("copies") >= 2)
                .select("example.*", "copies", "first_kafka_ts", "last_kafka_ts"))
    return (messages.select(*MESSAGE_KEY, "value").join(repeated, MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
            .select(value_text(F.col("value")).alias("value_text"),
                    "copies", "first_kafka_ts", "last_kafka_ts"))


def late_arrivals(events: DataFrame, delay_s: int = 60, bucket: str = "10 seconds") -> DataFrame:
    """Messages whose event time trails the latest event time already seen.

    Arrival order is ``kafka_ts`` then partition and offset. ``max_seen`` is
    the largest event time of all strictly earlier messages; a message is
    late when its event time is more than ``delay_s`` behind it.

    The running maximum over the whole topic is split so that no task sees
    more than one arrival bucket: the maximum of each ``bucket`` of arrival
    time, a running maximum over those bucket maxima (itself split by day),
    and a running maximum inside each bucket. The times are read twice, so
    they are written once. ``events`` may hold landed copies: they cannot
    raise the maximum that makes a message late, and only late ones are
    reduced to one.
    """
    timed = (materialize(events.filter(F.col("event_ts").isNotNull())
                         .select(*MESSAGE_KEY, "kafka_ts", "event_ts"))
             .withColumn("_bucket", F.window("kafka_ts", bucket)["start"]))
    per_bucket = timed.groupBy("_bucket").agg(F.max("event_ts").alias("_bmax"))
    prefix = running_max_before(per_bucket, "_bucket", "_bmax", "_before",
                                F.date_trunc("day", F.col("_bucket"))).select("_bucket", "_before")
    inside = (Window.partitionBy("_bucket")
              .orderBy("kafka_ts", "partition_id", "msg_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = (timed.withColumn("_within", F.max("event_ts").over(inside))
            .join(prefix, on="_bucket", how="left")
            .withColumn("max_seen", F.greatest("_before", "_within")))
    behind = F.unix_millis("max_seen") - F.unix_millis("event_ts")
    return (seen.filter(F.col("event_ts") < F.col("max_seen") - F.expr(f"INTERVAL {delay_s} SECONDS"))
            .select("partition_id", "msg_offset", "event_ts", "max_seen",
                    behind.alias("behind_ms"))
            .dropDuplicates(MESSAGE_KEY))
