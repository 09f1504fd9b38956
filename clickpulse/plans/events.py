"""Queries over the event topic, the catalog, uploads and the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.event_time import parse_stored_time
from clickpulse.functions.json_fields import lenient_event, reject_reason, strict_event
from clickpulse.operators import events as ev
from clickpulse.operators import quality, reports, shoppers, uploads
from clickpulse.sinks.topic import encode_events
from clickpulse.sources.tables import read_table
from clickpulse.streaming.ingest import typed_messages

ENRICHED_COLUMNS = ["partition_id", "msg_offset", "product_id", "user_id", "event_type",
                    "event_ts", "price", "category"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message as UTF-8 text, broker metadata dropped."""
    return ev.distinct_messages(_messages(spark, data_dir))


def strict_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message typed the strict way; the timestamp stays text."""
    return ev.strict_events(_messages(spark, data_dir), with_time=False)


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's event time as a UTC instant (NULL if unreadable)."""
    return ev.strict_events(_messages(spark, data_dir)).select(
        "partition_id", "msg_offset", "event_ts")


def lenient_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient typing of each distinct message that is a JSON object."""
    return (ev.coerce_events(_messages(spark, data_dir))
            .filter(F.col("is_object"))
            .select("partition_id", "msg_offset", "user_id", "event_type", "product_id",
                    "timestamp", "price", "price_ok"))


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the lenient consumer refuses, with the first reason."""
    coerced = ev.coerce_events(_messages(spark, data_dir), with_reject_text=True)
    _, rejected = ev.split_rejects(coerced)
    return rejected.select("partition_id", "msg_offset", "reason", "value_text")


def accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the lenient consumer accepts, as they enter the event store."""
    accepted, _ = ev.split_rejects(ev.coerce_events(_messages(spark, data_dir)))
    return accepted


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog as a two-column dimension, rows kept as they are."""
    return _catalog(spark, data_dir).select("product_id", "category")


def upload_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed event row per element of each uploaded JSON array file."""
    return uploads.upload_file_events(read_table(spark, data_dir, "upload_files"))


def upload_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded file classified, with its element count and the upload it repeats."""
    return uploads.upload_file_status(read_table(spark, data_dir, "upload_files"))


def stored_event_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event store with its declared schema plus the parsed event time."""
    store = read_table(spark, data_dir, "stored_events")
    return store.select("doc_id", "user_id", "event_type", "product_id", "timestamp", "price",
                        parse_stored_time(F.col("timestamp")).alias("event_ts"))


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed distinct messages joined to the catalog (left join)."""
    typed = ev.strict_events(_messages(spark, data_dir))
    return ev.enrich(typed, _catalog(spark, data_dir)).select(*ENRICHED_COLUMNS)


def event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog category attached to each strictly parsed event."""
    return enriched_events(spark, data_dir)


def lake_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows in the event lake's column layout."""
    return enriched.select("product_id", "user_id", "event_type",
                           F.col("event_ts").alias("timestamp"), "price", "category")


def event_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events serialized to one JSON message value per row.

    NULL fields are left out; the timestamp is ISO-8601 text of the UTC
    instant and the price a JSON integer.
    """
    return encode_events(lake_rows(enriched_events(spark, data_dir)))


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event product ids without an exact catalog match, with event counts."""
    typed = ev.strict_events(_messages(spark, data_dir), with_time=False)
    return quality.unmatched_products(typed, _catalog(spark, data_dir))


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids listed more than once and whether their categories conflict."""
    return quality.catalog_duplicate_keys(_catalog(spark, data_dir))


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published more than once under different offsets."""
    return quality.repeated_payloads(_messages(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landed more than once at the same partition and offset."""
    return quality.redelivered_messages(_messages(spark, data_dir).select(*ev.MESSAGE_KEY))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than the one-minute watermark delay behind the topic."""
    return quality.late_arrivals(typed_messages(_messages(spark, data_dir)))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events per exact event type."""
    return reports.event_counts(enriched_events(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events per catalog category."""
    return reports.category_counts(enriched_events(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per category."""
    return reports.revenue_by_category(enriched_events(spark, data_dir))


def traffic_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events per 10-minute event-time window."""
    return reports.traffic_by_window(enriched_events(spark, data_dir), "10 minutes")


def event_type_traffic_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events per 10-minute window and event type."""
    return reports.traffic_by_window(enriched_events(spark, data_dir), "10 minutes",
                                     by=["event_type"])


def category_revenue_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per 10-minute window and category."""
    return reports.revenue_by_window(enriched_events(spark, data_dir), "10 minutes")


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts and purchases per category with their step rates."""
    return reports.conversion_funnel(enriched_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most purchase revenue per category."""
    return reports.top_products(enriched_events(spark, data_dir), 10)


def active_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and events per hour of event time."""
    return reports.active_users(enriched_events(spark, data_dir), "1 hour")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user with their length, activity and revenue."""
    return shoppers.user_sessions(ev.strict_events(_messages(spark, data_dir)))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in the cart: added and not bought afterwards."""
    return shoppers.abandoned_carts(ev.strict_events(_messages(spark, data_dir)))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new users who come back on later days."""
    return shoppers.user_retention(ev.strict_events(_messages(spark, data_dir)))


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events, purchases and revenue over the event store in one read."""
    return reports.kpis(read_table(spark, data_dir, "stored_events"))


def accepted_message_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three KPIs over the messages the lenient consumer accepts."""
    return reports.kpis(accepted_events(spark, data_dir))


def strict_lenient_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue under strict versus lenient price typing, per category."""

    def parse(frame: DataFrame) -> DataFrame:
        text = ev.value_text(F.col("value"))
        strict = strict_event(text)
        lenient = lenient_event(text)
        return frame.select(*ev.MESSAGE_KEY,
                            strict["event_type"].alias("event_type"),
                            strict["product_id"].alias("product_id"),
                            strict["price"].cast("double").alias("strict_price"),
                            F.when(reject_reason(lenient).isNull(), lenient["price"])
                            .alias("lenient_price"))

    priced = (ev.parse_distinct(_messages(spark, data_dir), parse)
              .filter(reports.is_purchase(F.col("event_type"))))
    enriched = ev.enrich(priced, _catalog(spark, data_dir))
    differs = ~F.col("strict_price").eqNullSafe(F.col("lenient_price"))
    return (enriched.groupBy("category")
            .agg(F.coalesce(F.sum("strict_price"), F.lit(0.0)).alias("strict_revenue"),
                 F.coalesce(F.sum("lenient_price"), F.lit(0.0)).alias("lenient_revenue"),
                 F.count_if(differs).alias("rows_differing"))
            .select("category", "strict_revenue", "lenient_revenue",
                    (F.col("lenient_revenue") - F.col("strict_revenue")).alias("gap"),
                    "rows_differing"))
