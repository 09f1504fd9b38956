"""Traffic and revenue reports over enriched events, and KPI aggregates.

All reports are single grouped aggregations: Spark aggregates partially on
the map side and shuffles one row per group and task, so a hot category or
event type never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PURCHASE = "purchase"


def is_purchase(event_type: Column) -> Column:
    """Exact, case-sensitive test for a purchase."""
    return F.coalesce(event_type == F.lit(PURCHASE), F.lit(False))


def purchases(events: DataFrame) -> DataFrame:
    """Purchase events only (exact, case-sensitive event type)."""
    return events.filter(is_purchase(F.col("event_type")))


def widen_price(events: DataFrame) -> DataFrame:
    """Price as a double, as the revenue reports sum it."""
    return events.withColumn("price", F.col("price").cast("double"))


def flatten_window(counts: DataFrame) -> DataFrame:
    """Replace a ``window`` struct by flat ``window_start`` / ``window_end``
    columns (CSV cannot hold structs)."""
    others = [c for c in counts.columns if c != "window"]
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), *others)


def event_counts(events: DataFrame) -> DataFrame:
    """Rows per exact event_type (NULL is a group)."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def category_counts(events: DataFrame) -> DataFrame:
    """Rows per category text (NULL is a group)."""
    return events.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def revenue_by_category(events: DataFrame, price: str = "price") -> DataFrame:
    """Sum of purchase prices (as double) per category.

    A category without purchases is absent; one whose purchase prices are
    all NULL has a NULL total.
    """
    return (events.filter(is_purchase(F.col("event_type")))
            .groupBy("category")
            .agg(F.sum(F.col(price).cast("double")).alias("total_revenue")))


def with_window(events: DataFrame, size: str, ts: str = "event_ts") -> DataFrame:
    """Add epoch-aligned ``window_start`` / ``window_end`` of a tumbling window."""
    w = F.window(F.col(ts), size)
    return (events.filter(F.col(ts).isNotNull())
            .withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def traffic_by_window(events: DataFrame, size: str = "10 minutes", ts: str = "event_ts",
                      by: list[str] | None = None) -> DataFrame:
    """Rows per tumbling event-time window (and optional extra keys).

    Rows without an event time are not counted; empty windows are absent.
    """
    keys = ["window_start", "window_end", *(by or [])]
    return (with_window(events, size, ts).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("count")))


def revenue_by_window(events: DataFrame, size: str = "10 minutes", ts: str = "event_ts") -> DataFrame:
    """Purchases and purchase revenue per window and category."""
    purchases = events.filter(is_purchase(F.col("event_type")))
    return (with_window(purchases, size, ts)
            .groupBy("window_start", "window_end", "category")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(F.col("price").cast("double")).alias("total_revenue")))


def kpis(events: DataFrame, price: str = "price") -> DataFrame:
    """Total events, purchases and purchase revenue in one aggregate.

    Revenue ignores NULL prices and is 0.0 when there is nothing to sum, so
    the three values always come from the same read.
    """
    purchase = is_purchase(F.col("event_type"))
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col(price).cast("double"))),
                   F.lit(0.0)).alias("revenue"),
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Views, cart additions and purchases per category, with step rates.

    ``cart_rate`` is carts per view and ``purchase_rate`` purchases per cart
    (NULL when the earlier step has no events). Event types are matched
    exactly.
    """
    kind = F.col("event_type")
    funnel = events.groupBy("category").agg(
        F.count_if(kind == "view_product").alias("views"),
        F.count_if(kind == "add_to_cart").alias("carts"),
        F.count_if(kind == PURCHASE).alias("purchases"))
    return funnel.select(
        "category", "views", "carts", "purchases",
        F.try_divide(F.col("carts"), F.nullif(F.col("views"), F.lit(0))).alias("cart_rate"),
        F.try_divide(F.col("purchases"), F.nullif(F.col("carts"), F.lit(0))).alias("purchase_rate"))


def top_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest purchase revenue in each category.

    Revenue is summed per (category, product) first, so the ranking window
    sees one row per product, however many events a hot product has. Ties
    are broken by product id; ``rank`` starts at 1.
    """
    revenue = (events.filter(is_purchase(F.col("event_type")) & F.col("product_id").isNotNull())
               .groupBy("category", "product_id")
               .agg(F.count(F.lit(1)).alias("purchases"),
                    F.coalesce(F.sum(F.col("price").cast("double")), F.lit(0.0)).alias("revenue")))
    order = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (revenue.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("category", "rank", "product_id", "purchases", "revenue"))


def active_users(events: DataFrame, size: str = "1 hour", ts: str = "event_ts") -> DataFrame:
    """Distinct users and events per event-time window.

    The distinct count is exact; Spark expands it into a two-stage
    aggregation whose first stage collapses each (window, user) pair on the
    map side, so a very active user adds one row per task, not per event.
    """
    return (with_window(events, size, ts).groupBy("window_start", "window_end")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")))
