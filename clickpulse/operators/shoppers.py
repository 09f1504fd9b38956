"""What single users do in the shop: visits, forgotten carts and return days.

One user can hold a large share of all events. Each operator therefore first
sums events per user and time (which combines before the shuffle), so that a
busy user leaves as many rows as time has steps, not as many as they sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

VISIT_GAP_S = 30 * 60


def user_sessions(events: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Visits of each user: a pause of more than ``gap_s`` starts a new one.

    Two events in the same ``gap_s`` slot of the clock are always less than a
    gap apart, so slots are summed first and only slots are put in order.
    """
    def events_of(kind: str):
        return F.count_if(F.col("event_type") == kind)

    slot = F.floor(F.unix_micros("event_ts") / F.lit(gap_s * 1_000_000))
    slots = (events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
             .groupBy("user_id", slot.alias("slot"))
             .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
                  F.count(F.lit(1)).alias("events"), events_of("view_product").alias("views"),
                  events_of("add_to_cart").alias("cart_adds"), events_of("purchase").alias("purchases"),
                  F.sum(F.when(F.col("event_type") == "purchase", F.col("price").cast("double")))
                  .alias("revenue")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("starts", (F.coalesce(pause, F.lit(0)) > gap_s * 1_000_000).cast("int"))
    return (starts.withColumn("visit", F.sum("starts").over(in_order))
            .groupBy("user_id", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("events", "views", "cart_adds", "purchases")],
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
            .drop("visit"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that a user added to the cart after last buying them, if ever.

    A purchase at the instant of an add settles it. ``price`` is the highest
    price among the latest adds.
    """
    added, bought = F.col("event_type") == "add_to_cart", F.col("event_type") == "purchase"
    pair = ["user_id", "product_id"]
    moments = materialize(
        events.filter((added | bought) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                      & F.col("event_ts").isNotNull())
        .groupBy(*pair, "event_ts")
        .agg(F.count_if(added).alias("adds"), F.max(F.when(added, F.col("price"))).alias("price"),
             F.bool_or(bought).alias("bought")))
    purchases = moments.filter("bought").groupBy(*pair).agg(F.max("event_ts").alias("bought_ts"))
    return (moments.filter("adds > 0").join(purchases, pair, "left")
            .filter("bought_ts IS NULL OR event_ts > bought_ts")
            .groupBy(*pair)
            .agg(F.max("event_ts").alias("last_added_ts"), F.sum("adds").alias("adds"),
                 F.max(F.struct("event_ts", "price"))["price"].alias("price")))


def user_retention(events: DataFrame) -> DataFrame:
    """Share of the users first seen on a day who are active on each later day."""
    active = (events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
              .select("user_id", F.to_date("event_ts").alias("day")).distinct())
    cohort_date = F.min("day").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_date", cohort_date)
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("users")))
    # The first day holds the whole cohort, so its count is the largest.
    size = F.max("users").over(Window.partitionBy("cohort_date"))
    return counts.withColumn("share", F.col("users") / size)
