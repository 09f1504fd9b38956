"""The four lake reports from a single scan and a single shuffle.

Event counts by type, counts by category, purchase revenue by category and
traffic per 10-minute window are all one ``GROUPING SETS`` aggregate over
the lake: Spark expands each row into one row per grouping set, aggregates
partially on the map side and shuffles one row per group. The small result
is cached and split into the four reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.ticks import window_start
from clickpulse.operators.reports import is_purchase

REPORT_NAMES = ("category_counts", "event_counts", "revenue", "time_analysis")


def report_groups(lake: DataFrame, size_s: int = 600) -> DataFrame:
    """Grouped counts and purchase sums for the three groupings.

    The window start is plain arithmetic on the timestamp rather than
    ``window()``, which would filter out rows without a timestamp before
    the other groupings see them.
    """
    purchase = is_purchase(F.col("event_type"))
    base = lake.select("event_type", "category",
                       window_start(F.col("timestamp"), size_s).alias("window_start"),
                       F.col("price").cast("double").alias("price"),
                       purchase.alias("_purchase"))
    return (base.groupingSets([["event_type"], ["category"], ["window_start"]],
                              "event_type", "category", "window_start")
            .agg(F.grouping_id().alias("_gid"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if("_purchase").alias("purchases"),
                 F.sum(F.when(F.col("_purchase"), F.col("price"))).alias("revenue")))


def split_reports(groups: DataFrame, size_s: int = 600) -> dict[str, DataFrame]:
    """The four reports from :func:`report_groups`' result."""
    # grouping_id bits follow the column order (event_type, category, window_start);
    # a set bit means the column is aggregated away.
    by_type, by_category, by_window = 3, 5, 6
    return {
        "category_counts": groups.filter(F.col("_gid") == by_category)
        .select("category", F.col("rows").alias("count")),
        "event_counts": groups.filter(F.col("_gid") == by_type)
        .select("event_type", F.col("rows").alias("count")),
        "revenue": groups.filter((F.col("_gid") == by_category) & (F.col("purchases") > 0))
        .select("category", F.col("revenue").alias("total_revenue")),
        "time_analysis": groups.filter((F.col("_gid") == by_window)
                                       & F.col("window_start").isNotNull())
        .select("window_start",
                (F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"),
                F.col("rows").alias("count")),
    }


def long_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The four reports as one long table (report, label, window, value)."""
    null_ts = F.lit(None).cast("timestamp")
    parts = [
        reports["event_counts"].select(F.lit("event_counts").alias("report"),
                                       F.col("event_type").alias("label"),
                                       null_ts.alias("window_start"), null_ts.alias("window_end"),
                                       F.col("count").cast("double").alias("value")),
        reports["category_counts"].select(F.lit("category_counts"), F.col("category"), null_ts,
                                          null_ts, F.col("count").cast("double")),
        reports["revenue"].select(F.lit("revenue"), F.col("category"), null_ts, null_ts,
                                  F.col("total_revenue")),
        reports["time_analysis"].select(F.lit("time_analysis"), F.lit(None).cast("string"),
                                        "window_start", "window_end",
                                        F.col("count").cast("double")),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
