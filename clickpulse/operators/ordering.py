"""Running aggregates over a global order, split so that no task holds
more than one group's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(frame: DataFrame, order_col: str, value_col: str, out_col: str,
                       group: Column) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over all rows strictly
    before each row in ``order_col`` order (``order_col`` unique).

    Two levels: a running maximum inside each ``group`` (a partitioned
    window), and a running maximum over one row per group, which carries
    the groups before it. ``group`` must be monotone in ``order_col`` (for
    example the day of a time column), so the top level has one row per
    day of data however many rows a day holds.
    """
    grouped = frame.withColumn("_group", group)
    inside = Window.partitionBy("_group").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    grouped = grouped.withColumn("_inside", F.max(value_col).over(inside))
    # One row per group: its size follows the number of groups, not the data.
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    carried = (grouped.groupBy("_group").agg(F.max(value_col).alias("_group_max"))
               .select("_group", F.max("_group_max").over(earlier).alias("_carried")))
    return (grouped.join(carried, "_group")
            .withColumn(out_col, F.greatest("_carried", "_inside"))
            .drop("_group", "_inside", "_carried"))


def previous_by_day(frame: DataFrame, keys: list[str], order_col: str, value_col: str,
                    out_col: str, day: Column) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the same key in
    ``order_col`` order (NULL for a key's first row).

    The ordered scan runs per (key, ``day``), so one key's rows are spread
    over many tasks; a day's first row takes the last row of the key's
    latest earlier day from a table of one row per key and day.
    """
    dated = frame.withColumn("_day", day)
    within = Window.partitionBy(*keys, "_day").orderBy(order_col)
    lagged = (dated.withColumn("_prev", F.lag(value_col).over(within))
              .withColumn("_prev_order", F.lag(order_col).over(within)))
    last_of_day = dated.groupBy(*keys, "_day").agg(F.max_by(value_col, order_col).alias("_last"))
    by_key = Window.partitionBy(*keys).orderBy("_day")
    carried = last_of_day.select(*keys, "_day", F.lag("_last").over(by_key).alias("_carry"))
    joined = lagged.join(carried, [*keys, "_day"], "left")
    previous = F.when(F.col("_prev_order").isNull(), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out_col, previous).drop("_day", "_prev", "_prev_order", "_carry")
