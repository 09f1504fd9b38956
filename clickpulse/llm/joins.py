"""A join for tables in which a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def attach(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows with the one row of ``values`` that has their keys.

    A key with over 1/HOT_KEYS of all rows would fill one task. There are fewer
    than HOT_KEYS of them, so their values are broadcast and their rows stay
    where they are; all other rows are shuffled. ``rows`` is read several times.
    """
    least = rows.count() // HOT_KEYS
    hot = rows.groupBy(*keys).count().where(F.col("count") > least).select(*keys)
    hot_values = F.broadcast(values.join(F.broadcast(hot), keys, "left_semi"))
    others = rows.join(F.broadcast(hot), keys, "left_anti")
    return rows.join(hot_values, keys).unionByName(others.join(values, keys))
