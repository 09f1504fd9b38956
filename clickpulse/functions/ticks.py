"""Decision-tick arithmetic.

Telemetry is evaluated on a grid of 30 s ticks (multiples of the tick
length since the epoch). An instant at ``x`` belongs to the trailing range
``(t - R, t]`` of tick ``t`` exactly when the first tick at or after ``x``
lies in that range, provided ``R`` is a multiple of the tick length. Jobs
therefore pre-aggregate raw rows per (key, tick bucket) and combine a
handful of buckets per tick, instead of scanning raw rows for every tick.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK_MS = 30_000


def ceil_tick_ms(ms: Column, tick_ms: int = TICK_MS) -> Column:
    """First multiple of ``tick_ms`` at or after an epoch-millisecond value."""
    return F.ceil(ms / F.lit(tick_ms)).cast("long") * F.lit(tick_ms)


def ceil_tick_of_ts(ts: Column, tick_ms: int = TICK_MS) -> Column:
    """First tick (epoch ms) at or after a timestamp, exact to the microsecond."""
    tick_us = tick_ms * 1000
    return F.ceil(F.unix_micros(ts) / F.lit(tick_us)).cast("long") * F.lit(tick_ms)


def tick_grid(first: Column, last: Column, tick_ms: int = TICK_MS) -> Column:
    """Array of every tick from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.lit(tick_ms).cast("long"))


def window_start(ts: Column, size_s: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_s`` seconds that
    holds ``ts``; NULL when ``ts`` is NULL (the row itself is kept)."""
    size_us = size_s * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size_us)).cast("long")
                              * F.lit(size_us))
