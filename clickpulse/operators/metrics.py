"""Scraped metric samples: series selection, counter rates, resets and gaps.

A series is (metric, pipeline_id, instance, le). Counters are cumulative
since their process started, so a fall in value marks a restart. Rates are
taken per series first and summed across series afterwards.

Deltas need the previous sample of a series, which a window over the
series gives; everything per tick is then pre-aggregated per
(series, tick bucket), so a tick never rescans raw samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.histogram import histogram_quantile, le_value
from clickpulse.functions.ticks import TICK_MS, ceil_tick_of_ts, tick_grid

SERIES = ["metric", "pipeline_id", "instance", "le"]
SENT_TOTAL = "shop_events_sent_total"
FAILED_TOTAL = "shop_events_failed_total"
PROCESSED_TOTAL = "shop_events_processed_total"
DELAY_BUCKET = "shop_processing_delay_ms_bucket"
DELAY_PREFIX = "shop_processing_delay_ms_"


def select_series(samples: DataFrame, metric: str = DELAY_BUCKET, pipeline_id: int | None = None,
                  instance: str | None = None, le: str | None = "+Inf") -> DataFrame:
    """Samples of one metric whose labels equal every given value.

    A NULL label never equals a value. The equalities reach the Parquet
    scan as pushed filters.
    """
    cond = F.col("metric") == F.lit(metric)
    for name, value in (("pipeline_id", pipeline_id), ("instance", instance), ("le", le)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return samples.filter(cond)


def previous_sample(samples: DataFrame) -> DataFrame:
    """Add ``_prev`` and ``_prev_ts``: the value and time of the series'
    previous sample (NULL for its first sample).

    The ordered scan runs per (series, day), so a long-lived or very busy
    series is split over many tasks. The first sample of a day takes the
    last sample of the series' latest earlier day, found on the small
    table of one row per series and day.
    """
    day = F.date_trunc("day", F.col("ts"))
    dated = samples.withColumn("_day", day)
    within = Window.partitionBy(*SERIES, "_day").orderBy("ts")
    lagged = (dated.withColumn("_prev", F.lag("value").over(within))
              .withColumn("_prev_ts", F.lag("ts").over(within)))
    last_of_day = dated.groupBy(*SERIES, "_day").agg(
        F.max("ts").alias("_last_ts"), F.max_by("value", "ts").alias("_last_value"))
    by_series = Window.partitionBy(*SERIES).orderBy("_day")
    carried = last_of_day.select(
        *SERIES, "_day",
        F.lag("_last_ts").over(by_series).alias("_carry_ts"),
        F.lag("_last_value").over(by_series).alias("_carry_value"))
    keys = [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*SERIES, "_day"]]
    joined = lagged.alias("s").join(carried.alias("c"), on=keys, how="left")
    first_of_day = F.col("s._prev_ts").isNull()
    return joined.select(
        *[F.col(f"s.{c}") for c in samples.columns],
        F.when(first_of_day, F.col("c._carry_value")).otherwise(F.col("s._prev")).alias("_prev"),
        F.when(first_of_day, F.col("c._carry_ts")).otherwise(F.col("s._prev_ts")).alias("_prev_ts"))


def counter_range_ms(metric) -> F.Column:
    """Trailing range of a counter: 60 s for *_total, 300 s for the delay
    histogram's bucket, sum and count series; NULL for non-counters."""
    return (F.when(metric.endswith("_total"), F.lit(60_000))
            .when(metric.startswith(DELAY_PREFIX), F.lit(300_000)))


def pipeline_ticks(samples: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Per pipeline, the first tick at or after its earliest and latest sample."""
    return samples.groupBy("pipeline_id").agg(
        ceil_tick_of_ts(F.min("ts"), tick_ms).alias("first_tick"),
        ceil_tick_of_ts(F.max("ts"), tick_ms).alias("last_tick"))


def counter_rates(samples: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Trailing per-second rate of every counter series at each tick.

    A sample's delta is its value minus the previous sample's, or its value
    when the counter fell (restart); a series' first sample has none. The
    rate at tick ``t`` is the sum of deltas with ``ts`` in ``(t - range, t]``
    over the range in seconds, without extrapolation; ticks without any
    delta in range are absent.
    """
    counters = samples.withColumn("_range", counter_range_ms(F.col("metric"))) \
        .filter(F.col("_range").isNotNull())
    deltas = (previous_sample(counters).filter(F.col("_prev").isNotNull())
              .withColumn("_delta", F.when(F.col("value") < F.col("_prev"), F.col("value"))
                          .otherwise(F.col("value") - F.col("_prev")))
              .withColumn("_bucket", ceil_tick_of_ts(F.col("ts"), tick_ms)))
    per_bucket = deltas.groupBy(*SERIES, "_range", "_bucket").agg(F.sum("_delta").alias("_sum"))
    # A bucket feeds every tick whose trailing range covers it.
    spread = per_bucket.select(
        *SERIES, "_range", "_sum",
        F.explode(F.sequence(F.col("_bucket"),
                             F.col("_bucket") + F.col("_range") - F.lit(tick_ms),
                             F.lit(tick_ms).cast("long"))).alias("tick_ms"))
    per_tick = spread.groupBy(*SERIES, "tick_ms", "_range").agg(F.sum("_sum").alias("_sum"))
    limits = pipeline_ticks(samples, tick_ms)
    return (per_tick.join(limits, on="pipeline_id")
            .filter(F.col("tick_ms") <= F.col("last_tick"))
            .select(*SERIES, "tick_ms", (F.col("_sum") / (F.col("_range") / 1000.0)).alias("rate")))


def counter_resets(samples: DataFrame) -> DataFrame:
    """Series whose cumulative value fell below the previous sample."""
    resets = previous_sample(samples).filter(F.col("value") < F.col("_prev"))
    return resets.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("resets"),
                                       F.min("ts").alias("first_reset_ts"))


def scrape_gaps(samples: DataFrame, interval_s: int = 5) -> DataFrame:
    """Consecutive samples of a series more than two scrape intervals apart."""
    gap_s = (F.unix_micros("ts") - F.unix_micros("_prev_ts")) / 1e6
    return (previous_sample(samples).filter(F.col("_prev_ts").isNotNull())
            .filter(gap_s > 2 * interval_s)
            .select(*SERIES, F.col("_prev_ts").alias("gap_start_ts"), F.col("ts").alias("gap_end_ts"),
                    (F.round(gap_s / interval_s) - 1).cast("long").alias("missed")))


def summed_rates(rates: DataFrame) -> DataFrame:
    """Input (sent) and processed rates per pipeline and tick, summed over
    instances; NULL when no series of that counter has a rate at the tick."""
    def total(metric: str):
        return F.sum(F.when(F.col("metric") == metric, F.col("rate")))
    return rates.groupBy("pipeline_id", "tick_ms").agg(
        total(SENT_TOTAL).alias("in_rate"), total(PROCESSED_TOTAL).alias("out_rate"))


def delay_p95_from_samples(rates: DataFrame, q: float = 0.95) -> DataFrame:
    """Histogram-quantile delay per pipeline and tick from bucket rates.

    Bucket rates are summed across instances per ``le``; each tick's handful
    of buckets is sorted by bound and interpolated (see
    :func:`clickpulse.functions.histogram.histogram_quantile`).
    """
    buckets = (rates.filter(F.col("metric") == DELAY_BUCKET)
               .groupBy("pipeline_id", "tick_ms", "le").agg(F.sum("rate").alias("c")))
    hist = (buckets.groupBy("pipeline_id", "tick_ms")
            .agg(F.array_sort(F.collect_list(F.struct(le_value(F.col("le")).alias("le"),
                                                      F.col("c").alias("c")))).alias("_h")))
    return hist.select("pipeline_id", "tick_ms", histogram_quantile(q, F.col("_h")).alias("p95_ms"))


def rate_signals(rates: DataFrame, q: float = 0.95) -> DataFrame:
    """Input rate, processed rate and histogram P95 per pipeline and tick,
    from one pass over the counter rates.

    Rates are first summed across instances per (metric, le); the second
    aggregation picks the two counters and gathers the tick's handful of
    delay buckets for the quantile. ``has_buckets`` tells whether the tick
    had any delay-bucket rate (an absent P95 differs from an undefined one).
    """
    per_le = rates.groupBy("pipeline_id", "tick_ms", "metric", "le").agg(F.sum("rate").alias("c"))
    is_bucket = F.col("metric") == DELAY_BUCKET
    grouped = per_le.groupBy("pipeline_id", "tick_ms").agg(
        F.sum(F.when(F.col("metric") == SENT_TOTAL, F.col("c"))).alias("in_rate"),
        F.sum(F.when(F.col("metric") == PROCESSED_TOTAL, F.col("c"))).alias("out_rate"),
        F.array_sort(F.collect_list(F.when(is_bucket, F.struct(le_value(F.col("le")).alias("le"),
                                                               F.col("c").alias("c")))))
        .alias("_h"),
        F.max(is_bucket).alias("has_buckets"))
    return grouped.select("pipeline_id", "tick_ms", "in_rate", "out_rate",
                          F.when(F.col("has_buckets"), histogram_quantile(q, F.col("_h")))
                          .alias("p95_ms"),
                          "has_buckets")


__all__ = ["counter_rates", "rate_signals", "counter_resets", "delay_p95_from_samples", "pipeline_ticks",
           "scrape_gaps", "select_series", "summed_rates", "tick_grid"]
