"""Delivery-log telemetry: counters, rates, backlog, delays and histograms.

The log has one row per send (a repeated ``event_id`` is the same send
logged twice). Per-tick measures take one pass over the log: each send
contributes to at most three tick buckets (the first tick at or after its
send, its consumption, and the later of the two), and the buckets are
aggregated per pipeline and tick (map-side partial aggregation). Running
sums then run per pipeline and day with a carry from earlier days, and
trailing-range sums spread each bucket to the few ticks whose range covers
it, so no task holds a pipeline's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.histogram import DELAY_BOUNDS_MS, DELAY_BUCKET_LABELS, histogram_quantile
from clickpulse.functions.ticks import TICK_MS, ceil_tick_ms, tick_grid

COUNT_COLUMNS = ["sent", "failed", "ok_sent", "processed", "done"]
# Consumed events per processed-tick bucket with delay at or below each bound.
DELAY_COLUMNS = [f"le_{b}" for b in DELAY_BOUNDS_MS]


def distinct_deliveries(log: DataFrame) -> DataFrame:
    """One row per event id (copies of a send are identical rows, so a
    hash ``distinct`` removes them)."""
    return log.select("event_id", "pipeline_id", "sent_ms", "send_ok", "processed_ms").distinct()


def processing_delays(log: DataFrame) -> DataFrame:
    """Consumption time minus send time, in ms, for every consumed event."""
    return (distinct_deliveries(log).filter(F.col("processed_ms").isNotNull())
            .select("event_id", "pipeline_id", "sent_ms", "processed_ms",
                    (F.col("processed_ms") - F.col("sent_ms")).alias("delay_ms")))


def failed_send_rates(log: DataFrame) -> DataFrame:
    """Sends, failed sends, never-consumed sends and the failed share per pipeline."""
    return (distinct_deliveries(log).groupBy("pipeline_id")
            .agg(F.count(F.lit(1)).alias("sent"),
                 F.count_if(~F.col("send_ok")).alias("failed"),
                 F.count_if(F.col("send_ok") & F.col("processed_ms").isNull()).alias("never_processed"))
            .withColumn("failed_share", F.col("failed") / F.col("sent")))


def tick_buckets(deliveries: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Per pipeline and tick bucket: sends, failed sends, successful sends,
    consumptions, successful sends both sent and consumed by the tick, and
    consumptions per delay bound.

    Each send contributes one entry to the bucket of its send, one to the
    bucket of its consumption and one to the bucket of the later of the
    two; the entries are summed with map-side partial aggregation.
    """
    one, zero = F.lit(1), F.lit(0)
    delay = F.col("processed_ms") - F.col("sent_ms")

    def entry(tick, sent, failed, ok_sent, processed, done, delays):
        return F.struct(tick.alias("tick_ms"), sent.alias("sent"), failed.alias("failed"),
                        ok_sent.alias("ok_sent"), processed.alias("processed"), done.alias("done"),
                        *[d.alias(c) for d, c in zip(delays, DELAY_COLUMNS)])

    no_delays = [zero] * len(DELAY_BOUNDS_MS)
    entries = F.array(
        entry(ceil_tick_ms(F.col("sent_ms"), tick_ms), one,
              F.when(~F.col("send_ok"), one).otherwise(zero),
              F.when(F.col("send_ok"), one).otherwise(zero), zero, zero, no_delays),
        entry(ceil_tick_ms(F.col("processed_ms"), tick_ms), zero, zero, zero, one, zero,
              [F.when(delay <= b, one).otherwise(zero) for b in DELAY_BOUNDS_MS]),
        entry(F.when(F.col("send_ok") & F.col("processed_ms").isNotNull(),
                     ceil_tick_ms(F.greatest("sent_ms", "processed_ms"), tick_ms)),
              zero, zero, zero, zero, one, no_delays),
    )
    exploded = deliveries.select("pipeline_id", F.inline(entries))
    return (exploded.filter(F.col("tick_ms").isNotNull())
            .groupBy("pipeline_id", "tick_ms")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS + DELAY_COLUMNS]))


DAY_MS = 86_400_000


def report_ticks(buckets: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """The report ticks of each pipeline: every tick from the first at or
    after its first send to the first at or after its last send or
    consumption, generated one day at a time (``_day`` column)."""
    bounds = buckets.groupBy("pipeline_id").agg(
        F.min(F.when(F.col("sent") > 0, F.col("tick_ms"))).alias("_lo"),
        F.max("tick_ms").alias("_hi"))
    def day_of(column: str):
        return F.floor(F.col(column) / F.lit(DAY_MS)).cast("long")

    days = bounds.select("pipeline_id", "_lo", "_hi",
                         F.explode(F.sequence(day_of("_lo"), day_of("_hi"))).alias("_day"))
    first = F.greatest(F.col("_lo"), F.col("_day") * F.lit(DAY_MS))
    last = F.least(F.col("_hi"), (F.col("_day") + 1) * F.lit(DAY_MS) - F.lit(tick_ms))
    return days.select("pipeline_id", "_day",
                       F.explode(tick_grid(first, last, tick_ms)).alias("tick_ms"))


def _running(buckets: DataFrame, grid: DataFrame, columns: list[str]) -> DataFrame:
    """Running sums of bucket columns at every report tick.

    Sums run inside each (pipeline, day); the days before carry in from a
    running sum over one row per pipeline and day. Buckets before the
    first report tick (consumed before the first send) count too.
    """
    dated = buckets.withColumn("_day", F.floor(F.col("tick_ms") / F.lit(DAY_MS)).cast("long"))
    zero_days = grid.select("pipeline_id", "_day").distinct().select(
        "pipeline_id", "_day", *[F.lit(0).cast("long").alias(c) for c in columns])
    per_day = (dated.groupBy("pipeline_id", "_day").agg(*[F.sum(c).alias(c) for c in columns])
               .unionByName(zero_days)
               .groupBy("pipeline_id", "_day").agg(*[F.sum(c).alias(c) for c in columns]))
    before = (Window.partitionBy("pipeline_id").orderBy("_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_day.select("pipeline_id", "_day", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_carry_{c}") for c in columns])
    rows = (grid.withColumn("_grid", F.lit(True))
            .join(dated.select("pipeline_id", "_day", "tick_ms", *columns),
                  ["pipeline_id", "_day", "tick_ms"], "full"))
    inside = (Window.partitionBy("pipeline_id", "_day").orderBy("tick_ms")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = rows.join(carried, ["pipeline_id", "_day"]).select(
        "pipeline_id", "tick_ms", F.coalesce("_grid", F.lit(False)).alias("_grid"),
        *[(F.sum(F.coalesce(c, F.lit(0))).over(inside) + F.col(f"_carry_{c}")).alias(c)
          for c in columns])
    return summed.filter("_grid").drop("_grid")


def _trailing(buckets: DataFrame, grid: DataFrame, columns: list[str], range_ms: int,
              tick_ms: int = TICK_MS) -> DataFrame:
    """Sums of bucket columns over the trailing ``range_ms`` of every report
    tick. Each bucket is spread to the ticks whose range covers it, so no
    window over a pipeline's ticks is needed."""
    spread = buckets.select(
        "pipeline_id", *columns,
        F.explode(F.sequence(F.col("tick_ms"), F.col("tick_ms") + F.lit(range_ms - tick_ms),
                             F.lit(tick_ms).cast("long"))).alias("tick_ms"))
    sums = spread.groupBy("pipeline_id", "tick_ms").agg(*[F.sum(c).alias(c) for c in columns])
    return (grid.select("pipeline_id", "tick_ms").join(sums, ["pipeline_id", "tick_ms"], "left")
            .select("pipeline_id", "tick_ms", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns]))


def _buckets_and_grid(log: DataFrame, tick_ms: int) -> tuple[DataFrame, DataFrame]:
    buckets = tick_buckets(distinct_deliveries(log), tick_ms)
    return buckets, report_ticks(buckets, tick_ms)


def delivery_ticks(log: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """The report ticks of each pipeline."""
    _, grid = _buckets_and_grid(log, tick_ms)
    return grid.select("pipeline_id", "tick_ms")


def delivery_counters(log: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Cumulative sent, failed and consumed counts per pipeline at each tick."""
    buckets, grid = _buckets_and_grid(log, tick_ms)
    return _running(buckets, grid, ["sent", "failed", "processed"])


def delivery_backlog(log: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Successful sends not yet consumed at each tick."""
    buckets, grid = _buckets_and_grid(log, tick_ms)
    running = _running(buckets, grid, ["ok_sent", "done"])
    return running.select("pipeline_id", "tick_ms", (F.col("ok_sent") - F.col("done")).alias("backlog"))


def delivery_rates(log: DataFrame, range_ms: int = 60_000, tick_ms: int = TICK_MS) -> DataFrame:
    """Trailing per-second send, failure and consumption rates at each tick."""
    buckets, grid = _buckets_and_grid(log, tick_ms)
    seconds = range_ms / 1000.0
    sums = _trailing(buckets, grid, ["sent", "failed", "processed"], range_ms, tick_ms)
    return sums.select("pipeline_id", "tick_ms", (F.col("sent") / seconds).alias("in_rate"),
                       (F.col("failed") / seconds).alias("failed_rate"),
                       (F.col("processed") / seconds).alias("out_rate"))


def delay_histogram(log: DataFrame, bounds_ms: list[int] = DELAY_BOUNDS_MS) -> DataFrame:
    """Cumulative delay buckets per pipeline (inclusive bounds, then +Inf).

    One aggregate computes every bucket count at once; the wide result is
    then unpivoted into one row per bound.
    """
    delays = processing_delays(log)
    aggs = [F.count_if(F.col("delay_ms") <= b).alias(f"c{i}") for i, b in enumerate(bounds_ms)]
    aggs.append(F.count(F.lit(1)).alias(f"c{len(bounds_ms)}"))
    wide = delays.groupBy("pipeline_id").agg(*aggs, F.sum("delay_ms").alias("delay_sum"))
    labels = [str(b) for b in bounds_ms] + ["+Inf"]
    rows = F.array(*[F.struct(F.lit(label).alias("le"), F.col(f"c{i}").alias("count"))
                     for i, label in enumerate(labels)])
    return wide.select("pipeline_id", F.inline(rows), "delay_sum")


def delay_p95_from_log(log: DataFrame, q: float = 0.95, range_ms: int = 300_000,
                       tick_ms: int = TICK_MS) -> DataFrame:
    """Histogram-quantile delay per pipeline and tick over a trailing range.

    Consumed events are counted per consumption-tick bucket and delay
    bound; a tick sums the buckets of its trailing range and interpolates
    the quantile from those cumulative counts.
    """
    buckets, grid = _buckets_and_grid(log, tick_ms)
    cols = DELAY_COLUMNS + ["processed"]
    summed = _trailing(buckets, grid, cols, range_ms, tick_ms)
    les = [float(b) for b in DELAY_BOUNDS_MS] + [float("inf")]
    hist = F.array(*[F.struct(F.lit(le).alias("le"), F.col(c).cast("double").alias("c"))
                     for le, c in zip(les, cols)])
    return summed.select("pipeline_id", "tick_ms", F.col("processed").alias("events"),
                         histogram_quantile(q, hist).alias("p95_ms"))


def approx_delay_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, P95 and P99 delay per pipeline.

    ``percentile_approx`` keeps a mergeable quantile sketch per task and
    merges sketches per pipeline, so a hot pipeline never gathers its raw
    delays in one place. The relative rank error is ``1 / accuracy``.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return (processing_delays(log).groupBy("pipeline_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("pipeline_id", "n",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


__all__ = [
    "DELAY_BUCKET_LABELS", "approx_delay_quantiles", "delay_histogram", "delay_p95_from_log",
    "delivery_backlog", "delivery_counters", "delivery_rates", "delivery_ticks",
    "distinct_deliveries", "failed_send_rates", "processing_delays", "report_ticks", "tick_buckets",
]
