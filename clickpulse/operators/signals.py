"""Decision-tick signals and the SLA risk score.

For each pipeline and 30 s tick the scorer needs the consumer lag, the P95
processing delay, the input and processed rates and the replica count.
Each signal is computed per (pipeline, tick) on its own and the results are
joined on that key; all inputs are already one row per key and tick, so the
joins shuffle small frames that share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.ticks import TICK_MS, tick_grid
from clickpulse.operators.metrics import counter_rates, rate_signals
from clickpulse.operators.offsets import consumer_lag
from clickpulse.operators.ordering import previous_by_day
from clickpulse.policy import DEFAULT_POLICY, Policy

KEY = ["pipeline_id", "tick_ms"]
DAY_MS = 86_400_000


def replica_ticks(replicas: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Every tick from a pipeline's first to its last replica sample."""
    bounds = replicas.groupBy("pipeline_id").agg(F.min("tick_ms").alias("_lo"),
                                                 F.max("tick_ms").alias("_hi"))
    return bounds.select("pipeline_id",
                         F.explode(tick_grid(F.col("_lo"), F.col("_hi"), tick_ms)).alias("tick_ms"))


def align_signals(ticks: DataFrame, lag: DataFrame, rates: DataFrame,
                  replicas: DataFrame) -> DataFrame:
    """Gather the five signals for each tick and fill absent ones.

    ``rates`` is :func:`clickpulse.operators.metrics.rate_signals` output. A
    missing lag or rate is 0.0; a tick without delay buckets has P95 0.0
    while an undefined P95 (no delays in range) stays NULL; a missing, NULL
    or zero replica count is 1. ``present`` tells whether the tick had a
    replica sample.
    """
    lag = lag.select(*KEY, F.col("lag").cast("double").alias("_lag"))
    rates = rates.select(*KEY, F.col("in_rate").alias("_in"), F.col("out_rate").alias("_out"),
                         F.col("p95_ms").alias("_p95"), F.col("has_buckets").alias("_has_p95"))
    reps = replicas.select(*KEY, F.col("replicas").alias("_rep"), F.lit(True).alias("_present"))
    joined = ticks.join(lag, KEY, "left").join(rates, KEY, "left").join(reps, KEY, "left")
    return joined.select(
        *KEY,
        F.coalesce("_lag", F.lit(0.0)).alias("lag"),
        F.when(F.coalesce("_has_p95", F.lit(False)), F.col("_p95")).otherwise(F.lit(0.0))
        .alias("p95_ms"),
        F.coalesce("_in", F.lit(0.0)).alias("in_rate"),
        F.coalesce("_out", F.lit(0.0)).alias("out_rate"),
        F.when(F.coalesce("_rep", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("_rep"))
        .cast("int").alias("replicas"),
        F.coalesce("_present", F.lit(False)).alias("present"),
    )


def tick_signals(samples: DataFrame, offsets: DataFrame, replicas: DataFrame,
                 tick_ms: int = TICK_MS) -> DataFrame:
    """Signals of every pipeline at every 30 s tick of its experiment run."""
    rates = rate_signals(counter_rates(samples, tick_ms))
    return align_signals(replica_ticks(replicas, tick_ms), consumer_lag(offsets), rates, replicas)


def rate_trend(signals: DataFrame) -> DataFrame:
    """Relative change of the input rate since the previous tick.

    The previous rate starts at 0.0, so the first tick's trend is ten times
    its input rate (the denominator is floored at 0.1). The lookup of the
    previous tick is split by day (see
    :func:`clickpulse.operators.ordering.previous_by_day`).
    """
    day = F.floor(F.col("tick_ms") / F.lit(DAY_MS)).cast("long")
    previous = previous_by_day(signals, ["pipeline_id"], "tick_ms", "in_rate", "prev_rate", day)
    return (previous.withColumn("prev_rate", F.coalesce(F.col("prev_rate"), F.lit(0.0)))
            .withColumn("trend", (F.col("in_rate") - F.col("prev_rate"))
                        / F.greatest(F.col("prev_rate"), F.lit(0.1))))


def normalized_signals(signals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lag, P95 and replicas divided by their targets (each floored at 1)."""
    return signals.select(
        *KEY,
        (F.col("lag") / max(policy.lag_target, 1.0)).alias("lag_norm"),
        (F.col("p95_ms") / max(policy.delay_sla_ms, 1.0)).alias("delay_norm"),
        (F.col("replicas") / float(max(policy.max_replicas, 1))).alias("cost_norm"))


def risk_scores(signals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Weighted lag + delay + positive trend - replica cost, unclamped.

    NULL when the P95 is undefined, which puts the tick in the dead band.
    """
    trended = rate_trend(signals)
    lag_norm = F.col("lag") / max(policy.lag_target, 1.0)
    delay_norm = F.col("p95_ms") / max(policy.delay_sla_ms, 1.0)
    cost_norm = F.col("replicas") / float(max(policy.max_replicas, 1))
    risk = (policy.w_lag * lag_norm + policy.w_delay * delay_norm
            + policy.w_trend * F.greatest(F.col("trend"), F.lit(0.0))
            - policy.w_cost * cost_norm)
    return trended.select(*KEY, "lag", "p95_ms", "in_rate", "out_rate", "replicas", "trend",
                          risk.alias("risk"))
