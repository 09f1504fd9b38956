"""Experiment analysis: replica cost, overload recovery and run summaries.

A run is one pipeline; its scenario and method labels come from its
replica samples and only group runs - they say nothing about either
scaling method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.policy import DEFAULT_POLICY

DAY_MS = 24 * 60 * 60 * 1000


def replica_minutes(replicas: DataFrame, sample_s: int = 30) -> DataFrame:
    """Sampled replicas times the sample interval, in minutes, per run."""
    return replicas.groupBy("pipeline_id", "scenario", "method", "run").agg(
        F.count(F.lit(1)).alias("samples"),
        (F.sum("replicas") * sample_s / 60.0).alias("replica_minutes"))


def run_labels(replicas: DataFrame) -> DataFrame:
    """Scenario and method of each pipeline."""
    return replicas.groupBy("pipeline_id").agg(F.min("scenario").alias("scenario"),
                                               F.min("method").alias("method"))


def recovery_times(signals: DataFrame, sla_ms: float = DEFAULT_POLICY.delay_sla_ms,
                   segment_ms: int = DAY_MS) -> DataFrame:
    """Overload episodes (P95 above the SLA) and the seconds to recover.

    Ticks with an undefined P95 are skipped. An episode starts at a breach
    whose previous kept tick was not a breach (or that is the first kept
    tick) and ends at the next kept tick at or below the SLA; it has no end
    when that never comes.

    Ticks are put in order per pipeline and ``segment_ms`` of time. What an
    episode needs from other segments, the state before it and the next
    recovery after it, comes from one summary row per segment, so no task
    holds the whole history of a pipeline.
    """
    breach = F.col("p95_ms") > sla_ms
    kept = signals.filter(F.col("p95_ms").isNotNull()).select(
        "pipeline_id", "tick_ms", F.floor(F.col("tick_ms") / segment_ms).alias("segment"), breach.alias("breach"),
        F.when(~breach, F.col("tick_ms")).alias("ok_ms"))

    segment = Window.partitionBy("pipeline_id", "segment")
    later_ticks = segment.orderBy(F.col("tick_ms").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = (kept.withColumn("before", F.lag("breach").over(segment.orderBy("tick_ms")))
              .withColumn("recovered_ms", F.min("ok_ms").over(later_ticks))
              .filter(F.col("breach") & ~F.coalesce("before", F.lit(False))))

    pipeline = Window.partitionBy("pipeline_id")
    later_segments = pipeline.orderBy(F.col("segment").desc()).rowsBetween(Window.unboundedPreceding, -1)
    around = (kept.groupBy("pipeline_id", "segment")
              .agg(F.max_by("breach", "tick_ms").alias("last"), F.min("ok_ms").alias("first_ok_ms"))
              .select("pipeline_id", "segment", F.lag("last").over(pipeline.orderBy("segment")).alias("entered"),
                      F.min("first_ok_ms").over(later_segments).alias("next_ok_ms")))

    # A start without a tick before it in its segment may continue an episode.
    return (starts.join(around, ["pipeline_id", "segment"])
            .filter(~F.coalesce("before", "entered", F.lit(False)))
            .withColumn("end_tick_ms", F.coalesce("recovered_ms", "next_ok_ms"))
            .select("pipeline_id", F.col("tick_ms").alias("start_tick_ms"), "end_tick_ms",
                    ((F.col("end_tick_ms") - F.col("tick_ms")) / 1000.0).alias("recovery_s")))


def sla_breach_share(signals: DataFrame, labels: DataFrame,
                     sla_ms: float = DEFAULT_POLICY.delay_sla_ms) -> DataFrame:
    """Share of ticks with a defined P95 above the SLA, per scenario and method."""
    kept = signals.filter(F.col("p95_ms").isNotNull()).join(labels, "pipeline_id")
    return (kept.groupBy("scenario", "method")
            .agg(F.count(F.lit(1)).alias("ticks"), F.count_if(F.col("p95_ms") > sla_ms).alias("breaches"))
            .withColumn("breach_share", F.col("breaches") / F.col("ticks")))


def scaling_action_counts(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Ticks per recommended action, per scenario and method."""
    return (decisions.join(labels, "pipeline_id")
            .groupBy("scenario", "method", "action").agg(F.count(F.lit(1)).alias("ticks")))


def policy_outcomes(decisions: DataFrame) -> DataFrame:
    """Ticks by action and the mean desired replicas, per policy and pipeline."""
    actions = {"scale_ups": "scale_up", "scale_downs": "scale_down", "holds": "hold", "cooldowns": "cooldown"}
    return decisions.groupBy("policy", "pipeline_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        *[F.count_if(F.col("action") == action).alias(name) for name, action in actions.items()],
        F.avg("desired").alias("avg_desired"))


def throughput_per_replica(signals: DataFrame) -> DataFrame:
    """Processed rate per consumer replica at each tick."""
    return signals.select("pipeline_id", "tick_ms", "out_rate", "replicas",
                          (F.col("out_rate") / F.col("replicas")).alias("per_replica"))


def experiment_summary(signals: DataFrame, episodes: DataFrame, minutes: DataFrame,
                       labels: DataFrame) -> DataFrame:
    """Per scenario and method, the mean over runs of each run's mean P95,
    lag, throughput, recovery time and replica-minutes."""
    per_run = (signals.groupBy("pipeline_id")
               .agg(F.avg("p95_ms").alias("p95"), F.avg("lag").alias("lag"),
                    F.avg("out_rate").alias("throughput")))
    recovery = (episodes.filter(F.col("end_tick_ms").isNotNull()).groupBy("pipeline_id")
                .agg(F.avg("recovery_s").alias("recovery")))
    cost = minutes.groupBy("pipeline_id").agg(F.sum("replica_minutes").alias("replica_minutes"))
    runs = (labels.join(per_run, "pipeline_id", "left").join(recovery, "pipeline_id", "left")
            .join(cost, "pipeline_id", "left"))
    return runs.groupBy("scenario", "method").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("p95").alias("avg_p95_ms"),
        F.avg("lag").alias("avg_lag"),
        F.avg("throughput").alias("avg_throughput_eps"),
        F.avg("recovery").alias("avg_recovery_s"),
        F.avg("replica_minutes").alias("avg_replica_minutes"))


# The six health gauges of a decision tick and the column each one reports.
HEALTH_GAUGES = [
    ("risk_score", "risk"),
    ("desired_replicas", "desired"),
    ("lag_value", "lag"),
    ("p95_delay_ms", "p95_ms"),
    ("input_rate_eps", "in_rate"),
    ("processed_rate_eps", "out_rate"),
]


def health_gauges(decided: DataFrame) -> DataFrame:
    """The six gauges of each decision tick as metric-sample rows.

    Gauges with a NULL value are left out; instance and le are NULL.
    """
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                     for name, col in HEALTH_GAUGES])
    return (decided.select("pipeline_id", "tick_ms", F.inline(rows))
            .filter(F.col("value").isNotNull())
            .select("metric", "pipeline_id", F.lit(None).cast("string").alias("instance"),
                    F.lit(None).cast("string").alias("le"),
                    F.timestamp_millis("tick_ms").alias("ts"), "value"))
