"""Queries over the delivery log, metric samples, offsets and replica samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import decisions, delivery, experiments, metrics, offsets, signals
from clickpulse.policy import DEFAULT_POLICY, Policy
from clickpulse.session import materialize
from clickpulse.sources.tables import read_table


def _log(spark, data_dir):
    return read_table(spark, data_dir, "delivery_log")


def _samples(spark, data_dir):
    return read_table(spark, data_dir, "metric_samples")


def _offsets(spark, data_dir):
    return read_table(spark, data_dir, "group_offsets")


def _replicas(spark, data_dir):
    return read_table(spark, data_dir, "replica_samples")


def processing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing delay of each consumed event in milliseconds."""
    return delivery.processing_delays(_log(spark, data_dir))


def failed_send_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed sends and their share of all sends, per pipeline."""
    return delivery.failed_send_rates(_log(spark, data_dir))


def delivery_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sent, failed and consumed events per pipeline and tick."""
    return delivery.delivery_counters(_log(spark, data_dir))


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent but not yet consumed events per pipeline and tick."""
    return delivery.delivery_backlog(_log(spark, data_dir))


def delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-minute send, failure and consumption rates per tick."""
    return delivery.delivery_rates(_log(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative processing-delay histogram per pipeline."""
    return delivery.delay_histogram(_log(spark, data_dir))


def delay_p95_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute histogram P95 delay per pipeline and tick, from the log."""
    return delivery.delay_p95_from_log(_log(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, P95 and P99 delay per pipeline."""
    return delivery.approx_delay_quantiles(_log(spark, data_dir))


def metric_series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the delay histogram's +Inf bucket (the default selector)."""
    return metrics.select_series(_samples(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing per-second rate of every counter series at each tick."""
    return metrics.counter_rates(_samples(spark, data_dir))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter restarts per series."""
    return metrics.counter_resets(_samples(spark, data_dir))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than two scrape intervals in each series."""
    return metrics.scrape_gaps(_samples(spark, data_dir))


def summed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and processed events per second per pipeline and tick."""
    return metrics.summed_rates(metrics.counter_rates(_samples(spark, data_dir)))


def delay_p95_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute histogram P95 delay per pipeline and tick, from scrapes."""
    return metrics.delay_p95_from_samples(metrics.counter_rates(_samples(spark, data_dir)))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer group backlog per pipeline and tick."""
    return offsets.consumer_lag(_offsets(spark, data_dir))


def offset_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inconsistent consumer group offsets."""
    return offsets.offset_anomalies(_offsets(spark, data_dir))


def tick_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, P95, rates and replicas of each pipeline at each decision tick."""
    return signals.tick_signals(_samples(spark, data_dir), _offsets(spark, data_dir),
                                _replicas(spark, data_dir))


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of the input rate since the previous tick."""
    return signals.rate_trend(tick_signals(spark, data_dir)).select(
        "pipeline_id", "tick_ms", "in_rate", "prev_rate", "trend")


def normalized_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, P95 and replicas over their policy targets."""
    return signals.normalized_signals(tick_signals(spark, data_dir))


def risk_scores(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """SLA risk per pipeline and tick."""
    return signals.risk_scores(tick_signals(spark, data_dir), policy)


def scaling_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling recommendations per pipeline and tick (default policy)."""
    return decisions.scaling_decisions(risk_scores(spark, data_dir))


def autoscaler_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, risk and recommendation of every pipeline and tick."""
    scored = materialize(risk_scores(spark, data_dir))
    decided = decisions.scaling_decisions(scored).select(
        "pipeline_id", "tick_ms", "desired", "action", "up_hits", "down_hits")
    return (scored.join(decided, ["pipeline_id", "tick_ms"])
            .select("pipeline_id", "tick_ms", "lag", "p95_ms", "in_rate", "out_rate", "replicas",
                    "risk", "desired", "action", "up_hits", "down_hits"))


def health_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six health gauges of each decision tick as metric-sample rows."""
    return experiments.health_gauges(autoscaler_rows(spark, data_dir))


def replica_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica cost of each experiment run in minutes."""
    return experiments.replica_minutes(_replicas(spark, data_dir))


def recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overload episodes and their recovery time."""
    return experiments.recovery_times(tick_signals(spark, data_dir))


def sla_breach_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ticks above the delay SLA per scenario and method."""
    return experiments.sla_breach_share(tick_signals(spark, data_dir),
                                        experiments.run_labels(_replicas(spark, data_dir)))


def scaling_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations by action per scenario and method."""
    return experiments.scaling_action_counts(scaling_decisions(spark, data_dir),
                                             experiments.run_labels(_replicas(spark, data_dir)))


def throughput_per_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rate per replica at each tick."""
    return experiments.throughput_per_replica(tick_signals(spark, data_dir))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment result table per scenario and method."""
    replicas = _replicas(spark, data_dir)
    ticks = materialize(tick_signals(spark, data_dir))
    return experiments.experiment_summary(ticks, experiments.recovery_times(ticks),
                                          experiments.replica_minutes(replicas),
                                          experiments.run_labels(replicas))


__all__ = [
    "approx_delay_quantiles", "autoscaler_rows", "consumer_lag", "counter_rates", "counter_resets",
    "delay_histogram", "delay_p95_from_log", "delay_p95_from_samples", "delivery_backlog",
    "delivery_counters", "delivery_rates", "experiment_summary", "failed_send_rates",
    "health_gauges", "metric_series_select", "normalized_signals", "offset_anomalies",
    "processing_delays", "rate_trend", "recovery_times", "replica_minutes", "risk_scores",
    "scaling_action_counts", "scaling_decisions", "scrape_gaps", "sla_breach_share",
    "summed_rates", "throughput_per_replica", "tick_signals",
]
