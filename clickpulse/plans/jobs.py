"""End-to-end jobs: batch reports from the lake, bulk upload replay and the
autoscaler. Each job writes its outputs under a folder it is given and
returns its main result."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import experiments, signals
from clickpulse.operators.batch_reports import long_reports, report_groups, split_reports
from clickpulse.operators.decisions import scaling_decisions
from clickpulse.operators.uploads import not_array_files, upload_elements
from clickpulse.plans.events import enriched_events, lake_rows
from clickpulse.plans.telemetry import experiment_summary, health_gauges, risk_scores, tick_signals
from clickpulse.policy import DEFAULT_POLICY, REPLAYED_POLICIES, Policy
from clickpulse.schemas import SCORED_TICK
from clickpulse.session import materialize, run_folder
from clickpulse.sinks.metrics import write_health_metrics
from clickpulse.sinks.reports import export_reports, show_reports
from clickpulse.sinks.topic import publish_to_folder
from clickpulse.sources.files import read_event_lake
from clickpulse.sources.tables import read_folder_stream, read_metric_samples, read_table
from clickpulse.streaming.decisions import run_decision_stream


def run_batch_reports(spark: SparkSession, lake_path: str, out_dir: str,
                      show: bool = True) -> DataFrame:
    """Reports over the event lake: show all four, export three as CSV.

    Stops with :class:`clickpulse.sources.files.EmptyLakeError` when the lake
    holds no rows. Returns the four reports as one long table.
    """
    lake = read_event_lake(spark, lake_path)
    return reports_from_lake(lake, out_dir, show)


def reports_from_lake(lake: DataFrame, out_dir: str, show: bool = True) -> DataFrame:
    """Compute the four reports in one aggregate over ``lake``, keep that small
    result in the checkpoint folder, then show and export from it so the
    lake is scanned once."""
    groups = materialize(report_groups(lake))
    reports = split_reports(groups)
    if show:
        show_reports(reports)
    export_reports(reports, out_dir)
    return long_reports(reports)


def batch_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch reports over the enriched events of the topic table.

    The enriched rows are those the ingest stream lands in the lake; they
    are written to a lake folder under the run folder and reported from
    there, as the scheduled report job does.
    """
    root = run_folder(spark, "batch-reports")
    lake_rows(enriched_events(spark, data_dir)).write.parquet(f"{root}/lake")
    return run_batch_reports(spark, f"{root}/lake", f"{root}/reports")


def replay_uploads(files: DataFrame, publish: Callable[[DataFrame], None], rejects_path: str) -> DataFrame:
    """Publish one keyless message per element of each JSON-array file.

    ``publish`` writes the messages (see :mod:`clickpulse.sinks.topic` for the
    Kafka topic and its file form); files that are not a JSON array are listed
    at ``rejects_path``.
    Returns the published elements.
    """
    elements = upload_elements(files)
    publish(elements)
    not_array_files(files).write.mode("append").parquet(rejects_path)
    return elements


def bulk_upload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every uploaded file into the topic folder of a fresh run."""
    root = run_folder(spark, "bulk-upload")
    return replay_uploads(read_table(spark, data_dir, "upload_files"),
                          partial(publish_to_folder, path=f"{root}/topic"), f"{root}/not_array")


def run_autoscaler(spark: SparkSession, scored: DataFrame, root: str,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decide on scored ticks with durable per-pipeline state and publish gauges.

    The scored ticks of this round are appended to ``<root>/ticks``; the
    decision stream consumes new tick files with its state in
    ``<root>/checkpoints`` (so a restart resumes counters and cooldowns),
    appends decisions to ``<root>/decisions`` and the six gauges of every
    decided tick to ``<root>/gauges``.
    """
    scored.select(*SCORED_TICK.fieldNames()).write.mode("append").parquet(f"{root}/ticks")
    run_decision_stream(read_folder_stream(spark, f"{root}/ticks", SCORED_TICK),
                        f"{root}/decisions", f"{root}/checkpoints/decisions", policy)
    decided = spark.read.parquet(f"{root}/decisions").select(
        "pipeline_id", "tick_ms", "desired", "action", "up_hits", "down_hits")
    rows = (scored.join(decided, ["pipeline_id", "tick_ms"])
            .select("pipeline_id", "tick_ms", "lag", "p95_ms", "in_rate", "out_rate", "replicas",
                    "risk", "desired", "action", "up_hits", "down_hits"))
    write_health_metrics(experiments.health_gauges(rows), f"{root}/gauges")
    return rows


def autoscaler_job(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score every pipeline tick from the telemetry tables and decide."""
    root = run_folder(spark, "autoscaler")
    scored = risk_scores(spark, data_dir, policy)
    staged = f"{root}/scored"
    scored.write.parquet(staged)
    return run_autoscaler(spark, spark.read.parquet(staged), root, policy)


def policy_replay_job(spark: SparkSession, data_dir: str,
                      policies: Mapping[str, Policy] = REPLAYED_POLICIES) -> DataFrame:
    """What each named policy would have recommended on the recorded telemetry.

    The signals are gathered once; every policy then scores and decides all
    ticks on its own. One row per policy and pipeline.
    """
    gathered = materialize(tick_signals(spark, data_dir))
    decided = [scaling_decisions(signals.risk_scores(gathered, policy), policy)
               .withColumn("policy", F.lit(name)) for name, policy in policies.items()]
    return experiments.policy_outcomes(reduce(DataFrame.unionByName, decided))


def experiment_summary_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the experiment result table to ``out_dir`` and return it."""
    summary = experiment_summary(spark, data_dir)
    summary.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment result table, written to a fresh run folder and read back."""
    root = run_folder(spark, "experiment-summary")
    return experiment_summary_job(spark, data_dir, f"{root}/experiment_summary")


def publish_health_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the six gauges of every decision tick to a metric samples
    folder of a fresh run and return the appended rows."""
    root = run_folder(spark, "health-gauges")
    write_health_metrics(health_gauges(spark, data_dir), f"{root}/metric_samples")
    return read_metric_samples(spark, f"{root}/metric_samples")


__all__ = ["autoscaler_job", "batch_reports_job", "bulk_upload_job", "experiment_results",
           "experiment_summary_job", "policy_replay_job", "publish_health_gauges", "replay_uploads", "reports_from_lake",
           "run_autoscaler", "run_batch_reports"]
