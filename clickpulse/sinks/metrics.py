"""Appending computed gauges to the metric samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpulse.schemas import METRIC_SAMPLES


def write_health_metrics(gauges: DataFrame, path: str) -> None:
    """Append gauge rows (the metric samples layout) to a samples folder."""
    gauges.select(*METRIC_SAMPLES.fieldNames()).write.mode("append").parquet(path)
