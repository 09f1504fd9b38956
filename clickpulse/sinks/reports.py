"""Showing and exporting the batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.sinks.versions import newest_version, write_version

# Reports written as CSV; category counts are only shown.
EXPORTED_REPORTS = ("event_counts", "revenue", "time_analysis")


def show_reports(reports: dict[str, DataFrame], rows: int = 20) -> None:
    """Print each report (the first ``rows`` rows) to standard output."""
    for name, frame in reports.items():
        print(f"{name}:")
        frame.show(rows, truncate=False)


def export_reports(reports: dict[str, DataFrame], out_dir: str,
                   names: tuple[str, ...] = EXPORTED_REPORTS) -> None:
    """Write each exported report as CSV with a header under ``<out_dir>/<name>``.

    A later export takes the place of an earlier one for readers, which find
    the current files with :func:`read_export`.
    """
    for name in names:
        write_version(reports[name], f"{out_dir}/{name}", "csv", header="true")


def read_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The latest complete export of a report, all columns as text."""
    return spark.read.csv(newest_version(spark, f"{out_dir}/{name}"), header=True)
