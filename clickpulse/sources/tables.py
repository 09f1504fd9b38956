"""Batch and file-stream readers of the Parquet tables, with explicit schemas.

A table lives at ``<data_dir>/<name>.parquet``, a file or a folder of files.
Reads declare the schema, so Spark prunes columns and pushes filters into the
scan without an inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import METRIC_SAMPLES, TABLES
from clickpulse.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``data_dir`` as a file stream.

    ``max_files_per_trigger`` bounds the intake of a micro-batch.
    """
    # A file stream takes a plain path for a folder; a pattern may also name a single file.
    return read_folder_stream(spark, table_path(data_dir, f"{{{name}}}"), TABLES[name], max_files_per_trigger)


def read_folder_stream(spark: SparkSession, path: str, schema,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream (files in arrival order)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_metric_samples(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Scraped metric samples from a Parquet folder or file, as a batch or a stream."""
    if stream:
        return spark.readStream.schema(METRIC_SAMPLES).parquet(path)
    return spark.read.schema(METRIC_SAMPLES).parquet(path)
