"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpulse.session import run_folder


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write a table that is read more than once and return it as written.

    The files lie in the folder that all executors share, so a lost executor
    costs only its own running tasks. They stay until the owner of the
    checkpoint folder removes them.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
