"""Readers of JSON files: the product catalog, event files and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import ENRICHED_EVENT, PRODUCTS, STORED_EVENTS, STRICT_EVENT


def read_catalog(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Load the product dimension as exactly two columns.

    JSON catalogs are arrays of objects, so they are read in multi-line mode
    with the declared schema: no junk rows for the brackets and no
    ``_corrupt_record`` column. Parquet catalogs are read as they are.
    """
    if fmt == "json":
        frame = spark.read.schema(PRODUCTS).option("multiLine", True).json(path)
    else:
        frame = spark.read.schema(PRODUCTS).format(fmt).load(path)
    return frame.select("product_id", "category")


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Load JSON array files of events for bulk replay, one row per element.

    ``path`` may be a file, a folder or a glob. Fields are typed the strict
    way (32-bit price, text timestamp).
    """
    return spark.read.schema(STRICT_EVENT).option("multiLine", True).json(path)


class EmptyLakeError(RuntimeError):
    """The event lake holds no rows yet."""


def read_event_lake(spark: SparkSession, path: str, require_rows: bool = True,
                    since=None, until=None) -> DataFrame:
    """Scan the enriched event lake that the ingest stream writes.

    For a lake partitioned by ``event_date``, ``since`` / ``until`` (dates,
    inclusive) prune the scan to those days.

    With ``require_rows`` the read stops with a message when the lake is
    missing or holds no rows. Rows are tested, not the folder listing,
    because the stream's sink creates its metadata folder before any data.
    """
    try:
        frame = spark.read.parquet(path)
        if "event_date" in frame.columns:
            if since is not None:
                frame = frame.filter(F.col("event_date") >= F.lit(since))
            if until is not None:
                frame = frame.filter(F.col("event_date") <= F.lit(until))
        frame = frame.select(*[F.col(f.name).cast(f.dataType) for f in ENRICHED_EVENT.fields])
    except Exception as exc:
        if require_rows:
            raise EmptyLakeError(
                f"No event lake data yet at {path}; let the ingest stream run, then retry."
            ) from exc
        raise
    if require_rows and frame.isEmpty():
        raise EmptyLakeError(
            f"No event lake data yet at {path}; let the ingest stream run, then retry.")
    return frame


def read_event_store(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Scan the event store (validated events), e.g. Parquet or a document DB.

    ``fmt="mongodb"`` with connection options reads the document collection
    through its connector when that connector is installed.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc"):
        reader = reader.schema(STORED_EVENTS)
    return reader.load(path) if path else reader.load()
