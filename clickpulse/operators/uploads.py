"""Uploaded JSON event files: classification and one row per array element.

Each element keeps its own JSON text, with its field order intact, and is then
typed like a topic message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.event_time import parse_iso_time
from clickpulse.functions.json_fields import EVENT_FIELDS, array_elements, strict_event, valid_json


def _classified(files: DataFrame) -> DataFrame:
    elements = F.col("_elements")
    status = (F.when(F.size(elements) > 0, F.lit("ok"))
              .when(elements.isNotNull(), F.lit("empty"))
              .when(valid_json(F.col("body")), F.lit("not_array"))
              .otherwise(F.lit("invalid_json")))
    return files.withColumn("_elements", array_elements(F.col("body"))).withColumn("status", status)


def upload_elements(files: DataFrame) -> DataFrame:
    """One row per element of each JSON-array file: file_id, pos, value.

    ``value`` is the element as compact JSON text; a repeated upload yields
    its elements again under its own file id.
    """
    return (_classified(files).filter(F.col("status") == "ok")
            .select("file_id", F.posexplode("_elements").alias("pos", "value"))
            .withColumn("pos", F.col("pos").cast("int")))


def upload_file_events(files: DataFrame) -> DataFrame:
    """Typed event rows of uploaded files, with the event time parsed."""
    elements = upload_elements(files)
    parsed = strict_event(F.col("value"))
    return elements.select(
        "file_id", "pos",
        *[parsed[f].alias(f) for f in EVENT_FIELDS if f not in ("timestamp", "price")],
        parse_iso_time(parsed["timestamp"]).alias("event_ts"),
        parsed["price"].alias("price"),
    )


def upload_file_status(files: DataFrame) -> DataFrame:
    """Status and element count of each file, and the upload it repeats.

    ``repeat_of`` is the smallest other file id with the same path, the same
    body and an earlier upload time. Bodies are compared by a 256-bit digest
    plus their length, so the window shuffles digests, not file bodies.
    """
    classified = (_classified(files)
                  .select("file_id", "path", "uploaded_at", "status",
                          F.when(F.col("status") == "ok", F.size("_elements"))
                          .otherwise(F.lit(0)).cast("int").alias("elements"),
                          F.sha2(F.col("body"), 256).alias("_digest"),
                          F.length("body").alias("_len")))
    earlier = (Window.partitionBy("path", "_digest", "_len")
               .orderBy(F.unix_micros("uploaded_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return classified.select("file_id", "path", "status", "elements",
                             F.min("file_id").over(earlier).alias("repeat_of"))


def not_array_files(files: DataFrame) -> DataFrame:
    """Files that cannot be replayed because they are not a JSON array."""
    return (_classified(files).filter(~F.col("status").isin("ok", "empty"))
            .select("file_id", "path", "status"))
