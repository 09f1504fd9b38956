"""Consumer-group offsets: lag per tick and offset sanity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """End minus committed offset, floored at 0, summed over the tick's
    partitions that have a commit; NULL when none has."""
    backlog = F.when(F.col("committed_offset").isNotNull(),
                     F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)))
    return offsets.groupBy("pipeline_id", "tick_ms").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum(backlog).alias("lag"))


def offset_anomalies(offsets: DataFrame) -> DataFrame:
    """Rows whose offsets are inconsistent, one row per problem.

    Problems: committed beyond end, no commit yet, and end or committed
    offset below the previous tick's value of the same partition.
    """
    by_partition = Window.partitionBy("pipeline_id", "partition_id").orderBy("tick_ms")
    prev_end = F.lag("end_offset").over(by_partition)
    prev_committed = F.lag("committed_offset").over(by_partition)
    problems = F.array(
        F.when(F.col("committed_offset") > F.col("end_offset"), F.lit("committed_beyond_end")),
        F.when(F.col("committed_offset").isNull(), F.lit("no_commit")),
        F.when(F.col("end_offset") < prev_end, F.lit("end_decreased")),
        F.when(F.col("committed_offset") < prev_committed, F.lit("committed_decreased")),
    )
    return (offsets.select("pipeline_id", "partition_id", "tick_ms",
                           F.filter(problems, lambda p: p.isNotNull()).alias("_p"))
            .select("pipeline_id", "partition_id", "tick_ms", F.explode("_p").alias("problem")))
