"""Running KPIs over the whole event store as an incremental aggregate.

Instead of re-reading the store every refresh, the stream keeps three
running aggregates in its state and emits the complete one-row result on
every trigger (every five seconds by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.reports import kpis
from clickpulse.sinks.batches import write_batch
from clickpulse.streaming.runner import await_all, with_trigger


def running_kpis(store: DataFrame) -> DataFrame:
    """Total events, purchases and purchase revenue over all history."""
    return kpis(store)


def run_kpi_refresh(store: DataFrame, path: str, checkpoint: str,
                    every: str | None = "5 seconds") -> StreamingQuery:
    """Write the KPI row under ``path`` on every trigger (complete output;
    read the newest with :func:`clickpulse.sinks.batches.read_latest_batch`).

    ``every=None`` processes what is available once and stops.
    """
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    writer = (running_kpis(store).writeStream.outputMode("complete")
              .foreachBatch(write_snapshot).option("checkpointLocation", checkpoint))
    query = with_trigger(writer, every).start()
    if every is None or every == "availableNow":
        await_all([query])
    return query
