"""The lenient consumer as a stream: type each message leniently, set
refused messages aside with their reason, insert accepted events into the
event store and record processing delays and the processed count.

Each micro-batch attempt is written once under its batch id, and readers
keep the newest attempt of each batch (:mod:`clickpulse.sinks.batches`),
so a batch replayed after a failure replaces its own output instead of
adding to it. Intake per micro-batch is bounded by the source options
(``maxOffsetsPerTrigger`` for the topic, ``maxFilesPerTrigger`` for files).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.histogram import DELAY_BOUNDS_MS
from clickpulse.operators.events import MESSAGE_KEY, decode_payload, lenient_events
from clickpulse.sinks.batches import write_batch
from clickpulse.sinks.store import write_documents
from clickpulse.streaming.deliveries import first_deliveries
from clickpulse.streaming.runner import await_all, with_trigger

STORE_COLUMNS = [*MESSAGE_KEY, "user_id", "event_type", "product_id", "timestamp", "price"]


@dataclass(frozen=True)
class ConsumerPaths:
    store: str
    rejects: str
    metrics: str
    checkpoint: str

    @staticmethod
    def under(root: str) -> "ConsumerPaths":
        return ConsumerPaths(f"{root}/store", f"{root}/rejects", f"{root}/metrics",
                             f"{root}/checkpoints/consumer")


def consumed_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct messages typed leniently, with reject reason and event time.

    ``dedupe=False`` skips removing landed copies (a Kafka source never
    repeats an offset).
    """
    # The payload of an accepted message is not needed any more.
    refused_text = F.when(F.col("reason").isNotNull(), F.col("value_text")).alias("value_text")
    flat = lenient_events(decode_payload(messages)).select(
        *MESSAGE_KEY, refused_text, "user_id", "event_type", "product_id", "timestamp", "price", "event_ts", "reason")
    return first_deliveries(flat) if dedupe else flat


def batch_delay_buckets(batch: DataFrame, batch_id: int) -> DataFrame:
    """Delay-bucket counts of one batch's accepted messages (consumption time
    minus event time), and how many messages it ``processed`` in all."""
    accepted = F.col("reason").isNull()
    delay = F.when(accepted, F.unix_millis(F.current_timestamp()) - F.unix_millis(F.col("event_ts")))
    counts = [F.count_if(delay <= b).alias(str(b)) for b in DELAY_BOUNDS_MS]
    wide = batch.agg(*counts, F.count_if(accepted).alias("+Inf"),
                     F.coalesce(F.sum(delay), F.lit(0)).alias("delay_sum"),
                     F.count(F.lit(1)).alias("processed"))
    labels = [str(b) for b in DELAY_BOUNDS_MS] + ["+Inf"]
    rows = F.array(*[F.struct(F.lit(label).alias("le"), F.col(f"`{label}`").alias("count"))
                     for label in labels])
    return wide.select(F.lit(batch_id).alias("batch_id"), F.current_timestamp().alias("ts"),
                       F.inline(rows), "delay_sum", "processed")


def run_consumer(consumed: DataFrame, paths: ConsumerPaths, trigger: str | None = None,
                 store_format: str = "parquet",
                 store_options: dict[str, str] | None = None) -> StreamingQuery:
    """Start the consumer query; with ``availableNow`` wait for it to finish."""

    def write_outputs(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted = batch.filter(F.col("reason").isNull())
            write_documents(accepted.select(*STORE_COLUMNS), MESSAGE_KEY, batch_id, store_format,
                            paths.store, store_options)
            write_batch(batch.filter(F.col("reason").isNotNull())
                        .select(*MESSAGE_KEY, "reason", "value_text"), paths.rejects, batch_id)
            write_batch(batch_delay_buckets(batch, batch_id), paths.metrics, batch_id)
        finally:
            batch.unpersist()

    writer = consumed.writeStream.foreachBatch(write_outputs) \
        .option("checkpointLocation", paths.checkpoint)
    query = with_trigger(writer, trigger).start()
    if trigger is None or trigger == "availableNow":
        await_all([query])
    return query
