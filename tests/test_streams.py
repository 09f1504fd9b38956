"""Late data, restarts and redelivery in the streaming ingest."""

import contextlib
import datetime as dt
import io
import json
from clickpulse.schemas import EVENT_MESSAGES
from clickpulse.streaming.consumer import batch_delay_buckets

RUNS = [
    ["10:00:01", "10:00:09", "10:00:10", "10:01:10"],
    ["10:00:05", "10:00:15", "10:02:00"],
    ["10:10:00"],
]
# Events that each run's counts lack, of all that landed so far in their window.
DROPPED = [
    set(),
    {("10:00:00", 3, 1)},
    {("10:00:00", 3, 1)},
]
EMITTED = [
    {("10:00:00", 2)},
    {("10:00:10", 2)},
    {("10:01:10", 1), ("10:02:00", 1)},
]


def _rows(times, first_offset):
    # Events made up for the test: one user viewing one product.
    out = []
    for i, t in enumerate(times):
        payload = {"user_id": "U1", "event_type": "view_product", "product_id": "P1",
                   "timestamp": f"2026-03-31T{t}Z", "price": 1}
        out.append((0, first_offset + i, dt.datetime(2026, 3, 31, 12, 0, 0), json.dumps(payload).encode()))
    return out


def test_delay_buckets_count_accepted_messages_only(spark):
    # Made-up messages: one just consumed, one a day old, one refused.
    batch = spark.sql("""SELECT current_timestamp() AS event_ts, CAST(NULL AS STRING) AS reason
                         UNION ALL SELECT current_timestamp() - INTERVAL 1 DAY, NULL
                         UNION ALL SELECT current_timestamp(), 'bad_price'""")
    rows = {r.le: (r["count"], r.processed) for r in batch_delay_buckets(batch, 4).collect()}
    assert rows.pop("+Inf") == (2, 3)
    assert set(rows.values()) == {(1, 3)}


def _tables_of_files(spark, folder):
    """Tables made up for the test, each a folder of files: three events, one
    delivered twice, and a message that is no event."""
    rows = _rows(["10:00:01", "10:00:09", "10:05:00"], 0)
    rows += [rows[0], (0, 3, rows[0][2], b"no event")]
    messages = spark.createDataFrame(rows, EVENT_MESSAGES).repartition(3)
    messages.write.parquet(f"{folder}/event_messages.parquet")
    (spark.createDataFrame([("P1", "Books")], "product_id string, category string")
     .write.parquet(f"{folder}/products.parquet"))
    return str(folder)
