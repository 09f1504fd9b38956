"""The topic commands, with a folder in place of the Kafka topic."""

import datetime as dt
import json

from clickpulse.__main__ import main
from clickpulse.schemas import EVENT_MESSAGES, UPLOAD_FILES
from clickpulse.sinks import topic as topic_sink
from clickpulse.sources import topic as topic_source
from clickpulse.sources.tables import read_folder_stream

NOW = dt.datetime(2026, 3, 3, 9, 0)


def test_ingest_lands_the_topic(spark, tmp_path, monkeypatch):
    # A message and a catalog made up for the test.
    event = {"user_id": "U8", "event_type": "view_product", "product_id": "T-7", "timestamp": "2026-03-03T08:59:00Z"}
    landed, catalog, out = (str(tmp_path / name) for name in ("landed", "catalog.json", "out"))
    spark.createDataFrame([(0, 0, NOW, json.dumps(event).encode())], EVENT_MESSAGES).write.parquet(landed)
    (tmp_path / "catalog.json").write_text('[{"product_id":"T-7","category":"Tents"}]')
    monkeypatch.setattr(topic_source, "read_event_stream",
                        lambda session, servers, topic: read_folder_stream(session, landed, EVENT_MESSAGES))
    assert main(["ingest", "broker:9092", catalog, out, "--every", "availableNow"]) == 0
    assert [(r.user_id, r.category) for r in spark.read.parquet(f"{out}/lake").collect()] == [("U8", "Tents")]


def test_publish_sends_every_element(spark, tmp_path, monkeypatch):
    sent, rejects = str(tmp_path / "sent"), str(tmp_path / "rejects")
    files = [(1, "a", NOW, '[{"b":1}, "2"]'), (2, "c", NOW, "{}")]
    spark.createDataFrame(files, UPLOAD_FILES).write.parquet(str(tmp_path / "upload_files.parquet"))
    monkeypatch.setattr(topic_sink, "publish_events",
                        lambda values, servers, topic: topic_sink.publish_to_folder(values, sent))
    assert main(["publish", "broker:9092", str(tmp_path), rejects]) == 0
    assert sorted(r.value for r in spark.read.parquet(sent).collect()) == ['"2"', '{"b":1}']
    assert [r.status for r in spark.read.parquet(rejects).collect()] == ["not_array"]
