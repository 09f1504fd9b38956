"""Sources and sinks round-trip through fresh folders."""

import datetime as dt
import os
import time

import pytest

from clickpulse.plans.jobs import run_batch_reports
from clickpulse.schemas import ENRICHED_EVENT
from clickpulse.sinks.reports import export_reports, read_export
from clickpulse.sources.files import EmptyLakeError, read_catalog, read_event_files, read_event_lake

# A catalog and an event file laid out one object per line inside a JSON
# array, as they are dropped for replay (values made up for the test).
CATALOG = """[
  {"product_id": "P0", "category": "Garden"},
  {"product_id": "P1", "category": "Kitchen"},

  {"product_id": "P1", "category": "kitchen "}
]"""
EVENT_FILE = """[
  {"user_id": "U7", "event_type": "add_to_cart", "product_id": "P1",
   "timestamp": "2026-02-03T18:45:10Z", "price": 25},

  {"user_id": "U8", "event_type": "purchase", "product_id": "P0",
   "timestamp": "2026-02-03T18:47:59Z", "price": 140}
]"""


def test_catalog_json_array_has_no_junk(spark, tmp_path):
    path = tmp_path / "products.json"
    path.write_text(CATALOG)
    catalog = read_catalog(spark, str(path))
    assert catalog.columns == ["product_id", "category"]
    assert sorted(tuple(r) for r in catalog.collect()) == [
        ("P0", "Garden"), ("P1", "Kitchen"), ("P1", "kitchen ")]


def test_event_file_gives_one_row_per_element(spark, tmp_path):
    path = tmp_path / "events.json"
    path.write_text(EVENT_FILE)
    rows = read_event_files(spark, str(path)).collect()
    assert [(r.user_id, r.price) for r in rows] == [("U7", 25), ("U8", 140)]


def test_empty_lake_stops_with_a_message(spark, tmp_path):
    with pytest.raises(EmptyLakeError):
        read_event_lake(spark, str(tmp_path / "missing"))
    spark.createDataFrame([], ENRICHED_EVENT).write.parquet(str(tmp_path / "empty"))
    with pytest.raises(EmptyLakeError):
        read_event_lake(spark, str(tmp_path / "empty"))


def test_reports_export_and_read_back(spark, tmp_path):
    rows = [("P1", "U1", "purchase", dt.datetime(2026, 3, 31, 10, 0), 300, "Books"),
            ("P2", "U2", "view_product", dt.datetime(2026, 3, 31, 10, 1), 0, None),
            ("P3", "U3", "purchase", None, None, "Toys"),
            (None, None, None, None, None, None)]
    lake = str(tmp_path / "lake")
    spark.createDataFrame(rows, ENRICHED_EVENT).write.parquet(lake)
    out = str(tmp_path / "reports")
    long = {(r.report, r.label, r.window_start): r.value
            for r in run_batch_reports(spark, lake, out, show=False).collect()}
    assert long[("event_counts", "purchase", None)] == 2
    assert long[("event_counts", None, None)] == 1
    assert long[("category_counts", None, None)] == 2
    assert long[("revenue", "Books", None)] == 300.0
    assert long[("revenue", "Toys", None)] is None
    assert ("revenue", None, None) not in long
    assert long[("time_analysis", None, dt.datetime(2026, 3, 31, 10, 0))] == 2
    exported = read_export(spark, out, "time_analysis")
    assert exported.columns == ["window_start", "window_end", "count"]
    revenue = read_export(spark, out, "revenue")
    assert revenue.columns == ["category", "total_revenue"]
    assert not os.path.exists(f"{out}/category_counts")


def test_a_second_export_takes_the_place_of_the_first(spark, tmp_path):
    out = str(tmp_path)
    for value in (1, 2):
        frame = spark.createDataFrame([("a", value)], "k string, v int")
        export_reports({"event_counts": frame, "revenue": frame, "time_analysis": frame}, out)
        assert [row.v for row in read_export(spark, out, "revenue").collect()] == [str(value)]
    # A version without its completion mark is still being written.
    os.makedirs(f"{out}/revenue/version=3")
    assert [row.v for row in read_export(spark, out, "revenue").collect()] == ["2"]
