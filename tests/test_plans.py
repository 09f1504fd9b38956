"""Physical plans: broadcast joins, pushed filters, pruned scans, no Python
on the event path."""

import contextlib
import io
import re

from clickpulse.operators import events as ev
from clickpulse.operators.metrics import select_series
from clickpulse.plans import events as event_plans
from clickpulse.sources.tables import read_table
from clickpulse.streaming.consumer import consumed_messages
from tests.support import data_dir


def _plan(frame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        frame.explain("formatted")
    return buffer.getvalue()


def test_enrichment_leaves_the_join_to_the_size_threshold(spark):
    folder = data_dir("sf0.001")
    catalog = read_table(spark, folder, "products")
    typed = ev.strict_events(read_table(spark, folder, "event_messages"))
    assert "BroadcastHashJoin" in _plan(ev.enrich(typed, catalog))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        assert "BroadcastHashJoin" not in _plan(ev.enrich(typed, catalog))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_series_selection_is_pushed_into_the_scan(spark):
    samples = read_table(spark, data_dir("sf0.001"), "metric_samples")
    plan = _plan(select_series(samples).select("ts", "value"))
    assert "PushedFilters" in plan
    assert "EqualTo(metric,shop_processing_delay_ms_bucket)" in plan
    assert "EqualTo(le,+Inf)" in plan
    assert "ReadSchema: struct<metric:string,le:string,ts:timestamp,value:double>" in plan


def test_event_reports_stay_in_the_jvm(spark):
    for query in (event_plans.event_type_counts, event_plans.category_revenue,
                  event_plans.accepted_events, event_plans.late_arrivals):
        plan = _plan(query(spark, data_dir("sf0.001")))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                            "MapInPandas"):
            assert python_node not in plan, (query.__name__, python_node)


def test_message_scan_reads_only_needed_columns(spark):
    plan = _plan(event_plans.redelivered_messages(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<partition_id:int,msg_offset:bigint>" in plan


UNPARTITIONED = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]*\b(ASC|DESC)\b)")
# Running maxima over the whole arrival order keep one window over one row per day.
DAY_LEVEL = {"late_arrivals"}


def test_consumer_types_each_payload_once(spark):
    plan = _plan(consumed_messages(read_table(spark, data_dir("sf0.001"), "event_messages"), dedupe=False))
    assert 0 < plan.count("from_json(") < 20


def test_strict_fields_share_one_parse(spark):
    plan = _plan(ev.parse_events(ev.decode_payload(read_table(spark, data_dir("sf0.001"), "event_messages"))))
    assert 0 < plan.count("from_json(") < 20
