"""Queries without reference SQL, checked against brute force or round trips."""

import json

import numpy as np
import pandas as pd
import pytest

from clickpulse.plans import events, jobs, telemetry
from tests.support import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_quantiles_within_rank_error(spark, folder):
    got = {r.pipeline_id: r for r in telemetry.approx_delay_quantiles(spark, folder).collect()}
    delays = telemetry.processing_delays(spark, folder).select("pipeline_id", "delay_ms").toPandas()
    assert set(got) == set(delays.pipeline_id)
    for pipeline, group in delays.groupby("pipeline_id"):
        values = np.sort(group.delay_ms.to_numpy())
        n = len(values)
        assert got[pipeline].n == n
        for q, column in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = getattr(got[pipeline], column)
            # Ranks (1-based) that value v occupies, ties spanning their positions.
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo <= hi, (pipeline, q, v)
            assert hi >= q * n - 0.01 * n and lo <= q * n + 0.01 * n, (pipeline, q, v, lo, hi, n)


def test_json_encoding_round_trips(spark, folder):
    encoded = [json.loads(r.value) for r in events.event_json_encode(spark, folder).collect()]
    rows = events.lake_rows(events.enriched_events(spark, folder)).collect()
    assert len(encoded) == len(rows)

    def as_json(row):
        out = {}
        for key, value in row.asDict().items():
            if value is None:
                continue
            if key == "timestamp":
                value = value.strftime("%Y-%m-%dT%H:%M:%S.") + f"{value.microsecond // 1000:03d}Z"
            out[key] = value
        return json.dumps(out, sort_keys=True)

    assert sorted(json.dumps(e, sort_keys=True) for e in encoded) == sorted(as_json(r) for r in rows)


def test_upload_elements_equal_the_parsed_files(spark, folder):
    got = {(r.file_id, r.pos): json.loads(r.value) for r in jobs.bulk_upload_job(spark, folder).collect()}
    files = duck(folder).sql("SELECT file_id, body FROM upload_files").fetchall()
    want = {}
    for file_id, body in files:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, list):
            for pos, element in enumerate(doc):
                want[(file_id, pos)] = element
    assert got == want
    # A quoted number stays a string.
    assert all(type(got[k].get("price")) is type(want[k].get("price")) for k in want if isinstance(want[k], dict))


def test_health_gauges_mirror_the_decision_rows(spark, folder):
    rows = telemetry.autoscaler_rows(spark, folder).toPandas()
    gauges = telemetry.health_gauges(spark, folder).toPandas()
    assert gauges.groupby(["pipeline_id", "ts"]).size().max() <= 6
    expected = rows.risk.notna().sum() + len(rows) * 5
    assert len(gauges) == expected
    risk = gauges[gauges.metric == "risk_score"].set_index(["pipeline_id", "ts"]).value.sort_index()
    want = rows[rows.risk.notna()].assign(ts=pd.to_datetime(rows.tick_ms, unit="ms")) \
        .set_index(["pipeline_id", "ts"]).risk.sort_index()
    assert np.allclose(risk.to_numpy(), want.to_numpy())


def test_action_counts_total_the_ticks(spark, folder):
    counts = telemetry.scaling_action_counts(spark, folder).toPandas()
    ticks = telemetry.tick_signals(spark, folder).count()
    assert counts.ticks.sum() == ticks
    assert set(counts.action) <= {"scale_up", "scale_down", "hold", "cooldown"}
