"""Overload episodes that run over the borders of time segments."""

import random

import pytest

from clickpulse.operators.experiments import recovery_times

SCHEMA = "pipeline_id long, tick_ms long, p95_ms double"


def episodes(ticks):
    """(start, end) of each episode of one pipeline, tick by tick."""
    found, start = [], None
    for tick, p95 in sorted(ticks):
        if p95 is None:
            continue
        if p95 > 1200 and start is None:
            start = tick
        elif p95 <= 1200 and start is not None:
            found.append((start, tick))
            start = None
    return found + ([(start, None)] if start is not None else [])


@pytest.mark.parametrize("segment_ms", [1, 90_000, 600_000, 10**12])
def test_episodes_do_not_depend_on_the_segments(spark, segment_ms):
    draw = random.Random(7)
    rows = []
    for pipeline, stay in enumerate([0.5, 0.9, 0.99, 1.0]):
        p95 = 2000.0
        for i in range(300):
            if draw.random() > stay:
                p95 = draw.choice([900.0, 1200.0, 1200.5, 2000.0])
            if draw.random() < 0.8:  # ticks are missing now and then
                rows.append((pipeline, i * 30_000, None if draw.random() < 0.1 else p95))
    want = {(pipeline, start, end) for pipeline in range(4)
            for start, end in episodes([(tick, p95) for p, tick, p95 in rows if p == pipeline])}
    got = recovery_times(spark.createDataFrame(rows, SCHEMA), segment_ms=segment_ms).collect()
    assert {(r.pipeline_id, r.start_tick_ms, r.end_tick_ms) for r in got} == want
    assert len(got) == len(want)
    assert all(r.recovery_s == (None if r.end_tick_ms is None else (r.end_tick_ms - r.start_tick_ms) / 1000)
               for r in got)


def test_no_ticks_give_no_episodes(spark):
    assert recovery_times(spark.createDataFrame([], SCHEMA)).count() == 0
