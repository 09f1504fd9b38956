"""Delivery-log tick measures against a brute-force evaluation."""

import math

import pytest

from clickpulse.operators import delivery
from clickpulse.schemas import DELIVERY_LOG

BASE = 1_770_000_000_000 - (1_770_000_000_000 % 30_000)
# Thirty seconds before a UTC midnight, so the same sends cross a day boundary.
NEAR_MIDNIGHT = 1_770_076_800_000 - 30_000

# event_id, pipeline, sent offset ms, ok, processed offset ms (None: never consumed).
# Made-up sends covering clock skew, a long idle gap, failures and a duplicate.
LOG = [
    (1, 5, 1_000, True, 1_020),
    (2, 5, 2_000, True, -45_000),          # consumed 45 s "before" it was sent
    (3, 5, 29_999, False, None),
    (4, 5, 30_000, True, 31_500),
    (5, 5, 30_001, True, None),
    (6, 5, 400_000, True, 406_000),        # after a six-minute gap
    (7, 5, 401_000, True, 399_000),
    (6, 5, 400_000, True, 406_000),        # logged twice
    (8, 9, 10, True, 7_000),
]


def _rows(base=BASE):
    rows = [(e, p, base + s, ok, None if d is None else base + d) for e, p, s, ok, d in LOG]
    # Two more made-up sends two days later, after an idle day.
    rows += [(20, 5, base + 2 * 86_400_000 + 5_000, True, base + 2 * 86_400_000 + 9_000),
             (21, 5, base + 2 * 86_400_000 + 65_000, False, None)]
    return rows


def _ceil(ms):
    return math.ceil(ms / 30_000) * 30_000


def _brute(base=BASE):
    events = {r[0]: r for r in _rows(base)}.values()
    out = {}
    for pipeline in {r[1] for r in events}:
        mine = [r for r in events if r[1] == pipeline]
        lo = _ceil(min(r[2] for r in mine))
        hi = _ceil(max(max(r[2] for r in mine), max(r[4] for r in mine if r[4] is not None)))
        for t in range(lo, hi + 1, 30_000):
            sent = sum(r[2] <= t for r in mine)
            failed = sum(r[2] <= t and not r[3] for r in mine)
            processed = sum(r[4] is not None and r[4] <= t for r in mine)
            backlog = sum(r[3] and r[2] <= t and (r[4] is None or r[4] > t) for r in mine)
            in_rate = sum(t - 60_000 < r[2] <= t for r in mine) / 60
            out_rate = sum(r[4] is not None and t - 60_000 < r[4] <= t for r in mine) / 60
            out[(pipeline, t)] = (sent, failed, processed, backlog, in_rate, out_rate)
    return out


@pytest.mark.parametrize("base", [BASE, NEAR_MIDNIGHT])
def test_counters_backlog_and_rates(spark, base):
    log = spark.createDataFrame(_rows(base), DELIVERY_LOG)
    counters = {(r.pipeline_id, r.tick_ms): (r.sent, r.failed, r.processed)
                for r in delivery.delivery_counters(log).collect()}
    backlog = {(r.pipeline_id, r.tick_ms): r.backlog for r in delivery.delivery_backlog(log).collect()}
    rates = {(r.pipeline_id, r.tick_ms): (r.in_rate, r.out_rate)
             for r in delivery.delivery_rates(log).collect()}
    want = _brute(base)
    assert set(counters) == set(want) == set(backlog) == set(rates)
    for key, (sent, failed, processed, back, in_rate, out_rate) in want.items():
        assert counters[key] == (sent, failed, processed), key
        assert backlog[key] == back, key
        assert rates[key][0] == in_rate and rates[key][1] == out_rate, key


def test_histogram_counts_negative_delays_everywhere(spark):
    log = spark.createDataFrame(_rows(), DELIVERY_LOG)
    hist = {(r.pipeline_id, r.le): (r["count"], r.delay_sum)
            for r in delivery.delay_histogram(log).collect()}
    delays = [d - s for e, p, s, ok, d in {r[0]: r for r in _rows()}.values()
              if p == 5 and d is not None]
    assert hist[(5, "10")][0] == sum(x <= 10 for x in delays)
    assert hist[(5, "+Inf")] == (len(delays), sum(delays))
    assert hist[(5, "10")][0] >= 2  # both negative delays count in the first bucket
