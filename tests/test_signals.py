"""Risk score cases and histogram quantiles."""

import math
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.histogram import histogram_quantile
from clickpulse.operators.signals import rate_trend, risk_scores
from clickpulse.policy import Policy

# lag, p95_ms, in_rate, prev_rate, replicas, max_replicas -> risk
RISK_CASES = [
    (0, 47.5, 2, None, 1, 15, 5.000521),
    (0, 47.5, 2, 2, 1, 15, 0.000521),
    (250, 1200, 2, 2, 3, 15, 0.76),
    (250, 1200, 2, 2, 3, 6, 0.7),
    (500, 2400, 10, 2, 1, 15, 2.586667),
    (0, None, 0, 2, 2, 15, None),
]


@pytest.mark.parametrize("case", RISK_CASES)
def test_risk_score(spark, case):
    lag, p95, rate, prev, replicas, max_replicas, expected = case
    rows = []
    if prev is not None:
        rows.append((1, 0, 0.0, 0.0, float(prev), 0.0, replicas, True))
    rows.append((1, 30000, float(lag), None if p95 is None else float(p95), float(rate), 0.0,
                 replicas, True))
    signals = spark.createDataFrame(
        rows, "pipeline_id long, tick_ms long, lag double, p95_ms double, in_rate double, "
              "out_rate double, replicas int, present boolean")
    got = risk_scores(signals, Policy(max_replicas=max_replicas)) \
        .filter(F.col("tick_ms") == 30000).first().risk
    if expected is None:
        assert got is None
    else:
        assert round(got, 6) == pytest.approx(expected, abs=1e-6)


def _brute_quantile(q, bounds, counts):
    counts = [max(counts[: i + 1]) for i in range(len(counts))]
    total = counts[-1]
    if total == 0:
        return None
    rank = q * total
    for i, (b, c) in enumerate(zip(bounds, counts)):
        if c >= rank:
            if math.isinf(b):
                return bounds[-2]
            lower = bounds[i - 1] if i else 0.0
            below = counts[i - 1] if i else 0.0
            return lower + (b - lower) * (rank - below) / (c - below)
    return None


def test_histogram_quantile_matches_brute_force(spark):
    rng = random.Random(7)
    bounds = [10.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 5000.0, math.inf]
    cases = [[0] * 8, [0, 0, 0, 0, 0, 0, 0, 5], [1] * 8, [3, 2, 5, 5, 4, 9, 9, 9]]
    for _ in range(200):
        steps = [rng.choice([0, 0, 1, 2, 7]) for _ in bounds]
        cases.append([sum(steps[: i + 1]) for i in range(len(steps))])
    rows = [(i, [(b, float(c)) for b, c in zip(bounds, counts)]) for i, counts in enumerate(cases)]
    frame = spark.createDataFrame(rows, "id int, h array<struct<le: double, c: double>>")
    got = {r.id: r.q for r in frame.select("id", histogram_quantile(0.95, F.col("h")).alias("q")).collect()}
    for i, counts in enumerate(cases):
        want = _brute_quantile(0.95, bounds, counts)
        if want is None:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(want, rel=1e-12)


def test_previous_rate_crosses_midnight_and_idle_days(spark):
    midnight = 1_770_076_800_000
    # Made-up ticks: two before a UTC midnight, one after, one two days later.
    ticks = [(1, midnight - 60_000, 1.0), (1, midnight - 30_000, 2.0), (1, midnight, 4.0),
             (1, midnight + 2 * 86_400_000, 8.0), (2, midnight, 3.0)]
    signals = spark.createDataFrame(ticks, "pipeline_id long, tick_ms long, in_rate double")
    got = {(r.pipeline_id, r.tick_ms): r.prev_rate for r in rate_trend(signals).collect()}
    assert got == {(1, midnight - 60_000): 0.0, (1, midnight - 30_000): 1.0, (1, midnight): 2.0,
                   (1, midnight + 2 * 86_400_000): 4.0, (2, midnight): 0.0}
