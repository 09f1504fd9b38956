"""The scaling rule: a worked trace, batch/stream agreement and restarts."""

import random

import pandas as pd
import pytest

from clickpulse.operators.decisions import DecisionState, decide, scaling_decisions
from clickpulse.operators.signals import risk_scores
from clickpulse.plans.jobs import policy_replay_job
from clickpulse.plans.telemetry import tick_signals
from clickpulse.policy import DEFAULT_POLICY, REPLAYED_POLICIES, Policy
from clickpulse.schemas import SCORED_TICK
from clickpulse.streaming.decisions import run_decision_stream
from clickpulse.sources.tables import read_folder_stream
from tests.support import data_dir

# A made-up trace worked by hand:
# (t in s, risk, replicas) -> (desired, action, up_hits, down_hits), default policy.
TRACE = [
    (0, 1.5, 1, 1, "hold", 1, 0),
    (30, 1.5, 1, 2, "scale_up", 0, 0),
    (60, 1.5, 2, 2, "cooldown", 0, 0),
    (90, 1.5, 2, 2, "hold", 1, 0),
    (120, 1.0, 2, 2, "hold", 0, 0),
    (150, 0.2, 2, 2, "hold", 0, 1),
    (180, None, 2, 2, "hold", 0, 0),
    (210, 0.2, 2, 2, "hold", 0, 1),
    (240, 0.2, 2, 2, "hold", 0, 2),
    (270, 0.2, 2, 1, "scale_down", 0, 0),
    (300, 0.2, 1, 1, "cooldown", 0, 0),
    (330, 0.2, 1, 1, "hold", 0, 1),
    (360, 0.2, 1, 1, "hold", 0, 2),
    (390, 0.2, 1, 1, "hold", 0, 3),
    (420, 0.2, 3, 2, "scale_down", 0, 0),
]


def _ticks(pipeline=7):
    return pd.DataFrame({
        "pipeline_id": [pipeline] * len(TRACE),
        "tick_ms": [t * 1000 for t, *_ in TRACE],
        "risk": [r for _, r, *_ in TRACE],
        "replicas": [n for _, _, n, *_ in TRACE],
    })


def _expected():
    return [(d, a, u, w) for *_, d, a, u, w in TRACE]


def test_trace_in_plain_python():
    out = decide(_ticks(), DecisionState(), DEFAULT_POLICY)
    assert list(zip(out.desired, out.action, out.up_hits, out.down_hits)) == _expected()


def test_trace_split_at_any_point_gives_the_same_result():
    ticks = _ticks()
    for cut in range(len(ticks) + 1):
        state = DecisionState()
        first = decide(ticks.iloc[:cut], state, DEFAULT_POLICY)
        # Replaying the first part again after a restart must not change anything.
        replay = decide(ticks.iloc[:cut], state, DEFAULT_POLICY)
        second = decide(ticks.iloc[cut:], state, DEFAULT_POLICY)
        assert replay.empty
        out = pd.concat([first, second])
        assert list(zip(out.desired, out.action, out.up_hits, out.down_hits)) == _expected()


def test_upper_limit_keeps_counting():
    policy = Policy(max_replicas=2)
    ticks = pd.DataFrame({"pipeline_id": [1] * 4, "tick_ms": [0, 30000, 60000, 90000],
                          "risk": [2.0] * 4, "replicas": [2] * 4})
    out = decide(ticks, DecisionState(), policy)
    assert list(out.action) == ["hold"] * 4
    assert list(out.up_hits) == [1, 2, 3, 4]


def test_batch_operator_matches_trace_for_many_pipelines(spark):
    frames = [_ticks(p) for p in range(5)]
    scored = spark.createDataFrame(pd.concat(frames), SCORED_TICK)
    rows = scaling_decisions(scored).orderBy("pipeline_id", "tick_ms").collect()
    for p in range(5):
        got = [(r.desired, r.action, r.up_hits, r.down_hits) for r in rows if r.pipeline_id == p]
        assert got == _expected()


@pytest.mark.parametrize("chunks", [1, 3, 15])
def test_stream_matches_trace_in_any_batching(spark, tmp_path, chunks):
    ticks = _ticks()
    folder, out, ckpt = str(tmp_path / "ticks"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    size = -(-len(ticks) // chunks)
    for i in range(0, len(ticks), size):
        spark.createDataFrame(ticks.iloc[i:i + size], SCORED_TICK).coalesce(1) \
            .write.mode("append").parquet(folder)
        # Stop after every chunk and restart from the checkpoint.
        run_decision_stream(read_folder_stream(spark, folder, SCORED_TICK, 1), out, ckpt)
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r.tick_ms)
    assert [(r.desired, r.action, r.up_hits, r.down_hits) for r in rows] == _expected()


@pytest.mark.parametrize("chunk_ms", [30_000, 90_000])
def test_chunked_fold_equals_one_pass(spark, chunk_ms):
    frames = [_ticks(p) for p in range(3)]
    scored = spark.createDataFrame(pd.concat(frames), SCORED_TICK)
    rows = scaling_decisions(scored, DEFAULT_POLICY, chunk_ms).orderBy("pipeline_id", "tick_ms").collect()
    for p in range(3):
        got = [(r.desired, r.action, r.up_hits, r.down_hits) for r in rows if r.pipeline_id == p]
        assert got == _expected(), chunk_ms
    assert [r.risk for r in rows if r.pipeline_id == 0][6] is None


def _random_ticks(seed, n=150):
    rng = random.Random(seed)
    t, rows = 0, []
    for _ in range(n):
        t += rng.choice([30_000, 30_000, 30_000, 60_000, 10_000, 90_000])
        risk = rng.choice([None, 0.1, 0.2, 0.5, 1.0, 1.2, 2.0, 0.35, 3.0])
        rows.append((seed, t, risk, rng.choice([0, 1, 2, 3, 15, 14])))
    return rows


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, Policy(up_confirm=1, down_confirm=1),
                                    Policy(up_confirm=3, down_confirm=2, cooldown_ms=100_000,
                                           max_replicas=6)])
def test_chunked_fold_matches_plain_fold_on_random_ticks(spark, policy):
    rows = [r for seed in range(3) for r in _random_ticks(seed)]
    frame = pd.DataFrame(rows, columns=["pipeline_id", "tick_ms", "risk", "replicas"])
    frame["replicas"] = frame["replicas"].clip(lower=1)
    want = {}
    for p, group in frame.groupby("pipeline_id"):
        out = decide(group, DecisionState(), policy)
        for r in out.itertuples():
            want[(r.pipeline_id, r.tick_ms)] = (r.desired, r.action, r.up_hits, r.down_hits)
    scored = spark.createDataFrame(frame, SCORED_TICK)
    for chunk_ms in (45_000, 1_000_000):
        got = {(r.pipeline_id, r.tick_ms): (r.desired, r.action, r.up_hits, r.down_hits)
               for r in scaling_decisions(scored, policy, chunk_ms).collect()}
        assert got == want, (policy, chunk_ms)


def test_replayed_policies_equal_a_fold_over_all_ticks(spark):
    folder = data_dir("sf0.001")
    signals = tick_signals(spark, folder)
    expected = {}
    for name, policy in REPLAYED_POLICIES.items():
        scored = risk_scores(signals, policy).select("pipeline_id", "tick_ms", "risk", "replicas").toPandas()
        for pipeline, ticks in scored.groupby("pipeline_id"):
            out = decide(ticks, DecisionState(), policy)
            counts = [(out["action"] == a).sum() for a in ("scale_up", "scale_down", "hold", "cooldown")]
            expected[name, pipeline] = (len(out), *counts, pytest.approx(out["desired"].mean()))
    got = {(r.policy, r.pipeline_id): (r.ticks, r.scale_ups, r.scale_downs, r.holds, r.cooldowns, r.avg_desired)
           for r in policy_replay_job(spark, folder).collect()}
    assert got == expected
