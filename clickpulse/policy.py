"""Scaling policy: targets, score weights, thresholds and limits."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Numbers of the SLA-aware scaling rule.

    The defaults are the deployed settings: replicas 1 to 15, a lag target of
    250 messages, a 1200 ms delay SLA, score weights 0.45 / 0.35 / 0.25 /
    0.20, thresholds 1.0 (up) and 0.35 (down), two up and three down
    confirmations, steps of one replica and a 60 s cooldown on a 30 s tick.
    """

    min_replicas: int = 1
    max_replicas: int = 15
    lag_target: float = 250.0
    delay_sla_ms: float = 1200.0
    w_lag: float = 0.45
    w_delay: float = 0.35
    w_trend: float = 0.25
    w_cost: float = 0.20
    up_threshold: float = 1.0
    down_threshold: float = 0.35
    step_up: int = 1
    step_down: int = 1
    up_confirm: int = 2
    down_confirm: int = 3
    cooldown_ms: int = 60_000
    tick_ms: int = 30_000


DEFAULT_POLICY = Policy()

# Policies compared by default when recorded telemetry is replayed.
REPLAYED_POLICIES = {"deployed": DEFAULT_POLICY, "code": Policy(max_replicas=6)}
