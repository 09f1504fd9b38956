"""The scaling decision rule as a keyed, ordered state machine.

Whether a tick counts toward a confirmation depends on every earlier
decision of the same pipeline (cooldowns, counter resets), so the rule is
a fold over the pipeline's ticks in time order. The same step function
serves the batch operator (``groupBy(...).applyInPandas``) and the
streaming operator (``applyInPandasWithState``, see
:mod:`clickpulse.streaming.decisions`), where the state between
micro-batches is the two counters, the end of the cooldown and the last
tick seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickpulse.policy import DEFAULT_POLICY, Policy
from clickpulse.schemas import DECISION
from clickpulse.session import materialize

DECISION_COLUMNS = [f.name for f in DECISION.fields]


@dataclass
class DecisionState:
    up_hits: int = 0
    down_hits: int = 0
    cooldown_until: int | None = None
    last_tick: int | None = None


_ACTIONS = {1: "scale_up", 0: "hold", -1: "scale_down"}


def _readings(ticks: pd.DataFrame, policy: Policy) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each tick says on its own: its direction (1 above the upper
    threshold, -1 below the lower one, else 0), the confirmations that this
    direction needs and the replicas it then asks for."""
    risk, replicas = ticks["risk"].astype("float64"), ticks["replicas"].to_numpy("int64")
    way = (risk > policy.up_threshold).to_numpy(int) - (risk < policy.down_threshold).to_numpy(int)
    needed = np.where(way > 0, policy.up_confirm, policy.down_confirm)
    asked = np.where(way > 0, np.minimum(replicas + policy.step_up, policy.max_replicas),
                     np.maximum(replicas - policy.step_down, policy.min_replicas))
    return way, needed, np.where(way == 0, replicas, asked)


def decide(ticks: pd.DataFrame, state: DecisionState, policy: Policy) -> pd.DataFrame:
    """Apply the rule to one pipeline's ticks, updating ``state`` in place.

    Only one of the two counters can be above zero, so a signed run length
    stands for both. Ticks at or before ``state.last_tick`` were decided
    already and are skipped, which makes replays after a restart harmless.
    """
    fresh = ticks.sort_values("tick_ms", kind="stable").drop_duplicates("tick_ms")
    if state.last_tick is not None:
        fresh = fresh[fresh["tick_ms"] > state.last_tick]
    run, resting_until, decided = state.up_hits - state.down_hits, state.cooldown_until, []
    for tick, now, way, needed, asked in zip(fresh["tick_ms"].tolist(), fresh["replicas"].tolist(),
                                             *(x.tolist() for x in _readings(fresh, policy))):
        if resting_until is not None and tick < resting_until:
            decided.append((now, "cooldown", run))
            continue
        run = run + way if run * way > 0 else way
        desired = asked if abs(run) >= needed else now
        change = (desired > now) - (desired < now)
        if change:
            run, resting_until = 0, tick + policy.cooldown_ms
        decided.append((desired, _ACTIONS[change], run))
    runs = np.array([run for *_, run in decided], dtype="int32")
    if decided:
        state.up_hits, state.down_hits = max(run, 0), max(-run, 0)
        state.cooldown_until, state.last_tick = resting_until, int(fresh["tick_ms"].iloc[-1])
    frame = fresh[["pipeline_id", "tick_ms", "risk", "replicas"]].reset_index(drop=True).assign(
        desired=[desired for desired, *_ in decided], action=[action for _, action, _ in decided],
        up_hits=np.maximum(runs, 0), down_hits=np.maximum(-runs, 0))
    return frame[DECISION_COLUMNS].astype({"pipeline_id": "int64", "tick_ms": "int64", "risk": "float64",
                                           "replicas": "int32", "desired": "int32", "action": "object"})


# Offset added to a saturated counter in a second simulation: rows whose
# counter moves with it still count from the chunk's entry value.
_PROBE = 1_000_000

CHUNK_MS = 86_400_000

_SIM_SCHEMA = StructType([
    StructField("pipeline_id", LongType()), StructField("chunk", LongType()),
    StructField("cls", StringType()), StructField("tick_ms", LongType()),
    StructField("risk", DoubleType()), StructField("replicas", IntegerType()),
    StructField("desired", IntegerType()), StructField("action", StringType()),
    StructField("up_hits", IntegerType()), StructField("down_hits", IntegerType()),
    StructField("up_rel", BooleanType()), StructField("down_rel", BooleanType()),
    StructField("exit_up", IntegerType()), StructField("exit_down", IntegerType()),
    StructField("exit_up_rel", BooleanType()), StructField("exit_down_rel", BooleanType()),
    StructField("exit_cooldown", LongType()), StructField("exit_cooldown_carried", BooleanType()),
    StructField("head", ArrayType(LongType())),
])

_CHOICE_SCHEMA = StructType([
    StructField("pipeline_id", LongType()), StructField("chunk", LongType()),
    StructField("cls", StringType()), StructField("up_off", IntegerType()),
    StructField("down_off", IntegerType()),
])


def _entry_classes(policy: Policy, head_len: int) -> list[tuple[str, int, int, int | None]]:
    """Distinguishable entry states of a chunk: (name, up, down, cooldown j).

    Behaviour depends on the up counter only below ``up_confirm - 1`` and on
    the down counter only below ``down_confirm - 1`` (higher values act the
    same and are represented by the threshold), and on how many of the
    chunk's leading ticks an earlier action's cooldown still covers (its
    counters are then zero).
    """
    sat_up, sat_down = max(policy.up_confirm - 1, 0), max(policy.down_confirm - 1, 0)
    classes = [(f"u{u}", u, 0, None) for u in range(sat_up + 1)]
    classes += [(f"d{d}", 0, d, None) for d in range(1, sat_down + 1)]
    classes += [(f"c{j}", 0, 0, j) for j in range(1, head_len + 1)]
    return classes


def _simulate_chunk(ticks: pd.DataFrame, first: bool, policy: Policy) -> pd.DataFrame:
    """Decide one chunk from every entry class (only the zero state for a
    pipeline's first chunk), with the per-row and exit information needed
    to stitch chunks together."""
    ordered = ticks.sort_values("tick_ms", kind="stable").reset_index(drop=True)
    times = ordered["tick_ms"].astype("int64").tolist()
    head = [t for t in times if t < times[0] + policy.cooldown_ms]
    sat_up, sat_down = max(policy.up_confirm - 1, 0), max(policy.down_confirm - 1, 0)
    classes = [("u0", 0, 0, None)] if first else _entry_classes(policy, len(head))
    frames = []
    for name, up, down, j in classes:
        cooldown = head[j - 1] + 1 if j else None
        state = DecisionState(up, down, cooldown)
        out = decide(ordered, state, policy)
        up_rel = pd.Series(False, index=out.index)
        down_rel = pd.Series(False, index=out.index)
        exit_up_rel = exit_down_rel = False
        if j is None and up == sat_up and down == 0:
            probe = DecisionState(up + _PROBE, down, None)
            other = decide(ordered, probe, policy)
            up_rel = other["up_hits"].to_numpy() != out["up_hits"].to_numpy()
            exit_up_rel = probe.up_hits != state.up_hits
        if j is None and down == sat_down and up == 0:
            probe = DecisionState(up, down + _PROBE, None)
            other = decide(ordered, probe, policy)
            down_rel = other["down_hits"].to_numpy() != out["down_hits"].to_numpy()
            exit_down_rel = probe.down_hits != state.down_hits
        acted = out["action"].isin(["scale_up", "scale_down"]).any()
        frame = out.assign(
            chunk=int(ordered["chunk"].iloc[0]), cls=name, up_rel=up_rel, down_rel=down_rel,
            exit_up=state.up_hits, exit_down=state.down_hits, exit_up_rel=exit_up_rel,
            exit_down_rel=exit_down_rel,
            exit_cooldown=state.cooldown_until if acted else None,
            exit_cooldown_carried=not acted)
        frame["head"] = [head] * len(frame)
        frames.append(frame)
    result = pd.concat(frames, ignore_index=True)
    return result[[f.name for f in _SIM_SCHEMA.fields]].astype(
        {"exit_cooldown": "Int64", "up_hits": "int32", "down_hits": "int32", "desired": "int32",
         "replicas": "int32", "exit_up": "int32", "exit_down": "int32"})


def _choose_classes(exits: pd.DataFrame, policy: Policy) -> pd.DataFrame:
    """Walk one pipeline's chunks in order and pick each chunk's true entry
    class from the previous chunk's exit state (one small row per chunk
    and class)."""
    sat_up, sat_down = max(policy.up_confirm - 1, 0), max(policy.down_confirm - 1, 0)
    by_chunk = {chunk: group.set_index("cls") for chunk, group in exits.groupby("chunk")}
    up = down = 0
    cooldown = None
    out = []
    for chunk in sorted(by_chunk):
        rows = by_chunk[chunk]
        head = list(rows["head"].iloc[0])
        up_off = down_off = 0
        if cooldown is not None and cooldown > head[0]:
            cls = f"c{sum(t < cooldown for t in head)}"
        elif up > 0:
            cls = f"u{min(up, sat_up)}"
            up_off = up - sat_up if up >= sat_up else 0
        elif down > 0:
            cls = f"d{min(down, sat_down)}" if sat_down > 0 else "u0"
            down_off = down - sat_down if down >= sat_down else 0
        else:
            cls = "u0"
        row = rows.loc[cls]
        out.append((int(exits["pipeline_id"].iloc[0]), int(chunk), cls, up_off, down_off))
        up = int(row["exit_up"]) + (up_off if row["exit_up_rel"] else 0)
        down = int(row["exit_down"]) + (down_off if row["exit_down_rel"] else 0)
        cooldown = cooldown if row["exit_cooldown_carried"] else int(row["exit_cooldown"])
    return pd.DataFrame(out, columns=[f.name for f in _CHOICE_SCHEMA.fields]).astype(
        {"up_off": "int32", "down_off": "int32"})


def scaling_decisions(scored: DataFrame, policy: Policy = DEFAULT_POLICY,
                      chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Recommendations for every scored tick (batch form).

    ``scored`` needs ``pipeline_id``, ``tick_ms``, ``risk`` and ``replicas``.
    The rule is a fold over each pipeline's ticks in time order, evaluated
    in parallel without gathering a pipeline's history in one task:

    1. ticks are cut into ``chunk_ms`` chunks (a day by default);
    2. every chunk is decided, in parallel, from each distinguishable entry
       state (see :func:`_entry_classes`), recording its exit state;
    3. per pipeline, the small table of exit states is walked in chunk
       order to find each chunk's actual entry state;
    4. the matching simulation is kept, with counters that still count from
       the entry value shifted by the true entry counter.

    The result equals folding all ticks in one pass.
    """
    ticks = (scored.select("pipeline_id", "tick_ms", "risk", "replicas")
             .withColumn("chunk", F.floor(F.col("tick_ms") / F.lit(chunk_ms)).cast("long")))
    firsts = ticks.groupBy("pipeline_id").agg(F.min("chunk").alias("_first"))
    marked = ticks.join(firsts, "pipeline_id").withColumn("_is_first", F.col("chunk") == F.col("_first"))

    def simulate(group: pd.DataFrame) -> pd.DataFrame:
        return _simulate_chunk(group, bool(group["_is_first"].iloc[0]), policy)

    simulated = marked.groupBy("pipeline_id", "chunk").applyInPandas(simulate, _SIM_SCHEMA)
    simulated = materialize(simulated)
    exits = simulated.select("pipeline_id", "chunk", "cls", "exit_up", "exit_down", "exit_up_rel",
                             "exit_down_rel", "exit_cooldown", "exit_cooldown_carried",
                             "head").dropDuplicates(["pipeline_id", "chunk", "cls"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        return _choose_classes(group, policy)

    chosen = exits.groupBy("pipeline_id").applyInPandas(choose, _CHOICE_SCHEMA)
    kept = simulated.join(chosen, ["pipeline_id", "chunk", "cls"])
    return kept.select(
        "pipeline_id", "tick_ms", "risk", "replicas", "desired", "action",
        (F.col("up_hits") + F.when(F.col("up_rel"), F.col("up_off")).otherwise(F.lit(0)))
        .cast("int").alias("up_hits"),
        (F.col("down_hits") + F.when(F.col("down_rel"), F.col("down_off")).otherwise(F.lit(0)))
        .cast("int").alias("down_hits"))
