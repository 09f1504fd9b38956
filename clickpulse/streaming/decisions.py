"""The scaling decision rule as a keyed stateful stream.

Scored ticks arrive in micro-batches; per pipeline the state carries the
two confirmation counters, the end of the cooldown and the last tick
decided, so the result does not depend on how ticks are split into
batches, and ticks replayed after a restart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clickpulse.operators.decisions import DECISION_COLUMNS, DecisionState, decide
from clickpulse.policy import DEFAULT_POLICY, Policy
from clickpulse.schemas import DECISION
from clickpulse.streaming.runner import await_all, with_trigger

STATE_SCHEMA = StructType([
    StructField("up_hits", IntegerType()),
    StructField("down_hits", IntegerType()),
    StructField("cooldown_until", LongType()),
    StructField("last_tick", LongType()),
])


def decision_stream(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decisions for a stream of scored ticks (pipeline_id, tick_ms, risk, replicas)."""

    def step(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = DecisionState(*state.get) if state.exists else DecisionState()
        parts = [frame for frame in frames if len(frame)]
        if not parts:
            return
        ticks = pd.concat(parts, ignore_index=True)
        decided = decide(ticks, current, policy)
        state.update((current.up_hits, current.down_hits, current.cooldown_until,
                      current.last_tick))
        yield decided[DECISION_COLUMNS]

    return (scored.select("pipeline_id", "tick_ms", "risk", "replicas")
            .groupBy("pipeline_id")
            .applyInPandasWithState(step, DECISION, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def run_decision_stream(scored: DataFrame, path: str, checkpoint: str,
                        policy: Policy = DEFAULT_POLICY,
                        trigger: str | None = None) -> StreamingQuery:
    """Append decisions to a Parquet folder; state lives in the checkpoint."""
    writer = (decision_stream(scored, policy).writeStream.format("parquet")
              .outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    query = with_trigger(writer, trigger).start()
    if trigger is None or trigger == "availableNow":
        await_all([query])
    return query
