"""Arbitrary stateful processing per user, for updates that streaming aggregations cannot express."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

# Values are serialized as JSON to preserve the precision of 64-bit ids at any nesting depth.
EVENT_SCHEMA = "screen_name string, event string"

# Takes a user's state (initially None) and new events; returns the updated state and the rows to emit.
StateUpdateFn = Callable[[Any, list[dict]], tuple[Any, list[dict]]]


def to_events(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Serialize the given columns as JSON events, returning rows that match ``EVENT_SCHEMA``."""
    return df.select("screen_name", F.to_json(F.struct(*columns)).alias("event"))


def apply_with_user_state(
    event_stream: DataFrame, update_fn: StateUpdateFn, schema: str
) -> DataFrame:
    """Apply ``update_fn`` per user and return a stream of its output rows, with ``screen_name`` and the ``schema`` columns."""

    def update_group_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_events = [json.loads(event) for pdf in pdf_iter for event in pdf["event"]]
        new_state, output_rows = update_fn(
            json.loads(state.get[0]) if state.exists else None, new_events
        )
        state.update((json.dumps(new_state),))
        yield pd.DataFrame(
            {"screen_name": list(key), "event": [json.dumps(output_rows)]}
        )

    events_by_user = event_stream.groupBy("screen_name")
    output_stream = events_by_user.applyInPandasWithState(
        update_group_state,
        EVENT_SCHEMA,
        "value string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return output_stream.select(
        "screen_name",
        F.inline(F.from_json("event", ArrayType(StructType.fromDDL(schema)))),
    )
