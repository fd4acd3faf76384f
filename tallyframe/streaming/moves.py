"""Derive group transitions from a change stream, keeping a small state entry per record ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, struct, to_json, when

from tallyframe.operators.changes import ID, UPSERT, is_valid_change

_STATE_SCHEMA = "at bigint, change_id bigint, group string"


def track_group_transitions(
    changes: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Emit one row per batch for each ``id`` that is seen for the first time (``is_first``) or changes group.

    ``old`` and ``new`` hold the group's string ``value_columns`` before and after, or null when there is no record.
    Changes no newer than the ID's state are ignored, so a batch's cost depends only on its own size.
    """

    # Both functions are nested so that they are pickled by value and executors need not import this package.
    def keep_latest_per_id(batches):
        for batch in batches:
            yield batch.sort_values(["at", "change_id"]).drop_duplicates(
                ID, keep="last"
            )

    def update_state(key, batches, state):
        import pandas as pd

        rows = (row for batch in batches for row in batch.to_numpy().tolist())
        _, *latest = max(rows, key=lambda row: row[1:3])
        previous = list(state.get) if state.exists else None
        if previous is None or latest[:2] > previous[:2]:
            state.update(tuple(latest))
            if previous is None or previous[2] != latest[2]:
                transition = (
                    *key,
                    previous is None,
                    previous and previous[2],
                    latest[2],
                )
                yield pd.DataFrame(
                    [transition], columns=[ID, "is_first", "old", "new"], dtype=object
                )

    group_json = when(col("change_kind") == UPSERT, to_json(struct(*value_columns)))
    epoch_micros = expr(
        "(published_at - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL 1 MICROSECOND"
    )
    projected = changes.where(is_valid_change()).select(
        ID, epoch_micros.alias("at"), "change_id", group_json.alias("group")
    )
    output_schema = (
        f"{ID} {dict(projected.dtypes)[ID]}, is_first boolean, old string, new string"
    )
    by_id = projected.mapInPandas(keep_latest_per_id, projected.schema).groupBy(ID)
    transitions = by_id.applyInPandasWithState(
        update_state, output_schema, _STATE_SCHEMA, "update", "NoTimeout"
    )
    group_schema = ", ".join(f"{column} string" for column in value_columns)
    return transitions.withColumns(
        {side: from_json(side, group_schema) for side in ("old", "new")}
    )
