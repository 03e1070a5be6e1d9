"""As-of (point-in-time) join of each row to its key's state at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import struct_of
from wakeline.operators.rows import union_by_name
from wakeline.operators.timeline import Timeline, running_max


def join_as_of(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    probe_time: str,
    probe_id: str,
    history_order: Sequence[str],
) -> DataFrame:
    """Add a ``found`` struct with the key's latest history row at or before each probe's time.

    ``history_order`` must start with the history's time column and have no ties; ``probe_id`` must
    be unique. Null keys and times never match. Both sides are unioned and sorted per key, which
    avoids a range join between probes and history rows.
    """
    time_col = history_order[0]
    state_cols = [
        *history_order,
        *(c for c in history.columns if c not in (key, *history_order)),
    ]
    states = history.dropna(subset=[key, time_col]).selectExpr(
        key,
        f"{time_col} AS _time",
        f"{struct_of(history_order)} AS _order",
        f"{struct_of(state_cols)} AS _state",
    )
    combined = union_by_name([probes.selectExpr("*", f"{probe_time} AS _time"), states])
    timeline = Timeline.of(
        combined, [key], ["_time", "_order IS NULL", "_order", probe_id]
    )
    with_state = timeline.measure(found=running_max("_state")).rows
    return with_state.where("_order IS NULL").select(*probes.columns, "found")
