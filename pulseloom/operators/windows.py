"""Windows with data-dependent bounds: session windows and tumbling count windows.

Each function labels rows with their window. A plain `groupBy` can then aggregate them, so even an
arbitrarily long session is aggregated in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.time import floor_div, seconds_between
from pulseloom.operators.timeline import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    Timeline,
    max_over,
    total,
)


def with_session_start(
    events_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add `session_start`. A new session starts after more than `gap_seconds` of inactivity."""
    is_same_session = seconds_between("_previous_ts", "ts") <= gap_seconds
    start_ts = F.when(is_same_session, None).otherwise(F.col("ts"))
    timeline = Timeline.of(events_df, keys, EVENT_ORDER).previous(_previous_ts="ts")
    return timeline.aggregate(session_start=max_over(start_ts)).rows.drop(
        "_previous_ts"
    )


def with_count_window(
    events_df: DataFrame,
    keys: Sequence[str],
    size: int,
    weight: Column | str | None = None,
) -> DataFrame:
    """Assign each key's events to windows of `size` events, in arrival order.

    Adds a 1-based `window_no` and a `fills_window` flag on the row that completes a window. If
    `weight` is given, each row counts as that many events.
    """
    count_agg = total(F.lit(1) if weight is None else weight)
    numbered_df = (
        Timeline.of(events_df, keys, ARRIVAL_ORDER).aggregate(_number=count_agg).rows
    )
    event_num = F.col("_number")
    labels = {
        "window_no": floor_div(event_num - 1, size) + 1,
        "fills_window": event_num % size == 0,
    }
    return numbered_df.withColumns(labels).drop("_number")
