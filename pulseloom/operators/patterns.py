"""Match event patterns per key in event-time order.

Each function takes a `Timeline` ordered by `(ts, seq)` and compares only neighbouring events,
avoiding a self-join on the key. `max_span` is the maximum time between the first and last events
of a match, inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.time import seconds_between
from pulseloom.operators.timeline import Frame, Timeline, count, min_over


def match_disjoint_pairs(events: Timeline, max_span: int) -> DataFrame:
    """Match non-overlapping event pairs (1 and 2, 3 and 4, and so on) within `max_span`."""
    paired = events.previous(_first=F.struct("seq", "ts")).aggregate(_number=count())
    return _select_matches(paired.rows.where("_number % 2 = 0"), events.keys, max_span)


def match_bursts(events: Timeline, lengths: Sequence[int], max_span: int) -> DataFrame:
    """Match all runs of `length` consecutive events within `max_span`, including overlaps."""

    def build_run_starts(window):
        starts = {
            length: F.lag(F.struct("seq", "ts"), length - 1).over(window)
            for length in lengths
        }
        runs = [
            F.struct(F.lit(length).alias("length"), start.alias("_first"))
            for length, start in starts.items()
        ]
        return {"_runs": F.array(*runs)}

    runs_df = events.look_back(max(lengths) - 1, build_run_starts).rows.select(
        "*", F.inline("_runs")
    )
    return _select_matches(runs_df, [*events.keys, "length"], max_span)


def match_consecutive(events: Timeline, condition: Column, max_span: int) -> DataFrame:
    """Match pairs of events that satisfy `condition` with no other event between them."""
    lagged_df = events.previous(_first=F.when(condition, F.struct("seq", "ts"))).rows
    return _select_matches(lagged_df.where(condition), events.keys, max_span)


def match_followed_by(
    events: Timeline,
    is_start: Column,
    is_end: Column,
    max_span: int,
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Match each `is_start` event to the next `is_end` event, skipping any events in between.

    The `follower` column holds the end event's `ts`, `seq` and `detail_cols`, or null if none
    occurs within `max_span`. One end event can match multiple start events.
    """
    candidate = F.when(is_end, F.struct("ts", "seq", *detail_cols))
    starts_df = events.aggregate(follower=min_over(candidate, Frame.LATER)).rows.where(
        is_start
    )
    is_within_span = seconds_between("ts", "follower.ts") <= max_span
    return starts_df.withColumn("follower", F.when(is_within_span, F.col("follower")))


def _select_matches(
    candidates_df: DataFrame, label_cols: Sequence[str], max_span: int
) -> DataFrame:
    """Select candidates spanning at most `max_span` from `_first` to the current row."""
    return candidates_df.where(seconds_between("_first.ts", "ts") <= max_span).select(
        *label_cols,
        F.col("_first.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.col("_first.ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
    )
