"""Per-key event-time timers, stored as pending rows so hot keys can be processed in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.time import add_seconds
from pulseloom.operators.timeline import Frame, Timeline, min_over
from pulseloom.streaming.carryover import MicroBatch


def fire_timers(batch: MicroBatch, key: str, delay_seconds: int) -> DataFrame:
    """Set a timer `delay_seconds` after each `(key, ts)` and return those that fire in `batch`.

    The output columns are `key`, `deadline` and `silent`, which is true if the key had no other
    event between the one that set the timer and its deadline. Timers are deduplicated by key and
    deadline, and those not yet due are carried over to the next batch.
    """
    events_df = batch.cached(batch.settled_rows().distinct())
    deadline = add_seconds("ts", delay_seconds)
    batch.remember(pending=events_df.where(~batch.has_reached(deadline)))
    timers_df = (
        Timeline.of(events_df, [key], ["ts"])
        .aggregate(next_ts=min_over("ts", Frame.LATER))
        .rows
    )
    is_silent = F.isnull("next_ts") | (F.col("next_ts") >= deadline)
    fired_df = timers_df.where(batch.has_reached(deadline))
    return fired_df.select(key, deadline.alias("deadline"), is_silent.alias("silent"))
