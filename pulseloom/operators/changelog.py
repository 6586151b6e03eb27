"""Represent running counts as an append-only changelog of additions and retractions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.timeline import ARRIVAL_ORDER, Timeline, total


def count_changelog(
    events_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """For each event, retract its key's previous count, if any, and add the updated count.

    Events must have `seq` and `weight`, the number of rows each event represents. The output
    columns are `seq`, `is_add`, `keys` and `count_col`.
    """
    counts_df = (
        Timeline.of(events_df, keys, ARRIVAL_ORDER)
        .aggregate(_count=total("weight"))
        .rows
    )
    changes = F.expr(
        f"stack(2, false, _count - weight, true, _count) AS (is_add, `{count_col}`)"
    )
    return (
        counts_df.select("seq", *keys, changes)
        .where(F.col(count_col) > 0)
        .select("seq", "is_add", *keys, count_col)
    )
