"""Match rows from two event logs by join key and time interval."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.time import floor_div, seconds_between, add_seconds
from pulseloom.operators.timeline import Frame, Timeline, total


def interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    bounds: tuple[int, int],
    extra_condition: Column | None = None,
    salts: int = 1,
) -> DataFrame:
    """Inner join on `keys` where right time minus left time is within `bounds`, both inclusive.

    Supports batch and streaming inputs, which must not share column names other than the keys.
    A time bucket is added to the join key to distribute hot keys and limit comparisons to rows
    close in time. Adaptive query execution (AQE) splits any bucket that is still too large.
    Streaming has no AQE, so use `salts` to salt the left rows and replicate the right rows to
    every salt value.
    """
    (left_time, right_time), (lower, upper) = times, bounds
    if lower > upper:
        raise ValueError("the lower bound must not exceed the upper bound")
    # Buckets are twice as wide as the interval, so about half the left rows span two buckets.
    bucket_width = 2 * (upper - lower + 1)
    bucket_bounds = [
        floor_div(add_seconds(left_time, bound), bucket_width) for bound in bounds
    ]
    probe_df = left_df.withColumn("_bucket", F.explode(F.sequence(*bucket_bounds)))
    target_df = right_df.withColumn("_bucket", floor_div(right_time, bucket_width))
    extra_keys = ["_bucket"]
    if salts > 1:
        extra_keys.append("_salt")
        probe_df = probe_df.withColumn(
            "_salt", F.pmod(F.hash(*left_df.columns), F.lit(salts))
        )
        target_df = target_df.withColumn("_salt", F.explode(F.lit(list(range(salts)))))
    right_aliases = {name: f"_right_{name}" for name in [*keys, *extra_keys]}
    target_df = target_df.withColumnsRenamed(right_aliases)
    conditions = [F.col(name) == F.col(alias) for name, alias in right_aliases.items()]
    conditions.append(seconds_between(left_time, right_time).between(lower, upper))
    if extra_condition is not None:
        conditions.append(extra_condition)
    return probe_df.join(target_df, conditions).drop(
        *extra_keys, *right_aliases.values()
    )


def count_interval_matches(
    df: DataFrame, keys: Sequence[str], is_left: Column, tolerance: int
) -> DataFrame:
    """Count each row's matches on the opposite side, given both sides in one DataFrame.

    Adds `partners`, the number of opposite-side rows with the same key, and `matches`, the number
    of those whose `ts` is at most `tolerance` away. A sweep line avoids generating pairs: each row
    opens an interval at `ts` and closes it `tolerance` later. Its match count is the number of
    opposite-side intervals opened before it closes, minus those closed before it opens.
    """
    endpoints_df = df.select(
        "*", is_left.alias("_left"), F.explode(F.lit([False, True])).alias("_closes")
    )
    on_left, is_end = F.col("_left"), F.col("_closes")
    endpoints_df = endpoints_df.withColumn(
        "_at", F.when(is_end, add_seconds("ts", tolerance)).otherwise(F.col("ts"))
    )

    def count_if(condition: Column, frame: Frame = Frame.SO_FAR):
        return total(condition.cast("int"), frame)

    timeline = Timeline.of(
        endpoints_df, keys, ["_at", "_closes", "_left", "seq"]
    ).aggregate(
        _left_opened=count_if(on_left & ~is_end),
        _left_closed=count_if(on_left & is_end),
        _left_rows=count_if(on_left & is_end, Frame.ALL),
        _right_opened=count_if(~on_left & ~is_end),
        _right_closed=count_if(~on_left & is_end),
        _right_rows=count_if(~on_left & is_end, Frame.ALL),
    )

    def get_opposite_count(metric: str) -> Column:
        return F.when(on_left, F.col(f"_right_{metric}")).otherwise(
            F.col(f"_left_{metric}")
        )

    signed_count = F.when(is_end, get_opposite_count("opened")).otherwise(
        -get_opposite_count("closed")
    )
    return timeline.rows.groupBy(*df.columns).agg(
        F.sum(signed_count).alias("matches"),
        F.max(get_opposite_count("rows")).alias("partners"),
    )
