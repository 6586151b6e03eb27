"""Skew-safe running aggregates and lookback expressions over each key's ordered rows.

`Window.partitionBy(key)` sends all rows of a key to one task. A `Timeline` produces the same
results but splits hot keys into segments that are processed independently. Aggregates are merged
with partial aggregates from the other segments. For lookbacks, each segment also receives copies of
the rows just before it. The data is shuffled once, except that aggregating a lookback value
shuffles hot-key rows again to compute the partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseloom.functions import as_column
from pulseloom.plans.segments import SEGMENT_COLUMN, Sample, SegmentPlan, plan_segments

ARRIVAL_ORDER = ("seq",)
EVENT_ORDER = ("ts", "seq")

IS_OVERLAP = "_is_overlap"


class Frame(Enum):
    """The window frame of an aggregate, relative to the current row within its key."""

    SO_FAR = auto()
    EARLIER = auto()
    LATER = auto()
    ALL = auto()


@dataclass(frozen=True)
class Aggregate:
    """A window aggregate whose partial results can be merged."""

    value: Column
    over: Frame
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str, frame: Frame = Frame.SO_FAR) -> Aggregate:
    """Sum `value` over the frame, returning 0 for an empty frame."""
    return Aggregate(
        as_column(value), frame, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def count(frame: Frame = Frame.SO_FAR) -> Aggregate:
    return total(F.lit(1), frame)


def min_over(value: Column | str, frame: Frame = Frame.SO_FAR) -> Aggregate:
    """Take the minimum non-null `value` over the frame. Pass a struct to select a whole row."""
    return Aggregate(as_column(value), frame, F.min, F.least)


def max_over(value: Column | str, frame: Frame = Frame.SO_FAR) -> Aggregate:
    return Aggregate(as_column(value), frame, F.max, F.greatest)


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with segment IDs. Its methods add columns and preserve every row."""

    segmented: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    reach: int
    segments: SegmentPlan | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        reach: int = 2,
        sample: Sample | None = None,
    ) -> Timeline:
        """Sample `df` and split its hot keys into segments. Without keys, all rows form one group.

        Key and ordering columns must be integers, booleans or strings. `order_by` must be unique
        within a key, and `df` must be deterministic. `reach` is the maximum lookback in rows.
        Timelines over the same data can share a `sample`.
        """
        plan = plan_segments(df, keys, order_by, reach, sample)
        segmented_df = (
            plan.number(df) if plan else df.withColumn(SEGMENT_COLUMN, F.lit(0))
        )
        return cls(segmented_df, tuple(keys), tuple(order_by), reach, plan)

    @property
    def rows(self) -> DataFrame:
        return self.segmented.drop(SEGMENT_COLUMN)

    @property
    def backward_window(self) -> WindowSpec:
        """A per-segment window in descending order, matching the sort used by `Frame.LATER`."""
        return Window.partitionBy(*self.keys, SEGMENT_COLUMN).orderBy(
            *map(F.desc, self.order)
        )

    def aggregate(self, **aggregates: Aggregate) -> Timeline:
        """Add one column per aggregate."""
        segment_window = Window.partitionBy(*self.keys, SEGMENT_COLUMN)
        local_aggs = {
            name: agg.reduce(agg.value).over(
                _build_window_spec(segment_window, self.order, agg.over)
            )
            for name, agg in aggregates.items()
        }
        df = self.segmented.withColumns(local_aggs)
        if self.segments is None:
            other_aggs = dict.fromkeys(aggregates, F.lit(None))
        else:
            other_aggs = {name: F.col("_outside")[name] for name in aggregates}
            join_keys = [*self.keys, SEGMENT_COLUMN]
            join_condition = [
                F.col(name).eqNullSafe(F.col("_place")[name]) for name in join_keys
            ]
            # The segment plan bounds the broadcast size: one row per hot-key segment.
            df = df.join(
                F.broadcast(self._beyond_segments(aggregates)), join_condition, "left"
            )
        merged = {
            name: aggregates[name].combine(F.col(name), other_aggs[name])
            for name in aggregates
        }
        return replace(
            self, segmented=df.withColumns(merged).drop("_place", "_outside")
        )

    def look_back(
        self, depth: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Timeline:
        """Add window expressions that read the current row and at most `depth` preceding rows."""
        window = Window.partitionBy(*self.keys, SEGMENT_COLUMN).orderBy(*self.order)
        df = self.overlapping(depth).withColumns(dict(build_columns(window)))
        return replace(self, segmented=df.where(~F.col(IS_OVERLAP)).drop(IS_OVERLAP))

    def previous(self, *, backwards: bool = False, **values: Column | str) -> Timeline:
        """Add each value lagged by one row, or null for the first row of a key.

        Setting `backwards` gives the same result and avoids a sort if `Frame.LATER` follows.
        """

        def lag_value(value: Column | str, window: WindowSpec) -> Column:
            if backwards:
                return F.lead(value).over(self.backward_window)
            return F.lag(value).over(window)

        return self.look_back(
            1,
            lambda window: {
                name: lag_value(value, window) for name, value in values.items()
            },
        )

    def overlapping(self, depth: int) -> DataFrame:
        """Return all rows, plus flagged copies of at least `depth` preceding rows per segment.

        This lets a window over `(keys, SEGMENT_COLUMN)` read across segment boundaries. Drop the
        rows flagged `IS_OVERLAP` afterwards.
        """
        if depth > self.reach:
            raise ValueError(f"this timeline reaches back only {self.reach} rows")
        if self.segments is None:
            return self.segmented.withColumn(IS_OVERLAP, F.lit(False))
        flags = F.when(self.segments.leads_into_next(), F.lit([False, True]))
        exploded_df = self.segmented.withColumn(
            IS_OVERLAP, F.explode(flags.otherwise(F.lit([False])))
        )
        return exploded_df.withColumn(
            SEGMENT_COLUMN, F.col(SEGMENT_COLUMN) + F.col(IS_OVERLAP).cast("int")
        )

    def _beyond_segments(self, aggregates: Mapping[str, Aggregate]) -> DataFrame:
        """For each hot-key segment, merge the partial aggregates of other segments in the frame.

        The window reads one row per segment, so it stays small even without a partition key.
        """
        partials_df = (
            self.segmented.where(self.segments.is_busy)
            .groupBy(*self.keys, SEGMENT_COLUMN)
            .agg(
                *[agg.reduce(agg.value).alias(name) for name, agg in aggregates.items()]
            )
        )
        key_window = Window.partitionBy(*self.keys)
        other_aggs = []
        for name, agg in aggregates.items():
            preceding = agg.reduce(F.col(name)).over(
                _build_window_spec(key_window, [SEGMENT_COLUMN], Frame.EARLIER)
            )
            following = agg.reduce(F.col(name)).over(
                _build_window_spec(key_window, [SEGMENT_COLUMN], Frame.LATER)
            )
            aggs_by_frame = {
                Frame.LATER: following,
                Frame.ALL: agg.combine(preceding, following),
            }
            other_aggs.append(aggs_by_frame.get(agg.over, preceding).alias(name))
        return partials_df.select(
            F.struct(*self.keys, SEGMENT_COLUMN).alias("_place"),
            F.struct(*other_aggs).alias("_outside"),
        )


def _build_window_spec(
    window: WindowSpec, order_by: Sequence[str], frame: Frame
) -> WindowSpec:
    # Spark recomputes a frame with a moving lower bound for every row, so following rows are
    # aggregated by reversing the sort order.
    if frame is Frame.LATER:
        return window.orderBy(*map(F.desc, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    upper_bounds = {
        Frame.SO_FAR: Window.currentRow,
        Frame.EARLIER: -1,
        Frame.ALL: Window.unboundedFollowing,
    }
    return window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, upper_bounds[frame]
    )
