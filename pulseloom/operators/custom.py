"""Run user-defined Python logic: batch mappers, mergeable aggregates and window functions.

User code receives rows as Arrow record batches, which preserve 64-bit integers and nulls exactly.
"""

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.time import window_end, window_start
from pulseloom.operators.sorted_groups import Batches, reduce_sorted_groups
from pulseloom.plans.segments import SEGMENT_COLUMN, plan_segments


class BatchMapper:
    """Base class for mapping batches with the columns in `reads` to batches matching `schema`."""

    schema: str
    reads: Sequence[str] = ("*",)

    def open(self) -> None:
        """Set up resources, such as a connection or model, once before each partition."""

    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        raise NotImplementedError

    def close(self) -> None:
        """Release resources once after each partition, even if mapping failed."""


def map_rows(df: DataFrame, mapper: BatchMapper) -> DataFrame:
    """Apply `mapper` to a batch or streaming DataFrame. Each task uses its own copy of `mapper`."""

    def map_partition(batches: Batches) -> Batches:
        mapper.open()
        try:
            yield from map(mapper.map, batches)
        finally:
            mapper.close()

    return df.select(*mapper.reads).mapInArrow(map_partition, mapper.schema)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate defined by four callbacks. The accumulator can be any picklable value.

    `add` takes an accumulator and a batch of rows from one group, containing the keys, `window_end`
    and the columns in `reads`. `result` returns a tuple matching `schema`.
    """

    start: Callable[[], Any]
    add: Callable[[Any, pa.RecordBatch], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    schema: str
    reads: Sequence[str] = ()


def aggregate_windows(
    events_df: DataFrame,
    keys: Sequence[str],
    window_size: int,
    aggregate: MergeableAggregate,
) -> DataFrame:
    """Aggregate by key and tumbling window, returning `keys`, `window_end` and the result columns.

    Rows are pre-aggregated map-side, so only accumulators are shuffled, one per group and task.
    """

    def accumulate(_: tuple, batches: Batches) -> tuple:
        return (pickle.dumps(reduce(aggregate.add, batches, aggregate.start())),)

    def merge_accumulators(_: tuple, batches: Batches) -> tuple:
        accumulators = (
            acc for batch in batches for acc in batch["accumulator"].to_pylist()
        )
        return aggregate.result(
            reduce(aggregate.merge, map(pickle.loads, accumulators))
        )

    group_cols = [*keys, "window_end"]
    windowed_df = events_df.select(
        *keys, window_end("ts", window_size).alias("window_end"), *aggregate.reads
    )
    partial_df = reduce_sorted_groups(
        windowed_df, group_cols, accumulate, "accumulator binary"
    )
    return reduce_sorted_groups(
        partial_df.repartition(*group_cols),
        group_cols,
        merge_accumulators,
        aggregate.schema,
    )


class WindowBounds(NamedTuple):
    """A window's inclusive start and exclusive end, in seconds."""

    start: int
    end: int


WindowStep = Callable[[tuple, WindowBounds, Batches], tuple]


@dataclass(frozen=True)
class WindowSplitStrategy:
    """A strategy for splitting a skewed window across multiple tasks.

    Rows are range-partitioned by `order`, which must be unique. `summarise` reduces each range to
    a tuple matching `schema`. `combine` receives those tuples as rows and returns the final result.
    """

    order: Sequence[str]
    summarise: WindowStep
    schema: str
    combine: WindowStep


@dataclass(frozen=True)
class WindowFunction:
    """`apply(key, bounds, batches)` reduces a window's rows to a tuple matching `schema`."""

    apply: WindowStep
    schema: str
    sharing: WindowSplitStrategy | None = None


def apply_to_windows(
    events_df: DataFrame,
    keys: Sequence[str],
    window_size: int,
    function: WindowFunction,
) -> DataFrame:
    """Call `function` with the key, bounds and rows of each tumbling window.

    Returns `keys`, `window_start`, `window_end` and the function's output columns. Rows are
    streamed in no particular order, so a window need not fit in memory. Events whose window bounds
    would overflow 64 bits are dropped.
    """
    group_cols = [*keys, "window_end"]

    def apply_step(
        df: DataFrame, partition_cols: Sequence[str], step: WindowStep, schema: str
    ) -> DataFrame:
        def reduce_group(group_key: tuple, batches: Batches) -> tuple:
            end = group_key[len(keys)]
            return step(
                group_key[: len(keys)], WindowBounds(end - window_size, end), batches
            )

        return reduce_sorted_groups(
            df.repartition(*partition_cols), partition_cols, reduce_group, schema
        )

    has_bounds = (
        window_start("ts", window_size).isNotNull()
        & window_end("ts", window_size).isNotNull()
    )
    windowed_df = events_df.where(has_bounds).withColumn(
        "window_end", window_end("ts", window_size)
    )
    split_strategy = function.sharing
    if split_strategy and (
        segments := plan_segments(windowed_df, group_cols, split_strategy.order)
    ):
        skewed_df = segments.number(windowed_df.where(segments.is_busy))
        partial_df = apply_step(
            skewed_df,
            [*group_cols, SEGMENT_COLUMN],
            split_strategy.summarise,
            split_strategy.schema,
        )
        unsplit_df = apply_step(
            windowed_df.where(~segments.is_busy),
            group_cols,
            function.apply,
            function.schema,
        )
        result_df = unsplit_df.unionByName(
            apply_step(partial_df, group_cols, split_strategy.combine, function.schema)
        )
    else:
        result_df = apply_step(windowed_df, group_cols, function.apply, function.schema)
    start = (F.col("window_end") - window_size).alias("window_start")
    return result_df.select(*keys, start, *result_df.columns[len(keys) :])
