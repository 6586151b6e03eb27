"""Counts and rankings over sliding windows, without replicating each row for every window.

Spark's `window(ts, size, slide)` makes `size / slide` copies of every row before the shuffle. This
module instead represents each row as a *span* of window indices. Identical spans are aggregated,
and a running sum over their boundaries produces *runs* of consecutive windows with the same count.
Runs are exploded into individual windows only for the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.time import floor_div, add_seconds
from pulseloom.operators.ranking import first_per_group
from pulseloom.session import parallelism

# A key's running sum restarts after this many window lengths, bounding its rows in any one block.
BLOCK_LENGTH = 32

# Up to this many windows per row, enough runs have identical bounds to prune without alignment.
MAX_UNALIGNED_WINDOWS = 24


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows where index `n` covers `[n * slide, n * slide + size)`, in seconds."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError("the slide must be positive and at most the window size")

    def first_ending_after(self, ts: Column | str) -> Column:
        """Return the index of the first window that is still open at `ts`."""
        return floor_div(add_seconds(ts, -self.size), self.slide) + 1

    def end_of(self, window_index: Column | str) -> Column:
        return add_seconds(F.try_multiply(window_index, F.lit(self.slide)), self.size)

    def spans(
        self,
        events_df: DataFrame,
        keys: Sequence[str],
        watermark_col: str | None = None,
    ) -> DataFrame:
        """Map each event to `keys`, the `first` and `last` windows containing `ts`, and a `weight`.

        If `watermark_col` is given, windows ending at or before the event's watermark are excluded.
        """
        effective_ts = F.greatest("ts", watermark_col) if watermark_col else F.col("ts")
        return events_df.select(
            *keys,
            self.first_ending_after(effective_ts).alias("first"),
            floor_div("ts", self.slide).alias("last"),
            F.lit(1).cast("bigint").alias("weight"),
        ).where("first <= last")

    def counts(
        self, spans_df: DataFrame, keys: Sequence[str], count_col: str
    ) -> DataFrame:
        """Return one row per key and non-empty window: `keys`, `window_end` and `count_col`."""
        windows_df = self._per_window(self._stretches(spans_df, keys))
        return windows_df.select(*keys, "window_end", F.col("weight").alias(count_col))

    def top(
        self,
        spans_df: DataFrame,
        item_col: str,
        count_col: str,
        limit: int,
        groups: Sequence[str] = (),
    ) -> DataFrame:
        """Return the `limit` most frequent items per group and window.

        Ties are broken by ascending item. The output columns are `groups`, `window_end`, `rank`,
        `item_col` and `count_col`. Among runs with identical bounds, only the top `limit` can rank
        in any window, so the rest are pruned before runs are exploded. The result remains exact.
        """
        keys = [*groups, item_col]
        order_by = [F.desc("weight"), item_col]
        runs_df = self._stretches(spans_df, keys)
        if self._windows_per_event > MAX_UNALIGNED_WINDOWS:
            runs_df = _split_into_dyadic_ranges(
                runs_df, keys, longest=self._windows_per_event
            )
        candidates_df = first_per_group(
            runs_df, [*groups, "first", "last"], order_by, limit
        )
        counts_df = self._per_window(candidates_df)
        ranked_df = first_per_group(counts_df, [*groups, "window_end"], order_by, limit)
        return ranked_df.select(
            *groups, "window_end", "rank", item_col, F.col("weight").alias(count_col)
        )

    @property
    def _windows_per_event(self) -> int:
        return math.ceil(self.size / self.slide)

    def _stretches(self, spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum each key's overlapping spans into non-overlapping runs of constant weight."""
        block_size = BLOCK_LENGTH * self._windows_per_event
        blocks = F.explode(
            F.sequence(floor_div("first", block_size), floor_div("last", block_size))
        )
        deltas_expr = f"""stack(2,
            greatest(first, block * {block_size}), weight,
            least(last + 1, (block + 1) * {block_size}), -weight) AS (first, change)"""
        block_spans_df = merge_spans(spans_df, keys).withColumn("block", blocks)
        deltas_df = block_spans_df.select(*keys, "block", F.expr(deltas_expr))
        # Repartition explicitly: AQE would size partitions by their input, before rows are exploded.
        deltas_df = deltas_df.repartition(
            parallelism(spans_df.sparkSession), *keys, "block"
        )
        block_window = Window.partitionBy(*keys, "block").orderBy("first")
        return deltas_df.select(
            *keys,
            "first",
            (F.lead("first").over(block_window) - 1).alias("last"),
            F.sum("change")
            .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("weight"),
        ).where("weight > 0 AND first <= last")

    def _per_window(self, runs_df: DataFrame) -> DataFrame:
        windows_df = runs_df.withColumn(
            "number", F.explode(F.sequence("first", "last"))
        )
        return windows_df.withColumn("window_end", self.end_of("number"))


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the weights of identical spans for each key."""
    return spans_df.groupBy(*keys, "first", "last").agg(F.sum("weight").alias("weight"))


def _split_into_dyadic_ranges(
    runs_df: DataFrame, keys: Sequence[str], longest: int
) -> DataFrame:
    """Split each run into the fewest ranges of 2**level windows, each aligned to its own length.

    At each level, ranges `low` through `high` lie within the run. Only the two outermost can be
    needed, and only if the sibling that would complete the parent range lies outside the run.
    """
    levels_df = runs_df.withColumn(
        "level", F.explode(F.lit(list(range(longest.bit_length()))))
    )
    contained_df = levels_df.selectExpr(
        "*",
        "-shiftright(-first, level) AS low",
        "shiftright(last + 1, level) - 1 AS high",
    ).where("low <= high")
    outer_ranges_expr = (
        "stack(2, low, (low & 1) = 1, high, (high & 1) = 0) AS (part, is_needed)"
    )
    return (
        contained_df.selectExpr("*", outer_ranges_expr)
        .where("is_needed")
        .select(
            *keys,
            F.expr("shiftleft(part, level) AS first"),
            F.expr("shiftleft(part + 1, level) - 1 AS last"),
            "weight",
        )
    )
