"""Split the ordered rows of hot keys into segments that each fit in one task.

Sampling identifies the hot keys and their split points. Other keys are not split. The split points
are embedded in the plan as literals, so every query branch and task retry sees the same segments.
They affect only how work is distributed, never the results.
"""

import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pulseloom.plans.reuse import cached, with_columns_once
from pulseloom.session import parallelism
from pulseloom.storage import Location

SEGMENT_COLUMN = "_segment"

# Session config: keys with fewer rows than this are not worth splitting.
MIN_ROWS_SETTING = "spark.pulseloom.minSegmentRows"
DEFAULT_MIN_ROWS = 1000

# With this many samples, segment sizes vary by about 20%.
SAMPLES_PER_SEGMENT = 32
# Segments are hash-partitioned, so the load is balanced only with many segments per task.
SEGMENTS_PER_TASK = 16
MAX_SPLIT_POINTS = 65_535

# Maximum number of Parquet footers read to estimate a table's row count.
_MAX_SAMPLED_FOOTERS = 32


@dataclass(frozen=True)
class SegmentPlan:
    """Split points for hot keys. A row's *position* is a struct of its key and ordering columns.

    `cuts` holds the sorted positions at which segments start, as JSON. `lead_ins` holds, for each
    split point, the slightly earlier position at which its overlap starts.
    """

    is_busy: Column
    position_type: StructType
    cuts: Sequence[str]
    lead_ins: Sequence[str]

    def number(self, rows: DataFrame) -> DataFrame:
        """Add `SEGMENT_COLUMN`, which increments at each split point and is 0 for unsplit keys.

        Uses a binary search with one projection per step, which supports codegen, unlike a fold.
        Each step resolves one bit of the segment ID and embeds only the split points it can probe.
        """
        position = F.when(self.is_busy, F.struct(*self.position_type.names))
        rows = rows.withColumns({"_position": position, "_bits": F.lit(0)})
        bits = F.col("_bits")
        for power in reversed(range(len(self.cuts).bit_length())):
            pivot = F.get(
                self._literal(self.cuts[2**power - 1 :: 2 ** (power + 1)]), bits
            )
            next_bit = (F.col("_position") >= pivot).eqNullSafe(True).cast("int")
            rows = rows.withColumn("_bits", F.shiftleft(bits, 1).bitwiseOR(next_bit))
        # Stop the optimizer from inlining the steps, as each would double the expression size.
        return with_columns_once(rows, **{SEGMENT_COLUMN: bits}).drop(
            "_position", "_bits"
        )

    def leads_into_next(self) -> Column:
        """Return whether a row with a segment ID falls in the overlap with the next segment."""
        overlap_start = F.get(self._literal(self.lead_ins), SEGMENT_COLUMN)
        return self.is_busy & (F.struct(*self.position_type.names) >= overlap_start)

    def _literal(self, positions: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(positions)}]"), ArrayType(self.position_type)
        )


@dataclass(frozen=True)
class Sample:
    """A random sample in which every `stride` rows represent one segment.

    `rows` is None if the entire input fits in one segment.
    """

    rows: DataFrame | None
    stride: int

    @classmethod
    def of(cls, rows: DataFrame, reach: int = 2, size: int | None = None) -> "Sample":
        """Sample `rows`. Pass an approximate row count as `size` to avoid counting them."""
        spark = rows.sparkSession
        if size is None:
            size = _estimate_rows_from_footers(rows) or rows.count()
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
        segment_rows = max(
            min_rows,
            size // min(SEGMENTS_PER_TASK * parallelism(spark), MAX_SPLIT_POINTS),
        )
        stride = max(min(SAMPLES_PER_SEGMENT, segment_rows), 2 * reach)
        sampled_df = rows.sample(min(1.0, stride / segment_rows), seed=1)
        return cls(sampled_df if size > segment_rows else None, stride)

    def where(self, condition: Column) -> "Sample":
        return (
            self
            if self.rows is None
            else Sample(self.rows.where(condition), self.stride)
        )


@contextmanager
def shared_sample(rows: DataFrame) -> Iterator[Sample]:
    """Yield a cached sample for planning several orderings or subsets of `rows`."""
    sample = Sample.of(rows)
    with nullcontext() if sample.rows is None else cached(sample.rows):
        yield sample


def plan_segments(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int = 0,
    sample: Sample | None = None,
) -> SegmentPlan | None:
    """Plan segments with at least `reach` overlap rows, or return None if no key needs splitting.

    There are at most `MAX_SPLIT_POINTS` split points regardless of data size, so hot keys have at
    most twice that many segments in total.
    """
    positions_df = rows.select(*keys, *order_by)
    sample = sample or Sample.of(positions_df, reach)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"
    split_points = (
        []
        if sample.rows is None
        else _choose_split_points(sample, keys, order_by, F.expr(key_hash), reach)
    )
    if not split_points:
        return None
    # Hash collisions are harmless: a key that collides with a hot key stays in a single segment.
    hot_key_hashes = ", ".join(sorted({f"{point.key_hash}L" for point in split_points}))
    return SegmentPlan(
        is_busy=F.expr(f"{key_hash} IN ({hot_key_hashes})"),
        position_type=positions_df.schema,
        cuts=[point.position for point in split_points],
        lead_ins=[point.lead_in for point in split_points],
    )


def _choose_split_points(
    sample: Sample,
    keys: Sequence[str],
    order_by: Sequence[str],
    key_hash: Column,
    reach: int,
) -> list[Row]:
    """Split each key every `stride` sampled rows, doubling the stride to fit `MAX_SPLIT_POINTS`."""
    key_window = Window.partitionBy(key_hash, *keys).orderBy(*order_by)
    position = F.struct(*keys, *order_by)
    stride = max(sample.stride, 2 * reach)
    numbered_df = sample.rows.select(
        key_hash.alias("key_hash"),
        (F.row_number().over(key_window) - 1).alias("place"),
        position.alias("at"),
        F.lag(position, reach).over(key_window).alias("before"),
    )
    exprs = "key_hash", "to_json(at) AS position", "to_json(before) AS lead_in"
    while True:
        candidates_df = numbered_df.where(
            f"place > 0 AND place % {stride} = 0"
        ).orderBy("at")
        if (
            len(
                split_points := candidates_df.selectExpr(*exprs).take(
                    MAX_SPLIT_POINTS + 1
                )
            )
            <= MAX_SPLIT_POINTS
        ):
            return split_points
        stride *= 2


def _estimate_rows_from_footers(rows: DataFrame) -> int | None:
    """Estimate the input row count without a Spark job. Return None unless all input is Parquet."""
    files = sorted(rows.inputFiles())
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    node_names = {leaves.apply(index).nodeName() for index in range(leaves.size())}
    if node_names != {"LogicalRelation"} or {
        path.rpartition(".")[2] for path in files
    } != {"parquet"}:
        return None
    sampled_files = random.Random(1).sample(
        files, min(len(files), _MAX_SAMPLED_FOOTERS)
    )
    counts = [
        Location(rows.sparkSession, unquote(path)).parquet_rows()
        for path in sampled_files
    ]
    return sum(counts) * len(files) // len(sampled_files)
