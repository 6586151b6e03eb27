"""Run order-dependent batch operators on a stream by persisting state between micro-batches.

A per-key state function processes all rows for a key in one Python task, so a hot key bottlenecks
the whole job. Instead, each micro-batch runs through the same skew-tolerant DataFrame code as a
static table, together with two kinds of state from earlier batches:

- *Pending* rows are buffered for out-of-order data or a deadline. This state is time-bounded and
  rewritten by every batch.
- *Keyed state* (`lasting`), such as a key's latest reading, is retained indefinitely. A batch reads
  and writes state only for the keys it processes.

Both are stored as Parquet tables in the job's state directory, versioned by micro-batch. A retried
batch reads the same versions and therefore produces the same output.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions import as_column
from pulseloom.functions.time import YEAR_2100
from pulseloom.operators.lateness import with_row_watermark
from pulseloom.plans.reuse import cached
from pulseloom.plans.segments import Sample
from pulseloom.sinks.tables import UpsertTable
from pulseloom.storage import Location, ManagedFolder, staging_folder
from pulseloom.streaming.job import StreamJob

LATE_OUTPUT = "late_rows"

_FRONTIER_FILE = "frontier.json"
_IS_END = "_is_end"
_ROW_COUNT = "_row_count"


@dataclass(frozen=True)
class FrontierPolicy:
    """Defines when a row is settled, meaning that no earlier row is still expected.

    Rows are settled below the *frontier*, a watermark equal to the maximum value of `column` seen
    so far minus `lag`. Values at or above `horizon` do not advance it, so those rows are buffered
    until the end of input.
    """

    column: str
    lag: int
    horizon: float = math.inf

    @classmethod
    def arrival(cls) -> FrontierPolicy:
        """Return a policy that settles rows on arrival. Files must arrive in `seq` order."""
        return cls("seq", -1)

    @classmethod
    def event_time(
        cls, delay_seconds: int, horizon: float = YEAR_2100
    ) -> FrontierPolicy:
        """Return a policy whose watermark trails the latest plausible `ts` by `delay_seconds`.

        `horizon` excludes implausible values, such as timestamps in milliseconds.
        """
        return cls("ts", delay_seconds, horizon)

    @property
    def reading(self) -> Column:
        """The value of `column` if it can advance the frontier, otherwise null."""
        return F.when(
            _is_before_frontier(self.column, self.horizon), F.col(self.column)
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's new rows, with the frontier before and after them.

    The frontier is -inf before the first row and +inf at the end of input. `low` is the minimum of
    `clock.column` in the new rows, and `high` is the maximum of `clock.reading`.
    `size` is the number of new rows.
    """

    id: int
    rows: DataFrame
    old_frontier: float
    frontier: float
    low: float
    high: float
    size: int
    clock: FrontierPolicy
    keys: Sequence[str]
    job: StreamJob
    inherited: Location
    left_behind: Location
    caches: ExitStack

    def has_passed(self, position: Column | str) -> Column:
        """Return whether the current frontier is past `position`."""
        return _is_before_frontier(position, self.frontier)

    def has_reached(self, position: Column | str) -> Column:
        """Return whether the current frontier is at or past `position`, such as a deadline."""
        return _is_before_frontier(position, self.frontier + 1)

    def passes(self, position: Column | str) -> Column:
        """Return whether the frontier first advances past `position` in this batch."""
        return self.has_passed(position) & ~_is_before_frontier(
            position, self.old_frontier
        )

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the end of this batch."""
        return self.caches.enter_context(cached(df))

    @property
    def has_stragglers(self) -> bool:
        """Whether the batch may contain late rows, which arrive behind the frontier."""
        return self.low < max(self.old_frontier, self.high - self.clock.lag)

    @cached_property
    def watermarked_rows(self) -> DataFrame:
        """The new rows with a `watermark` column holding the frontier at each row's arrival.

        The watermark is independent of batch boundaries. It is null until a frontier exists, and
        for the whole batch when `has_stragglers` is false.
        """
        if not self.has_stragglers:
            return self.rows.withColumn("watermark", F.lit(None).cast("bigint"))
        min_watermark = (
            None
            if self.old_frontier < -(2**63)
            else int(min(self.old_frontier, 2**63 - 1))
        )
        sample = Sample.of(self.rows, size=self.size)
        watermarked_df = with_row_watermark(
            self.rows, self.clock.lag, min_watermark, self.clock.reading, sample
        )
        return self.cached(watermarked_df)

    def set_aside(self, late_df: DataFrame) -> None:
        """Append late rows to the `LATE_OUTPUT` side output."""
        if self.has_stragglers:
            self.job.append_table(LATE_OUTPUT, late_df.schema).append(late_df, self.id)

    def settled_rows(self) -> DataFrame:
        """Return the settled new and pending rows, unioned with the state rows for their keys.

        New rows behind the previous frontier are routed to `LATE_OUTPUT`.
        """
        if not (self.keys and self.id):
            return self._settled
        return self._settled.unionByName(
            self._recalled.select(*self.keys, F.inline("rows"))
        )

    def settled_sample(self, reach: int = 2) -> Sample:
        """Sample `settled_rows` for a `Timeline`.

        When keyed state is loaded, the size comes from the per-key row counts, which exclude the
        few state rows.
        """
        row_count = None
        if self.keys and self.id:
            row_count = self._touched.agg(F.zeroifnull(F.sum(_ROW_COUNT))).first()[0]
        return Sample.of(self.settled_rows(), reach, row_count)

    def remember(
        self, pending: DataFrame | None = None, lasting: DataFrame | None = None
    ) -> None:
        """Persist all unsettled rows, plus the settled rows that later batches still need.

        `lasting` holds a few rows per key and replaces the keyed state loaded by `settled_rows`.
        """
        unsettled_df = self._history.where(~self.has_passed(self.clock.column))
        if pending is not None:
            self.carry(
                "history",
                unsettled_df.unionByName(pending.select(*unsettled_df.columns)),
            )
        elif self.clock != FrontierPolicy.arrival():
            self.carry("history", unsettled_df)
        if lasting is not None and self.frontier < math.inf:
            state_df = lasting.select(*self.keys, self._rest_of_row.alias("row"))
            if self.id:
                # Clear the state of loaded keys with no remaining rows by upserting an empty list.
                state_df = state_df.unionByName(self._recalled.select(*self.keys), True)
            updates_df = state_df.groupBy(*self.keys).agg(
                F.collect_list("row").alias("rows")
            )
            self._lasting.upsert(updates_df, self.id)

    def carried(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the rows the previous batch saved as `name`, using the schema of `template_df`."""
        location = self.inherited / name
        if not location.exists():
            return template_df.limit(0)
        return template_df.sparkSession.read.schema(template_df.schema).parquet(
            location.path
        )

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        return df.unionByName(self.carried(name, df))

    def carry(self, name: str, df: DataFrame) -> None:
        """Save `df` as `name` for the next batch. Rows that are not carried over are discarded."""
        if self.frontier < math.inf:
            df.write.parquet((self.left_behind / name).path)

    @cached_property
    def _history(self) -> DataFrame:
        df = self.rows
        is_late = _is_before_frontier(self.clock.column, self.old_frontier)
        if self.low < self.old_frontier:
            self.set_aside(df.where(is_late))
            df = df.where(~is_late)
        return self.with_carried("history", df)

    @property
    def _settled(self) -> DataFrame:
        return self._history.where(self.has_passed(self.clock.column))

    @property
    def _rest_of_row(self) -> Column:
        return F.struct(*[name for name in self.rows.columns if name not in self.keys])

    @cached_property
    def _lasting(self) -> UpsertTable:
        template_df = self.rows.select(
            *self.keys, F.array(self._rest_of_row).alias("rows")
        )
        return UpsertTable(self.job.state / "lasting", template_df.schema, self.keys)

    @cached_property
    def _touched(self) -> DataFrame:
        """Settled row counts per key, cached because the state lookup reads them twice."""
        return self.cached(
            self._settled.groupBy(*self.keys).agg(F.count("*").alias(_ROW_COUNT))
        )

    @cached_property
    def _recalled(self) -> DataFrame:
        return self.cached(self._lasting.look_up(self._touched, before=self.id))


def run_with_carryover(
    job: StreamJob,
    stream_df: DataFrame,
    policy: FrontierPolicy,
    process_batch: Callable[[MicroBatch], None],
    keys: Sequence[str] = (),
) -> None:
    """Call `process_batch` for each micro-batch of `stream_df`. Its writes must be idempotent.

    To use keyed state, pass the key columns as `keys`. Their values must not be null.
    """
    versions_dir = job.state / "carried"
    published_versions: deque[ManagedFolder] = deque()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_dir = versions_dir / str(batch_id - 1)
        current_dir = versions_dir / str(batch_id)
        if current_dir.exists():
            return
        old_frontier = (
            json.loads((previous_dir / _FRONTIER_FILE).read_text())
            if batch_id
            else -math.inf
        )
        with staging_folder(versions_dir) as staging, cached(
            batch_df
        ), ExitStack() as caches:
            agg_exprs = F.min(policy.column), F.max(policy.reading), F.max(_IS_END)
            low, high, is_end, row_count = batch_df.agg(
                *agg_exprs, F.count_if(~F.col(_IS_END))
            ).first()
            high = -math.inf if high is None else high
            batch = MicroBatch(
                id=batch_id,
                rows=batch_df.where(~F.col(_IS_END)).drop(_IS_END),
                old_frontier=old_frontier,
                frontier=math.inf if is_end else max(old_frontier, high - policy.lag),
                low=math.inf if low is None else low,
                high=high,
                size=row_count,
                clock=policy,
                keys=keys,
                job=job,
                inherited=previous_dir,
                left_behind=staging.location,
                caches=caches,
            )
            process_batch(batch)
        (staging.location / _FRONTIER_FILE).write_text(json.dumps(batch.frontier))
        staging.publish_as(current_dir)
        published_versions.append(staging)
        if len(published_versions) > 2:
            published_versions.popleft().remove()

    end_signal_df = job.end_signal().select(F.lit(True).alias(_IS_END))
    flagged_df = stream_df.withColumn(_IS_END, F.lit(False)).unionByName(
        end_signal_df, allowMissingColumns=True
    )
    job.for_each_batch("carryover", flagged_df, handle_batch)


def _is_before_frontier(position: Column | str, frontier: float) -> Column:
    if abs(frontier) >= 2**63:
        return F.lit(frontier > 0)
    return as_column(position) < frontier
