"""Replay stored logs through a streaming job to backfill its output or test new settings.

The logs are split in arrival order into chunks called deliveries. The job runs after each delivery
and resumes from its checkpoint, as a scheduled run would. The last delivery signals end of input.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import as_column
from pulseloom.functions.time import YEAR_2100
from pulseloom.session import concurrent_writers, parallelism
from pulseloom.sources.tables import Table
from pulseloom.storage import Location, output_folder, scratch_folder
from pulseloom.streaming.job import Schedule

BYTES_PER_TASK = 256 * 2**20
MAX_DELIVERIES = 256

_DELIVERY_COLUMN = "delivery"
_SAMPLE_BYTES = 2**20


@dataclass(frozen=True)
class Replay:
    """A replay of the `tables` stored in `input_dir`.

    With `cover_disorder`, the job's watermark delay (`disorder`) defaults to a value just large
    enough that no row is late, based on the `time` column. Set `row_by_row` if the job evaluates
    lateness per row, so the delay also covers out-of-order rows within a delivery. All declared
    columns are staged, so prune `tables` to the columns the job reads.
    """

    spark: SparkSession
    input_dir: str
    tables: Sequence[Table]
    cover_disorder: bool = False
    time: Column | str = "ts"
    row_by_row: bool = False

    def through(
        self,
        streaming_job: Callable[..., DataFrame],
        output_dir: str | None = None,
        min_deliveries: int = 2,
        **job_kwargs,
    ) -> DataFrame:
        """Run `streaming_job` with `job_kwargs` after each delivery and return its final result.

        Large logs are split into more than `min_deliveries` so that each delivery fits the cluster.
        """
        spark = self.spark
        output = output_folder(self.spark, output_dir)
        if output.children():
            raise FileExistsError(
                f"a replay needs an empty output folder: {output.path}"
            )
        total_bytes = sum(
            table.location(spark, self.input_dir).size() for table in self.tables
        )
        required_deliveries = math.ceil(
            total_bytes / (BYTES_PER_TASK * parallelism(spark))
        )
        num_deliveries = max(min_deliveries, min(required_deliveries, MAX_DELIVERIES))
        sample_fraction = _SAMPLE_BYTES / max(total_bytes, _SAMPLE_BYTES)
        log_dfs = [
            _assign_deliveries(
                table.read(spark, self.input_dir), num_deliveries, sample_fraction
            )
            for table in self.tables
        ]
        if self.cover_disorder and "disorder" not in job_kwargs:
            job_kwargs["disorder"] = max(map(self._disorder, log_dfs))
        with scratch_folder(spark) as scratch_dir:
            landing_dir = (scratch_dir / "inbox").path
            for delivery_id in self._deliver(
                log_dfs, num_deliveries, scratch_dir / "waiting", landing_dir
            ):
                is_last = delivery_id == num_deliveries - 1
                schedule = Schedule(end_of_input=is_last, more_soon=not is_last)
                result_df = streaming_job(
                    spark, landing_dir, output.path, schedule=schedule, **job_kwargs
                )
        return result_df

    def _disorder(self, log_df: DataFrame) -> int:
        """Return the maximum seconds a row can lag the latest plausible `time` seen before it."""
        by_delivery = log_df.where(as_column(self.time) < YEAR_2100).groupBy(
            _DELIVERY_COLUMN
        )
        agg_exprs = F.min(self.time).alias("low"), F.max(self.time).alias("high")
        time_ranges = sorted(by_delivery.agg(*agg_exprs).collect())
        running_max = accumulate((row.high for row in time_ranges), max)
        ranges_to_check = time_ranges if self.row_by_row else time_ranges[1:]
        return max(
            [0, *(high - row.low for high, row in zip(running_max, ranges_to_check))]
        )

    def _deliver(
        self,
        log_dfs: Sequence[DataFrame],
        num_deliveries: int,
        staging_dir: Location,
        landing_dir: str,
    ) -> Iterator[int]:
        """Stage the logs once, then move each delivery into `landing_dir` and yield its ID."""
        for table, log_df in zip(self.tables, log_dfs):
            with concurrent_writers(self.spark):
                log_df.write.partitionBy(_DELIVERY_COLUMN).parquet(
                    (staging_dir / table.name).path
                )
            table.location(self.spark, landing_dir).create()
        for delivery_id in range(num_deliveries):
            for table in self.tables:
                partition_dir = (
                    staging_dir / table.name / f"{_DELIVERY_COLUMN}={delivery_id}"
                )
                if partition_dir.exists():
                    partition_dir.move_to(
                        table.location(self.spark, landing_dir) / str(delivery_id)
                    )
            yield delivery_id


def _assign_deliveries(
    log_df: DataFrame, num_deliveries: int, sample_fraction: float
) -> DataFrame:
    """Add a delivery ID by bucketing `seq` into ranges with roughly equal row counts."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    sample_df = log_df.select("seq").sample(sample_fraction, seed=1)
    bounds = (
        sample_df.approxQuantile("seq", probabilities, 0.1 / num_deliveries)
        if probabilities
        else []
    )
    return log_df.withColumn(
        _DELIVERY_COLUMN,
        sum(((log_df.seq > bound).cast("int") for bound in bounds), F.lit(0)),
    )
