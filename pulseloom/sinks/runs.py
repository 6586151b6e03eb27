"""Atomic publishing of a batch job's output tables and metrics report.

Each run writes to its own directory, `<output>/run-<n>-<id>`, and then adds a completion marker.
Readers use the latest completed run, so they never see partial output, and a failure at any step
leaves the last successful run in place. No renames are needed, which suits object stores.
"""

from __future__ import annotations

import json
import logging
import operator
import re
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseloom.storage import Location, ManagedFolder, output_folder

COMPLETE, REPORT = "_COMPLETE", "report.json"

_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-[0-9a-f]+")

log = logging.getLogger(__name__)


class JobRun:
    """Context manager for one job run. `output_dir` defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        output = output_folder(spark, output_dir)
        run_number = max((number for number, _ in _list_runs(output)), default=0) + 1
        self._folder = ManagedFolder(output, f"run-{run_number:06d}")
        self._schemas: dict[str, StructType] = {}
        self._figures: dict[str, Future] = {}
        self._threads = ThreadPoolExecutor()

    def __enter__(self) -> JobRun:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._threads.shutdown()
        if error is not None:
            self._folder.remove()
            return
        with self._folder:
            self._publish()

    def complete_rows(
        self, df: DataFrame, *rules: Column | str, figure: str = "ignored_rows"
    ) -> DataFrame:
        """Return rows that pass all `rules`, and report the rejected count as the metric `figure`.

        A column name requires a non-null value, and an expression must be true. Rejected rows are
        counted in a separate column-pruned scan: an observed metric would block predicate pushdown
        to the main scan and double-count rows recomputed after executor loss.
        """
        checks = [
            F.isnotnull(rule) if isinstance(rule, str) else rule for rule in rules
        ]
        violations = [
            F.isnull(rule) if isinstance(rule, str) else ~rule.eqNullSafe(True)
            for rule in rules
        ]
        self._figures[figure] = self._alongside(
            df.where(reduce(operator.or_, violations)).count
        )
        return df.where(reduce(operator.and_, checks))

    def path(self, table_name: str) -> str:
        """Return the output path of `table_name` for this run."""
        return (self._folder.location / table_name).path

    def write(self, table_name: str, df: DataFrame) -> None:
        df.write.parquet(self.path(table_name))
        self._schemas[table_name] = df.schema

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently so that small ones do not leave cores idle."""
        for future in [self._alongside(self.write, *table) for table in tables.items()]:
            future.result()

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[table_name]).parquet(
            self.path(table_name)
        )

    def _alongside(self, action: Callable, *args) -> Future:
        """Submit a Spark action to a background thread that inherits the caller's job group."""
        return self._threads.submit(
            inheritable_thread_target(self.spark)(action), *args
        )

    def _publish(self) -> None:
        report = {name: future.result() for name, future in self._figures.items()}
        (self._folder.location / REPORT).write_text(json.dumps(report))
        (self._folder.location / COMPLETE).write_text("")
        log.info("published %s: %s", self._folder.location.path, report)


def latest_run(spark: SparkSession, output_dir: str) -> Location:
    """Return the directory of the latest completed run."""
    output = Location(spark, str(output_dir))
    for _, run_name in sorted(_list_runs(output), reverse=True):
        if (output / run_name / COMPLETE).exists():
            return output / run_name
    raise FileNotFoundError(f"no complete run in {output.path}")


def read_output(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read `table_name` from the latest completed run."""
    return spark.read.parquet((latest_run(spark, output_dir) / table_name).path)


def read_report(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Read the metrics reported by the latest completed run."""
    return json.loads((latest_run(spark, output_dir) / REPORT).read_text())


def _list_runs(output: Location) -> list[tuple[int, str]]:
    matches = map(_RUN_NAME_PATTERN.fullmatch, output.children())
    return [(int(match[1]), match[0]) for match in matches if match]
