"""Manage a streaming job's queries, checkpoints, outputs and triggers."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pulseloom.session import default_settings, is_single_machine, parallelism, settings
from pulseloom.sinks.tables import AppendTable, UpsertTable
from pulseloom.sources.tables import Table
from pulseloom.storage import staging_folder, output_folder

# Default query settings, applied unless the cluster already configures them.
_DEFAULTS = {
    # A micro-batch is cached too briefly for compression to pay off.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep state on disk in RocksDB, upload only changelogs, and disable row count tracking to
    # avoid a read on every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

# A query copies the session config at startup, so starts must be serialized across threads.
_START_LOCK = threading.Lock()

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a job. By default, it processes all available input and stops.

    `every` is a trigger interval such as `"10 seconds"` and keeps the job running. `max_files`
    limits the files per micro-batch. `end_of_input` marks the input as complete, which closes all
    open windows and fires all timers. `more_soon` indicates that more input is expected, so results
    finalized by the last rows may be deferred to the next run, saving a micro-batch.
    """

    every: str | None = None
    max_files: int | None = None
    end_of_input: bool = False
    more_soon: bool = False

    def __post_init__(self) -> None:
        if self.end_of_input and (self.every or self.more_soon):
            raise ValueError("a job that expects more input cannot end it")


AVAILABLE_NOW = Schedule()


class StreamJob:
    """A context manager that collects streaming queries and runs them when the block exits.

    Outputs and checkpoints are stored under `output_dir`, so a job restarted with the same
    directory resumes where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        schedule: Schedule = AVAILABLE_NOW,
    ):
        self.spark = spark
        self.schedule = schedule
        self.output = output_folder(spark, output_dir)
        self.state = self.output / "state"
        self._writers: list[DataStreamWriter] = []
        self._holds_output_back = False

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            return
        if self.schedule.end_of_input:
            if self.schedule.max_files:
                # Drain the backlog first so the end signal is not processed ahead of queued files.
                self._run_queries()
            self._announce_end()
        self._run_queries()

    def read(self, table: Table, input_dir: str) -> DataFrame:
        return table.read_stream(self.spark, input_dir, self.schedule.max_files)

    def end_signal(self) -> DataFrame:
        """Return a stream that emits one row at the end of input, to flush buffered output."""
        self._holds_output_back = True
        signals_dir = (self.state / "signals").create()
        return self.spark.readStream.text(signals_dir.path, recursiveFileLookup=True)

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.output / name, schema)

    def upsert_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> UpsertTable:
        return UpsertTable(self.output / name, schema, keys)

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `handler` for each micro-batch. The last batch is reprocessed after a failure."""
        self._add(name, stream_df.writeStream.outputMode(mode).foreachBatch(handler))

    def append_files(
        self, name: str, stream_df: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Append rows exactly once to the output directory `name` using Spark's file sink."""
        writer = stream_df.writeStream.outputMode("append").format(file_format)
        self._add(name, writer.option("path", (self.output / name).path))

    def read_files(self, name: str, schema: StructType) -> DataFrame:
        """Read the Parquet rows committed by `append_files`."""
        return self.spark.read.schema(schema).parquet((self.output / name).path)

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint = self.state / "checkpoints" / name
        self._writers.append(writer.option("checkpointLocation", checkpoint.path))

    def _announce_end(self) -> None:
        signal_dir = self.state / "signals" / "end"
        if not signal_dir.exists():
            staging = staging_folder(self.state)
            (staging.location / "end.txt").write_text("end of input\n")
            staging.publish_as(signal_dir)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        interval = self.schedule.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Spark needs an extra no-data micro-batch to emit results finalized by a watermark advance.
        needs_empty_batches = self._holds_output_back and not self.schedule.more_soon
        defaults = {**_DEFAULTS, _EMPTY_BATCHES_SETTING: str(needs_empty_batches)}
        with _START_LOCK, default_settings(self.spark, defaults):
            shuffle_conf = {
                "spark.sql.shuffle.partitions": str(_state_partitions(self.spark))
            }
            with settings(self.spark, shuffle_conf):
                return writer.trigger(**trigger).start()

    def _run_queries(self) -> None:
        queries: list[StreamingQuery] = []
        try:
            for writer in self._writers:
                queries.append(self._start(writer))
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        for query in queries:
            _warn_of_dropped_rows(query)


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions.

    Each partition writes files in every micro-batch, so on a single machine the count is capped at
    the number of cores.
    """
    num_partitions = parallelism(spark)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        min(num_partitions, num_cores) if is_single_machine(spark) else num_partitions
    )


def _warn_of_dropped_rows(query: StreamingQuery) -> None:
    operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    if dropped_count := sum(op.numRowsDroppedByWatermark for op in operators):
        log.warning(
            "at least %d rows came later than the allowed disorder", dropped_count
        )
