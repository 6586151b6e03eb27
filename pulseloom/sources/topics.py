"""Topic sources and sinks, backed by Kafka or by a directory that emulates a topic.

Messages use the `SENSOR_TOPIC` schema and are identified by `(shard, msg_offset)`.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.sinks.tables import AppendTable
from pulseloom.sources.tables import SENSOR_TOPIC, Table
from pulseloom.streaming.job import StreamJob

# Where a consumer starts without a checkpoint. A mapping sets the starting offset for each shard.
StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]


@runtime_checkable
class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently stored messages as a batch."""

    def subscribe(self, job: StreamJob, starting_offsets: StartingOffsets) -> DataFrame:
        """Return a stream of messages, which may contain duplicates."""

    def without_repeats(self, messages_df: DataFrame) -> DataFrame:
        """Deduplicate messages. Filter first to avoid keeping state for irrelevant messages."""

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish each `msg_value` without a key; `shard` and `msg_offset` identify its source."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    `options`, such as `kafka.bootstrap.servers`, are passed to Spark's Kafka connector. Writes are
    at-least-once, so each message has an `origin` header that consumers can deduplicate on.
    """

    name: str
    options: Mapping[str, str] = field(repr=False)

    def read_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        offsets = (
            starting_offsets
            if isinstance(starting_offsets, str)
            else json.dumps({self.name: dict(starting_offsets)})
        )
        return {**self.options, "subscribe": self.name, "startingOffsets": offsets}

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.read_options("earliest"))
        return from_kafka_records(reader.load())

    def subscribe(self, job: StreamJob, starting_offsets: StartingOffsets) -> DataFrame:
        reader = job.spark.readStream.format("kafka").options(
            **self.read_options(starting_offsets)
        )
        return from_kafka_records(reader.load())

    def without_repeats(self, messages_df: DataFrame) -> DataFrame:
        """Return the input unchanged, since Spark's Kafka connector reads each offset once."""
        return messages_df

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        writer = to_kafka_records(messages_df).write.format("kafka")
        writer.options(**self.options, topic=self.name).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    selected_df = records_df.select("partition", "offset", "key", "value", "timestamp")
    return selected_df.toDF(
        "shard", "msg_offset", "msg_key", "msg_value", "appended_at"
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    origin = F.concat_ws(":", "shard", "msg_offset").cast("binary")
    header = F.struct(F.lit("origin").alias("key"), origin.alias("value"))
    return messages_df.select(
        F.col("msg_value").alias("value"), F.array(header).alias("headers")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files in `<folder>/<name>.parquet`.

    Files may arrive out of order, and duplicates may arrive arbitrarily late. Deduplication
    therefore keeps every message's shard and offset in the state store. The store is disk-backed,
    so a batch's cost depends only on the keys it accesses.
    """

    folder: str
    name: str = SENSOR_TOPIC.name

    @property
    def _table(self) -> Table:
        return Table(self.name, SENSOR_TOPIC.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark, self.folder)

    def create(self, spark: SparkSession) -> "FolderTopic":
        self._table.location(spark, self.folder).create()
        return self

    def subscribe(self, job: StreamJob, starting_offsets: StartingOffsets) -> DataFrame:
        messages_df = job.read(self._table, self.folder)
        if starting_offsets == "earliest":
            return messages_df
        joined_df = messages_df.join(
            self._first_offsets(job, starting_offsets), "shard", "left"
        )
        filtered_df = joined_df.where(
            "first_offset IS NULL OR msg_offset >= first_offset"
        )
        return filtered_df.drop("first_offset")

    def without_repeats(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.dropDuplicates(["shard", "msg_offset"])

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "msg_key": F.lit(None).cast("binary"),
            "appended_at": F.current_timestamp(),
        }
        location = self._table.location(messages_df.sparkSession, self.folder)
        AppendTable(location, self._table.schema).append(
            messages_df.withColumns(metadata_columns), batch_id
        )

    def _first_offsets(
        self, job: StreamJob, starting_offsets: StartingOffsets
    ) -> DataFrame:
        """Return each shard's starting offset, persisted when the job first subscribes."""
        offsets_table = AppendTable(
            job.state / "first_offsets", "shard int, first_offset bigint"
        )
        if offsets_table.batch_ids():
            return offsets_table.read()
        if starting_offsets == "latest":
            next_offset = (F.max("msg_offset") + 1).alias("first_offset")
            offsets_df = self.read(job.spark).groupBy("shard").agg(next_offset)
        else:
            shard_offsets = [
                (int(shard), offset) for shard, offset in starting_offsets.items()
            ]
            offsets_df = job.spark.createDataFrame(shard_offsets, offsets_table.schema)
        offsets_table.append(offsets_df, batch_id=0)
        return offsets_table.read()
