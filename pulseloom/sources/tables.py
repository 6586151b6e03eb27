"""Input log tables and their schemas.

`seq` is a unique, non-null arrival sequence number. `ts` is the event time in epoch seconds.
Arrival order is `seq`, and event order is `(ts, seq)`. Any value other than `seq` may be null or
invalid.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pulseloom.storage import Location


def file_stream(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Return a reader that reads each file once, oldest first, up to `max_files` per micro-batch."""
    # By default, Spark ignores and stops tracking files over a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


@dataclass(frozen=True)
class Table:
    """A log table stored at `<folder>/<name>.parquet`, as a single file or a directory of files."""

    name: str
    schema: str

    def only(self, *columns: str) -> "Table":
        """Return this table with its schema pruned to `seq` and `columns`."""
        fields = [
            field
            for field in self.schema.split(", ")
            if field.split()[0] in ("seq", *columns)
        ]
        return Table(self.name, ", ".join(fields))

    def location(self, spark: SparkSession, folder: str) -> Location:
        return Location(spark, str(folder)) / f"{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        path = self.location(spark, folder).path
        return spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)

    def read_stream(
        self, spark: SparkSession, folder: str, max_files: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, picking up new files as they arrive."""
        if not self.location(spark, folder).exists():
            raise FileNotFoundError(self.location(spark, folder).path)
        reader = file_stream(spark, max_files).schema(self.schema)
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        return reader.parquet(
            f"{folder}/{{{self.name}.parquet}}", recursiveFileLookup=True
        )


USER_BEHAVIOR = Table(
    "user_behavior",
    "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint",
)
AD_CLICK_LOG = Table(
    "ad_click_log",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
)
LOGIN_LOG = Table(
    "login_log", "seq bigint, user_id bigint, ip string, event_type string, ts bigint"
)
ORDER_LOG = Table(
    "order_log",
    "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint",
)
RECEIPT_LOG = Table(
    "receipt_log", "seq bigint, tx_id string, pay_channel string, ts bigint"
)
SENSOR_READINGS = Table(
    "sensor_readings",
    "seq bigint, sensor_id string, ts bigint, temperature double, arrived_at timestamp",
)
WATER_LEVELS = Table(
    "water_levels", "seq bigint, sensor_id string, ts bigint, height int"
)
SENSOR_TOPIC = Table(
    "sensor_topic",
    "shard int, msg_offset bigint, msg_key binary, msg_value binary, appended_at timestamp",
)
ACCESS_LOG = Table("access_log", "seq bigint, line string")
WORD_LINES = Table("word_lines", "seq bigint, line string")
FEED_LINES = Table(
    "feed_lines", "seq bigint, feed string, file_name string, line string"
)
