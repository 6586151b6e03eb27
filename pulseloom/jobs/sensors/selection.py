"""Row-level transformations of sensor readings: filtering, routing and user-defined functions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.numbers import exceeds
from pulseloom.functions.user_defined import (
    join_tokens,
    register_token_table,
    scaled_hash,
)
from pulseloom.jobs.sensors.readings import (
    HIGH_THRESHOLD,
    READING_COLUMNS,
    WATCHED_SENSOR,
    register_view,
)
from pulseloom.operators.custom import BatchMapper, map_rows
from pulseloom.operators.routing import HIGH, LOW, classify_by_threshold, union_branches
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import SENSOR_READINGS
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob

ONE_SENSOR_SQL = (
    "SELECT seq, sensor_id, temperature FROM sensor WHERE sensor_id = :sensor_id"
)
ID_HASH_SQL = "SELECT seq, sensor_id, ts, id_hash(sensor_id) AS id_hash FROM sensor_ids"
ID_TOKENS_SQL = """
    SELECT seq, sensor_id, ts, token_no, word, word_length
    FROM sensor_ids, LATERAL split_tokens(sensor_id, :separator)"""

_MEASUREMENT_COLUMNS = ("sensor_id", "ts", "temperature")


def sensor_select_sql(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sensor_id: str = WATCHED_SENSOR,
    use_sql: bool = True,
) -> DataFrame:
    """Select one sensor's temperatures from the `sensor` view, using SQL or the DataFrame API.

    Writes the `temperatures` table with `seq`, `sensor_id` and `temperature`. Keeps NaN readings.
    """
    with JobRun(spark, output_dir) as run:
        readings = SENSOR_READINGS.read(spark, input_dir)
        view = register_view(
            readings.where(all_not_null(*_MEASUREMENT_COLUMNS)), "sensor"
        )
        if use_sql:
            temperatures = spark.sql(ONE_SENSOR_SQL, {"sensor_id": sensor_id})
        else:
            filtered_readings = view.where(view.sensor_id == sensor_id)
            temperatures = filtered_readings.select("seq", "sensor_id", "temperature")
        run.write("temperatures", temperatures)
    return run.read("temperatures")


def sensor_health_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    family: str = WATCHED_SENSOR,
    threshold: float = HIGH_THRESHOLD,
) -> DataFrame:
    """Write a health status for each reading whose sensor ID starts with `family`.

    The `statuses` table has one row per reading: `warning` with the temperature if it exceeds
    `threshold`, otherwise `healthy` with a null temperature. Because `family` is a prefix,
    `sensor_1` also matches `sensor_10`.
    """
    with JobRun(spark, output_dir) as run:
        readings = SENSOR_READINGS.read(spark, input_dir)
        matching_readings = readings.where(readings.sensor_id.startswith(family))
        exceeds_threshold = exceeds("temperature", threshold)
        statuses = matching_readings.where(all_not_null("ts", "temperature")).select(
            "seq",
            "sensor_id",
            F.when(exceeds_threshold, F.col("temperature")).alias("temperature"),
            F.when(exceeds_threshold, "warning").otherwise("healthy").alias("status"),
        )
        run.write("statuses", statuses)
    return run.read("statuses")


def sensor_branch_union(
    spark: SparkSession, input_dir: str, *, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Union the `high`, `low` and `all` branches, so each reading appears twice.

    Downstream consumers filter on the `branch` column.
    """
    readings = SENSOR_READINGS.read(spark, input_dir).where(
        all_not_null(*_MEASUREMENT_COLUMNS)
    )
    branches = {HIGH: [HIGH], LOW: [LOW], "all": [HIGH, LOW]}
    route = classify_by_threshold("temperature", threshold)
    return union_branches(readings.select(*READING_COLUMNS), route, branches)


def sensor_route_threshold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_THRESHOLD,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Stream readings above `threshold` to the `high` table and all others to `low`.

    Each reading is written to exactly one table. Returns the union of both, with a `route` column.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        readings = job.read(SENSOR_READINGS, input_dir).where(
            all_not_null(*_MEASUREMENT_COLUMNS)
        )
        routed = readings.select(
            *READING_COLUMNS,
            classify_by_threshold("temperature", threshold).alias("route"),
        )
        sinks = {route: job.append_table(route, routed.schema) for route in (HIGH, LOW)}

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for route, sink in sinks.items():
                    sink.append(batch_df.where(F.col("route") == route), batch_id)

        job.for_each_batch("routes", routed, route_batch)
    return sinks[HIGH].read().unionByName(sinks[LOW].read())


def sensor_id_hash(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    factor: int = 23,
    use_sql: bool = False,
) -> DataFrame:
    """Compute a 32-bit hash of each reading's sensor ID with a UDF registered as `id_hash`.

    The hash is based on the JVM's string hash, so other systems can reproduce it. Writes the
    `hashes` table with `seq`, `sensor_id`, `ts` and `id_hash`.
    """
    id_hash = spark.udf.register("id_hash", scaled_hash(factor))
    with JobRun(spark, output_dir) as run:
        readings = SENSOR_READINGS.read(spark, input_dir)
        view = register_view(
            readings.where(all_not_null("sensor_id", "ts")), "sensor_ids"
        )
        if use_sql:
            hashed = spark.sql(ID_HASH_SQL)
        else:
            hashed = view.select(
                "seq", "sensor_id", "ts", id_hash("sensor_id").alias("id_hash")
            )
        run.write("hashes", hashed)
    return run.read("hashes")


def sensor_id_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    separator: str = "_",
    use_sql: bool = False,
) -> DataFrame:
    """Join each reading to the tokens of its sensor ID. Registers the `split_tokens` UDTF for SQL.

    IDs encode locations such as hall and rack, which tokenising makes searchable. Writes the
    `tokens` table with `seq`, `sensor_id`, `ts`, `token_no`, `word` and `word_length`.
    """
    register_token_table(spark, "split_tokens")
    with JobRun(spark, output_dir) as run:
        readings = SENSOR_READINGS.read(spark, input_dir)
        view = register_view(
            readings.where(all_not_null("sensor_id", "ts")), "sensor_ids"
        )
        if use_sql:
            tokens = spark.sql(ID_TOKENS_SQL, {"separator": separator})
        else:
            tokens = join_tokens(
                view.select("seq", "sensor_id", "ts"), "sensor_id", separator
            )
        run.write("tokens", tokens)
    return run.read("tokens")


class IdLabeller(BatchMapper):
    """Labels each reading with its sensor ID followed by a suffix."""

    schema = "seq bigint, label string"
    reads = ("seq", "sensor_id")

    def __init__(self, suffix: str = "temperature"):
        self.suffix = suffix

    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        labels = pc.binary_join_element_wise(
            batch["sensor_id"].cast(pa.string()), self.suffix, ""
        )
        return pa.record_batch({"seq": batch["seq"], "label": labels})


def sensor_label_map(
    spark: SparkSession, input_dir: str, *, mapper: BatchMapper | None = None
) -> DataFrame:
    """Apply `mapper` (default: `IdLabeller`) to all readings, including its setup and teardown."""
    return map_rows(SENSOR_READINGS.read(spark, input_dir), mapper or IdLabeller())
