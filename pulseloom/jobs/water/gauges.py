"""Jobs that process water level readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.operators.changelog import count_changelog
from pulseloom.sinks.delimited import register_delimited, write_delimited
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import WATER_LEVELS
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.watermark import register_streaming_view

LEVELS_SQL = "SELECT seq, sensor_id, ts, height, event_time FROM water_stream"
GAUGE_TIMES_SQL = "SELECT sensor_id, ts FROM gauge_times"


def water_level_view(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sql: str = LEVELS_SQL,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Run `sql` against the `water_stream` streaming view and append each result row once.

    The view adds `event_time`, which is null for an implausible `ts` such as one in milliseconds.
    The query may group by event-time windows, which close `disorder` seconds after they end.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        levels = job.read(WATER_LEVELS, input_dir).where(
            all_not_null("sensor_id", "ts", "height")
        )
        register_streaming_view(levels, "water_stream", disorder, job.end_signal())
        result = spark.sql(sql)
        job.append_files("levels", result)
    return job.read_files("levels", result.schema)


def live_count_changelog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Emit a changelog in which each reading retracts its gauge's old count and adds the new one.

    A consumer that cannot update rows can maintain current counts by applying the changes in `seq`
    order, retractions first. The columns are `seq`, `is_add`, `sensor_id` and `readings`.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        readings = job.read(WATER_LEVELS, input_dir).where("sensor_id IS NOT NULL")
        changelog = job.append_table(
            "changelog", "seq bigint, is_add boolean, sensor_id string, readings bigint"
        )

        def process_batch(batch: MicroBatch) -> None:
            rows = batch.settled_rows()
            changes = count_changelog(rows, ["sensor_id"], "readings")
            changelog.append(changes.where(batch.passes("seq")), batch.id)
            state_aggs = F.max("seq").alias("seq"), F.sum("weight").alias("weight")
            batch.remember(lasting=rows.groupBy("sensor_id").agg(*state_aggs))

        weighted = readings.selectExpr("seq", "sensor_id", "1L AS weight")
        run_with_carryover(
            job, weighted, FrontierPolicy.arrival(), process_batch, ["sensor_id"]
        )
    return changelog.read()


def water_count_changelog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_count_changelog` and return the per-gauge count changelog."""
    replay = Replay(spark, input_dir, [WATER_LEVELS.only("sensor_id")])
    return replay.through(live_count_changelog, output_dir, **options)


def water_pipe_roundtrip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    separator: str = "|",
) -> DataFrame:
    """Write gauge IDs and timestamps to the `gauge_times` delimited file table and read them back.

    Intended for tools that can only read text files. Every ID round-trips unchanged, even if it
    contains the separator or a line break.
    """
    with JobRun(spark, output_dir) as run:
        readings = WATER_LEVELS.read(spark, input_dir).where(
            all_not_null("sensor_id", "ts")
        )
        write_delimited(
            readings.select("sensor_id", "ts"), run.path("gauge_times"), separator
        )
    schema = "sensor_id string, ts bigint"
    register_delimited(spark, "gauge_times", run.path("gauge_times"), schema, separator)
    return spark.sql(GAUGE_TIMES_SQL)
