"""Streaming window aggregations per sensor. Each window is appended once, when it is complete."""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.time import add_seconds, window_end, window_start
from pulseloom.jobs.sensors.readings import (
    READINGS,
    SENSOR_KEY,
    is_valid_reading,
    min_temperature_and_last_ts,
    stream_valid_readings,
)
from pulseloom.jobs.sensors.windows import (
    ARRIVAL_SLIDE,
    AVERAGE_SECONDS,
    SESSION_GAP,
    READINGS_PER_WINDOW,
    WINDOW_SECONDS,
    coldest_reading,
    count_and_average,
)
from pulseloom.operators.windows import with_count_window, with_session_start
from pulseloom.plans.reuse import cached
from pulseloom.sources.tables import SENSOR_READINGS
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.watermark import (
    WATERMARK_COLUMN,
    with_state_expiry,
    with_watermark,
)


def live_tumbling_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reduce: Callable[[GroupedData], DataFrame] = count_and_average,
    size: int = AVERAGE_SECONDS,
    disorder: int = 1,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each sensor's tumbling windows, aggregated by `reduce` (default: count and mean)."""
    with StreamJob(spark, output_dir, schedule) as job:
        watermarked = with_watermark(
            stream_valid_readings(job, input_dir), disorder, end_signal=job.end_signal()
        )
        windows = watermarked.groupBy(
            *SENSOR_KEY,
            window_end("ts", size).alias("window_end"),
            F.window(WATERMARK_COLUMN, f"{size} seconds"),
        )
        results = reduce(windows).drop("window")
        job.append_files("windows", results)
    return job.read_files("windows", results.schema)


def sensor_tumbling_average_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_tumbling_windows` and return each window's count and mean."""
    replay = Replay(spark, input_dir, [READINGS], cover_disorder=True)
    return replay.through(live_tumbling_windows, output_dir, **options)


def sensor_window_coldest_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_tumbling_windows` and return each window's coldest reading."""
    options = {"reduce": coldest_reading, "size": WINDOW_SECONDS, **options}
    replay = Replay(spark, input_dir, [READINGS], cover_disorder=True)
    return replay.through(live_tumbling_windows, output_dir, **options)


def live_arrival_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int = WINDOW_SECONDS,
    slide: int = ARRIVAL_SLIDE,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each sensor's minimum per sliding arrival-time window (tumbling if `slide=size`)."""
    with StreamJob(spark, output_dir, schedule) as job:
        readings = job.read(SENSOR_READINGS, input_dir).where(is_valid_reading())
        arrival_ts = F.unix_seconds("arrived_at")
        watermarked = with_watermark(readings, disorder, arrival_ts, job.end_signal())
        window_ends = [
            window_start(arrival_ts, slide) + (size - offset)
            for offset in range(0, size, slide)
        ]
        windows = watermarked.withColumn("window_end", F.explode(F.array(*window_ends)))
        results = (
            with_state_expiry(
                windows.where(F.col("window_end") > arrival_ts), F.col("window_end") - 1
            )
            .groupBy(*SENSOR_KEY, "window_end", WATERMARK_COLUMN)
            .agg(F.count("*").alias("readings"), *min_temperature_and_last_ts())
            .drop(WATERMARK_COLUMN)
        )
        job.append_files("windows", results)
    return job.read_files("windows", results.schema)


def sensor_arrival_windows_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_arrival_windows` and return the minimum per window."""
    arrival_ts = F.unix_seconds("arrived_at")
    replay = Replay(
        spark, input_dir, [SENSOR_READINGS], cover_disorder=True, time=arrival_ts
    )
    return replay.through(live_arrival_windows, output_dir, **options)


def live_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap: int = SESSION_GAP,
    disorder: int = 3,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each session once the watermark is more than `gap` seconds past its last reading.

    Each reading starts as a single-row session, so an open session is kept in state as one row
    with the same schema.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        initial_sessions = stream_valid_readings(job, input_dir).selectExpr(
            "seq",
            "sensor_id",
            "ts",
            "ts AS first_ts",
            "1L AS readings",
            "temperature AS min_temperature",
            "ts AS last_ts",
        )
        closed_sessions = job.append_table(
            "sessions",
            "sensor_id string, session_start bigint, session_end bigint, readings bigint, "
            "min_temperature double, last_ts bigint",
        )

        def process_batch(batch: MicroBatch) -> None:
            partial_sessions = with_session_start(batch.settled_rows(), SENSOR_KEY, gap)
            sessions = partial_sessions.groupBy(*SENSOR_KEY, "session_start").agg(
                F.max("seq").alias("seq"),
                F.max("ts").alias("ts"),
                F.min("first_ts").alias("first_ts"),
                F.sum("readings").alias("readings"),
                F.min("min_temperature").alias("min_temperature"),
                F.max_by("last_ts", "seq").alias("last_ts"),
            )
            bounds = {
                "session_start": F.col("first_ts"),
                "session_end": add_seconds("ts", gap),
            }
            is_closed = batch.has_passed(bounds["session_end"])
            with cached(sessions):
                closed_sessions.append(
                    sessions.where(is_closed).withColumns(bounds), batch.id
                )
                batch.remember(pending=sessions.where(~is_closed))

        run_with_carryover(
            job, initial_sessions, FrontierPolicy.event_time(disorder), process_batch
        )
    return closed_sessions.read()


def sensor_sessions_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_sessions` and return each sensor's sessions."""
    replay = Replay(spark, input_dir, [READINGS], cover_disorder=True)
    return replay.through(live_sessions, output_dir, **options)


def live_count_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int = READINGS_PER_WINDOW,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append one result for every `size` readings received from a sensor.

    State holds at most two weighted rows per sensor: one for all its full windows and one for
    its open window.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        readings = stream_valid_readings(job, input_dir).selectExpr("*", "1L AS weight")
        results = job.append_table(
            "windows",
            "sensor_id string, window_no bigint, min_temperature double, last_seq bigint, "
            "last_ts bigint",
        )

        def process_batch(batch: MicroBatch) -> None:
            agg_exprs = [
                F.max("seq").alias("seq"),
                F.max_by("ts", "seq").alias("ts"),
                F.min("temperature").alias("temperature"),
                F.sum("weight").alias("weight"),
            ]
            windows = (
                with_count_window(batch.settled_rows(), SENSOR_KEY, size, "weight")
                .groupBy(*SENSOR_KEY, "window_no")
                .agg(*agg_exprs, F.max("fills_window").alias("is_full"))
            )
            column_renames = {
                "temperature": "min_temperature",
                "seq": "last_seq",
                "ts": "last_ts",
            }
            with cached(windows):
                completed_windows = windows.where(
                    F.col("is_full") & batch.passes("seq")
                )
                results.append(
                    completed_windows.withColumnsRenamed(column_renames), batch.id
                )
                batch.remember(
                    lasting=windows.groupBy(*SENSOR_KEY, "is_full").agg(*agg_exprs)
                )

        run_with_carryover(
            job, readings, FrontierPolicy.arrival(), process_batch, SENSOR_KEY
        )
    return results.read()


def sensor_count_windows_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_count_windows`; by default, return one row per ten readings."""
    replay = Replay(spark, input_dir, [READINGS])
    return replay.through(live_count_windows, output_dir, **options)
