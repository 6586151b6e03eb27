"""Windowed minimum temperatures with allowed lateness.

A window fires when the watermark reaches its end. For another `lateness` seconds, each late
reading updates the result. Readings that arrive after that go to a side output.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.time import MINUTE, add_seconds
from pulseloom.jobs.sensors.readings import (
    READINGS,
    SENSOR_KEY,
    min_temperature_and_last_ts,
    load_valid_readings,
    stream_valid_readings,
)
from pulseloom.jobs.sensors.windows import WINDOW_SECONDS
from pulseloom.operators.lateness import (
    CORRECTION,
    LATE,
    with_row_watermark,
    with_timeliness,
)
from pulseloom.operators.timeline import ARRIVAL_ORDER, Timeline, count, min_over
from pulseloom.plans.reuse import materialize
from pulseloom.sinks.tables import KeyedStore
from pulseloom.streaming.carryover import (
    LATE_OUTPUT,
    FrontierPolicy,
    MicroBatch,
    run_with_carryover,
)
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay

WATERMARK_DELAY = 3
ALLOWED_LATENESS = MINUTE

_WINDOW_KEY = (*SENSOR_KEY, "window_end")


def sensor_late_rows(
    spark: SparkSession,
    input_dir: str,
    *,
    size: int = WINDOW_SECONDS,
    disorder: int = WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the readings that arrived after their window's allowed lateness expired.

    These are excluded from the streaming window minimums. Each is returned unchanged, with its
    `window_end` and the `watermark` at arrival.
    """
    readings = with_row_watermark(load_valid_readings(spark, input_dir), disorder)
    return _select_late_rows(with_timeliness(readings, size, lateness))


def _select_late_rows(classified: DataFrame) -> DataFrame:
    late_rows = classified.where(F.col("timeliness") == LATE)
    return late_rows.select(
        "seq", "sensor_id", "ts", "temperature", "window_end", "watermark"
    )


def sensor_window_firings(
    spark: SparkSession,
    input_dir: str,
    *,
    size: int = WINDOW_SECONDS,
    disorder: int = WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Return every version of each window's result: the initial firing and one per correction.

    This is the audit trail of results emitted to consumers. Each row has `firing_no`, `kind`,
    and the `min_temperature` and `last_ts` of the readings accepted up to that firing.
    """
    readings = with_row_watermark(load_valid_readings(spark, input_dir), disorder)
    accepted = with_timeliness(readings, size, lateness).where(
        F.col("timeliness") != LATE
    )
    correction_seq = F.when(F.col("timeliness") == CORRECTION, F.col("seq")).alias(
        "correction"
    )
    firings = accepted.groupBy(
        *_WINDOW_KEY, F.col("timeliness").alias("kind"), correction_seq
    ).agg(F.max("seq").alias("seq"), *min_temperature_and_last_ts())
    # The watermark is monotonic, so a window's on-time readings all arrive before its corrections.
    versions = Timeline.of(
        materialize(firings.drop("correction")), _WINDOW_KEY, ARRIVAL_ORDER
    )
    rows = versions.aggregate(
        firing_no=count(), so_far=min_over("min_temperature")
    ).rows
    return rows.selectExpr(
        *_WINDOW_KEY, "firing_no", "kind", "so_far AS min_temperature", "last_ts"
    )


def live_window_min(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int = WINDOW_SECONDS,
    disorder: int = WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
    store: KeyedStore | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert per-sensor window minimums into `store`, routing too-late readings to a side output.

    Lateness is evaluated per reading, so it does not depend on micro-batch boundaries. As in
    `sensor_late_rows`, every timestamp counts toward the watermark, even an implausible one. A
    window's state is evicted once its allowed lateness expires.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        late_table = job.append_table(
            LATE_OUTPUT,
            "seq bigint, sensor_id string, ts bigint, temperature double, window_end bigint, "
            "watermark bigint",
        )
        minimums = store or job.upsert_table(
            "minimums",
            "sensor_id string, window_end bigint, min_temperature double, last_ts bigint",
            _WINDOW_KEY,
        )

        def process_batch(batch: MicroBatch) -> None:
            classified = with_timeliness(batch.watermarked_rows, size, lateness)
            late_table.append(_select_late_rows(classified), batch.id)
            accepted = classified.where(F.col("timeliness") != LATE).select(
                *_WINDOW_KEY, "seq", "ts", "temperature", F.lit(True).alias("changed")
            )
            windows = batch.cached(
                _reduce_windows(batch.with_carried("open_windows", accepted))
            )
            updated_windows = windows.where("changed").selectExpr(
                *_WINDOW_KEY, "temperature AS min_temperature", "ts AS last_ts"
            )
            minimums.upsert(updated_windows, batch.id)
            open_windows = windows.where(
                ~batch.has_reached(add_seconds("window_end", lateness))
            )
            batch.carry(
                "open_windows", open_windows.withColumn("changed", F.lit(False))
            )

        frontier_policy = FrontierPolicy.event_time(disorder, horizon=math.inf)
        run_with_carryover(
            job, stream_valid_readings(job, input_dir), frontier_policy, process_batch
        )
    return minimums.read()


def _reduce_windows(readings: DataFrame) -> DataFrame:
    """Aggregate each window to one row with the same schema, so it can be merged again."""
    return readings.groupBy(*_WINDOW_KEY).agg(
        F.max("seq").alias("seq"),
        F.max_by("ts", "seq").alias("ts"),
        F.min("temperature").alias("temperature"),
        F.max("changed").alias("changed"),
    )


def sensor_window_min(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_window_min` and return the corrected minimum per window."""
    replay = Replay(spark, input_dir, [READINGS])
    return replay.through(live_window_min, output_dir, **options)
