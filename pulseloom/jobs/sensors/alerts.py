"""Alerts for sudden temperature jumps and sustained temperature rises."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.time import seconds_between, add_seconds
from pulseloom.jobs.sensors.readings import (
    READINGS,
    SENSOR_KEY,
    load_valid_readings,
    stream_valid_readings,
)
from pulseloom.operators.ranking import last_per_group
from pulseloom.operators.sorted_groups import throttle_events
from pulseloom.operators.timeline import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    Frame,
    Timeline,
    min_over,
)
from pulseloom.plans.reuse import cached
from pulseloom.plans.segments import Sample, shared_sample
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay

JUMP_DEGREES = 10.0
RISE_SECONDS = 10


def detect_temperature_jumps(
    readings: DataFrame, degrees: float = JUMP_DEGREES, sample: Sample | None = None
) -> DataFrame:
    """Return readings that differ from the sensor's previous arrival by more than `degrees`.

    Adds a `previous_temperature` column.
    """
    timeline = Timeline.of(readings, SENSOR_KEY, ARRIVAL_ORDER, sample=sample)
    rows = timeline.previous(previous_temperature="temperature").rows
    return rows.where(
        F.abs(F.col("temperature") - F.col("previous_temperature")) > degrees
    )


def detect_sustained_rises(
    readings: DataFrame, hold: int = RISE_SECONDS, sample: Sample | None = None
) -> DataFrame:
    """Return sustained-rise alerts: `sensor_id`, `alert_ts`, and the `rise` and `base` readings.

    In event order, a rise over the previous reading (its base) starts a `hold`-second timer unless
    one is pending, and a drop before the deadline cancels it. This is equivalent to keeping rises
    with no drop in the next `hold` seconds and throttling them to at least `hold` seconds apart.
    """
    # Lag individual columns: a struct would be shuffled along with the columns it duplicates.
    base_fields = {
        "base_seq": "seq",
        "base_ts": "ts",
        "base_temperature": "temperature",
    }
    temperature = F.col("temperature")
    base_temperature = F.col("base_temperature")
    timeline = Timeline.of(readings, SENSOR_KEY, EVENT_ORDER, sample=sample)
    timeline = timeline.previous(backwards=True, **base_fields)
    fall_ts = F.when(temperature < base_temperature, F.col("ts"))
    rows = timeline.aggregate(next_fall=min_over(fall_ts, Frame.LATER)).segmented
    is_sustained = F.isnull("next_fall") | (seconds_between("ts", "next_fall") >= hold)
    throttle_keys = [*SENSOR_KEY, "next_fall"]
    # Reuses the sort from above. A second that spans segments keeps one rise per segment.
    first_per_second = (
        rows.where((temperature > base_temperature) & is_sustained)
        .withColumn("previous_rise", F.lead("ts").over(timeline.backward_window))
        .where(F.isnull("previous_rise") | (F.col("previous_rise") < F.col("ts")))
        .select(
            *throttle_keys,
            "ts",
            F.struct(*base_fields.values()).alias("rise"),
            F.struct(
                *[F.col(old).alias(new) for old, new in base_fields.items()]
            ).alias("base"),
        )
    )
    throttled = throttle_events(
        first_per_second, throttle_keys, hold, tie_order=["rise.seq"]
    )
    return throttled.select(
        *SENSOR_KEY, add_seconds("ts", hold).alias("alert_ts"), "rise", "base"
    )


def sensor_alert_backfill(
    spark: SparkSession,
    input_dir: str,
    *,
    degrees: float = JUMP_DEGREES,
    hold: int = RISE_SECONDS,
) -> DataFrame:
    """Backfill all jump and rise alerts from the stored readings into one table.

    Useful for testing new thresholds on historical data. Returns one row per alert: its `kind`,
    the `seq` of the triggering reading, `sensor_id` and `alert_ts`.
    """
    readings = load_valid_readings(spark, input_dir)
    with shared_sample(readings) as sample:
        jumps, rises = detect_temperature_jumps(
            readings, degrees, sample
        ), detect_sustained_rises(readings, hold, sample)
    jumps = jumps.selectExpr("'jump' AS kind", "seq", *SENSOR_KEY, "ts AS alert_ts")
    return jumps.unionByName(
        rises.selectExpr("'rise' AS kind", "rise.seq", *SENSOR_KEY, "alert_ts")
    )


def live_jump_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    degrees: float = JUMP_DEGREES,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert when a sensor's consecutive readings differ by more than `degrees`."""
    with StreamJob(spark, output_dir, schedule) as job:
        alerts = job.append_table(
            "alerts",
            "seq bigint, sensor_id string, previous_temperature double, temperature double",
        )

        def process_batch(batch: MicroBatch) -> None:
            readings = batch.settled_rows()
            alerts.append(detect_temperature_jumps(readings, degrees), batch.id)
            batch.remember(lasting=last_per_group(readings, SENSOR_KEY, ARRIVAL_ORDER))

        run_with_carryover(
            job,
            stream_valid_readings(job, input_dir),
            FrontierPolicy.arrival(),
            process_batch,
            SENSOR_KEY,
        )
    return alerts.read()


def sensor_jump_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_jump_alerts` and return the temperature jump alerts."""
    replay = Replay(spark, input_dir, [READINGS])
    return replay.through(live_jump_alerts, output_dir, **options)


def live_rise_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    hold: int = RISE_SECONDS,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert when the watermark reaches a rise's deadline, even if the sensor is idle."""
    with StreamJob(spark, output_dir, schedule) as job:
        alerts = job.append_table(
            "alerts", "rise_seq bigint, sensor_id string, alert_ts bigint"
        )

        def process_batch(batch: MicroBatch) -> None:
            readings = batch.settled_rows()
            is_due = batch.has_reached("alert_ts")
            with cached(
                detect_sustained_rises(readings, hold, batch.settled_sample())
            ) as candidates:
                due_alerts = candidates.where(is_due).withColumn(
                    "rise_seq", F.col("rise.seq")
                )
                alerts.append(due_alerts, batch.id)
                # Keep each pending alert in state as its base and rise readings.
                pending_readings = candidates.where(~is_due).select(
                    *SENSOR_KEY, F.inline(F.array("base", "rise"))
                )
                latest = last_per_group(readings, SENSOR_KEY, EVENT_ORDER)
                batch.remember(
                    pending=pending_readings,
                    lasting=latest.join(pending_readings, "seq", "anti"),
                )

        frontier_policy = FrontierPolicy.event_time(disorder)
        run_with_carryover(
            job,
            stream_valid_readings(job, input_dir),
            frontier_policy,
            process_batch,
            SENSOR_KEY,
        )
    return alerts.read()


def sensor_rise_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_rise_alerts` and return the sustained-rise alerts."""
    replay = Replay(spark, input_dir, [READINGS], cover_disorder=True)
    return replay.through(live_rise_alerts, output_dir, **options)
