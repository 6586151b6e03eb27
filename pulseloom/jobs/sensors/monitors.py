"""Streaming jobs that maintain sensor profiles and detect inactive sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.numbers import exceeds
from pulseloom.functions.time import MINUTE
from pulseloom.jobs.sensors.readings import (
    HIGH_THRESHOLD,
    READINGS,
    SENSOR_KEY,
    stream_valid_readings,
)
from pulseloom.operators.ranking import last_per_group
from pulseloom.operators.timeline import ARRIVAL_ORDER
from pulseloom.plans.reuse import cached
from pulseloom.sinks.tables import KeyedStore, UpsertTable
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.timers import fire_timers

RECENT_READINGS = 3

_SUMMARY_SCHEMA = (
    "sensor_id string, recent array<struct<seq: bigint, temperature: double>>, high bigint, "
    "total bigint, minimum double"
)
_PROFILE_SCHEMA = (
    "sensor_id string, last_temperature double, recent_temperatures array<double>, "
    "high_readings bigint, low_readings bigint, min_temperature double"
)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one per sensor. Both join inputs use map-side partial aggregation."""
    counts = [F.sum(name).alias(name) for name in ("high", "total")]
    totals = summaries.groupBy(*SENSOR_KEY).agg(
        *counts, F.min("minimum").alias("minimum")
    )
    readings = summaries.select(*SENSOR_KEY, F.inline("recent"))
    latest = last_per_group(readings, SENSOR_KEY, ARRIVAL_ORDER, RECENT_READINGS)
    recent = F.sort_array(F.collect_list(F.struct("seq", "temperature"))).alias(
        "recent"
    )
    return latest.groupBy(*SENSOR_KEY).agg(recent).join(totals, list(SENSOR_KEY))


def _build_profiles(summaries: DataFrame) -> DataFrame:
    return summaries.selectExpr(
        *SENSOR_KEY,
        "element_at(recent, -1).temperature AS last_temperature",
        "recent.temperature AS recent_temperatures",
        "high AS high_readings",
        "total - high AS low_readings",
        "minimum AS min_temperature",
    )


def live_sensor_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_THRESHOLD,
    store: KeyedStore | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each sensor's last and recent values, high and low counts and minimum into `store`."""
    with StreamJob(spark, output_dir, schedule) as job:
        initial_summaries = stream_valid_readings(job, input_dir).select(
            *SENSOR_KEY,
            F.array(F.struct("seq", "temperature")).alias("recent"),
            exceeds("temperature", threshold).cast("bigint").alias("high"),
            F.lit(1).cast("bigint").alias("total"),
            F.col("temperature").alias("minimum"),
        )
        summaries = UpsertTable(job.state / "summaries", _SUMMARY_SCHEMA, SENSOR_KEY)
        store = store or job.upsert_table("profiles", _PROFILE_SCHEMA, SENSOR_KEY)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            existing = summaries.look_up(
                batch_df.select(*SENSOR_KEY).distinct(), before=batch_id
            )
            with cached(
                _merge_summaries(batch_df.unionByName(existing))
            ) as updated_summaries:
                summaries.upsert(updated_summaries, batch_id)
                store.upsert(_build_profiles(updated_summaries), batch_id)

        job.for_each_batch("profiles", initial_summaries, process_batch)
    return store.read()


def sensor_state_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_sensor_profiles` and return each sensor's final profile."""
    replay = Replay(spark, input_dir, [READINGS])
    return replay.through(live_sensor_profiles, output_dir, **options)


def live_sensor_deadlines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delay: int = MINUTE,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append a row `delay` seconds after each reading, flagging whether the sensor stayed idle."""
    with StreamJob(spark, output_dir, schedule) as job:
        events = job.read(READINGS, input_dir).select(*SENSOR_KEY, "ts")
        deadlines = job.append_table(
            "deadlines", "sensor_id string, deadline bigint, silent boolean"
        )

        def process_batch(batch: MicroBatch) -> None:
            deadlines.append(fire_timers(batch, "sensor_id", delay), batch.id)

        frontier_policy = FrontierPolicy.event_time(disorder)
        run_with_carryover(
            job,
            events.where(all_not_null(*events.columns)),
            frontier_policy,
            process_batch,
        )
    return deadlines.read()


def sensor_timer_deadlines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_sensor_deadlines` and return the inactivity timer results."""
    replay = Replay(
        spark, input_dir, [READINGS.only(*SENSOR_KEY, "ts")], cover_disorder=True
    )
    return replay.through(live_sensor_deadlines, output_dir, **options)
