"""Shared helpers for sensor jobs. Ids are matched exactly, and records are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.numbers import decimal_text, is_finite
from pulseloom.functions.text import format_record
from pulseloom.functions.time import event_time
from pulseloom.sources.tables import SENSOR_READINGS
from pulseloom.streaming.job import StreamJob

SENSOR_KEY = ("sensor_id",)
READING_COLUMNS = ("seq", "sensor_id", "ts", "temperature")
READINGS = SENSOR_READINGS.only(*READING_COLUMNS)

# Readings above this temperature are classified as high.
HIGH_THRESHOLD = 30.0
WATCHED_SENSOR = "sensor_1"


def is_valid_reading() -> Column:
    """Check that a reading has a non-null sensor id and timestamp, and a finite temperature."""
    return all_not_null("sensor_id", "ts") & is_finite("temperature")


def load_valid_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    return READINGS.read(spark, input_dir).where(is_valid_reading())


def stream_valid_readings(job: StreamJob, input_dir: str) -> DataFrame:
    return job.read(READINGS, input_dir).where(is_valid_reading())


def register_view(readings: DataFrame, name: str) -> DataFrame:
    """Register `readings` as a temp view, adding an `event_time` timestamp derived from `ts`."""
    view = readings.withColumn("event_time", event_time("ts"))
    view.createOrReplaceTempView(name)
    return view


def min_temperature_and_last_ts() -> list[Column]:
    """Return aggregates for the minimum temperature and the `ts` of the last reading to arrive."""
    return [
        F.min("temperature").alias("min_temperature"),
        F.max_by("ts", "seq").alias("last_ts"),
    ]


def format_reading() -> Column:
    return format_record(
        "SensorReading", "sensor_id", "ts", decimal_text("temperature")
    )
