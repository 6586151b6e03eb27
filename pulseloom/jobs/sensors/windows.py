"""Per-sensor aggregations over tumbling, sliding, session and count windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.time import add_seconds, window_end, window_start
from pulseloom.jobs.sensors.readings import (
    SENSOR_KEY,
    is_valid_reading,
    min_temperature_and_last_ts,
    register_view,
    load_valid_readings,
)
from pulseloom.operators.windows import with_count_window, with_session_start
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import SENSOR_READINGS

WINDOW_SECONDS = 15
ARRIVAL_SLIDE = 3
AVERAGE_SECONDS = 10
SESSION_GAP = 10
READINGS_PER_WINDOW = 10

TUMBLING_AVERAGE_SQL = """
    SELECT sensor_id, try_add(ts, :size - pmod(ts, :size)) AS window_end,
           count(*) AS readings, avg(temperature) AS avg_temperature
    FROM usable_readings
    GROUP BY sensor_id, window_end"""


def count_and_average(windows: GroupedData) -> DataFrame:
    avg_temperature = F.avg("temperature")
    return windows.agg(
        F.count("*").alias("readings"), avg_temperature.alias("avg_temperature")
    )


def coldest_reading(windows: GroupedData) -> DataFrame:
    """Return the `seq`, `ts` and `temperature` of the coldest reading in each group.

    Ties are broken by earliest arrival.
    """
    aggregated = windows.agg(
        F.min(F.struct("temperature", "seq", "ts")).alias("coldest")
    )
    return aggregated.select(
        "*", "coldest.seq", "coldest.ts", "coldest.temperature"
    ).drop("coldest")


def _group_by_tumbling_window(readings: DataFrame, size: int) -> GroupedData:
    return readings.groupBy(*SENSOR_KEY, window_end("ts", size).alias("window_end"))


def sensor_tumbling_average(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int = AVERAGE_SECONDS,
    use_sql: bool = False,
) -> DataFrame:
    """Count and average readings per sensor and tumbling window, using SQL or the DataFrame API.

    This resamples sensors with different reporting rates to a common interval. Writes the
    `averages` table with `sensor_id`, `window_end`, `readings` and `avg_temperature`.
    """
    with JobRun(spark, output_dir) as run:
        view = register_view(load_valid_readings(spark, input_dir), "usable_readings")
        if use_sql:
            averages = spark.sql(TUMBLING_AVERAGE_SQL, {"size": size})
        else:
            averages = count_and_average(_group_by_tumbling_window(view, size))
        run.write("averages", averages)
    return run.read("averages")


def sensor_window_coldest(
    spark: SparkSession, input_dir: str, *, size: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the coldest reading for each sensor and tumbling window.

    One row per non-empty window: `sensor_id`, `window_end`, `seq`, `ts` and `temperature`.
    """
    return coldest_reading(
        _group_by_tumbling_window(load_valid_readings(spark, input_dir), size)
    )


def sensor_arrival_windows(
    spark: SparkSession,
    input_dir: str,
    *,
    size: int = WINDOW_SECONDS,
    slides: Sequence[int] = (WINDOW_SECONDS, ARRIVAL_SLIDE),
) -> DataFrame:
    """Aggregate readings over arrival-time windows, for sensors with unreliable clocks.

    Computes the windows for every interval in `slides` in a single scan. Returns one row per
    `slide`, sensor and window: `readings`, `min_temperature` and `last_ts` (by arrival order).
    """
    arrival_ts = F.unix_seconds("arrived_at")
    windows = [
        F.struct(
            F.lit(slide).alias("slide"),
            (window_start(arrival_ts, slide) + (size - offset)).alias("window_end"),
        )
        for slide in slides
        for offset in range(0, size, slide)
    ]
    return (
        SENSOR_READINGS.read(spark, input_dir)
        .where(is_valid_reading())
        .select("*", F.inline(F.array(*windows)))
        .where(F.col("window_end") > arrival_ts)
        .groupBy("slide", *SENSOR_KEY, "window_end")
        .agg(F.count("*").alias("readings"), *min_temperature_and_last_ts())
    )


def sensor_sessions(
    spark: SparkSession, input_dir: str, *, gap: int = SESSION_GAP
) -> DataFrame:
    """Aggregate readings into sessions separated by more than `gap` seconds of inactivity.

    Sensors report in bursts, and each burst forms a session. Returns `session_start`, `session_end`
    (`gap` after the last reading), `readings`, `min_temperature` and `last_ts` (by arrival order).
    """
    return (
        with_session_start(load_valid_readings(spark, input_dir), SENSOR_KEY, gap)
        .groupBy(*SENSOR_KEY, "session_start")
        .agg(
            add_seconds(F.max("ts"), gap).alias("session_end"),
            F.count("*").alias("readings"),
            *min_temperature_and_last_ts(),
        )
    )


def sensor_count_windows(
    spark: SparkSession, input_dir: str, *, size: int = READINGS_PER_WINDOW
) -> DataFrame:
    """Aggregate every `size` readings per sensor in arrival order, dropping incomplete windows.

    This downsamples a feed by a fixed factor. One row per complete window: `sensor_id`,
    `window_no`, `min_temperature`, and the `last_seq` and `last_ts` of its final reading.
    """
    min_temperature, last_ts = min_temperature_and_last_ts()
    is_full = F.max("fills_window").alias("full")
    return (
        with_count_window(load_valid_readings(spark, input_dir), SENSOR_KEY, size)
        .groupBy(*SENSOR_KEY, "window_no")
        .agg(min_temperature, F.max("seq").alias("last_seq"), last_ts, is_full)
        .where("full")
        .drop("full")
    )
