"""Per-reading aggregates: running minimums in arrival order, and a moving average."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pulseloom.jobs.sensors.readings import (
    READINGS,
    SENSOR_KEY,
    register_view,
    load_valid_readings,
    stream_valid_readings,
)
from pulseloom.operators.ranking import last_per_group
from pulseloom.operators.timeline import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    IS_OVERLAP,
    Timeline,
    min_over,
)
from pulseloom.plans.segments import SEGMENT_COLUMN, Sample
from pulseloom.sinks.runs import JobRun
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay

# The moving average covers the current reading and this many preceding rows.
PRECEDING_ROWS = 2

MOVING_AVERAGE_SQL = f"""
    SELECT seq, sensor_id, ts, readings, avg_temperature
    FROM (
        SELECT *, count(*) OVER recent AS readings, avg(temperature) OVER recent AS avg_temperature
        FROM sensor_segments
        WINDOW recent AS (
            PARTITION BY sensor_id, {SEGMENT_COLUMN} ORDER BY ts, seq
            ROWS BETWEEN {{preceding}} PRECEDING AND CURRENT ROW
        )
    )
    WHERE NOT {IS_OVERLAP}"""


def _build_arrival_timeline(readings: DataFrame) -> Timeline:
    return Timeline.of(readings, SENSOR_KEY, ARRIVAL_ORDER)


def running_min(readings: DataFrame) -> DataFrame:
    """Return the running minimum with the timestamp of the sensor's first reading."""
    timeline = _build_arrival_timeline(readings).aggregate(
        first=min_over(F.struct("seq", "ts")), min_temperature=min_over("temperature")
    )
    return timeline.rows.selectExpr(
        "seq", "sensor_id", "first.ts AS first_ts", "min_temperature"
    )


def running_coldest(readings: DataFrame) -> DataFrame:
    """Return the full reading that set the running minimum, breaking ties by earliest arrival."""
    timeline = _build_arrival_timeline(readings).aggregate(
        coldest=min_over(F.struct("temperature", "seq", "ts"))
    )
    return timeline.rows.selectExpr(
        "seq",
        "sensor_id",
        "coldest.seq AS coldest_seq",
        "coldest.ts AS coldest_ts",
        "coldest.temperature AS min_temperature",
    )


def running_reduce(readings: DataFrame) -> DataFrame:
    """Return the running minimum with the timestamp of the current reading."""
    rows = (
        _build_arrival_timeline(readings)
        .aggregate(min_temperature=min_over("temperature"))
        .rows
    )
    return rows.selectExpr("seq", "sensor_id", "ts AS last_ts", "min_temperature")


def sensor_running_min(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each sensor's running minimum and first reading's timestamp, in arrival order.

    Returns one row per reading: `seq`, `sensor_id`, `first_ts` and `min_temperature`.
    """
    return running_min(load_valid_readings(spark, input_dir))


def sensor_running_coldest(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each reading, find the sensor's coldest reading so far.

    Shows when the minimum occurred as well as its value. Returns one row per reading: `seq`,
    `sensor_id`, `coldest_seq`, `coldest_ts` and `min_temperature`.
    """
    return running_coldest(load_valid_readings(spark, input_dir))


def live_running_minimums(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    fold: Callable[[DataFrame], DataFrame] = running_reduce,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append one row per reading using `running_reduce`, `running_min` or `running_coldest`.

    All three need only each sensor's first and coldest readings as state.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        stream = stream_valid_readings(job, input_dir)
        empty_df = spark.createDataFrame([], stream.schema).limit(0)
        minimums = job.append_table("minimums", fold(empty_df).schema)

        def process_batch(batch: MicroBatch) -> None:
            readings = batch.settled_rows()
            minimums.append(fold(readings).where(batch.passes("seq")), batch.id)
            batch.remember(lasting=_get_first_and_coldest(readings))

        run_with_carryover(
            job, stream, FrontierPolicy.arrival(), process_batch, SENSOR_KEY
        )
    return minimums.read()


def _get_first_and_coldest(readings: DataFrame) -> DataFrame:
    reading = F.struct("temperature", "seq", "ts")
    first_and_coldest = F.array_distinct(
        F.array(F.min_by(reading, "seq"), F.min(reading))
    ).alias("both")
    return (
        readings.groupBy(*SENSOR_KEY)
        .agg(first_and_coldest)
        .select(*SENSOR_KEY, F.inline("both"))
    )


def sensor_running_reduce(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_running_minimums` and return timestamped running minimums."""
    replay = Replay(spark, input_dir, [READINGS])
    return replay.through(live_running_minimums, output_dir, **options)


def sensor_running_min_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_running_minimums` to reproduce `sensor_running_min`."""
    return sensor_running_reduce(
        spark, input_dir, output_dir, fold=running_min, **options
    )


def sensor_running_coldest_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_running_minimums` to reproduce `sensor_running_coldest`."""
    return sensor_running_reduce(
        spark, input_dir, output_dir, fold=running_coldest, **options
    )


def moving_average(
    readings: DataFrame, preceding: int = PRECEDING_ROWS, sample: Sample | None = None
) -> DataFrame:
    """Return the count and mean over each reading and its `preceding` rows in event order."""

    def build_aggregates(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-preceding, 0)
        return {
            "readings": F.count("*").over(trailing_window),
            "avg_temperature": F.avg("temperature").over(trailing_window),
        }

    timeline = Timeline.of(
        readings, SENSOR_KEY, EVENT_ORDER, reach=preceding, sample=sample
    )
    rows = timeline.look_back(preceding, build_aggregates).rows
    return rows.select("seq", "sensor_id", "ts", "readings", "avg_temperature")


def sensor_moving_average(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    preceding: int = PRECEDING_ROWS,
    use_sql: bool = False,
) -> DataFrame:
    """Write each reading's moving average, computed with the DataFrame API or Spark SQL.

    Averaging over the last few readings in event order smooths out isolated spikes. The table
    `moving_averages` has `seq`, `sensor_id`, `ts`, the number of `readings` and `avg_temperature`.
    """
    with JobRun(spark, output_dir) as run:
        view = register_view(load_valid_readings(spark, input_dir), "usable_readings")
        if use_sql:
            timeline = Timeline.of(view, SENSOR_KEY, EVENT_ORDER, reach=preceding)
            timeline.overlapping(preceding).createOrReplaceTempView("sensor_segments")
            averages = spark.sql(MOVING_AVERAGE_SQL.format(preceding=int(preceding)))
        else:
            averages = moving_average(view, preceding)
        run.write("moving_averages", averages)
    return run.read("moving_averages")


def live_moving_average(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    preceding: int = PRECEDING_ROWS,
    disorder: int = 1,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each reading's moving average once the watermark rules out earlier readings."""
    with StreamJob(spark, output_dir, schedule) as job:
        averages = job.append_table(
            "moving_averages",
            "seq bigint, sensor_id string, ts bigint, readings bigint, avg_temperature double",
        )

        def process_batch(batch: MicroBatch) -> None:
            readings = batch.settled_rows()
            batch_averages = moving_average(
                readings, preceding, batch.settled_sample(preceding)
            )
            averages.append(batch_averages.where(batch.passes("ts")), batch.id)
            batch.remember(
                lasting=last_per_group(readings, SENSOR_KEY, EVENT_ORDER, preceding)
            )

        frontier_policy = FrontierPolicy.event_time(disorder)
        run_with_carryover(
            job,
            stream_valid_readings(job, input_dir),
            frontier_policy,
            process_batch,
            SENSOR_KEY,
        )
    return averages.read()


def sensor_moving_average_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_moving_average` and return each reading's moving average."""
    replay = Replay(spark, input_dir, [READINGS], cover_disorder=True)
    return replay.through(live_moving_average, output_dir, **options)
