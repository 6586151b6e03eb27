"""Streaming jobs for topics whose message values are UTF-8 `id,ts,temperature` lines.

A `source` or `target` is a `KafkaTopic` or a `FolderTopic`. A source may also be the path of a
directory containing `sensor_topic.parquet`. If no target is given, messages are published to a
`FolderTopic` named `published` in the output directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.text import utf8_text
from pulseloom.functions.time import is_plausible_timestamp
from pulseloom.jobs.sensors.readings import WATCHED_SENSOR, format_reading
from pulseloom.sources.feeds import format_feed_line, parse_feed
from pulseloom.sources.parsed import select_quarantined, select_valid
from pulseloom.sources.topics import FolderTopic, StartingOffsets, Topic
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.watermark import register_streaming_view

TYPED_SQL = "SELECT shard, msg_offset, appended_at, sensor_id, ts, temperature FROM topic_readings"
AVERAGES_SQL = """
    SELECT sensor_id, unix_seconds(window.end) AS window_end, count(*) AS readings,
           avg(temperature) AS avg_temperature
    FROM topic_events GROUP BY sensor_id, window(event_time, '10 seconds')"""

# Schema of the messages published by `topic_filter_csv`.
TEMPERATURE_MESSAGE_SCHEMA = "sensor_id string, temperature double"

_OFFSET_COLUMNS = ("shard", "msg_offset")


def _resolve_topic(source: Topic | str) -> Topic:
    return source if isinstance(source, Topic) else FolderTopic(str(source))


def _read_lines(job: StreamJob, topic: Topic, start: StartingOffsets) -> DataFrame:
    """Subscribe to `topic` and decode each message value into a `line` column."""
    line = utf8_text("msg_value").alias("line")
    return topic.subscribe(job, start).select(*_OFFSET_COLUMNS, "appended_at", line)


def _parse_readings(
    job: StreamJob,
    topic: Topic,
    start: StartingOffsets,
    predicate: Column | str = "true",
) -> DataFrame:
    return _validate_and_filter_messages(
        job, topic, parse_feed(_read_lines(job, topic, start), "sensor"), predicate
    )


def _validate_and_filter_messages(
    job: StreamJob, topic: Topic, parsed: DataFrame, predicate: Column | str = "true"
) -> DataFrame:
    """Quarantine invalid messages and return the deduplicated valid ones matching `predicate`."""
    invalid = select_quarantined(parsed, *_OFFSET_COLUMNS, "appended_at")
    job.append_files("quarantine", topic.without_repeats(invalid))
    return topic.without_repeats(select_valid(parsed).where(predicate))


def topic_read_text(
    spark: SparkSession,
    source: Topic | str,
    output_dir: str | None = None,
    *,
    start: StartingOffsets = "earliest",
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each message value as text, resuming from the checkpointed offsets on restart.

    Archives the raw topic as `shard`, `msg_offset` and `msg_text`. Malformed UTF-8 is replaced;
    the text is otherwise unchanged.
    """
    topic = _resolve_topic(source)
    with StreamJob(spark, output_dir, schedule) as job:
        messages = topic.without_repeats(_read_lines(job, topic, start))
        texts = messages.selectExpr(*_OFFSET_COLUMNS, "line AS msg_text")
        job.append_files("messages", texts)
    return job.read_files("messages", texts.schema)


def topic_typed_table(
    spark: SparkSession,
    source: Topic | str,
    output_dir: str | None = None,
    *,
    sql: str = TYPED_SQL,
    start: StartingOffsets = "earliest",
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Register the valid messages as the streaming view `topic_readings` and run `sql` on it."""
    with StreamJob(spark, output_dir, schedule) as job:
        _parse_readings(job, _resolve_topic(source), start).createOrReplaceTempView(
            "topic_readings"
        )
        result = spark.sql(sql)
        job.append_files("readings", result)
    return job.read_files("readings", result.schema)


def live_window_sql(
    spark: SparkSession,
    source: Topic | str,
    output_dir: str | None = None,
    *,
    sql: str = AVERAGES_SQL,
    disorder: int = 1,
    start: StartingOffsets = "earliest",
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Run windowed `sql` on the `topic_events` view, appending each window once when it closes.

    The view contains the valid messages and their `event_time`. Messages with an implausible
    timestamp are also quarantined. `disorder` is the watermark delay and must also cover the lag
    between shards. The default query returns each sensor's count and mean per 10-second window.
    """
    topic = _resolve_topic(source)
    timestamp_error = F.when(~is_plausible_timestamp("ts"), "implausible_ts")
    with StreamJob(spark, output_dir, schedule) as job:
        parsed = parse_feed(_read_lines(job, topic, start), "sensor")
        events = _validate_and_filter_messages(
            job,
            topic,
            parsed.withColumn("reason", F.coalesce("reason", timestamp_error)),
        )
        register_streaming_view(events, "topic_events", disorder, job.end_signal())
        windows = spark.sql(sql)
        job.append_files("windows", windows)
    return job.read_files("windows", windows.schema)


def topic_window_sql(
    spark: SparkSession, source: Topic | str, output_dir: str | None = None, **options
) -> DataFrame:
    """Run `live_window_sql` on the topic's current contents and emit every window.

    No message is treated as late.
    """
    bounded_schedule = Schedule(end_of_input=True)
    return live_window_sql(
        spark, source, output_dir, schedule=bounded_schedule, **options
    )


def topic_relay_text(
    spark: SparkSession,
    source: Topic | str,
    output_dir: str | None = None,
    *,
    target: Topic | None = None,
    start: StartingOffsets = "earliest",
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Publish each valid reading to `target` as `SensorReading(id,ts,temperature)`."""
    with StreamJob(spark, output_dir, schedule) as job:
        target = _publish(
            job,
            _parse_readings(job, _resolve_topic(source), start),
            format_reading(),
            target,
        )
    return _read_message_texts(spark, target)


def topic_filter_csv(
    spark: SparkSession,
    source: Topic | str,
    output_dir: str | None = None,
    *,
    target: Topic | None = None,
    sensor_id: str = WATCHED_SENSOR,
    start: StartingOffsets = "earliest",
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Publish one sensor's readings to `target` as CSV matching `TEMPERATURE_MESSAGE_SCHEMA`."""
    with StreamJob(spark, output_dir, schedule) as job:
        readings = _parse_readings(
            job, _resolve_topic(source), start, F.col("sensor_id") == sensor_id
        )
        target = _publish(
            job, readings, format_feed_line(TEMPERATURE_MESSAGE_SCHEMA), target
        )
    return _read_message_texts(spark, target)


def _publish(
    job: StreamJob, readings: DataFrame, payload: Column, target: Topic | None
) -> Topic:
    topic = target or FolderTopic(job.output.path, "published").create(job.spark)
    messages = readings.select(
        *_OFFSET_COLUMNS, payload.cast("binary").alias("msg_value")
    )
    job.for_each_batch("publish", messages, topic.publish)
    return topic


def _read_message_texts(spark: SparkSession, topic: Topic) -> DataFrame:
    return topic.read(spark).select(utf8_text("msg_value").alias("msg_text"))
