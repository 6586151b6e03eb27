"""Export readings to files, a relational table, a key-value hash or a search index.

Jobs with a `store` parameter write to the caller's `JdbcTable`, `HashStore` or `SearchIndex`.
If no store is given, they default to a keyed table in the output directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.numbers import decimal_text
from pulseloom.jobs.sensors.readings import (
    READINGS,
    SENSOR_KEY,
    WATCHED_SENSOR,
    format_reading,
    stream_valid_readings,
)
from pulseloom.sinks.clients import DOCUMENT_SCHEMA, HASH_FIELD_SCHEMA
from pulseloom.sinks.delimited import register_delimited, write_delimited
from pulseloom.sinks.runs import JobRun
from pulseloom.sinks.tables import InsertOnlyTable, KeyedStore
from pulseloom.sources.feeds import parse_feed
from pulseloom.sources.parsed import select_quarantined, select_valid
from pulseloom.sources.text_files import LINE_FEED, read_lines, stream_lines
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay

HASH_NAME = "sensor_temp"
INDEX_NAME = "sensor"

EXPORT_SQL = (
    "SELECT sensor_id, temperature FROM sensor_files WHERE sensor_id = :sensor_id"
)


def sensor_text_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append one line per reading to text files, skipping sensor ids that contain a line break."""
    with StreamJob(spark, output_dir, schedule) as job:
        readings = stream_valid_readings(job, input_dir).where(
            ~F.col("sensor_id").rlike(r"[\r\n]")
        )
        job.append_files("lines", readings.select(format_reading()), file_format="text")
    return spark.read.text((job.output / "lines").path).toDF("line")


def export_sensor_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sensor_id: str = WATCHED_SENSOR,
    line_end: str = LINE_FEED,
) -> DataFrame:
    """Export one sensor's readings from a directory of CSV files to a file-backed table.

    Registers the valid input rows for SQL as `sensor_files` and the output as `sensor_export`,
    which has `sensor_id` and `temperature` and no header. Invalid lines go to `quarantine`.
    """
    with JobRun(spark, output_dir) as run:
        parsed = parse_feed(read_lines(spark, input_dir, line_end), "sensor")
        run.write("quarantine", select_quarantined(parsed, "file_name"))
        select_valid(parsed).createOrReplaceTempView("sensor_files")
        export_df = spark.sql(EXPORT_SQL, {"sensor_id": sensor_id})
        write_delimited(export_df, run.path("export"))
    return register_delimited(
        spark, "sensor_export", run.path("export"), export_df.schema
    )


def _get_latest_temperatures(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest temperature by arrival order.

    This limits store writes to one per sensor per micro-batch.
    """
    return readings.groupBy(*SENSOR_KEY).agg(
        F.max_by("temperature", "seq").alias("temperature")
    )


def live_temperature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store: KeyedStore | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each sensor's latest temperature into a table."""
    with StreamJob(spark, output_dir, schedule) as job:
        latest = _get_latest_temperatures(stream_valid_readings(job, input_dir))
        store = store or job.upsert_table("temperatures", latest.schema, SENSOR_KEY)
        job.for_each_batch("temperatures", latest, store.upsert, mode="update")
    return store.read()


def sensor_table_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_temperature_table` and return the latest temperatures."""
    replay = Replay(spark, input_dir, [READINGS])
    options.setdefault("min_deliveries", 3)
    return replay.through(live_temperature_table, output_dir, **options)


def live_temperature_hash(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store: KeyedStore | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each sensor's latest temperature as a string into one hash, keyed by sensor id."""
    with StreamJob(spark, output_dir, schedule) as job:
        fields = _get_latest_temperatures(stream_valid_readings(job, input_dir)).select(
            F.lit(HASH_NAME).alias("hash_name"),
            F.col("sensor_id").alias("field_name"),
            decimal_text("temperature").alias("field_value"),
        )
        store = store or job.upsert_table(
            "hash", HASH_FIELD_SCHEMA, ["hash_name", "field_name"]
        )
        job.for_each_batch("hash", fields, store.upsert, mode="update")
    return store.read()


def sensor_hash_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_temperature_hash` and return the final hash fields."""
    replay = Replay(spark, input_dir, [READINGS])
    return replay.through(live_temperature_hash, output_dir, **options)


def _build_index_documents(
    df: DataFrame, document_id: Column, **fields: Column
) -> DataFrame:
    content = F.struct(*[value.alias(name) for name, value in fields.items()])
    return df.select(
        F.lit(INDEX_NAME).alias("index_name"),
        document_id.alias("document_id"),
        F.to_json(content).alias("document"),
    )


def sensor_search_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store: KeyedStore | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Index one JSON document per reading, using `seq` as its id so retries are idempotent."""
    with StreamJob(spark, output_dir, schedule) as job:
        documents = _build_index_documents(
            stream_valid_readings(job, input_dir),
            F.col("seq").cast("string"),
            id=F.col("sensor_id"),
            temperature=decimal_text("temperature"),
            ts=F.col("ts").cast("string"),
        )
        store = store or InsertOnlyTable(job.output / "index", DOCUMENT_SCHEMA)
        job.for_each_batch("index", documents, store.upsert)
    fields = F.from_json("document", "id string, temperature string, ts string")
    return store.read().select("index_name", F.inline(F.array(fields)))


def index_reading_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store: KeyedStore | None = None,
    line_end: str = LINE_FEED,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Stream CSV files and upsert one JSON document per sensor with its reading count.

    The document id is a hash of the sensor id, because indexes reject empty or overly long ids.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        parsed = parse_feed(
            stream_lines(spark, input_dir, schedule.max_files, line_end), "sensor"
        )
        job.append_files("quarantine", select_quarantined(parsed, "file_name"))
        documents = _build_index_documents(
            select_valid(parsed).groupBy(*SENSOR_KEY).count(),
            F.sha2("sensor_id", 256),
            id=F.col("sensor_id"),
            count=F.col("count"),
        )
        store = store or job.upsert_table(
            "index", DOCUMENT_SCHEMA, ["index_name", "document_id"]
        )
        job.for_each_batch("index", documents, store.upsert, mode="update")
    fields = F.from_json("document", "id string, count bigint")
    return store.read().select(F.inline(F.array(fields))).toDF("sensor_id", "readings")
