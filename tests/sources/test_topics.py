"""All messages are synthetic test data; invalid messages are intentionally malformed."""

import json

import pytest

from pulseloom.jobs import topics
from pulseloom.sources.tables import SENSOR_TOPIC
from pulseloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from pulseloom.streaming.job import Schedule
from tests.support.compare import collect_sorted_rows
from tests.support.logs import append_log_file


def send_messages(topic_dir, *messages) -> str:
    rows = [
        (shard, offset, b"key", value, offset * 10**6)
        for shard, offset, value in messages
    ]
    return append_log_file(topic_dir, SENSOR_TOPIC, rows)


def test_restart_resumes_and_deduplicates_redelivered_messages(spark, inbox, out):
    topics.topic_read_text(
        spark, send_messages(inbox, (0, 1, b"a"), (0, 1, b"a"), (1, 2, None)), out
    )
    source = send_messages(
        inbox, (0, 1, b"a"), (0, 2, b"a"), (0, 3, b"\xff"), (0, 4, b"")
    )
    assert collect_sorted_rows(topics.topic_read_text(spark, source, out)) == [
        (0, 1, "a"),
        (0, 2, "a"),
        (0, 3, "\ufffd"),
        (0, 4, ""),
        (1, 2, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        topics.topic_read_text,
        topics.topic_typed_table,
        topics.topic_relay_text,
        topics.topic_filter_csv,
    ],
)
def test_lagging_shard_causes_no_data_loss_or_duplicates(spark, inbox, out, job):
    week_seconds = 7 * 86400
    for positions in (
        [(0, 1), (0, week_seconds)],
        [(0, 2 * week_seconds)],
        [(1, 1), (1, 2), (0, 1)],
    ):
        source = send_messages(
            inbox, *[(*position, b"sensor_1,5,20") for position in positions]
        )
        result_df = job(spark, source, out)
    assert result_df.count() == 5


def test_windowed_sql_appends_each_window_once_across_restarts(spark, inbox, out):
    def run_job(*messages, **options) -> list[tuple]:
        return collect_sorted_rows(
            topics.live_window_sql(
                spark, send_messages(inbox, *messages), out, **options
            )
        )

    assert (
        run_job((0, 1, b"a,0,1"), (0, 2, b"a,10,8"), (0, 3, b"a,1709000000000,1")) == []
    )
    assert run_job((0, 1, b"a,0,1"), (1, 1, b"a,9,2"), (0, 4, b"b,11,0")) == [
        ("a", 10, 2, 1.5)
    ]
    assert run_job((0, 5, b"a,x,1"), schedule=Schedule(end_of_input=True)) == [
        ("a", 10, 2, 1.5),
        ("a", 20, 1, 8.0),
        ("b", 20, 1, 0.0),
    ]
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert collect_sorted_rows(quarantine_df, "msg_offset", "reason") == [
        (3, "implausible_ts"),
        (5, "bad_ts"),
    ]


def test_start_latest_skips_existing_messages_only_on_first_run(spark, inbox, out):
    assert topics.topic_read_text(
        spark, send_messages(inbox, (0, 5, b"old")), out, start="latest"
    ).isEmpty()
    source = send_messages(inbox, (0, 6, b"new"), (1, 0, b"new shard"))
    texts_df = topics.topic_read_text(spark, source, out, start="latest")
    assert collect_sorted_rows(texts_df, "msg_text") == [("new",), ("new shard",)]


def test_reads_from_explicit_starting_offsets(spark, inbox):
    source = send_messages(inbox, (0, 5, b"a"), (0, 6, b"b"), (1, 5, b"c"))
    texts_df = topics.topic_read_text(spark, source, start={0: 6})
    assert collect_sorted_rows(texts_df, "msg_text") == [("b",), ("c",)]


def test_relay_publishes_once_without_keys_and_quarantines_invalid_messages(
    spark, inbox, out, tmp_path
):
    target = FolderTopic(str(tmp_path), "relayed")
    source = send_messages(
        inbox, (0, 1, b"a,+01,30"), (0, 2, b"a,x,1"), (0, 2, b"a,x,1")
    )
    topics.topic_relay_text(spark, source, out, target=target)
    topics.topic_relay_text(
        spark, send_messages(inbox, (0, 3, b",2,-4.25\r")), out, target=target
    )
    assert collect_sorted_rows(target.read(spark), "msg_key", "msg_value") == [
        (None, b"SensorReading(,2,-4.25)"),
        (None, b"SensorReading(a,1,30.0)"),
    ]
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert collect_sorted_rows(quarantine_df, "line", "reason") == [("a,x,1", "bad_ts")]
    assert topics.topic_read_text(spark, target).count() == 2


def test_typed_table_supports_custom_streaming_sql(spark, inbox):
    source = send_messages(inbox, (0, 1, b"a,1,30"), (0, 2, b"b,1,31"))
    sql = "SELECT sensor_id FROM topic_readings WHERE temperature > 30"
    assert collect_sorted_rows(topics.topic_typed_table(spark, source, sql=sql)) == [
        ("b",)
    ]
    assert spark.table("topic_readings").isStreaming


def test_kafka_read_options_include_connection_and_starting_offsets():
    topic = KafkaTopic("readings", {"kafka.bootstrap.servers": "broker.example:9092"})
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
    }
    assert json.loads(topic.read_options({0: 7})["startingOffsets"]) == {
        "readings": {"0": 7}
    }


def test_kafka_records_map_to_messages_and_back(spark):
    records_df = spark.sql("""
        SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset,
               timestamp_seconds(5) AS timestamp, 0 AS timestampType""")
    messages_df = from_kafka_records(records_df)
    assert ", ".join(map(" ".join, messages_df.dtypes)) == SENSOR_TOPIC.schema
    assert collect_sorted_rows(to_kafka_records(messages_df)) == [
        (b"\x02", [{"key": "origin", "value": b"3:4"}])
    ]
