from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from pulseloom.jobs import sensors
from pulseloom.sinks.clients import HashStore, SearchIndex
from pulseloom.sinks.jdbc import JdbcTable
from pulseloom.sources.tables import SENSOR_READINGS
from tests.support.compare import collect_sorted_rows
from tests.support.fake_clients import FakeHashClient, FakeSearchClient
from tests.support.logs import append_log_file

LONG_ID = "hall_" * 60
FIRST_BATCH = [(1, "a", 50, 1.0), (2, "a", 40, 2.0), (3, "a ", 0, 3.0), (4, "", 0, 4.0)]
SECOND_BATCH = [(5, "a", 30, -5.25), (6, LONG_ID, 0, 6.0)]
EXPECTED_LATEST = [("", 4.0), ("a", -5.25), ("a ", 3.0), (LONG_ID, 6.0)]


def test_jdbc_upsert_updates_and_inserts_rows(spark, inbox, out, tmp_path):
    # Derby ships with Spark and runs in embedded mode, so no server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    columns = {"sensor_id": "VARCHAR(1000)", "temperature": "DOUBLE"}
    table = JdbcTable(
        spark, "jdbc:derby:memory:t;create=true", "latest", columns, ["sensor_id"]
    )
    table.create()
    for readings in (FIRST_BATCH, SECOND_BATCH):
        source = append_log_file(inbox, SENSOR_READINGS, readings)
        result_df = sensors.live_temperature_table(spark, source, out, store=table)
    assert collect_sorted_rows(result_df) == EXPECTED_LATEST
    table.upsert(spark.createDataFrame(EXPECTED_LATEST[:2], list(columns)), 1)
    assert collect_sorted_rows(table.read()) == EXPECTED_LATEST


def test_hash_store_keeps_last_received_value_as_string(spark, inbox, out, tmp_path):
    store = HashStore(
        spark, partial(FakeHashClient, tmp_path), "sensor_temp", request_size=2
    )
    for readings in (FIRST_BATCH, SECOND_BATCH):
        source = append_log_file(inbox, SENSOR_READINGS, readings)
        result_df = sensors.live_temperature_hash(spark, source, out, store=store)
    assert collect_sorted_rows(result_df) == [
        ("sensor_temp", sensor_id, str(value)) for sensor_id, value in EXPECTED_LATEST
    ]


def test_partially_indexed_batch_is_retried_without_duplicates(
    spark, inbox, out, tmp_path
):
    index = SearchIndex(
        spark, partial(FakeSearchClient, tmp_path), "sensor", 2, read_slices=2
    )
    source = append_log_file(
        inbox, SENSOR_READINGS, [(seq, 'a"', 7, 30.0) for seq in range(7)]
    )
    (tmp_path / "full").touch()
    with pytest.raises(StreamingQueryException, match="disk full"):
        sensors.sensor_search_append(spark, source, out, store=index)
    assert index.read().count() == 1
    (tmp_path / "full").unlink()
    documents_df = sensors.sensor_search_append(spark, source, out, store=index)
    assert collect_sorted_rows(documents_df) == [("sensor", 'a"', "30.0", "7")] * 7


def test_count_documents_are_upserted_as_files_arrive(spark, inbox, out, tmp_path):
    index = SearchIndex(spark, partial(FakeSearchClient, tmp_path), "sensor")
    for name, text in {
        "1.csv": "a,1,1\n,1,1\nid,ts,value\n",
        "2.csv": "a,1,1\r\na,2,2",
    }.items():
        (inbox / name).write_bytes(text.encode())
        counts_df = sensors.index_reading_counts(spark, str(inbox), out, store=index)
    assert collect_sorted_rows(counts_df) == [("", 1), ("a", 3)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine"), "line") == [
        ("id,ts,value",)
    ]
