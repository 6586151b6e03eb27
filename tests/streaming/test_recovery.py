"""A job that fails mid-batch restarts without data loss or duplicates."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pulseloom.jobs import sensors, traffic, water, words
from pulseloom.sinks.tables import AppendTable
from pulseloom.sources import tables
from pulseloom.streaming.job import Schedule, StreamJob
from tests.support.compare import collect_sorted_rows
from tests.support.logs import append_log_file


@pytest.fixture
def crash(monkeypatch):
    """Run a job and inject a failure immediately after `fail_after_writes` sink writes."""

    def run(job, *args, fail_after_writes: int = 1) -> None:
        original_append = AppendTable.append
        written_batch_ids = []

        def append_and_fail(table, df, batch_id):
            original_append(table, df, batch_id)
            written_batch_ids.append(batch_id)
            if len(written_batch_ids) == fail_after_writes:
                raise OSError("machine lost")

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="machine lost"):
                job(*args)

    return run


CHANGELOG = [
    (1, True, "a", 1),
    (2, False, "a", 1),
    (2, True, "a", 2),
    (3, False, "a", 2),
    (3, True, "a", 3),
]


def test_recovers_from_failure_between_output_and_state_writes(
    spark, inbox, out, crash
):
    job = water.live_count_changelog
    job(spark, append_log_file(inbox, tables.WATER_LEVELS, [(1, "a")]), out)
    crash(job, spark, append_log_file(inbox, tables.WATER_LEVELS, [(2, "a")]), out)
    assert (
        collect_sorted_rows(
            job(spark, append_log_file(inbox, tables.WATER_LEVELS, [(3, "a")]), out)
        )
        == CHANGELOG
    )


def test_recovers_from_failure_between_writes_and_checkpoint_commit(spark, inbox, out):
    job = water.live_count_changelog
    for seq in (1, 2):
        job(spark, append_log_file(inbox, tables.WATER_LEVELS, [(seq, "a")]), out)
    for commit_file in Path(out, "state/checkpoints/carryover/commits").glob("*1*"):
        commit_file.unlink()
    assert (
        collect_sorted_rows(
            job(spark, append_log_file(inbox, tables.WATER_LEVELS, [(3, "a")]), out)
        )
        == CHANGELOG
    )


def test_recovers_from_failure_between_two_output_writes(spark, inbox, out, crash):
    input_dir = append_log_file(
        inbox, tables.SENSOR_READINGS, [(1, "a", 0, 30.1), (2, "a", 0, 30.0)]
    )
    crash(sensors.sensor_route_threshold, spark, input_dir, out)
    routed_df = sensors.sensor_route_threshold(spark, input_dir, out)
    assert collect_sorted_rows(routed_df, "seq", "route") == [(1, "high"), (2, "low")]


def test_failure_after_upsert_does_not_double_count(spark, inbox, out, crash):
    words.live_word_count(
        spark, append_log_file(inbox, tables.WORD_LINES, [(1, "a b")]), out
    )
    crash(
        words.live_word_count,
        spark,
        append_log_file(inbox, tables.WORD_LINES, [(2, "a  a")]),
        out,
    )
    assert collect_sorted_rows(words.live_word_count(spark, str(inbox), out)) == [
        ("a", 3),
        ("b", 1),
    ]


def test_interrupted_merge_is_retried_and_counts_each_file_once(
    spark, inbox, out, crash
):
    (inbox / "noon.csv").write_text("1,0,0,pv,10\n2,0,0,pv,4000\n")
    traffic.merge_traffic_files(spark, str(inbox), out)
    (inbox / "late.csv").write_text(
        "1,0,0,pv,20\n3,0,0,pv,30\n3,0,0,buy,30\nuser,item\n"
    )
    crash(traffic.merge_traffic_files, spark, str(inbox), out, fail_after_writes=2)
    (inbox / "noon.csv").touch()
    merged_df = traffic.merge_traffic_files(spark, str(inbox), out)
    assert collect_sorted_rows(merged_df) == [(3600, 3, 2), (7200, 1, 1)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine"), "line") == [
        ("user,item",)
    ]


def test_text_sink_writes_each_reading_once(spark, inbox, out):
    for rows in ([(1, "a", 5, 30.0)], [], [(2, "a", 5, 30.0), (3, "a\n", 5, 30.0)]):
        lines_df = sensors.sensor_text_files(
            spark, append_log_file(inbox, tables.SENSOR_READINGS, rows), out
        )
    assert collect_sorted_rows(lines_df) == [("SensorReading(a,5,30.0)",)] * 2


def test_streaming_directory_read_matches_batch_scan(spark, inbox, out):
    for name, content in {
        "a.txt": b"one\r\n\n a\rb \n",
        "b.txt": "one\nünended".encode(),
    }.items():
        (inbox / name).write_bytes(content)
        streamed_df = words.follow_text_folder(spark, str(inbox), out)
    expected = [("",), (" a\rb ",), ("one",), ("one",), ("ünended",)]
    assert (
        collect_sorted_rows(streamed_df)
        == collect_sorted_rows(words.scan_text_folder(spark, str(inbox)))
        == expected
    )


def test_running_job_reads_new_files_and_stops_all_queries_on_failure(
    spark, inbox, out
):
    def append_input_then_fail(batch_df, batch_id):
        if batch_id == 1:
            raise OSError(f"saw {batch_df.first().line}")
        append_log_file(inbox, tables.WORD_LINES, [(2, "second")])

    input_dir = append_log_file(inbox, tables.WORD_LINES, [(1, "first")])
    with pytest.raises(StreamingQueryException, match="saw second"):
        with StreamJob(spark, out, Schedule(every="100 milliseconds")) as job:
            job.append_files("idle", job.end_signal())
            job.for_each_batch(
                "lines", job.read(tables.WORD_LINES, input_dir), append_input_then_fail
            )
    assert spark.streams.active == []


def test_replay_rejects_non_empty_output_directory(spark, inbox):
    input_dir = append_log_file(inbox, tables.WORD_LINES, [(1, "a")])
    with pytest.raises(FileExistsError):
        words.word_count_stream(spark, input_dir, input_dir)


def test_concurrent_jobs_share_session_without_changing_its_config(spark, inbox):
    append_log_file(
        inbox, tables.USER_BEHAVIOR, [(1, 7, 0, 0, "pv", 10), (2, 8, 0, 0, "pv", 20)]
    )
    input_dir = append_log_file(inbox, tables.WORD_LINES, [(1, "a"), (2, "a")])
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor() as pool:
        jobs = [traffic.traffic_hourly_stream, words.word_count_stream]
        results = list(
            pool.map(lambda job: collect_sorted_rows(job(spark, input_dir)), jobs)
        )
    assert results == [[(3600, 2, 2)], [("a", 2)]]
    assert spark.conf.getAll == original_conf
