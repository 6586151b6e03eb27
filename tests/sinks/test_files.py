import math
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseloom.sinks.delimited import register_delimited, write_delimited
from pulseloom.sinks.runs import COMPLETE, REPORT, JobRun, read_output, read_report
from pulseloom.sinks.tables import AppendTable, UpsertTable
from pulseloom.storage import Location, ManagedFolder, output_folder, scratch_folder
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_rerun_replaces_output_and_retains_previous_version(spark, out):
    for num_rows in (1, 2, 3):
        with JobRun(spark, out) as run:
            run.write("numbers", spark.range(num_rows))
    assert read_output(spark, out, "numbers").count() == 3
    assert spark.read.parquet(f"{out}/run-000002-*/numbers").count() == 2


def test_failed_run_leaves_output_unchanged(spark, out):
    with JobRun(spark, out) as run:
        run.write("numbers", spark.range(1))
    Path(out, "notes.txt").write_text("someone else's file")
    with pytest.raises(RuntimeError), JobRun(spark, out) as run:
        run.write("numbers", spark.range(2))
        raise RuntimeError
    assert read_output(spark, out, "numbers").count() == 1
    assert [name[:10] for name in Location(spark, out).children()] == [
        "notes.txt",
        "run-000001",
    ]


@pytest.mark.parametrize("lost_file", [REPORT, COMPLETE])
def test_previous_output_is_preserved_after_crash_during_commit(
    spark, out, monkeypatch, lost_file
):
    def write_or_fail(location, text, original_write=Location.write_text):
        if location.path.endswith(lost_file):
            raise OSError("machine lost")
        original_write(location, text)

    with JobRun(spark, out) as run:
        run.write("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(OSError), JobRun(
        spark, out
    ) as run:
        patch.setattr(Location, "write_text", write_or_fail)
        patch.setattr(ManagedFolder, "remove", lambda folder: None)
        run.write("numbers", spark.range(2))
    assert read_output(spark, out, "numbers").count() == 1
    with JobRun(spark, out) as run:
        run.write("numbers", spark.range(3))
    assert read_output(spark, out, "numbers").count() == 3


def test_incomplete_rows_are_dropped_and_reported(spark, out):
    rows = [(1, "a"), (None, "a"), (1, ""), (1, None), (None, None)]
    df = spark.createDataFrame(rows, "n int, s string")
    with JobRun(spark, out) as run:
        assert collect_sorted_rows(run.complete_rows(df, "n", F.col("s") != "")) == [
            (1, "a")
        ]
    assert read_report(spark, out) == {"ignored_rows": 4}


def test_default_output_and_scratch_folders_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    output_dir = Path(output_folder(spark).path)
    with scratch_folder(spark) as scratch:
        assert Path(scratch.path).parent == output_dir.parent == checkpoint_dir
    assert output_dir.exists() and not scratch.exists()


def test_batch_append_is_idempotent_after_failed_attempt(spark, out):
    table = AppendTable(Location(spark, out), "id bigint")
    assert table.read().isEmpty()
    with pytest.raises(Exception, match="broken"):
        table.append(spark.range(9).where("assert_true(id < 8, 'broken') IS NULL"), 0)
    for batch_id in (0, 0, 1):
        table.append(spark.range(2), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, out):
    table = UpsertTable(
        Location(spark, out), "key string, value int", ["key"], snapshot_every=2
    )
    batches = [{"a": 1, "a ": 2, "": 3}, {"a": 4}, {"a ": None, "A": 5}, {}, {"": 6}]
    expected = {}
    for batch_id, changes in enumerate(batches):
        changes_df = spark.createDataFrame(
            list(changes.items()), "key string, value int"
        )
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
        previous_df = table.look_up(changes_df, before=batch_id)
        assert_same_rows(
            previous_df, [item for item in expected.items() if item[0] in changes]
        )
        expected |= changes
        assert_same_rows(table.read(), expected.items())


@pytest.mark.parametrize("separator", ["|", ","])
@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=40))
@example(texts=["", " ", " a ", None, "\\N", 'a|b,"c', "a\r\nb", "%41+"])
@example(texts=["#", "\ufeffa", "\0", "探🌡"])
def test_delimited_table_values_round_trip_unchanged(spark, separator, texts):
    schema = "text string, number bigint, value double"
    rows = [
        (text, 2**62 + 1, value) for text in texts for value in (0.1, math.nan, None)
    ]
    with scratch_folder(spark) as folder:
        write_delimited(spark.createDataFrame(rows, schema), folder.path, separator)
        assert spark.read.text(folder.path).count() == len(rows)
        register_delimited(spark, "texts", folder.path, schema, separator)
        assert_same_rows(spark.sql("SELECT * FROM texts"), rows)
