import random
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseloom.operators.custom import (
    BatchMapper,
    MergeableAggregate,
    WindowFunction,
    aggregate_windows,
    apply_to_windows,
    map_rows,
)
from pulseloom.operators.sorted_groups import throttle_events
from pulseloom.session import default_settings
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture
def events(spark):
    return spark.range(-100, 200, numPartitions=3).selectExpr(
        "nullif(id % 3, 0) AS key", "id * 7 % 50 AS ts", "id AS value"
    )


def make_recording_mapper(log_dir: Path, fail: bool = False) -> BatchMapper:
    class DoublingMapper(BatchMapper):
        schema, reads = "twice bigint", ["value"]

        def open(self):
            self.calls = ["open"]

        def map(self, batch):
            if fail:
                raise RuntimeError("cannot map")
            self.calls.append("map")
            return pa.record_batch({"twice": batch["value"].to_numpy() * 2})

        def close(self):
            (log_dir / uuid.uuid4().hex).write_text(" ".join([*self.calls, "close"]))

    return DoublingMapper()


def test_lifecycle_hooks_run_once_per_partition(events, tmp_path):
    doubled_df = map_rows(events, make_recording_mapper(tmp_path))
    assert collect_sorted_rows(doubled_df) == [
        (2 * value,) for value in range(-100, 200)
    ]
    assert [file.read_text() for file in tmp_path.iterdir()] == [
        f"open{' map' * 15} close"
    ] * 3


def test_close_hook_runs_after_failure(events, tmp_path):
    with pytest.raises(Exception, match="cannot map"):
        map_rows(
            events.coalesce(1), make_recording_mapper(tmp_path, fail=True)
        ).collect()
    assert [file.read_text() for file in tmp_path.iterdir()] == ["open close"]


@pytest.mark.parametrize("partitions", [1, 5])
def test_aggregate_is_independent_of_partitioning(events, partitions):
    mean = MergeableAggregate(
        start=lambda: (0, 0),
        add=lambda acc, batch: (
            acc[0] + sum(batch["value"].to_pylist()),
            acc[1] + len(batch),
        ),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        result=lambda acc: (acc[0] / acc[1],),
        schema="mean double",
        reads=["value"],
    )
    expected_df = events.groupBy("key", F.expr("ts - pmod(ts, 20) + 20")).avg("value")
    result_df = aggregate_windows(events.repartition(partitions), ["key"], 20, mean)
    assert_same_rows(result_df, collect_sorted_rows(expected_df))


def test_window_function_receives_key_bounds_and_all_rows(events):
    def describe_window(key, bounds, batches):
        values = sorted(
            value for batch in batches for value in batch["value"].to_pylist()
        )
        return key[0], bounds.start, bounds.end, values

    window_fn = WindowFunction(
        describe_window, "seen bigint, start bigint, end bigint, all array<bigint>"
    )
    result_df = apply_to_windows(events, ["key"], 20, window_fn)
    expected_df = (
        events.groupBy("key", F.expr("ts - pmod(ts, 20) AS start"))
        .agg(F.sort_array(F.collect_list("value")).alias("all"))
        .selectExpr(*["key", "start", "start + 20"] * 2, "all")
        .toDF(*result_df.columns)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_throttling_preserves_state_across_batches(spark):
    rng = random.Random(6)
    timestamps_by_key = {
        key: sorted(rng.sample(range(-150, 150), 120)) for key in ("a", "b", None)
    }
    expected = []
    for key, timestamps in timestamps_by_key.items():
        emitted = timestamps[:1]
        for ts in timestamps:
            emitted += [ts] * (ts >= emitted[-1] + 10)
        expected += [(key, ts) for ts in emitted]
    rows = [
        (key, ts) for key, timestamps in timestamps_by_key.items() for ts in timestamps
    ]
    events_df = spark.createDataFrame(rows, "key string, ts bigint")
    assert_same_rows(throttle_events(events_df, ["key"], 10), expected)


def test_timestamps_at_int64_limits_are_excluded_from_windows(spark):
    events_df = spark.createDataFrame(
        [(1, ts) for ts in (-(2**63), 5, 2**63 - 1)], "key int, ts long"
    )
    count_fn = WindowFunction(
        lambda key, bounds, batches: (sum(map(len, batches)),), "size bigint"
    )
    assert collect_sorted_rows(apply_to_windows(events_df, ["key"], 60, count_fn)) == [
        (1, 0, 60, 1)
    ]
