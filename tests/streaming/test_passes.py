"""Test that micro-batches reuse results from earlier passes instead of rescanning their rows."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pulseloom.jobs import sensors
from pulseloom.jobs.sensors.sql import CORRECTED_MINIMUMS
from pulseloom.plans.segments import SegmentPlan
from pulseloom.sources.tables import SENSOR_READINGS
from pulseloom.streaming.carryover import MicroBatch
from pulseloom.streaming.job import Schedule
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.logs import append_log_file


@pytest.mark.parametrize(
    "job, expected",
    [
        (sensors.live_moving_average, [(1, "a", 0, 1, 1.0), (2, "a", 5, 2, 2.0)]),
        (sensors.live_rise_alerts, [(2, "a", 15)]),
    ],
)
def test_buffered_row_is_read_once_for_key_and_once_for_result(
    spark, inbox, out, monkeypatch, job, expected
):
    source = append_log_file(
        inbox, SENSOR_READINGS, [(1, "a", 0, 1.0), (2, "a", 5, 3.0)]
    )
    job(spark, source, out)
    read_count = spark.sparkContext.accumulator(0)
    original_carried = MicroBatch.carried

    @F.udf("boolean")
    def track_read(seq):
        read_count.add(1)
        return True

    monkeypatch.setattr(
        MicroBatch,
        "carried",
        lambda *args: original_carried(*args).where(track_read("seq")),
    )
    assert (
        collect_sorted_rows(
            job(spark, source, out, schedule=Schedule(end_of_input=True))
        )
        == expected
    )
    assert read_count.value == 2


def test_row_watermarks_segment_each_batch_without_recounting(
    spark, log, small_segments, monkeypatch
):
    source = log(
        SENSOR_READINGS,
        [("a", ts - 100 * (ts % 7 == 0), 1.0 * ts) for ts in range(200)],
    )
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    with patch.object(
        SegmentPlan, "number", autospec=True, side_effect=SegmentPlan.number
    ) as segment_spy:
        assert_matches_sql(
            sensors.sensor_window_min(spark, source), CORRECTED_MINIMUMS, source
        )
    assert segment_spy.call_count == 2
