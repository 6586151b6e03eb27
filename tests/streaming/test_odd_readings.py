"""Test sensor job replays on skewed input with duplicate and incomplete rows."""

import math
import random
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from statistics import fmean

import pytest

from pulseloom.jobs import sensors
from pulseloom.jobs.sensors.sql import CORRECTED_MINIMUMS, LATE_READINGS
from pulseloom.sources.tables import SENSOR_READINGS
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.logs import append_log_file

# Synthetic readings, each with a null or NaN field.
INVALID_READINGS = [
    (1, None, 5, 1.0),
    (301, "busy", None, 1.0),
    (601, "", 9, None),
    (901, "", 9, math.nan),
]


@pytest.fixture
def readings() -> list[tuple]:
    """Generate bursts of same-second readings that span segments, duplicating every tenth row."""
    rng = random.Random(4)
    rows = []
    temperatures = {"busy": 0.0, "quiet": 0.0, "": 0.0}
    for i in range(600):
        sensor = rng.choices(list(temperatures), [18, 1, 1])[0]
        temperatures[sensor] += rng.choices([1, 0, -1], [100, 50, 1])[0]
        ts = i // 20 * 4 - rng.choices([0, 4, 90], [150, 1, 2])[0]
        rows += [(2 * i, sensor, ts, temperatures[sensor])] * (1 if i % 10 else 2)
    return rows + [(1200, "straggler", 0, 0.0)] * 2


@pytest.fixture
def source(inbox, readings, small_segments) -> str:
    return append_log_file(inbox, SENSOR_READINGS, readings + INVALID_READINGS)


def group_by_sensor(readings: list[tuple]) -> list[list[tuple]]:
    """Group readings by sensor, ordered by event time and sequence number."""
    sorted_readings = sorted(readings, key=itemgetter(1, 2, 0))
    return [list(history) for _, history in groupby(sorted_readings, key=itemgetter(1))]


def test_first_rise_among_tied_timestamps_sets_deadline(spark, source, readings):
    expected = []
    for history in group_by_sensor(readings):
        deadline = -math.inf
        for (*_, previous_temperature), (seq, sensor, ts, temperature) in pairwise(
            history
        ):
            if ts < deadline and temperature < previous_temperature:
                deadline = -math.inf
                expected.pop()
            elif ts >= deadline and temperature > previous_temperature:
                deadline = ts + 10
                expected.append((seq, sensor, deadline))

    assert sum(sensor == "busy" for _, sensor, _ in expected) > 3
    assert_same_rows(
        sensors.sensor_rise_alerts(spark, source, min_deliveries=3), expected
    )


def reference_moving_averages(readings: list[tuple], preceding: int) -> Iterator[tuple]:
    for history in group_by_sensor(readings):
        for i, (seq, sensor, ts, _) in enumerate(history):
            window_values = [row[-1] for row in history[max(0, i - preceding) : i + 1]]
            yield seq, sensor, ts, len(window_values), fmean(window_values)


@pytest.mark.parametrize("preceding", [2, 7])
def test_moving_average_includes_resent_readings_across_segments(
    spark, inbox, readings, small_segments, preceding
):
    resequenced = [(2 * i, *rest) for i, (_, *rest) in enumerate(readings)]
    source = append_log_file(inbox, SENSOR_READINGS, resequenced + INVALID_READINGS)
    job = sensors.sensor_moving_average_stream
    averages_df = job(spark, source, min_deliveries=3, preceding=preceding)
    assert_same_rows(averages_df, reference_moving_averages(resequenced, preceding))


def test_moving_average_includes_readings_with_duplicate_sequence_numbers(
    spark, inbox, readings
):
    source = append_log_file(inbox, SENSOR_READINGS, readings + INVALID_READINGS)
    averages_df = sensors.sensor_moving_average_stream(spark, source, min_deliveries=3)
    assert_same_rows(averages_df, reference_moving_averages(readings, 2))


def test_late_rows_output_preserves_duplicates(spark, source, out):
    assert_matches_sql(
        sensors.sensor_window_min(spark, source, out), CORRECTED_MINIMUMS, source
    )
    late_df = spark.read.parquet(f"{out}/late_rows").drop("batch")
    assert (
        assert_matches_sql(late_df, LATE_READINGS, source) > late_df.distinct().count()
    )


@pytest.mark.parametrize("rows", [[], INVALID_READINGS], ids=["empty", "unusable"])
@pytest.mark.parametrize(
    "job",
    [
        sensors.sensor_rise_alerts,
        sensors.sensor_moving_average_stream,
        sensors.sensor_window_min,
    ],
)
def test_log_without_valid_readings_produces_no_rows(spark, inbox, job, rows):
    assert (
        collect_sorted_rows(job(spark, append_log_file(inbox, SENSOR_READINGS, rows)))
        == []
    )
