import random

import pytest

from pulseloom.jobs import sensors
from pulseloom.jobs.sensors.sql import CORRECTED_MINIMUMS, LATE_READINGS
from pulseloom.operators import lateness
from pulseloom.sources.tables import SENSOR_READINGS
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.logs import append_log_file


def make_out_of_order_events(rows_per_second: int) -> list[tuple]:
    rng = random.Random(9)
    delays = [0, 0, 0, 1, 4, 30, 90]
    return [
        (2**60 + 3 * n, n // rows_per_second - rng.choice(delays)) for n in range(3000)
    ]


@pytest.mark.parametrize("floor", [None, 50])
@pytest.mark.parametrize("rows_per_second", [1, 10], ids=["sparse", "dense"])
def test_row_watermark_is_derived_from_earlier_arrivals(
    spark, capsys, rows_per_second, floor
):
    events = make_out_of_order_events(rows_per_second)
    expected = []
    watermark = floor
    for seq, ts in events:
        expected.append((seq, ts, watermark))
        watermark = ts - 3 if watermark is None else max(watermark, ts - 3)

    events_df = spark.createDataFrame(events[::-1], "seq bigint, ts bigint")
    watermarked_df = lateness.with_row_watermark(events_df, disorder=3, floor=floor)
    watermarked_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(_segment" in plan and "EvalPython" not in plan
    assert collect_sorted_rows(watermarked_df) == expected


def test_dense_stream_late_rows_match_batch_query(spark, inbox, out):
    readings = [
        (seq, f"s{seq % 7}", ts, float(seq % 97))
        for seq, ts in make_out_of_order_events(10)
    ]
    source = append_log_file(inbox, SENSOR_READINGS, readings)
    assert_matches_sql(
        sensors.sensor_window_min(spark, source, out), CORRECTED_MINIMUMS, source
    )
    late_df = spark.read.parquet(f"{out}/late_rows")
    assert late_df.select("batch").distinct().count() == 2
    assert_matches_sql(late_df.drop("batch"), LATE_READINGS, source)
