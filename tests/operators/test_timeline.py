import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseloom.operators.timeline import (
    Frame,
    Timeline,
    count,
    max_over,
    min_over,
    total,
)
from pulseloom.plans.segments import MIN_ROWS_SETTING, SEGMENT_COLUMN
from tests.support.compare import collect_sorted_rows

FRAMES = {
    Frame.SO_FAR: (Window.unboundedPreceding, 0),
    Frame.EARLIER: (Window.unboundedPreceding, -1),
    Frame.LATER: (1, Window.unboundedFollowing),
    Frame.ALL: (Window.unboundedPreceding, Window.unboundedFollowing),
}


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    hot_keys = ['hot "\n🌡'] * 6 + [None] * 3 + [""] * 2
    rows = [
        (
            rng.choice([*hot_keys, f"cold {seq % 40}"]),
            rng.choice([0, rng.randint(-30, 30)]),
            2**60 + seq,
            rng.choice([None, None, rng.randint(-99, 99)]),
        )
        for seq in range(600)
    ]
    return spark.createDataFrame(
        rows, "key string, ts bigint, seq bigint, value bigint"
    ).cache()


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
def test_aggregates_match_native_window_functions(events, small_segments, keys):
    timeline = Timeline.of(events, keys, ["ts", "seq"])
    assert len(timeline.segments.cuts) > 10
    window = Window.partitionBy(*keys).orderBy("ts", "seq")
    aggregates, expected_columns = {}, {}
    for frame, bounds in FRAMES.items():
        window_spec = window.rowsBetween(*bounds)
        for name, aggregate, expected in [
            ("count", count(frame), F.count("*").over(window_spec)),
            (
                "total",
                total("value", frame),
                F.zeroifnull(F.sum("value").over(window_spec)),
            ),
            ("lowest", min_over("value", frame), F.min("value").over(window_spec)),
            ("highest", max_over("value", frame), F.max("value").over(window_spec)),
        ]:
            (
                aggregates[f"{name}_{frame.name}"],
                expected_columns[f"{name}_{frame.name}"],
            ) = (aggregate, expected)
    assert collect_sorted_rows(
        timeline.aggregate(**aggregates).rows
    ) == collect_sorted_rows(events.withColumns(expected_columns))


@pytest.mark.parametrize("depth", [1, 2, 25])
def test_lookback_crosses_segment_boundaries(events, small_segments, depth):
    def build_lag_columns(window):
        return {"earlier": F.lag("seq", depth).over(window)}

    timeline = Timeline.of(events, ["key"], ["ts", "seq"], reach=depth)
    assert timeline.segments is not None
    expected_df = events.withColumns(
        build_lag_columns(Window.partitionBy("key").orderBy("ts", "seq"))
    )
    assert collect_sorted_rows(
        timeline.look_back(depth, build_lag_columns).rows
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("backwards", [False, True])
def test_previous_value_matches_lag_in_both_directions(
    events, small_segments, backwards
):
    timeline = Timeline.of(events, ["key"], ["ts", "seq"])
    result_df = timeline.previous(backwards=backwards, before="value").rows
    previous_value = F.lag("value").over(Window.partitionBy("key").orderBy("ts", "seq"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        events.withColumn("before", previous_value)
    )


def test_overlap_beyond_max_lookback_is_rejected(events):
    with pytest.raises(ValueError, match="reaches back only 2"):
        Timeline.of(events, ["key"], ["seq"]).overlapping(3)


def test_segment_size_is_bounded_under_key_and_timestamp_skew(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0L AS ts", "id"
    )
    sizes_df = (
        Timeline.of(skewed_df, ["key"], ["ts", "id"])
        .segmented.groupBy("key", SEGMENT_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 0.06 * 300_000
    assert set(
        collect_sorted_rows(sizes_df.where(F.col(SEGMENT_COLUMN) > 0), "key")
    ) == {(-1,)}


def test_running_count_is_exact_across_thousands_of_segments(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "400")
    session.conf.set(MIN_ROWS_SETTING, "5")
    timeline = Timeline.of(session.range(30_000), [], ["id"])
    assert len(timeline.segments.cuts) > 5000
    assert timeline.aggregate(number=count()).rows.where("number != id + 1").isEmpty()
