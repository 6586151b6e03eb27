import random

import pytest
from pyspark.sql import functions as F

from pulseloom.operators.intervals import count_interval_matches, interval_join
from tests.support.compare import collect_sorted_rows


def make_join_input(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice([0, 0, seq % 30]), seq, rng.randint(-40, 40)) for seq in range(150)
    ]


@pytest.mark.parametrize("bounds", [(-5, 5), (0, 0), (3, 9), (-20, -1)])
def test_interval_join_returns_each_matching_pair_once(spark, bounds):
    left = make_join_input(1)
    right = make_join_input(2)
    expected = [
        (left_key, a, a_ts, b, b_ts)
        for left_key, a, a_ts in left
        for right_key, b, b_ts in right
        if left_key == right_key and bounds[0] <= b_ts - a_ts <= bounds[1]
    ]
    joined_df = interval_join(
        spark.createDataFrame(left, "key int, a int, a_ts bigint"),
        spark.createDataFrame(right, "key int, b int, b_ts bigint"),
        ["key"],
        ("a_ts", "b_ts"),
        bounds,
    )
    assert collect_sorted_rows(joined_df) == sorted(expected)


@pytest.mark.parametrize("tolerance", [0, 5])
def test_match_counts_equal_brute_force(spark, small_segments, tolerance):
    rows = [(side, *row) for side in (1, 2) for row in make_join_input(side)]
    expected = []
    for side, key, seq, ts in rows:
        candidate_timestamps = [
            row[3] for row in rows if row[0] != side and row[1] == key
        ]
        match_count = sum(
            abs(other_ts - ts) <= tolerance for other_ts in candidate_timestamps
        )
        expected.append((side, key, seq, ts, match_count, len(candidate_timestamps)))
    df = spark.createDataFrame(rows, "side int, key int, seq int, ts bigint")
    counts_df = count_interval_matches(df, ["key"], F.col("side") == 1, tolerance)
    assert collect_sorted_rows(counts_df) == sorted(expected)


def test_matches_are_counted_without_materializing_all_pairs(spark):
    skewed_df = spark.range(200_000).selectExpr("0 AS key", "id AS seq", "0L AS ts")
    counts_df = count_interval_matches(
        skewed_df, ["key"], F.col("seq") % 2 == 0, tolerance=300
    )
    assert collect_sorted_rows(counts_df.select("matches").distinct()) == [(100_000,)]
