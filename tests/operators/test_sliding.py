import random
from collections import Counter, defaultdict

import pytest

from pulseloom.operators.ranking import first_per_group
from pulseloom.operators.sliding import SlidingWindows
from tests.support.compare import collect_sorted_rows


def make_random_events(max_abs_ts: int) -> list[tuple]:
    rng = random.Random(max_abs_ts)
    return [
        (
            rng.choice("ab"),
            max(0, rng.randint(-20, 20)),
            rng.randint(-max_abs_ts, max_abs_ts),
        )
        for _ in range(500)
    ]


def reference_window_counts(events: list[tuple], size: int, slide: int) -> Counter:
    return Counter(
        (group, item, start + size)
        for group, item, ts in events
        for start in range(ts - size + 1, ts + 1)
        if start % slide == 0
    )


@pytest.mark.parametrize(
    "size, slide", [(10, 10), (12, 1), (10, 4), (64, 1), (65, 2), (600, 5)]
)
def test_counts_and_rankings_equal_brute_force(spark, size, slide):
    events = make_random_events(8 * size)
    windows = SlidingWindows(size, slide)
    counts = reference_window_counts(events, size, slide)
    items_by_window = defaultdict(list)
    for (group, item, end), count in counts.items():
        items_by_window[group, end].append((-count, item))
    rankings = [
        (*window, rank, item, -negated_count)
        for window, items in items_by_window.items()
        for rank, (negated_count, item) in enumerate(sorted(items)[:3], 1)
    ]

    events_df = spark.createDataFrame(events, "shop string, item int, ts bigint")
    spans = windows.spans(events_df, ["shop", "item"])
    expected_counts = sorted((*key, count) for key, count in counts.items())
    assert (
        collect_sorted_rows(windows.counts(spans, ["shop", "item"], "n"))
        == expected_counts
    )
    assert collect_sorted_rows(
        windows.top(spans, "item", "n", 3, groups=["shop"])
    ) == sorted(rankings)


def test_event_is_excluded_from_windows_closed_by_its_watermark(spark):
    events = [("none", 7, None), ("almost", 7, 9), ("one", 7, 10), ("all", 7, 20)]
    events_df = spark.createDataFrame(
        events, "closed string, ts bigint, watermark bigint"
    )
    windows = SlidingWindows(15, 5)
    counts_df = windows.counts(
        windows.spans(events_df, ["closed"], "watermark"), ["closed"], "n"
    )
    assert Counter(collect_sorted_rows(counts_df, "closed")) == {
        ("none",): 3,
        ("almost",): 3,
        ("one",): 2,
    }


def test_slide_longer_than_window_is_rejected():
    with pytest.raises(ValueError):
        SlidingWindows(size=5, slide=10)


def test_first_per_group_is_exact_when_limit_exceeds_pushdown_threshold(spark):
    df = spark.range(9000).selectExpr("id % 2 AS side", "id")
    ranked_df = first_per_group(df, ["side"], ["id"], limit=1500)
    assert collect_sorted_rows(ranked_df) == sorted(
        (n % 2, n, n // 2 + 1) for n in range(3000)
    )
