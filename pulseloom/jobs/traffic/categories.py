"""Hourly page view statistics per category, computed by a Python window function."""

import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions import all_not_null
from pulseloom.functions.time import HOUR
from pulseloom.jobs.traffic.views import filter_page_views
from pulseloom.operators.custom import (
    WindowBounds,
    WindowSplitStrategy,
    WindowFunction,
    apply_to_windows,
)
from pulseloom.operators.sorted_groups import Batches
from pulseloom.sources.tables import USER_BEHAVIOR


@dataclass
class _ViewStats:
    count: int
    users: set[int]
    seconds: set[int]


def _accumulate_views(batches: Batches) -> _ViewStats:
    stats = _ViewStats(0, set(), set())
    for batch in batches:
        stats.count += batch.num_rows
        stats.users.update(batch["user_id"].to_numpy().tolist())
        stats.seconds.update(batch["ts"].to_numpy().tolist())
    return stats


def _longest_gap(bounds: WindowBounds, timestamps: set[int]) -> int:
    sorted_ts = sorted(timestamps)
    return max(map(operator.sub, [*sorted_ts, bounds.end], [bounds.start, *sorted_ts]))


def _summarise_window(key: tuple, bounds: WindowBounds, batches: Batches) -> tuple:
    stats = _accumulate_views(batches)
    return stats.count, len(stats.users), _longest_gap(bounds, stats.seconds)


def _summarise_partial(key: tuple, bounds: WindowBounds, batches: Batches) -> tuple:
    """Compute the partial aggregate for one split of a window.

    A split covers a range of user IDs, so only its lowest and highest can appear in other splits.
    """
    stats = _accumulate_views(batches)
    edge_users = {min(stats.users), max(stats.users)}
    return (
        stats.count,
        len(stats.users) - len(edge_users),
        list(edge_users),
        list(stats.seconds),
    )


def _merge_partials(key: tuple, bounds: WindowBounds, batches: Batches) -> tuple:
    view_count = 0
    inner_user_count = 0
    edge_users = set()
    timestamps = set()
    for partial in (row for batch in batches for row in batch.to_pylist()):
        view_count += partial["views"]
        inner_user_count += partial["inner_users"]
        edge_users.update(partial["edge_users"])
        timestamps.update(partial["seconds"])
    return (
        view_count,
        inner_user_count + len(edge_users),
        _longest_gap(bounds, timestamps),
    )


VIEW_SUMMARY = WindowFunction(
    apply=_summarise_window,
    schema="views bigint, visitors bigint, longest_gap bigint",
    sharing=WindowSplitStrategy(
        order=("user_id", "seq"),
        summarise=_summarise_partial,
        schema="views bigint, inner_users bigint, edge_users array<bigint>, seconds array<bigint>",
        combine=_merge_partials,
    ),
)


def category_window_apply(
    spark: SparkSession,
    input_dir: str,
    *,
    function: WindowFunction = VIEW_SUMMARY,
    size: int = HOUR,
) -> DataFrame:
    """Apply `function` to the page views of each category and window.

    The default returns the view count, exact unique visitor count and longest gap without a view.
    """
    views = filter_page_views(USER_BEHAVIOR.read(spark, input_dir))
    valid_views = views.where(all_not_null("category_id", "user_id", "ts")).drop(
        "behavior"
    )
    return apply_to_windows(valid_views, ["category_id"], size, function)
