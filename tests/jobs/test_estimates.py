"""Test sketch error bounds, and validate models against an exact solution or held-out users."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from pulseloom.jobs import ads, orders, traffic
from pulseloom.jobs.ads.bots import build_click_features
from pulseloom.jobs.ingest.sql import REQUESTS
from pulseloom.jobs.orders.sql import ORDER_STATUS
from pulseloom.operators.scoring import score
from pulseloom.sinks.runs import latest_run, read_output
from pulseloom.sources import tables
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.logs import append_log_file

DAY = 86400


@pytest.fixture(scope="module")
def long_tails(tmp_path_factory) -> str:
    """Write synthetic logs whose per-period cardinality far exceeds what sketches store exactly."""
    log_dir = tmp_path_factory.mktemp("long_tails")
    rng = random.Random(8)
    views = [
        (n, rng.randrange(90_000), 0, 0, "pv", n % 3 * 50_000) for n in range(120_000)
    ]
    urls = (
        ["/one"] * 600
        + ["/half"] * 299
        + ["/"] * 20_000
        + [f"/{n}" for n in range(39_101)]
    )
    rng.shuffle(urls)
    lines = [
        (n, f"ip - - 01/03/2024:00:00:00 +0000 GET {url}") for n, url in enumerate(urls)
    ]
    events = [(n, n, "create", "", 0) for n in range(1, 30_000)]
    events += [
        (-n, n, "pay", "", int(rng.expovariate(1e-4)) - 9) for n in range(1, 30_000)
    ]
    for part in range(3):
        append_log_file(
            log_dir, tables.USER_BEHAVIOR, views[part * 40_000 : (part + 1) * 40_000]
        )
        append_log_file(log_dir, tables.ACCESS_LOG, lines[part::3])
        append_log_file(log_dir, tables.ORDER_LOG, events[part::3])
    return str(log_dir)


@pytest.fixture(params=["odd_dir", "long_tails"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_visitor_estimates_are_within_five_percent(spark, folder, out):
    users_by_period = defaultdict(list)
    sql = "SELECT user_id, ts FROM user_behavior WHERE behavior = 'pv' AND user_id + ts IS NOT NULL"
    for user, ts in collect_sorted_rows(run_sql(sql, folder)):
        for period in [("hour", ts - ts % 3600), ("day", ts - ts % DAY), ("all", 0)]:
            users_by_period[period].append(user)
    estimates = collect_sorted_rows(traffic.unique_visitors_approx(spark, folder, out))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(ids)) for key, ids in users_by_period.items()
    )
    for grain, start, _, visitors in estimates:
        assert visitors == pytest.approx(
            len(set(users_by_period[grain, start])), rel=0.05, abs=2
        )
    sketches = collect_sorted_rows(read_output(spark, out, "hourly_sketches"), "users")
    assert max(len(sketch) for (sketch,) in sketches) < 33_000


def test_frequent_pages_include_all_heavy_hitters_and_exclude_rare_pages(spark, folder):
    counts_by_day = defaultdict(Counter)
    for ts, url in collect_sorted_rows(run_sql(REQUESTS, folder), "ts", "url"):
        counts_by_day[ts - ts % DAY][url] += 1
    reported = collect_sorted_rows(traffic.frequent_pages_approx(spark, folder))
    totals = {day: url_counts.total() for day, url_counts in counts_by_day.items()}
    frequent = {
        (day, url)
        for day in counts_by_day
        for url, n in counts_by_day[day].items()
        if n * 100 >= totals[day]
    }
    assert frequent and frequent <= {row[:2] for row in reported}
    for day, url, requests, day_requests in reported:
        assert day_requests == totals[day] <= 200 * counts_by_day[day][url]
        assert requests == pytest.approx(
            counts_by_day[day][url], abs=0.002 * day_requests
        )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    delays_by_hour = defaultdict(list)
    for create_ts, pay_ts in collect_sorted_rows(
        run_sql(ORDER_STATUS, folder), "create_ts", "pay_ts"
    ):
        if None not in (create_ts, pay_ts):
            delays_by_hour[create_ts - create_ts % 3600 + 3600].append(
                pay_ts - create_ts
            )
    estimates = collect_sorted_rows(orders.pay_delay_percentiles(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        (end, len(values)) for end, values in delays_by_hour.items()
    )
    for end, _, *percentiles in estimates:
        delays = np.array(delays_by_hour[end])
        for quantile, estimate in zip([0.5, 0.9, 0.99], percentiles):
            assert estimate in delays
            assert np.mean(delays < estimate) <= quantile + 0.005
            assert np.mean(delays <= estimate) >= quantile - 0.005


def solve_by_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights minimizing L2-regularized log loss; the last feature is the intercept."""
    penalty = np.diag([0.001] * (features.shape[1] - 1) + [0.0])
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + penalty @ weights
        hessian = features.T * (probs * (1 - probs)) @ features / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


@pytest.mark.parametrize("odd", [False, True], ids=["typical", "odd"])
def test_fitted_and_saved_propensity_models_match_exact_optimum(
    spark, data_dir, odd_dir, out, odd
):
    log_dir = odd_dir if odd else str(data_dir / "sf0.01")
    behavior_counts = defaultdict(Counter)
    sql = (
        "SELECT user_id, ts, behavior FROM user_behavior WHERE user_id + ts IS NOT NULL"
    )
    for user, ts, behavior in collect_sorted_rows(run_sql(sql, log_dir)):
        behavior_counts[user, ts - ts % DAY][behavior] += 1
    user_days = sorted(behavior_counts)
    latest_day = max(day for _, day in behavior_counts)
    labels = [
        None if day == latest_day else behavior_counts[user, day + DAY]["buy"] > 0
        for user, day in user_days
    ]
    counts = [
        [behavior_counts[key][behavior] for behavior in ("pv", "cart", "fav", "buy")]
        for key in user_days
    ]
    features = np.column_stack([np.log1p(counts), np.ones(len(user_days))])
    has_label = np.array([label is not None for label in labels])
    weights = solve_by_newton(
        features[has_label], np.array(labels)[has_label].astype(float)
    )
    expected = pytest.approx(1 / (1 + np.exp(-features @ weights)), abs=1e-5)

    scores = collect_sorted_rows(traffic.buy_propensity(spark, log_dir, out))
    assert [row[:3] for row in scores] == [
        (*key, label) for key, label in zip(user_days, labels)
    ]
    assert [row[3] for row in scores] == expected
    model_dir = latest_run(spark, out) / "model"
    rescored_df = traffic.score_with_saved_model(
        spark, log_dir, model_dir=model_dir.path
    )
    assert [row[2] for row in collect_sorted_rows(rescored_df)] == expected


def test_propensity_is_null_without_positive_labels(spark, inbox):
    source = append_log_file(
        inbox, tables.USER_BEHAVIOR, [(1, 7, 0, 0, "buy", 0), (2, 7, 0, 0, "pv", DAY)]
    )
    scores = traffic.buy_propensity(spark, source)
    assert collect_sorted_rows(scores) == [(7, 0, False, None), (7, DAY, None, None)]


def write_synthetic_clicks(log_dir, seed: int, bot_click_counts: list[int]) -> str:
    """Write clicks and views for 300 humans, plus bots with negative IDs and given click counts."""
    rng, clicks, behavior = (
        random.Random(seed),
        [(None, 1, 0), (1, 1, None)],
        [(None, 0)],
    )
    for user in range(300):
        for _ in range(rng.choice([1, 1, 2, 3, 5, 30])):
            ad, ts = rng.randrange(40), rng.randrange(DAY)
            clicks += [
                (user, ad, ts + offset) for offset in range(rng.choice([1, 1, 2]))
            ]
        behavior += [(user, 0)] * rng.randrange(40)
    for bot, click_count in enumerate(bot_click_counts, 1):
        interval = rng.choice([1, 5, 40])
        clicks += [
            (-bot, 7, n * interval + rng.randint(0, interval))
            for n in range(click_count)
        ]
        behavior += [(-bot, 0)] * rng.randrange(40)
    views = [(n, user, 0, 0, "pv", ts) for n, (user, ts) in enumerate(behavior)]
    append_log_file(log_dir, tables.USER_BEHAVIOR, views)
    rows = [(n, user, ad, "", "", ts) for n, (user, ad, ts) in enumerate(clicks)]
    return append_log_file(log_dir, tables.AD_CLICK_LOG, rows)


def test_model_detects_bots_below_click_cap_in_holdout_data(spark, tmp_path, out):
    training_dir = write_synthetic_clicks(
        tmp_path / "training", 1, [*range(101, 300, 20), 60]
    )
    scores = ads.click_bot_scores(spark, training_dir, out)
    assert collect_sorted_rows(scores.where("is_suspect"), "user_id") == [(-11,)]

    holdout_dir = write_synthetic_clicks(
        tmp_path / "unseen", 2, list(range(40, 100, 3))
    )
    logs = (
        table.read(spark, holdout_dir)
        for table in (tables.AD_CLICK_LOG, tables.USER_BEHAVIOR)
    )
    features = build_click_features(next(logs).dropna(), next(logs))
    model = PipelineModel.load((latest_run(spark, out) / "model").path)
    flagged = score(features, model).where("probability >= 0.5")
    assert collect_sorted_rows(flagged, "user_id") == [(bot,) for bot in range(-20, 0)]
