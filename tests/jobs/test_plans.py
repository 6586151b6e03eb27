"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from pulseloom.jobs import ads, logins, orders, sensors, traffic
from pulseloom.jobs.sensors.alerts import detect_sustained_rises
from pulseloom.jobs.sensors.readings import load_valid_readings
from pulseloom.jobs.traffic.items import rank_items
from pulseloom.jobs.traffic.views import filter_page_views
from pulseloom.plans.joins import BROADCAST_SETTING, broadcast_if_small
from pulseloom.session import settings
from pulseloom.sources.access_log import parse_requests
from pulseloom.sources.feeds import parse_mixed_feeds
from pulseloom.sources.parsed import select_valid
from pulseloom.sources.tables import (
    ACCESS_LOG,
    FEED_LINES,
    SENSOR_READINGS,
    USER_BEHAVIOR,
)

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_COMPILED_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_ranking_prunes_columns_and_reduces_before_each_shuffle(
    spark, odd_dir, explain
):
    plan = explain(rank_items(filter_page_views(USER_BEHAVIOR.read(spark, odd_dir))))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert "partial_sum" in plan and plan.count("row_number(), 3, Partial") == 2
    assert "Join" not in plan and "Expand" not in plan


def test_click_cap_applies_partial_limit_before_single_shuffle(spark, odd_dir, explain):
    plan = explain(ads.ad_click_cap(spark, odd_dir), "simple")
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("100, Partial")


def test_lookback_scans_and_shuffles_once(spark, odd_dir, small_segments, explain):
    plan = explain(logins.login_fail_consecutive(spark, odd_dir), "simple")
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(r"hashpartitioning\(user_id#\w+, _segment", plan)


def test_rise_detection_shuffles_rises_once_without_duplicating_reading_columns(
    spark, odd_dir, small_segments, explain
):
    plan = explain(detect_sustained_rises(load_valid_readings(spark, odd_dir)))
    shuffles = re.findall(r"\) Exchange\nInput \[(\d+)\].*\nArguments: (.*)", plan)
    assert sum("next_fall" in keys for _, keys in shuffles) == 1
    # Four reading columns, plus the segment ID and the overlap flag.
    assert (
        max(int(num_columns) for num_columns, keys in shuffles if "_segment" in keys)
        == 6
    )
    assert plan.count(") Sort\n") == len(shuffles)


def test_low_volume_sensors_sort_readings_and_rises_once_each(spark, log, explain):
    source = log(SENSOR_READINGS, [("a", 0, 1.0), ("a", 1, 2.0)])
    plan = explain(detect_sustained_rises(load_valid_readings(spark, source)), "simple")
    assert plan.count("Exchange") == plan.count("Sort [") == 2


@pytest.mark.parametrize(
    "job",
    [
        traffic.user_sessions,
        traffic.view_to_buy_funnel,
        orders.order_pay_matches,
        orders.payment_reconciliation,
        sensors.sensor_running_coldest,
    ],
)
def test_order_dependent_jobs_avoid_python_udfs_and_use_one_broadcast_join(
    spark, odd_dir, small_segments, explain, job
):
    plan = explain(job(spark, odd_dir), "simple")
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]


def test_line_is_split_once_across_validation_checks(spark, odd_dir, explain):
    requests = select_valid(parse_requests(ACCESS_LOG.read(spark, odd_dir)))
    assert explain(requests, "simple").count("split(") == 1


def test_widest_parser_codegen_stays_below_jit_method_size_limit(
    spark, odd_dir, explain
):
    code = explain(parse_mixed_feeds(FEED_LINES.read(spark, odd_dir)), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < MAX_COMPILED_BYTES
    )


@pytest.mark.parametrize(
    "job", [traffic.behavior_order_violations, sensors.sensor_alert_backfill]
)
def test_planning_stored_log_does_not_call_count(
    spark, odd_dir, small_segments, monkeypatch, job
):
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    assert not job(spark, odd_dir).isEmpty()


def test_broadcast_hint_respects_byte_size_threshold(spark, explain):
    def has_broadcast_hint(text: str) -> bool:
        df = broadcast_if_small(spark.sql("SELECT :text AS text", {"text": text}))
        return "strategy=broadcast" in explain(df, "extended")

    with settings(spark, {BROADCAST_SETTING: "100"}):
        assert has_broadcast_hint("short") and not has_broadcast_hint("long" * 30)


@pytest.mark.parametrize(
    "value",
    [
        "sequence(1, id)",
        "array(named_struct('odd.name', repeat('x', id)), NULL)",
        "map('key', array(binary(repeat('x', id))))",
    ],
)
def test_broadcast_size_estimate_includes_nested_values(spark, explain, value):
    def has_broadcast_hint(size: int) -> bool:
        df = broadcast_if_small(
            spark.range(size, size + 1).selectExpr(f"{value} AS `a.b`")
        )
        return "strategy=broadcast" in explain(df, "extended")

    with settings(spark, {BROADCAST_SETTING: "100"}):
        assert has_broadcast_hint(2) and not has_broadcast_hint(100)
