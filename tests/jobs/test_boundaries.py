"""Boundary-condition tests using small synthetic inputs and hand-computed expected results."""

import math

import pytest

from pulseloom.jobs import ads, ingest, logins, orders, sensors, traffic, words
from pulseloom.sinks.runs import read_output, read_report
from pulseloom.sources import tables
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.logs import ALL_TABLES


def test_ranking_breaks_ties_by_lowest_item_id(spark, log, out):
    views = [(0, item, 0, "pv", 0) for item in (9, 9, 4, 3, 5, None)] + [
        (0, 1, 0, "PV", None)
    ]
    rankings = traffic.hot_items(spark, log(tables.USER_BEHAVIOR, views), out)
    top_items = [(1, 9, 2), (2, 3, 1), (3, 4, 1)]
    assert collect_sorted_rows(rankings) == [
        (end, *row) for end in range(300, 3601, 300) for row in top_items
    ]
    assert read_report(spark, out) == {"ignored_rows": 1}


def test_report_lists_items_in_rank_order(spark, log):
    source = log(tables.USER_BEHAVIOR, [(0, item, 0, "pv", 0) for item in (9, 9, 4)])
    assert collect_sorted_rows(
        traffic.hot_items_report(spark, source), "window_time", "top_text"
    )[0] == (
        "1970-01-01 00:05:00",
        "HotItemClick(9,2,300000)\nHotItemClick(4,1,300000)",
    )


def test_click_cap_uses_arrival_order_and_resets_at_midnight(spark, log, out):
    clicks = [(1, 1, "", "", 5)] * 100
    clicks += [(2, 1, "", "", 86399 - n) for n in range(102)]
    clicks += [(3, 1, "", "", 86399 + n % 2) for n in range(150)]
    source = log(tables.AD_CLICK_LOG, clicks)
    blacklist = ads.ad_click_blacklist(spark, source).drop("message")
    assert collect_sorted_rows(blacklist) == [(2, 1, 86400, 201, 86299, 2)]
    counts = ads.ad_click_capped_sliding(spark, source, out)
    assert (
        sum(clicks for (clicks,) in collect_sorted_rows(counts, "clicks")) == 12 * 350
    )
    assert collect_sorted_rows(read_output(spark, out, "blacklist"), "alert_seq") == [
        (201,)
    ]


def test_pair_consecutive_and_burst_rules_match_different_login_failures(spark, log):
    attempts = [(1, "", "fail", ts) for ts in (0, 10, 11)]
    attempts += [(2, "", "fail", 0), (2, "", "success", 1), (2, "", "fail", 2)]
    attempts += [(3, "", "fail", ts) for ts in (0, 1, 2)] + [
        (4, "", "fail", ts) for ts in (0, 3)
    ]
    source = log(tables.LOGIN_LOG, attempts)
    pairs = collect_sorted_rows(
        logins.login_fail_pairs(spark, source), "first_seq", "second_seq"
    )
    consecutive = collect_sorted_rows(
        logins.login_fail_consecutive(spark, source), "first_seq", "second_seq"
    )
    bursts = collect_sorted_rows(
        logins.login_fail_bursts(spark, source), "first_seq", "last_seq"
    )
    assert pairs == [(4, 6), (7, 8)]
    assert consecutive == [(2, 3), (7, 8), (8, 9)]
    assert bursts == [(2, 3), (4, 6), (7, 8), (7, 9), (8, 9)]


def test_timeout_is_inclusive_for_order_status_and_exclusive_for_payment_matching(
    spark, log
):
    events = [(delay, "create", "", 0) for delay in (-1, 899, 900, 901, 5)]
    events += [(delay, "pay", "t", delay) for delay in (-1, 899, 900, 901, 6)]
    source = log(tables.ORDER_LOG, events)
    assert dict(
        collect_sorted_rows(orders.order_status(spark, source), "order_id", "status")
    ) == {
        -1: "paid",
        899: "paid",
        900: "paid",
        901: "paid_late",
        5: "unpaid",
        6: "pay_without_create",
    }
    timeouts = orders.order_pay_timeouts(spark, source)
    assert collect_sorted_rows(timeouts, "order_id") == [(-1,), (5,), (900,), (901,)]
    assert collect_sorted_rows(orders.order_pay_matches(spark, source), "order_id") == [
        (899,)
    ]


def test_receipts_match_within_five_minutes_of_payment(spark, log, out):
    log(tables.ORDER_LOG, [(1, "pay", tx_id, 0) for tx_id in ("t", "", None)])
    receipts = [("t", "", ts) for ts in (-301, -300, 300, 301)] + [("", "", 0)]
    source = log(tables.RECEIPT_LOG, receipts)
    pairs = orders.payment_receipt_match(spark, source, out)
    assert collect_sorted_rows(pairs, "receipt_ts") == [(-300,), (300,)]
    assert read_report(spark, out) == {"ignored_order_log": 2, "ignored_receipt_log": 1}
    reconciliation = collect_sorted_rows(
        orders.payment_reconciliation(spark, source), "side", "seq", "status"
    )
    assert [status for _, _, status in reconciliation] == [
        *["multiple", "missing", "missing"],
        *["outside_window", "matched", "matched", "outside_window", "missing"],
    ]


def test_temperature_jump_and_rise_alert_boundaries(spark, log):
    readings_by_sensor = {
        "ten degrees": [(0, 20.0), (1, 10.0)],
        "jump by arrival": [(5, 0.0), (1, 10.5)],
        "silence": [(0, 1.0), (1, 2.0)],
        "plateau": [(0, 1.0), (1, 2.0), (5, 2.0), (30, 2.0)],
        "early fall": [(0, 1.0), (1, 2.0), (10, 1.0)],
        "fall at deadline": [(0, 1.0), (1, 2.0), (11, 1.0)],
        "twice": [(0, 1.0), (1, 2.0), (10, 3.0), (11, 4.0)],
        "same second": [(0, 1.0), (1, 2.0), (1, 1.0), (1, 2.0)],
    }
    readings = [
        (name, *reading)
        for name, rows in readings_by_sensor.items()
        for reading in rows
    ]
    alerts = sensors.sensor_alert_backfill(spark, log(tables.SENSOR_READINGS, readings))
    assert collect_sorted_rows(alerts) == [
        ("jump", 4, "jump by arrival", 1),
        ("rise", 6, "silence", 11),
        ("rise", 8, "plateau", 11),
        ("rise", 15, "fall at deadline", 11),
        ("rise", 18, "twice", 11),
        ("rise", 20, "twice", 21),
        ("rise", 24, "same second", 11),
    ]


def test_window_emits_corrections_within_one_minute_allowed_lateness(spark, log):
    readings = [
        ("a", 5, 9.0),
        ("b", 17, 0.0),
        ("a", 2, 8.0),
        ("b", 18, 0.0),
        ("a", 3, 7.0),
    ]
    readings += [("b", 77, 0.0), ("a", 1, 9.5), ("b", 78, 0.0), ("a", 4, 1.0)]
    source = log(tables.SENSOR_READINGS, readings)
    firings = sensors.sensor_window_firings(spark, source).where("sensor_id = 'a'")
    assert collect_sorted_rows(
        firings, "firing_no", "kind", "min_temperature", "last_ts"
    ) == [
        (1, "on_time", 8.0, 2),
        (2, "correction", 7.0, 3),
        (3, "correction", 7.0, 1),
    ]
    assert collect_sorted_rows(sensors.sensor_late_rows(spark, source)) == [
        (9, "a", 4, 1.0, 15, 75)
    ]


def test_session_gap_is_inclusive(spark, log):
    readings = [("a", 10, 2.0), ("a", 0, 3.0), ("a", 15, math.nan), ("a", 21, 1.0)]
    sessions = sensors.sensor_sessions(spark, log(tables.SENSOR_READINGS, readings))
    assert collect_sorted_rows(sessions) == [
        ("a", 0, 20, 2, 2.0, 0),
        ("a", 21, 31, 1, 1.0, 21),
    ]


def test_word_count_includes_empty_tokens_unless_trailing(spark, log):
    source = log(
        tables.WORD_LINES, [(" a  A \r",), ("",), ("   ",), (None,), ("a\ta",)]
    )
    assert collect_sorted_rows(words.word_count(spark, source)) == [
        ("", 3),
        ("A", 1),
        ("a", 1),
        ("a\ta", 1),
    ]


def test_strict_ingest_rejects_entire_file_with_malformed_line(spark, log, out):
    lines = [
        ("water", "good", "a,1,2"),
        ("water", "bad", "b,1,2"),
        ("water", "bad", "b,1"),
    ]
    source = log(tables.FEED_LINES, [*lines, ("sensor", "bad", "c,1,2")])
    ingest.ingest_delimited_feeds(spark, source, out)
    assert collect_sorted_rows(read_output(spark, out, "water")) == [
        (1, "a", 1, 2),
        (2, "b", 1, 2),
    ]
    quarantine = read_output(spark, out, "quarantine")
    assert collect_sorted_rows(quarantine) == [
        (3, "water", "bad", "b,1", "missing_fields")
    ]
    ingest.ingest_files_strict(spark, source, out)
    assert collect_sorted_rows(read_output(spark, out, "water")) == [(1, "a", 1, 2)]
    assert collect_sorted_rows(read_output(spark, out, "sensor")) == [(4, "c", 1, 2.0)]


def test_every_access_log_line_is_loaded_or_quarantined(spark, odd_dir, out):
    loaded = collect_sorted_rows(ingest.ingest_access_log(spark, odd_dir, out), "seq")
    rejected = collect_sorted_rows(read_output(spark, out, "quarantine"), "seq")
    assert sorted(loaded + rejected) == collect_sorted_rows(
        tables.ACCESS_LOG.read(spark, odd_dir), "seq"
    )


@pytest.mark.parametrize(
    "job",
    [
        sensors.sensor_select_sql,
        sensors.sensor_id_hash,
        sensors.sensor_id_tokens,
        sensors.sensor_moving_average,
        sensors.sensor_tumbling_average,
        traffic.site_section_traffic,
    ],
)
def test_dataframe_api_and_sql_results_match(spark, odd_dir, small_segments, job):
    sql_df = job(spark, odd_dir, use_sql=True)
    api_df = job(spark, odd_dir, use_sql=False)
    assert sql_df.dtypes == api_df.dtypes
    assert_same_rows(sql_df, collect_sorted_rows(api_df))


@pytest.mark.parametrize(
    "job",
    [
        traffic.hot_items_stream,
        traffic.unique_visitors_approx,
        traffic.buy_propensity,
        logins.login_attack_groups,
        orders.order_status_stream,
        sensors.sensor_alert_backfill,
        ingest.ingest_files_strict,
    ],
)
def test_empty_logs_produce_empty_results(spark, log, job):
    for table in ALL_TABLES:
        source = log(table, [])
    assert collect_sorted_rows(job(spark, source)) == []
