"""End-to-end tests of jobs and side outputs, using small synthetic inputs and hand-computed results.

Malformed input lines are intentional.
"""

import pytest

from pulseloom.functions.table_functions import TableFunction
from pulseloom.jobs import ads, ingest, logins, orders, sensors, traffic, words
from pulseloom.sinks.runs import read_output
from pulseloom.sources import tables
from tests.support.compare import assert_same_rows, collect_sorted_rows

DAY = 86400

# Sensor ID, event time, temperature and arrival time in microseconds.
READINGS = [
    ("a", 12, 5.0, 1_000_000),
    ("a", 3, 2.0, 2_999_999),
    ("b", 4, 31.0, 3_000_000),
    ("a", 9, 2.0, 3_000_000),
    ("a", 40, 30.0, 20_000_000),
    ("a", 41, None, 20_000_000),
]
RUNNING_MIN = [
    (1, "a", 12, 5.0),
    (2, "a", 12, 2.0),
    (3, "b", 4, 31.0),
    (4, "a", 12, 2.0),
]
RUNNING_MIN += [(5, "a", 12, 2.0)]
RUNNING_COLDEST = [(1, "a", 1, 12, 5.0), (3, "b", 3, 4, 31.0)]
RUNNING_COLDEST += [(seq, "a", 2, 3, 2.0) for seq in (2, 4, 5)]
RUNNING_REDUCE = [
    (1, "a", 12, 5.0),
    (2, "a", 3, 2.0),
    (3, "b", 4, 31.0),
    (4, "a", 9, 2.0),
]
RUNNING_REDUCE += [(5, "a", 40, 2.0)]
COUNT_WINDOWS = [("a", 1, 2.0, 2, 3), ("a", 2, 2.0, 5, 40)]
ARRIVAL_WINDOWS = [
    *[("a", 3, 2, 2.0, 3), ("a", 6, 3, 2.0, 9), ("a", 9, 1, 2.0, 9)],
    *[
        ("a", 21, 1, 30.0, 40),
        ("a", 24, 1, 30.0, 40),
        ("b", 6, 1, 31.0, 4),
        ("b", 9, 1, 31.0, 4),
    ],
]
SENSOR_CASES = {
    sensors.sensor_running_min: ({}, RUNNING_MIN),
    sensors.sensor_running_min_stream: ({}, RUNNING_MIN),
    sensors.sensor_running_coldest: ({}, RUNNING_COLDEST),
    sensors.sensor_running_coldest_stream: ({}, RUNNING_COLDEST),
    sensors.sensor_running_reduce: ({}, RUNNING_REDUCE),
    sensors.sensor_count_windows: ({"size": 2}, COUNT_WINDOWS),
    sensors.sensor_count_windows_stream: ({"size": 2}, COUNT_WINDOWS),
    sensors.sensor_arrival_windows: (
        {"size": 6, "slides": [3]},
        [(3, *window) for window in ARRIVAL_WINDOWS],
    ),
    sensors.sensor_arrival_windows_stream: ({"size": 6}, ARRIVAL_WINDOWS),
    sensors.sensor_tumbling_average_stream: (
        {},
        [("a", 10, 2, 2.0), ("a", 20, 1, 5.0), ("a", 50, 1, 30.0), ("b", 10, 1, 31.0)],
    ),
    sensors.sensor_window_coldest_stream: (
        {},
        [("a", 15, 2, 3, 2.0), ("a", 45, 5, 40, 30.0), ("b", 15, 3, 4, 31.0)],
    ),
    sensors.sensor_sessions_stream: (
        {},
        [("a", 3, 22, 3, 2.0, 9), ("a", 40, 50, 1, 30.0, 40), ("b", 4, 14, 1, 31.0, 4)],
    ),
    sensors.sensor_state_profile: (
        {},
        [("a", 30.0, [2.0, 2.0, 30.0], 0, 4, 2.0), ("b", 31.0, [31.0], 1, 0, 31.0)],
    ),
}


def request(
    url: str, ip: str = "192.0.2.1", time: str = "01/01/1970:00:00:00"
) -> tuple:
    return (f"{ip} - - {time} +0000 GET {url}",)


@pytest.mark.parametrize("job", SENSOR_CASES, ids=lambda job: job.__name__)
def test_sensor_jobs_return_expected_rows(spark, log, job):
    options, expected = SENSOR_CASES[job]
    assert_same_rows(
        job(spark, log(tables.SENSOR_READINGS, READINGS), **options), expected
    )


def test_forecast_matches_linear_fit(spark, log):
    exponential_readings = [("a", ts, 2.0**ts + 1) for ts in range(5)]
    source = log(
        tables.SENSOR_READINGS,
        [*exponential_readings, *[("flat", ts, 1.0) for ts in range(5)]],
    )
    forecasts = sensors.sensor_forecast_model(spark, source, min_pairs=4)
    assert_same_rows(forecasts, [("a", 4, 2.0, 33.0), ("flat", 4, None, None)])


def test_forecast_alerts_only_on_large_residuals(spark, log):
    # 0 is always followed by 1. 1 is followed by 0 nineteen times and by 20 once, for a mean of 1.
    readings = [*[("a", ts, float(ts % 2)) for ts in range(40)], ("a", 40, 20.0)]
    alerts = sensors.sensor_forecast_alerts(
        spark, log(tables.SENSOR_READINGS, readings)
    )
    assert_same_rows(alerts, [(41, "a", 40, 20.0, 1.0)])


def test_user_sessions_and_conversion_funnel(spark, log):
    events = [
        (1, 5, 0, "pv", 0),
        (1, 5, 0, "pv", 1),
        (1, 5, 0, "buy", 900),
        (1, 6, 0, "pv", 2700),
    ]
    source = log(
        tables.USER_BEHAVIOR, [*events, (1, 6, 0, "cart", 4501), (2, 6, 0, "buy", 2701)]
    )
    assert collect_sorted_rows(traffic.user_sessions(spark, source)) == [
        (1, 0, 2700, 4, 3, 1, 2),
        (1, 4501, 4501, 1, 0, 0, 0),
        (2, 2701, 2701, 1, 0, 1, 0),
    ]
    funnel = traffic.view_to_buy_funnel(spark, source)
    assert collect_sorted_rows(funnel) == [(5, 2, 1, 1, 0.5), (6, 1, 0, 0, 0.0)]


def test_cohort_is_day_of_earliest_view_regardless_of_arrival_order(spark, log):
    views = [(1, 2 * DAY), (1, 2 * DAY), (2, 5), (3, DAY), (1, DAY - 1), (None, 0)]
    events = [*[(user, 0, 0, "pv", ts) for user, ts in views], (3, 0, 0, "buy", 0)]
    assert collect_sorted_rows(
        traffic.visitor_retention(spark, log(tables.USER_BEHAVIOR, events))
    ) == [
        (0, 0, 2, 2, 1.0),
        (0, 2, 2, 1, 0.5),
        (DAY, 0, 1, 1, 1.0),
    ]


def test_purchase_is_attributed_to_last_click_under_cap_within_one_day(spark, log):
    log(
        tables.AD_CLICK_LOG,
        [(1, ad, "", "", ts) for ad, ts in [(7, 10), (8, 10), (7, 20)]],
    )
    source = log(
        tables.USER_BEHAVIOR, [(1, None, 0, "buy", ts) for ts in (9, 10, 86409, 86410)]
    )
    assert collect_sorted_rows(ads.ad_purchase_attribution(spark, source, cap=1)) == [
        (1, 1, None, 9, None, None, None),
        (2, 1, None, 10, 2, 8, 10),
        (3, 1, None, 86409, 2, 8, 10),
        (4, 1, None, 86410, None, None, None),
    ]


def test_successful_login_after_three_failures_triggers_takeover_alert(spark, log):
    outcomes = ["fail" if code == "f" else "success" for code in "ffsfffsfffsffffsfff"]
    ip_by_ts = {2: "home", 6: "home", 10: "away"}
    log(
        tables.LOGIN_LOG,
        [(1, ip_by_ts.get(ts, ""), outcome, ts) for ts, outcome in enumerate(outcomes)],
    )
    source = log(
        tables.USER_BEHAVIOR, [(1, 0, 0, "buy", ts) for ts in (5, 6, 6, 10, DAY + 15)]
    )
    assert collect_sorted_rows(logins.login_takeover_alerts(spark, source)) == [
        (7, 1, "home", 6, 3, 3, False, 3),
        (11, 1, "away", 10, 3, 7, True, 1),
        (16, 1, "", 15, 4, 11, None, 0),
    ]


def test_clicks_over_cap_are_excluded_from_ranking_and_flag_user_as_risky(spark, log):
    clicks = [(1, 7, "north", "", 0)] * 5 + [
        (user, 8, "north", "", 0) for user in (2, 3, 4)
    ]
    log(tables.AD_CLICK_LOG, clicks)
    log(tables.LOGIN_LOG, [(5, "", "fail", ts) for ts in (DAY - 1, DAY + 1, DAY + 4)])
    source = log(tables.USER_BEHAVIOR, [(1, 0, 0, "buy", 9), (2, 0, 0, "buy", 9)])
    rankings = ads.province_top_ads(spark, source, cap=2)
    top_ads = [(1, 8, 3), (2, 7, 2)]
    assert collect_sorted_rows(rankings) == [
        ("north", end, *row) for end in range(300, 3601, 300) for row in top_ads
    ]
    daily_risk = logins.user_risk_daily(spark, source, cap=2)
    assert collect_sorted_rows(daily_risk) == [(1, 0, 1, 3, 0, 1), (5, DAY, 0, 0, 1, 0)]


def test_order_exceptions_are_written_to_side_outputs(spark, log, out):
    creates = [(order, "create", "", 0) for order in (1, 2, 3)]
    log(
        tables.ORDER_LOG,
        [*creates, (1, "pay", "a", 5), (2, "pay", "b", 901), (4, "pay", "c", 9)],
    )
    source = log(tables.RECEIPT_LOG, [("a", "", 306), ("b", "", 601), ("c", "", 9)])
    assert collect_sorted_rows(orders.order_settlement_hourly(spark, source)) == [
        (3600, 3, 1, 1, 1, 1)
    ]
    orders.order_status(spark, source, f"{out}/batch")
    assert collect_sorted_rows(
        read_output(spark, f"{out}/batch", "timeouts"), "order_id", "status"
    ) == [
        (2, "paid_late"),
        (3, "unpaid"),
        (4, "pay_without_create"),
    ]
    orders.order_timeouts_stream(spark, source, f"{out}/live")
    timeouts = spark.read.parquet(f"{out}/live/timeouts")
    assert collect_sorted_rows(timeouts, "order_id", "settled_ts") == [
        (2, 900),
        (3, 900),
    ]


def test_malformed_requests_are_quarantined(spark, log, out):
    lines = [request("/"), request("/", time="30/02/2024:00:00:00"), ("cut",), (None,)]
    source = log(tables.ACCESS_LOG, lines)
    expected = [(2, "bad_time"), (3, "missing_fields"), (4, "null_line")]
    for job in (traffic.hot_pages, traffic.site_section_traffic):
        job(spark, source, f"{out}/batch")
        quarantine = read_output(spark, f"{out}/batch", "quarantine")
        assert collect_sorted_rows(quarantine, "seq", "reason") == expected
    traffic.hot_pages_stream(spark, source, f"{out}/live")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{out}/live/quarantine"), "seq", "reason"
        )
        == expected
    )


def test_traffic_rolls_up_the_url_hierarchy(spark, log):
    source = log(
        tables.ACCESS_LOG, [request("/a//b?x/y"), request("/a/"), request("?q", ip="")]
    )
    assert collect_sorted_rows(traffic.site_section_traffic(spark, source)) == [
        (0, "/", 0, 3, 2),
        (0, "/a", 1, 2, 1),
        (0, "/a/b", 2, 1, 1),
    ]


@pytest.mark.parametrize("use_sql", [False, True])
def test_custom_table_function_emits_zero_one_or_many_rows(spark, log, use_sql):
    def extract_query_params(url: str):
        yield from ((name,) for name in url.partition("?")[2].split("&") if name)

    table_function = TableFunction(
        "parameters", "url string", "parameter string", extract_query_params
    )
    source = log(tables.ACCESS_LOG, map(request, ["/", "/?a", "/?a&b"]))
    counts = traffic.site_section_traffic(
        spark, source, function=table_function, use_sql=use_sql
    )
    assert collect_sorted_rows(counts) == [(0, "a", 2, 1), (0, "b", 1, 1)]


def test_ranks_items_from_files_and_quarantines_malformed_lines(spark, inbox, out):
    (inbox / "views.csv").write_text("1,5,0,pv,0\r\n1,6,0,buy,0\n1,x,0,pv,0\n")
    rankings = traffic.rank_items_in_files(spark, str(inbox), out)
    assert collect_sorted_rows(rankings) == [
        (end, 1, 5, 1) for end in range(300, 3601, 300)
    ]
    quarantine = read_output(spark, out, "quarantine")
    assert collect_sorted_rows(quarantine, "line", "reason") == [
        ("1,x,0,pv,0", "bad_item_id")
    ]


def test_exports_and_counts_sensor_readings_and_quarantines_malformed_lines(
    spark, inbox, out
):
    id_with_bom = "\N{ZERO WIDTH NO-BREAK SPACE}sensor_1"
    (inbox / "a.csv").write_text(
        f"{id_with_bom},1,9\nsensor_1,1,2.5\nsensor_10,1,3\nsensor_1,1\n"
    )
    exported = sensors.export_sensor_files(spark, str(inbox), f"{out}/batch")
    counts = sensors.index_reading_counts(spark, str(inbox), f"{out}/live")
    assert collect_sorted_rows(exported) == [("sensor_1", 2.5)]
    assert collect_sorted_rows(counts) == [
        ("sensor_1", 1),
        ("sensor_10", 1),
        (id_with_bom, 1),
    ]
    stream_quarantine = spark.read.parquet(f"{out}/live/quarantine")
    for quarantine in (
        read_output(spark, f"{out}/batch", "quarantine"),
        stream_quarantine,
    ):
        assert collect_sorted_rows(quarantine, "line", "reason") == [
            ("sensor_1,1", "missing_fields")
        ]


def test_running_word_count_resumes_after_restart(spark, log):
    counts = words.word_count_running_stream(
        spark, log(tables.WORD_LINES, [("a b a",), ("a",)])
    )
    assert collect_sorted_rows(counts) == [
        (1, 1, "a", 1),
        (1, 2, "b", 1),
        (1, 3, "a", 2),
        (2, 1, "a", 3),
    ]


def test_rejections_are_counted_by_feed_and_reason(spark, log):
    lines = [("f", "a,1,2"), ("f", "a,1"), ("g", "b"), ("g", "c"), ("g", "a,1,x")]
    source = log(tables.FEED_LINES, [("water", *line) for line in lines])
    assert collect_sorted_rows(ingest.feed_rejection_reasons(spark, source)) == [
        ("water", "bad_height", 1, 1, 5),
        ("water", "missing_fields", 3, 2, 2),
    ]


def test_longer_watermark_delay_reduces_late_rows(spark, log):
    source = log(tables.SENSOR_READINGS, READINGS)
    options = {"logs": [tables.SENSOR_READINGS], "disorders": [0, 3, 9]}
    assert collect_sorted_rows(ingest.disorder_tradeoff(spark, source, **options)) == [
        ("sensor_readings", delay, late_count, 6)
        for delay, late_count in [(0, 3), (3, 2), (9, 0)]
    ]
