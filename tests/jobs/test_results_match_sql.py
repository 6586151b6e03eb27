"""Test that each job's output matches its reference SQL query."""

import pytest

from pulseloom.jobs import (
    ads,
    ingest,
    logins,
    orders,
    sensors,
    topics,
    traffic,
    water,
    words,
)
from pulseloom.jobs.ads import sql as ads_sql
from pulseloom.jobs.ingest import sql as ingest_sql
from pulseloom.jobs.logins import sql as logins_sql
from pulseloom.jobs.orders import sql as orders_sql
from pulseloom.jobs.sensors import sql as sensors_sql
from pulseloom.jobs.topics import sql as topics_sql
from pulseloom.jobs.traffic import sql as traffic_sql
from pulseloom.jobs.water import sql as water_sql
from pulseloom.jobs.words import sql as words_sql
from pulseloom.sources import tables
from tests.support.compare import assert_matches_sql
from tests.support.logs import append_log_file
from tests.support.odd_logs import write_edge_case_logs

BATCH_CASES = {
    ads.ad_click_sliding: ads_sql.SLIDING_CLICKS,
    ads.province_ad_aggregate: ads_sql.PROVINCE_CLICKS,
    ads.province_top_ads: ads_sql.PROVINCE_TOP_ADS,
    ads.ad_click_cap: ads_sql.PASSED_CLICKS,
    ads.ad_click_blacklist: ads_sql.BLACKLIST,
    ads.ad_click_capped_sliding: ads_sql.SLIDING_PASSED_CLICKS,
    ads.ad_purchase_attribution: ads_sql.CREDITED_PURCHASES,
    ingest.ingest_access_log: ingest_sql.REQUESTS,
    ingest.ingest_delimited_feeds: ingest_sql.FEED_RECORDS,
    ingest.ingest_files_strict: ingest_sql.FILE_VALIDATION_RESULTS,
    ingest.feed_rejection_reasons: ingest_sql.REJECTION_REASONS,
    ingest.disorder_tradeoff: ingest_sql.LATE_ROWS_BY_WATERMARK_DELAY,
    logins.login_fail_pairs: logins_sql.FAILURE_PAIRS,
    logins.login_fail_bursts: logins_sql.FAILURE_BURSTS,
    logins.login_fail_consecutive: logins_sql.CONSECUTIVE_FAILURES,
    logins.login_watermarks: logins_sql.WATERMARK_TRACE,
    logins.login_attack_groups: logins_sql.ATTACK_GROUPS,
    logins.user_risk_daily: logins_sql.DAILY_RISK,
    logins.login_takeover_alerts: logins_sql.TAKEOVER_ALERTS,
    orders.order_status: orders_sql.ORDER_STATUS,
    orders.order_pay_matches: orders_sql.PAID_CREATES,
    orders.order_pay_timeouts: orders_sql.TIMED_OUT_CREATES,
    orders.payment_receipt_match: orders_sql.RECEIPT_PAIRS,
    orders.payment_reconciliation: orders_sql.RECONCILIATION,
    orders.order_settlement_hourly: orders_sql.HOURLY_SETTLEMENT,
    sensors.sensor_select_sql: sensors_sql.ONE_SENSOR,
    sensors.sensor_health_status: sensors_sql.HEALTH_STATUSES,
    sensors.sensor_branch_union: sensors_sql.UNIONED_BRANCHES,
    sensors.sensor_route_threshold: sensors_sql.ROUTED_READINGS,
    sensors.sensor_id_hash: sensors_sql.ID_HASHES,
    sensors.sensor_id_tokens: sensors_sql.ID_TOKENS,
    sensors.sensor_label_map: sensors_sql.LABELS,
    sensors.sensor_running_min: sensors_sql.RUNNING_MIN,
    sensors.sensor_running_coldest: sensors_sql.RUNNING_COLDEST,
    sensors.sensor_moving_average: sensors_sql.MOVING_AVERAGES,
    sensors.sensor_tumbling_average: sensors_sql.TUMBLING_AVERAGES,
    sensors.sensor_window_coldest: sensors_sql.COLDEST_PER_WINDOW,
    sensors.sensor_arrival_windows: sensors_sql.ARRIVAL_WINDOWS,
    sensors.sensor_sessions: sensors_sql.SESSIONS,
    sensors.sensor_count_windows: sensors_sql.COUNT_WINDOWS,
    sensors.sensor_late_rows: sensors_sql.LATE_READINGS,
    sensors.sensor_window_firings: sensors_sql.WINDOW_FIRINGS,
    sensors.sensor_alert_backfill: sensors_sql.ALL_ALERTS,
    sensors.sensor_text_files: sensors_sql.READING_LINES,
    sensors.sensor_search_append: sensors_sql.READING_DOCUMENTS,
    sensors.sensor_forecast_model: sensors_sql.FORECASTS,
    sensors.sensor_forecast_alerts: sensors_sql.MISSED_FORECASTS,
    topics.topic_read_text: topics_sql.MESSAGE_TEXTS,
    topics.topic_typed_table: topics_sql.TYPED_MESSAGES,
    topics.topic_relay_text: topics_sql.RELAYED_TEXTS,
    topics.topic_filter_csv: topics_sql.ONE_SENSOR_TEXTS,
    topics.topic_window_sql: topics_sql.WINDOW_AVERAGES,
    traffic.page_views_hourly: traffic_sql.HOURLY_VIEWS,
    traffic.unique_visitors_hourly: traffic_sql.HOURLY_VISITORS,
    traffic.behavior_order_violations: traffic_sql.ORDER_VIOLATIONS,
    traffic.hot_items: traffic_sql.TOP_ITEMS,
    traffic.hot_items_report: traffic_sql.TOP_ITEM_REPORTS,
    traffic.hot_pages: traffic_sql.TOP_PAGES,
    traffic.user_sessions: traffic_sql.USER_SESSIONS,
    traffic.view_to_buy_funnel: traffic_sql.ITEM_FUNNEL,
    traffic.category_window_apply: traffic_sql.CATEGORY_HOURS,
    traffic.site_section_traffic: traffic_sql.SECTION_TRAFFIC,
    traffic.visitor_retention: traffic_sql.RETENTION,
    water.water_level_view: water_sql.TIMESTAMPED_LEVELS,
    water.water_pipe_roundtrip: water_sql.GAUGE_TIMES,
    words.word_count: words_sql.WORD_COUNTS,
    words.word_count_running: words_sql.RUNNING_WORD_COUNTS,
}

REPLAY_CASES = {
    ads.ad_click_guard_stream: ads_sql.SLIDING_PASSED_CLICKS,
    ads.ad_click_sliding_stream: ads_sql.SLIDING_CLICKS,
    logins.login_alerts_stream: logins_sql.ALL_ALERTS,
    orders.order_status_stream: orders_sql.ORDER_STATUS,
    orders.order_timeouts_stream: orders_sql.CREATE_OUTCOMES,
    orders.payment_match_stream: orders_sql.UNTYPED_RECEIPT_PAIRS,
    sensors.sensor_running_reduce: sensors_sql.RUNNING_REDUCE,
    sensors.sensor_moving_average_stream: sensors_sql.MOVING_AVERAGES,
    sensors.sensor_window_min: sensors_sql.CORRECTED_MINIMUMS,
    sensors.sensor_jump_alerts: sensors_sql.JUMP_ALERTS,
    sensors.sensor_rise_alerts: sensors_sql.RISE_ALERTS,
    sensors.sensor_state_profile: sensors_sql.PROFILES,
    sensors.sensor_timer_deadlines: sensors_sql.DEADLINES,
    sensors.sensor_table_upsert: sensors_sql.LATEST_TEMPERATURES,
    sensors.sensor_hash_store: sensors_sql.HASH_FIELDS,
    sensors.sensor_running_min_stream: sensors_sql.RUNNING_MIN,
    sensors.sensor_running_coldest_stream: sensors_sql.RUNNING_COLDEST,
    sensors.sensor_tumbling_average_stream: sensors_sql.TUMBLING_AVERAGES,
    sensors.sensor_window_coldest_stream: sensors_sql.COLDEST_PER_WINDOW,
    sensors.sensor_arrival_windows_stream: sensors_sql.SLIDING_ARRIVAL_WINDOWS,
    sensors.sensor_sessions_stream: sensors_sql.SESSIONS,
    sensors.sensor_count_windows_stream: sensors_sql.COUNT_WINDOWS,
    traffic.traffic_hourly_stream: traffic_sql.HOURLY_TRAFFIC,
    traffic.hot_items_stream: traffic_sql.TOP_ITEMS,
    traffic.hot_pages_stream: traffic_sql.TOP_PAGES_IN_OPEN_WINDOWS,
    water.water_count_changelog: water_sql.COUNT_CHANGELOG,
    words.word_count_stream: words_sql.NON_EMPTY_WORD_COUNTS,
    words.word_count_running_stream: words_sql.RUNNING_WORD_COUNTS,
}

# Jobs that must not drop any rows as late, mapped to the maximum delay in their edge-case logs.
FIXED_DISORDERS = {
    ads.ad_click_guard_stream: 1800,
    ads.ad_click_sliding_stream: 1800,
    logins.login_alerts_stream: 100,
    orders.order_timeouts_stream: 12_050,
    orders.payment_match_stream: 12_051,
    sensors.sensor_moving_average_stream: 240,
    sensors.sensor_rise_alerts: 240,
    sensors.sensor_timer_deadlines: 240,
    sensors.sensor_tumbling_average_stream: 240,
    sensors.sensor_sessions_stream: 240,
    traffic.traffic_hourly_stream: 4060,
    traffic.hot_items_stream: 4060,
}


@pytest.fixture(scope="module")
def early_wild_dir(tmp_path_factory) -> str:
    """Write the edge-case logs, preceded by a row with an outlier timestamp in milliseconds."""
    log_dir = tmp_path_factory.mktemp("wild")
    seq = -1000
    ts = 1_709_000_000_000
    append_log_file(log_dir, tables.AD_CLICK_LOG, [(seq, 1, 1, "north", "town", ts)])
    append_log_file(log_dir, tables.LOGIN_LOG, [(seq, 1, "", "fail", ts)])
    append_log_file(log_dir, tables.ORDER_LOG, [(seq, 1, "create", "t1", ts)])
    append_log_file(log_dir, tables.RECEIPT_LOG, [(seq, "t1", "wallet", ts)])
    append_log_file(log_dir, tables.SENSOR_READINGS, [(seq, "sensor_1", ts, 20.0)])
    append_log_file(log_dir, tables.USER_BEHAVIOR, [(seq, 1, 1, 1, "pv", ts)])
    return write_edge_case_logs(log_dir)


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", BATCH_CASES, ids=name_of)
def test_batch_matches_sql_on_typical_logs(spark, data_dir, job):
    log_dir = str(data_dir / "sf0.001")
    assert_matches_sql(job(spark, log_dir), BATCH_CASES[job], log_dir)


@pytest.mark.parametrize("job", BATCH_CASES, ids=name_of)
def test_batch_matches_sql_on_edge_case_logs(spark, odd_dir, small_segments, job):
    assert assert_matches_sql(job(spark, odd_dir), BATCH_CASES[job], odd_dir) > 0


@pytest.mark.parametrize("job", REPLAY_CASES, ids=name_of)
def test_stream_matches_sql_on_edge_case_logs_after_two_restarts(spark, odd_dir, job):
    result = job(spark, odd_dir, min_deliveries=3)
    assert assert_matches_sql(result, REPLAY_CASES[job], odd_dir) > 0


@pytest.mark.parametrize("job", FIXED_DISORDERS, ids=name_of)
def test_leading_millisecond_timestamp_does_not_cause_late_rows(
    spark, early_wild_dir, job
):
    result = job(spark, early_wild_dir, min_deliveries=3, disorder=FIXED_DISORDERS[job])
    assert assert_matches_sql(result, REPLAY_CASES[job], early_wild_dir) > 0


@pytest.mark.parametrize(
    "job", [logins.login_alerts_stream, sensors.sensor_window_min], ids=name_of
)
def test_stream_matches_sql_with_segmented_hot_keys(
    spark, odd_dir, small_segments, job
):
    assert assert_matches_sql(job(spark, odd_dir), REPLAY_CASES[job], odd_dir) > 0
