"""Streaming jobs emit as soon as the watermark allows, never earlier, and evict expired state."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulseloom.jobs import ads, logins, orders, sensors, traffic, water
from pulseloom.jobs.orders.receipts import NUM_SALTS
from pulseloom.sources import tables
from pulseloom.streaming.job import Schedule
from tests.support.compare import collect_sorted_rows
from tests.support.logs import append_log_file


@pytest.fixture
def feed(spark, inbox, out):
    """Append input rows, run a job until it has caught up, and return its cumulative output."""

    def run(job, table, *rows, **job_kwargs) -> list[tuple]:
        return collect_sorted_rows(
            job(spark, append_log_file(inbox, table, rows), out, **job_kwargs)
        )

    return run


def carried(spark, out: str, state_name: str):
    version_dirs = Path(out, "state", "carried").iterdir()
    return spark.read.parquet(
        str(max(version_dirs, key=lambda path: int(path.name)) / state_name)
    )


def count_state_rows(spark, out: str, query_name: str, **options) -> int:
    reader = spark.read.format("statestore").options(**options)
    return reader.load(f"{out}/state/checkpoints/{query_name}").count()


def test_hourly_window_is_emitted_when_next_hour_starts(spark, feed, out):
    job_and_table = traffic.live_hourly_traffic, tables.USER_BEHAVIOR
    assert (
        feed(*job_and_table, (1, 7, 0, 0, "pv", 0), (2, None, 0, 0, "pv", 3599)) == []
    )
    assert feed(*job_and_table, (3, 7, 0, 0, "pv", 3599), (4, 7, 0, 0, "pv", 3600)) == [
        (3600, 3, 1)
    ]
    assert count_state_rows(spark, out, "hourly_traffic", operatorId=1) == 1


def test_ranking_is_emitted_once_and_late_view_counts_in_open_windows(spark, feed, out):
    job_and_table = traffic.live_hot_items, tables.USER_BEHAVIOR
    assert feed(*job_and_table, (1, 0, 5, 0, "pv", 299), (2, 0, 6, 0, "pv", 300)) == [
        (300, 1, 5, 1)
    ]
    rankings = feed(*job_and_table, (3, 0, 4, 0, "pv", 299), (4, 0, 9, 0, "pv", 3600))
    assert [end for end, _, item, _ in rankings if item == 4] == list(
        range(600, 3601, 300)
    )
    assert [end for end, rank, _, _ in rankings if rank == 1] == list(
        range(300, 3601, 300)
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out}/late_rows"), "seq") == [(3,)]
    assert collect_sorted_rows(carried(spark, out, "open_windows"), "item_id") == [
        (6,),
        (9,),
    ]


@pytest.mark.parametrize("deliveries", [1, 2, 8])
@pytest.mark.parametrize(
    "job, options",
    [
        (traffic.hot_items_stream, {}),
        (ads.ad_click_guard_stream, {}),
        (ads.ad_click_sliding_stream, {"size": 3600, "slide": 300}),
    ],
)
def test_sliding_windows_with_zero_watermark_delay_ignore_batch_boundaries(
    spark, inbox, job, options, deliveries
):
    event_times = [11, 10, 10**12, 300, 299, 4000, 5, 900]
    watermarks = [0, 11, 11, 11, 300, 300, 4000, 4000]
    append_log_file(
        inbox,
        tables.USER_BEHAVIOR,
        [(seq, 1, 1, 1, "pv", ts) for seq, ts in enumerate(event_times)],
    )
    append_log_file(
        inbox,
        tables.AD_CLICK_LOG,
        [(seq, 1, 1, "", "", ts) for seq, ts in enumerate(event_times)],
    )
    expected = Counter(
        end
        for ts, watermark in zip(event_times, watermarks)
        for end in range(ts - ts % 300 + 300, ts + 3601, 300)
        if end > watermark
    )
    result_df = job(spark, str(inbox), min_deliveries=deliveries, disorder=0, **options)
    assert collect_sorted_rows(
        result_df, "window_end", result_df.columns[-1]
    ) == sorted(expected.items())


@pytest.mark.parametrize("ts", [1000, 86399], ids=["by day", "across midnight"])
def test_click_burst_one_second_behind_watermark_emits_one_alert(spark, feed, out, ts):
    job_and_table = ads.live_click_guard, tables.AD_CLICK_LOG
    feed(*job_and_table, (0, 9, 9, "", "", ts + 1))
    feed(*job_and_table, *[(seq, 1, 2, "", "", ts) for seq in range(1, 151)])
    assert collect_sorted_rows(spark.read.parquet(f"{out}/blacklist"), "alert_seq") == [
        (101,)
    ]


def test_arrival_windows_handle_timestamps_before_1970_and_after_2100(spark, inbox):
    arrival_times = [-100, -98, 50, 4_200_000_000, 60]
    rows = [
        (seq, "a", 0, 1.0, seconds * 10**6) for seq, seconds in enumerate(arrival_times)
    ]
    input_dir = append_log_file(inbox, tables.SENSOR_READINGS, rows)
    streamed_rows = collect_sorted_rows(
        sensors.sensor_arrival_windows_stream(spark, input_dir)
    )
    assert streamed_rows == collect_sorted_rows(
        sensors.sensor_arrival_windows(spark, input_dir, slides=[3]).drop("slide")
    )
    assert [row[1:3] for row in streamed_rows[:2] + streamed_rows[-1:]] == [
        (-99, 1),
        (-96, 2),
        (4_200_000_015, 1),
    ]


def test_filtered_out_rows_advance_watermark_for_windowed_sql_over_view(feed):
    sql = """SELECT unix_seconds(window.end) AS window_end, avg(height) AS mean FROM water_stream
             WHERE sensor_id = 'a' GROUP BY window(event_time, '10 seconds')"""
    job_and_table = water.water_level_view, tables.WATER_LEVELS
    assert (
        feed(
            *job_and_table, (1, "a", 10**12, 7), (2, "a", 0, 1), (3, "a", 9, 2), sql=sql
        )
        == []
    )
    assert feed(*job_and_table, (4, "a", 9, 6), (5, "b", 10, 0), sql=sql) == [(10, 3.0)]
    final_schedule = Schedule(end_of_input=True)
    assert feed(*job_and_table, (6, "a", 10, 5), sql=sql, schedule=final_schedule) == [
        (10, 3.0),
        (20, 5.0),
    ]


def test_batch_writes_state_only_for_updated_keys(spark, feed, out):
    job_and_table = sensors.live_jump_alerts, tables.SENSOR_READINGS
    feed(*job_and_table, *[(seq, f"s{seq}", 0, 0.0) for seq in range(100_000)])
    for run in (1, 2, 3):
        alerts = feed(*job_and_table, (100_000 + run, "s7", 0, 20.0 * run))
    assert [previous for _, _, previous, _ in alerts] == [0.0, 20.0, 40.0]
    state_files = Path(out, "state").rglob("part-*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in state_files) == 100_003


def test_unpaired_login_failure_survives_idle_batches_and_is_evicted_once_paired(feed):
    def send_failed_logins(*event_times: int) -> list[tuple]:
        later_ts = event_times[-1] + 50
        rows = [
            *[(ts, 7, "", "fail", ts) for ts in event_times],
            (later_ts, 8, "", "success", later_ts),
        ]
        alerts = feed(logins.live_login_alerts, tables.LOGIN_LOG, *rows)
        return [alert[2:4] for alert in alerts if alert[0] == "pair"]

    assert send_failed_logins(100) == send_failed_logins(200) == []
    assert send_failed_logins(300, 301) == [(300, 301)]


def test_click_guard_emits_one_immediate_alert_and_evicts_previous_day(
    spark, feed, out
):
    def send_click(seq: int, ts: int) -> list[tuple]:
        feed(ads.live_click_guard, tables.AD_CLICK_LOG, (seq, 1, 2, "", "", ts), cap=1)
        return collect_sorted_rows(spark.read.parquet(f"{out}/blacklist"), "alert_seq")

    assert send_click(1, 10) == []
    assert (
        send_click(2, 10) == send_click(3, 11) == send_click(4, 86400 + 3300) == [(2,)]
    )
    assert collect_sorted_rows(carried(spark, out, "tallies")) == [(1, 2, 172800, 1)]


def test_login_pair_matches_across_restart_in_event_time_order(spark, feed, out):
    job_and_table = logins.live_login_alerts, tables.LOGIN_LOG
    assert feed(*job_and_table, (1, 7, "", "fail", 100), (2, 7, "", "fail", 102)) == []
    alerts = feed(
        *job_and_table, (3, 7, "", "success", 101), (4, 8, "", "success", 120)
    )
    assert alerts == [("burst2", 7, 1, 2, 100, 102), ("pair", 7, 1, 2, 100, 102)]
    assert collect_sorted_rows(carried(spark, out, "history"), "seq") == [(4,)]


def test_order_times_out_when_other_orders_advance_watermark(spark, feed, out):
    job_and_table = orders.live_payment_deadlines, tables.ORDER_LOG
    assert (
        feed(*job_and_table, (1, 1, "create", "", 0), (2, 2, "create", "", 899)) == []
    )
    assert feed(*job_and_table, (3, 3, "voucher", "", 900)) == [
        (1, 1, 0, "timeout", 900)
    ]
    assert collect_sorted_rows(carried(spark, out, "history"), "order_id") == [
        (2,),
        (3,),
    ]


def test_rise_alert_fires_for_idle_sensor(feed):
    job_and_table = sensors.live_rise_alerts, tables.SENSOR_READINGS
    assert (
        feed(
            *job_and_table,
            (1, "a", 0, 1.0),
            (2, "a", 1, 2.0),
            (3, "a", 2, 2.0),
            (4, "b", 10, 0.0),
        )
        == []
    )
    assert feed(*job_and_table, (5, "b", 11, 0.0)) == [(2, "a", 11)]


def test_deadline_expires_for_idle_sensor(feed):
    job_and_table = sensors.live_sensor_deadlines, tables.SENSOR_READINGS
    assert feed(*job_and_table, (1, "a", 100), (2, "b", 100), (3, "b", 159)) == []
    assert feed(*job_and_table, (4, "c", 160)) == [("a", 160, True), ("b", 160, False)]


def test_receipt_matches_across_restart_and_expired_rows_are_evicted(
    spark, feed, inbox, out
):
    job_and_table = orders.live_receipt_match, tables.RECEIPT_LOG
    append_log_file(inbox, tables.ORDER_LOG, [(1, 7, "pay", "t", 1000)])
    assert feed(*job_and_table) == []
    expected = [(1, 1, "t", 7, 1000, "wallet", 1300)]
    assert (
        feed(*job_and_table, (1, "t", "wallet", 1300), (2, "t", "wallet", 1301))
        == expected
    )
    append_log_file(inbox, tables.ORDER_LOG, [(2, 8, "pay", "u", 9000)])
    assert (
        feed(*job_and_table, (3, "v", "wallet", 9000))
        == feed(*job_and_table, (4, "w", "wallet", 9000))
        == expected
    )
    assert count_state_rows(spark, out, "matches", joinSide="right") == 2 * NUM_SALTS


def test_skewed_transaction_key_is_salted_across_state_partitions(
    spark, feed, inbox, out
):
    append_log_file(
        inbox, tables.ORDER_LOG, [(seq, seq, "pay", "t", 600) for seq in range(200)]
    )
    matches = feed(
        orders.live_receipt_match, tables.RECEIPT_LOG, (1, "t", "", 600), salts=8
    )
    state_df = spark.read.load(
        f"{out}/state/checkpoints/matches", "statestore", joinSide="left"
    )
    assert len(matches) == state_df.count() == 200
    assert state_df.select("partition_id").distinct().count() > 1


def test_end_of_input_waits_for_rate_limited_files(spark, inbox, out):
    for seq in range(4):
        append_log_file(inbox, tables.SENSOR_READINGS, [(seq, "a", seq, float(seq))])
    schedule = Schedule(max_files=1, end_of_input=True)
    averages_df = sensors.live_moving_average(spark, str(inbox), out, schedule=schedule)
    assert collect_sorted_rows(averages_df, "avg_temperature") == [
        (0.0,),
        (0.5,),
        (1.0,),
        (2.0,),
    ]
    assert sorted(path.name for path in Path(out, "state", "carried").iterdir()) == [
        "3",
        "4",
    ]
