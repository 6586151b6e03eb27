"""DuckDB reference queries for the ad jobs."""

from pulseloom.jobs.sql_parts import end_of, sliding_window_ends, top_three

_CLICKS = f"""
    SELECT *, {end_of("ts", 86400)} AS day_end,
           row_number() OVER (PARTITION BY user_id, ad_id, day_end ORDER BY seq)::INT AS click_no,
           count(*) OVER (PARTITION BY user_id, ad_id, day_end) AS day_clicks
    FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL"""


def _sliding_counts_sql(clicks_sql: str, size: int, slide: int) -> str:
    return f"""
        SELECT *, count(*) AS clicks
        FROM (
            SELECT user_id, ad_id, {sliding_window_ends("ts", size, slide)} AS window_end FROM ({clicks_sql})
        )
        GROUP BY ALL"""


PASSED_CLICKS = (
    f"SELECT * EXCLUDE (day_end, day_clicks) FROM ({_CLICKS}) WHERE click_no <= 100"
)
SLIDING_CLICKS = _sliding_counts_sql(_CLICKS, 600, 5)
SLIDING_PASSED_CLICKS = _sliding_counts_sql(PASSED_CLICKS, 3600, 300)

BLACKLIST = f"""
    SELECT user_id, ad_id, day_end AS blocked_until, seq AS alert_seq, ts AS alert_ts,
           day_clicks - 100 AS dropped_clicks,
           printf('User %d clicked ad %d more than 100 times in one day', user_id, ad_id) AS message
    FROM ({_CLICKS}) WHERE click_no = 101"""

PROVINCE_CLICKS = f"""
    SELECT province, ad_id, {end_of("ts", 600)} AS window_end, count(*) AS clicks
    FROM ad_click_log WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL"""

PROVINCE_TOP_ADS = top_three(
    f"""SELECT province, ad_id, {sliding_window_ends("ts", 3600, 300)} AS window_end
        FROM ({PASSED_CLICKS}) WHERE province IS NOT NULL""",
    "ad_id",
    "clicks",
    groups="province, window_end",
)

CREDITED_PURCHASES = f"""
    SELECT buy.seq AS buy_seq, buy.user_id, item_id, buy.ts AS buy_ts,
           click.seq AS click_seq, ad_id, click.ts AS click_ts
    FROM user_behavior AS buy LEFT JOIN ({PASSED_CLICKS}) AS click
         ON buy.user_id = click.user_id AND buy.ts - click.ts BETWEEN 0 AND 86399
    WHERE behavior = 'buy' AND buy.user_id IS NOT NULL AND buy.ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buy.seq ORDER BY click.ts DESC, click.seq DESC) = 1"""
