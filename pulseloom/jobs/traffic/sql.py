"""DuckDB reference queries for the traffic jobs."""

from pulseloom.jobs.ingest.sql import REQUESTS
from pulseloom.jobs.sql_parts import (
    MAX_PRECEDING_TS,
    end_of,
    floor_to,
    sliding_window_ends,
    top_three,
)

_VIEWS = "SELECT * FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL"


def hourly_traffic_sql(views_sql: str) -> str:
    return f"""
        SELECT {end_of("ts", 3600)} AS window_end, count(*) AS views,
               count(DISTINCT user_id) AS visitors
        FROM ({views_sql}) GROUP BY ALL"""


def top_items_sql(views_sql: str) -> str:
    windowed_sql = f"""
        SELECT item_id, {sliding_window_ends("ts", 3600, 300)} AS window_end
        FROM ({views_sql}) WHERE item_id IS NOT NULL"""
    return top_three(windowed_sql, "item_id", "views")


HOURLY_TRAFFIC = hourly_traffic_sql(_VIEWS)
HOURLY_VIEWS = f"SELECT window_end, views FROM ({HOURLY_TRAFFIC})"
HOURLY_VISITORS = (
    f"SELECT window_end, visitors FROM ({HOURLY_TRAFFIC}) WHERE visitors > 0"
)

ORDER_VIOLATIONS = f"""
    SELECT seq, ts, {MAX_PRECEDING_TS} AS high_ts, high_ts - ts AS seconds_behind,
           {end_of("ts", 3600)} <= high_ts AS hour_closed
    FROM user_behavior WHERE ts IS NOT NULL QUALIFY ts < high_ts"""

TOP_ITEMS = top_items_sql(_VIEWS)

TOP_ITEM_REPORTS = f"""
    SELECT *, 'Most viewed in the hour up to ' || window_time || E' UTC:\\n' || top_text AS report
    FROM (
        SELECT window_end,
               strftime(epoch_ms(window_end * 1000), '%Y-%m-%d %H:%M:%S') AS window_time,
               string_agg(printf('HotItemClick(%d,%d,%d)', item_id, views, window_end * 1000),
                          chr(10) ORDER BY rank) AS top_text
        FROM ({top_items_sql(f"{_VIEWS} AND ts BETWEEN 0 AND 4102444799")}) GROUP BY window_end
    )"""

_REQUEST_WINDOWS = f"""
    SELECT url, watermark, {sliding_window_ends("ts", 600, 5)} AS window_end
    FROM (SELECT *, {MAX_PRECEDING_TS} - 60 AS watermark FROM ({REQUESTS}))"""

TOP_PAGES = top_three(_REQUEST_WINDOWS, "url", "requests")
TOP_PAGES_IN_OPEN_WINDOWS = top_three(
    f"FROM ({_REQUEST_WINDOWS}) WHERE coalesce(window_end > watermark, true)",
    "url",
    "requests",
)

USER_SESSIONS = """
    WITH gaps AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS gap
        FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
        FROM gaps
    )
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
           count(DISTINCT item_id) FILTER (behavior = 'pv') AS viewed_items
    FROM numbered GROUP BY user_id, visit"""

ITEM_FUNNEL = f"""
    SELECT item_id, count(*) AS views, count(*) FILTER (converts) AS converted_views,
           count(DISTINCT user_id) FILTER (converts) AS converted_users,
           converted_views / views AS conversion_rate
    FROM (
        SELECT *, EXISTS (
            FROM user_behavior b
            WHERE b.behavior = 'buy' AND b.user_id = v.user_id AND b.item_id = v.item_id
              AND (b.ts, b.seq) > (v.ts, v.seq) AND b.ts - v.ts < 900
        ) AS converts
        FROM ({_VIEWS}) v WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    )
    GROUP BY item_id"""

CATEGORY_HOURS = f"""
    SELECT category_id, window_start, window_start + 3600 AS window_end, count(*) AS views,
           count(DISTINCT user_id) AS visitors,
           greatest(max(gap), window_start + 3600 - max(ts)) AS longest_gap
    FROM (
        SELECT *, {floor_to("ts", 3600)} AS window_start,
               ts - lag(ts, 1, window_start)
                   OVER (PARTITION BY category_id, window_start ORDER BY ts) AS gap
        FROM ({_VIEWS}) WHERE category_id IS NOT NULL AND user_id IS NOT NULL
    )
    GROUP BY category_id, window_start"""

SECTION_TRAFFIC = f"""
    SELECT {floor_to("ts", 86400)} AS day_start,
           concat('/', array_to_string(pieces[:depth], '/')) AS section, depth::INT AS depth,
           count(*) AS requests, count(DISTINCT ip) AS addresses
    FROM (
        SELECT ts, ip, regexp_extract_all(split_part(url, '?', 1), '[^/]+') AS pieces,
               unnest(range(len(pieces) + 1)) AS depth
        FROM ({REQUESTS})
    )
    GROUP BY ALL"""

RETENTION = f"""
    WITH days AS (
        SELECT user_id, {floor_to("ts", 86400)} AS day_start,
               min(day_start) OVER (PARTITION BY user_id) AS cohort_start
        FROM ({_VIEWS}) WHERE user_id IS NOT NULL
    ), cohorts AS (
        SELECT cohort_start, count(DISTINCT user_id) AS cohort_users FROM days GROUP BY ALL
    )
    SELECT cohort_start, (day_start - cohort_start) // 86400 AS days_since, cohort_users,
           count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention_rate
    FROM days JOIN cohorts USING (cohort_start) GROUP BY cohort_start, day_start, cohort_users"""
