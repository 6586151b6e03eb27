"""DuckDB SQL reference queries for the ingest jobs."""

from pulseloom.jobs.sql_parts import (
    MAX_PRECEDING_TS,
    parse_finite_double,
    parse_integer,
    split_fields,
    strip_trailing_cr,
)

_TIME_FORMAT = "'%d/%m/%Y:%H:%M:%S'"

REQUESTS = f"""
    SELECT seq, t[1] AS ip, t[2] AS user_name, epoch(moment)::BIGINT AS ts,
           t[6] AS method, t[7] AS url
    FROM (
        SELECT seq, string_split({strip_trailing_cr("line")}, ' ') AS t,
               try_strptime(t[4], {_TIME_FORMAT}) AS moment
        FROM access_log
    )
    WHERE strftime(moment, {_TIME_FORMAT}) = t[4] AND year(moment) > 0 AND t[7] != ''"""

_TS_FIELD = """CASE WHEN feed IN ('behavior', 'ad_click') THEN f[5]
                    WHEN feed IN ('login', 'order') THEN f[4]
                    WHEN feed = 'receipt' THEN f[3]
                    WHEN feed IN ('sensor', 'water') THEN f[2] END"""

_VALIDATED_LINES = f"""
    SELECT seq, feed, {parse_integer(_TS_FIELD)} AS ts,
           if(feed IN ('behavior', 'ad_click', 'login'), {parse_integer("f[1]")}, NULL) AS user_id,
           if(feed = 'behavior', {parse_integer("f[2]")}, NULL) AS item_id,
           if(feed = 'behavior', {parse_integer("f[3]")}, NULL) AS category_id,
           if(feed = 'behavior', f[4], NULL) AS behavior,
           if(feed = 'ad_click', {parse_integer("f[2]")}, NULL) AS ad_id,
           if(feed = 'ad_click', f[3], NULL) AS province,
           if(feed = 'ad_click', f[4], NULL) AS city,
           if(feed = 'login', f[2], NULL) AS ip,
           CASE feed WHEN 'login' THEN f[3] WHEN 'order' THEN f[2] END AS event_type,
           if(feed = 'order', {parse_integer("f[1]")}, NULL) AS order_id,
           CASE feed WHEN 'order' THEN f[3] WHEN 'receipt' THEN f[1] END AS tx_id,
           if(feed = 'receipt', f[2], NULL) AS pay_channel,
           if(feed IN ('sensor', 'water'), f[1], NULL) AS sensor_id,
           if(feed = 'sensor', {parse_finite_double("f[3]")}, NULL) AS temperature,
           if(feed = 'water', {parse_integer("f[3]", "INT")}, NULL) AS height,
           file_name, f,
           ts IS NOT NULL AND CASE feed
               WHEN 'behavior' THEN user_id IS NOT NULL AND item_id IS NOT NULL
                                    AND category_id IS NOT NULL
               WHEN 'ad_click' THEN user_id IS NOT NULL AND ad_id IS NOT NULL
               WHEN 'login' THEN user_id IS NOT NULL
               WHEN 'order' THEN order_id IS NOT NULL
               WHEN 'sensor' THEN temperature IS NOT NULL
               WHEN 'water' THEN height IS NOT NULL
               ELSE true
           END AS is_valid
    FROM ({split_fields("FROM feed_lines")})"""

FEED_RECORDS = f"SELECT * EXCLUDE (file_name, f, is_valid) FROM ({_VALIDATED_LINES}) WHERE is_valid"

FILE_VALIDATION_RESULTS = f"""
    SELECT feed, file_name, count(*) AS total_lines, count(*) FILTER (NOT is_valid) AS bad_lines,
           min(seq) FILTER (NOT is_valid) AS first_bad_seq, bool_and(is_valid) AS accepted
    FROM ({_VALIDATED_LINES}) GROUP BY ALL"""

REJECTION_REASONS = f"""
    SELECT feed,
           CASE WHEN width IS NULL THEN 'unknown_feed'
                WHEN f IS NULL THEN 'null_line'
                WHEN len(f) < width THEN 'missing_fields'
                WHEN ts IS NULL THEN 'bad_ts'
                WHEN feed IN ('behavior', 'ad_click', 'login') AND user_id IS NULL
                    THEN 'bad_user_id'
                WHEN feed = 'behavior' THEN if(item_id IS NULL, 'bad_item_id', 'bad_category_id')
                WHEN feed = 'ad_click' THEN 'bad_ad_id'
                WHEN feed = 'order' THEN 'bad_order_id'
                WHEN feed = 'sensor' THEN 'bad_temperature'
                ELSE 'bad_height' END AS reason,
           count(*) AS bad_lines, count(DISTINCT file_name) AS files, min(seq) AS first_seq
    FROM (
        SELECT *, CASE WHEN feed IN ('behavior', 'ad_click') THEN 5
                       WHEN feed IN ('login', 'order') THEN 4
                       WHEN feed IN ('receipt', 'sensor', 'water') THEN 3 END AS width
        FROM ({_VALIDATED_LINES}) WHERE NOT is_valid
    )
    GROUP BY ALL"""

_SECONDS_BEHIND = " UNION ALL ".join(
    f"SELECT '{log}' AS log_name, {MAX_PRECEDING_TS} - ts AS behind FROM {log} WHERE ts IS NOT NULL"
    for log in (
        "ad_click_log",
        "login_log",
        "order_log",
        "sensor_readings",
        "user_behavior",
    )
)

LATE_ROWS_BY_WATERMARK_DELAY = f"""
    SELECT log_name, disorder, count(*) FILTER (behind > disorder) AS late_rows,
           count(*) AS total_rows
    FROM (SELECT *, unnest([0, 1, 3, 5, 60, 900, 3600]) AS disorder FROM ({_SECONDS_BEHIND}))
    GROUP BY ALL"""
