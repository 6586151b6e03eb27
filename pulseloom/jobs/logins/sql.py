"""DuckDB SQL reference queries for the login jobs."""

from pulseloom.jobs.sql_parts import MAX_PRECEDING_TS, floor_to

_LOGINS = "SELECT * FROM login_log WHERE user_id IS NOT NULL AND ts IS NOT NULL"
_FAILURES = f"{_LOGINS} AND event_type = 'fail'"


def _sequence_matches_sql(source_sql: str, offset: int, condition: str = "true") -> str:
    """Build SQL pairing each row with the user's row `offset` rows later, if within two seconds."""
    return f"""
        SELECT user_id, seq AS first_seq, lead(seq, {offset}) OVER w AS last_seq,
               ts AS first_ts, lead(ts, {offset}) OVER w AS last_ts
        FROM ({source_sql}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
        QUALIFY last_ts - first_ts <= 2 AND {condition}"""


_PAIRS = _sequence_matches_sql(_FAILURES, 1, "row_number() OVER w % 2 = 1")
_CONSECUTIVE = _sequence_matches_sql(
    _LOGINS, 1, "event_type = 'fail' AND lead(event_type) OVER w = 'fail'"
)
_PAIR_COLUMNS = (
    "user_id, first_seq, last_seq AS second_seq, first_ts, last_ts AS second_ts"
)

FAILURE_PAIRS = f"SELECT {_PAIR_COLUMNS} FROM ({_PAIRS})"
CONSECUTIVE_FAILURES = f"SELECT {_PAIR_COLUMNS} FROM ({_CONSECUTIVE})"

FAILURE_BURSTS = f"""
    SELECT user_id, 2 AS failures, * EXCLUDE user_id FROM ({_sequence_matches_sql(_FAILURES, 1)})
    UNION ALL SELECT user_id, 3, * EXCLUDE user_id FROM ({_sequence_matches_sql(_FAILURES, 2)})"""

ALL_ALERTS = f"""
    SELECT 'pair' AS rule_name, * FROM ({_PAIRS})
    UNION ALL SELECT 'burst' || failures, * EXCLUDE failures FROM ({FAILURE_BURSTS})
    UNION ALL SELECT 'consecutive', * FROM ({_CONSECUTIVE})"""

WATERMARK_TRACE = f"""
    SELECT seq, ts, {MAX_PRECEDING_TS} - 5 AS watermark, coalesce(ts <= watermark, false) AS is_late
    FROM login_log WHERE ts IS NOT NULL"""

ATTACK_GROUPS = """
    WITH RECURSIVE failures AS (
        FROM login_log WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip != ''
    ), links AS (
        SELECT DISTINCT a.user_id, b.user_id AS other FROM failures a JOIN failures b USING (ip)
    ), labels (user_id, group_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM failures
        UNION ALL
        SELECT links.other, min(labels.group_id)
        FROM labels JOIN links USING (user_id)
        JOIN recurring.labels known ON known.user_id = links.other
        WHERE labels.group_id < known.group_id GROUP BY links.other
    ), campaigns AS (
        SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT ip) AS group_ips,
               count(*) AS group_failures
        FROM failures JOIN labels USING (user_id) GROUP BY group_id
    )
    SELECT user_id, campaigns.* FROM labels JOIN campaigns USING (group_id)"""

_DAY_START = f"{floor_to('ts', 86400)} AS day_start"

DAILY_RISK = f"""
    WITH breaches AS (
        SELECT user_id, day_start, count(*) AS ads, sum(clicks - 100)::BIGINT AS dropped
        FROM (
            SELECT user_id, ad_id, {_DAY_START}, count(*) AS clicks FROM ad_click_log
            WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
        )
        WHERE clicks > 100 GROUP BY ALL
    ), rapid AS (
        SELECT user_id, {_DAY_START}, count(*) AS failures
        FROM (SELECT user_id, last_ts AS ts FROM ({_sequence_matches_sql(_FAILURES, 1)})) GROUP BY ALL
    ), purchases AS (
        SELECT user_id, {_DAY_START}, count(*) AS bought FROM user_behavior
        WHERE behavior = 'buy' GROUP BY ALL
    )
    SELECT user_id, day_start, coalesce(ads, 0) AS capped_ads,
           coalesce(dropped, 0) AS dropped_clicks,
           coalesce(failures, 0) AS rapid_failures, coalesce(bought, 0) AS buys
    FROM breaches FULL JOIN rapid USING (user_id, day_start)
    LEFT JOIN purchases USING (user_id, day_start)"""

TAKEOVER_ALERTS = f"""
    WITH successes AS ({_LOGINS} AND event_type = 'success'), leading_up AS (
        SELECT failure.ts AS fail_ts, arg_min(success.seq, [success.ts, success.seq]) AS seq
        FROM ({_FAILURES}) AS failure JOIN successes AS success USING (user_id)
        WHERE [failure.ts, failure.seq] < [success.ts, success.seq]
        GROUP BY failure.seq, failure.ts
    ), streaks AS (
        SELECT seq, count(*) AS failures, min(fail_ts) AS first_fail_ts FROM leading_up GROUP BY ALL
    )
    SELECT seq, user_id, ip, ts, failures, first_fail_ts,
           if(ip != '', NOT EXISTS (
               FROM successes
               WHERE user_id = own.user_id AND ip = own.ip AND [ts, seq] < [own.ts, own.seq]
           ), NULL) AS new_ip,
           (SELECT count(*) FROM user_behavior
            WHERE behavior = 'buy' AND user_id = own.user_id AND ts - own.ts BETWEEN 0 AND 86399
           ) AS buys_after
    FROM successes AS own JOIN streaks USING (seq) WHERE failures >= 3"""
