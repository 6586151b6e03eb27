"""DuckDB reference queries for the sensor jobs."""

from pulseloom.jobs.sql_parts import (
    MAX_PRECEDING_TS,
    READING_TEXT,
    TEMPERATURE_TEXT,
    end_of,
    sliding_window_ends,
)

_TIMESTAMPED_READINGS = """
    SELECT seq, sensor_id, ts, temperature, arrived_at FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL"""
_VALID_READINGS = f"{_TIMESTAMPED_READINGS} AND isfinite(temperature)"
_ARRIVAL_ORDER_WINDOW = "WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)"
_EVENT_ORDER_WINDOW = "WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)"
_READING_AGGREGATES = "min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts"

ROUTED_READINGS = f"""
    SELECT seq, sensor_id, ts, temperature,
           if(temperature > 30 AND temperature::VARCHAR NOT LIKE '%nan', 'high', 'low') AS route
    FROM ({_TIMESTAMPED_READINGS}) WHERE temperature IS NOT NULL"""

ONE_SENSOR = f"""
    SELECT seq, sensor_id, temperature FROM ({ROUTED_READINGS}) WHERE sensor_id = 'sensor_1'"""

HEALTH_STATUSES = f"""
    SELECT seq, sensor_id, if(route = 'high', temperature, NULL) AS temperature,
           if(route = 'high', 'warning', 'healthy') AS status
    FROM ({ROUTED_READINGS}) WHERE starts_with(sensor_id, 'sensor_1')"""

UNIONED_BRANCHES = f"""
    SELECT unnest([route, 'all']) AS branch, * EXCLUDE route FROM ({ROUTED_READINGS})"""

ID_HASHES = f"""
    SELECT seq, sensor_id, ts,
           ((h * 23 - 10000 + 2147483648) % 4294967296 - 2147483648)::INT AS id_hash
    FROM (
        SELECT *,
               [unicode(sensor_id[i + 1])::BIGINT FOR i IN range(length(sensor_id))] AS points,
               flatten([
                   if(p < 65536, [p], [55232 + p // 1024, 56320 + p % 1024]) FOR p IN points
               ]) AS units,
               list_reduce(units, lambda h, u: (31 * h + u) % 4294967296, 0::BIGINT) AS h
        FROM ({_TIMESTAMPED_READINGS})
    )"""

ID_TOKENS = f"""
    SELECT *, length(word)::INT AS word_length
    FROM (
        SELECT seq, sensor_id, ts, generate_subscripts(words, 1)::INT AS token_no,
               unnest(words) AS word
        FROM (SELECT *, string_split(rtrim(sensor_id, '_'), '_') AS words FROM ({_TIMESTAMPED_READINGS}))
        WHERE NOT regexp_full_match(sensor_id, '_+')
    )"""

LABELS = "SELECT seq, sensor_id || 'temperature' AS label FROM sensor_readings"

RUNNING_MIN = f"""
    SELECT seq, sensor_id, first(ts) OVER w AS first_ts, min(temperature) OVER w AS min_temperature
    FROM ({_VALID_READINGS}) {_ARRIVAL_ORDER_WINDOW}"""

RUNNING_REDUCE = f"""
    SELECT seq, sensor_id, ts AS last_ts, min(temperature) OVER w AS min_temperature
    FROM ({_VALID_READINGS}) {_ARRIVAL_ORDER_WINDOW}"""

_COLDEST = "min(struct_pack(temperature, seq, ts))"

RUNNING_COLDEST = f"""
    SELECT seq, sensor_id, c.seq AS coldest_seq, c.ts AS coldest_ts,
           c.temperature AS min_temperature
    FROM (SELECT *, {_COLDEST} OVER w AS c FROM ({_VALID_READINGS}) {_ARRIVAL_ORDER_WINDOW})"""

MOVING_AVERAGES = f"""
    SELECT seq, sensor_id, ts, count(*) OVER w AS readings,
           avg(temperature) OVER w AS avg_temperature
    FROM ({_VALID_READINGS}) WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS 2 PRECEDING)"""

TUMBLING_AVERAGES = f"""
    SELECT sensor_id, {end_of("ts", 10)} AS window_end, count(*) AS readings,
           avg(temperature) AS avg_temperature
    FROM ({_VALID_READINGS}) GROUP BY ALL"""

COLDEST_PER_WINDOW = f"""
    SELECT sensor_id, {end_of("ts", 15)} AS window_end, seq, ts, temperature FROM ({_VALID_READINGS})
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_end ORDER BY temperature, seq) = 1"""

ARRIVAL_WINDOWS = f"""
    WITH arrivals AS (SELECT *, floor(epoch(arrived_at))::BIGINT AS arrival FROM ({_VALID_READINGS}))
    SELECT slide, sensor_id, window_end, count(*) AS readings, {_READING_AGGREGATES}
    FROM (
        SELECT *, 15 AS slide, {end_of("arrival", 15)} AS window_end FROM arrivals
        UNION ALL SELECT *, 3, {sliding_window_ends("arrival", 15, 3)} FROM arrivals
    )
    GROUP BY ALL"""

SLIDING_ARRIVAL_WINDOWS = (
    f"SELECT * EXCLUDE slide FROM ({ARRIVAL_WINDOWS}) WHERE slide = 3"
)

SESSIONS = f"""
    WITH gaps AS (SELECT *, ts - lag(ts) OVER w AS gap FROM ({_VALID_READINGS}) {_EVENT_ORDER_WINDOW})
    SELECT sensor_id, min(ts) AS session_start, max(ts) + 10 AS session_end, count(*) AS readings,
           {_READING_AGGREGATES}
    FROM (SELECT *, count(*) FILTER (gap > 10) OVER w AS run FROM gaps {_EVENT_ORDER_WINDOW})
    GROUP BY sensor_id, run"""

COUNT_WINDOWS = f"""
    SELECT sensor_id, window_no, min(temperature) AS min_temperature, max(seq) AS last_seq,
           arg_max(ts, seq) AS last_ts
    FROM (SELECT *, (row_number() OVER w + 9) // 10 AS window_no FROM ({_VALID_READINGS}) {_ARRIVAL_ORDER_WINDOW})
    GROUP BY ALL HAVING count(*) = 10"""

_READINGS_WITH_LATENESS = f"""
    SELECT seq, sensor_id, ts, temperature, {end_of("ts", 15)} AS window_end,
           {MAX_PRECEDING_TS} - 3 AS watermark,
           CASE WHEN watermark >= window_end + 60 THEN 'late'
                WHEN watermark >= window_end THEN 'correction'
                ELSE 'on_time' END AS kind
    FROM ({_VALID_READINGS})"""

LATE_READINGS = (
    f"SELECT * EXCLUDE kind FROM ({_READINGS_WITH_LATENESS}) WHERE kind = 'late'"
)

CORRECTED_MINIMUMS = f"""
    SELECT sensor_id, window_end, {_READING_AGGREGATES} FROM ({_READINGS_WITH_LATENESS}) WHERE kind != 'late' GROUP BY ALL"""

WINDOW_FIRINGS = f"""
    SELECT sensor_id, window_end,
           row_number() OVER (PARTITION BY sensor_id, window_end ORDER BY seq) AS firing_no,
           kind, min_temperature, ts AS last_ts
    FROM (
        SELECT *, min(temperature) OVER w AS min_temperature FROM ({_READINGS_WITH_LATENESS}) WHERE kind != 'late'
        WINDOW w AS (PARTITION BY sensor_id, window_end ORDER BY seq)
        QUALIFY lead(kind) OVER w IS DISTINCT FROM 'on_time'
    )"""

_JUMPS = f"""
    SELECT seq, sensor_id, lag(temperature) OVER w AS previous_temperature, temperature, ts
    FROM ({_VALID_READINGS}) {_ARRIVAL_ORDER_WINDOW} QUALIFY abs(temperature - previous_temperature) > 10"""

JUMP_ALERTS = f"SELECT * EXCLUDE ts FROM ({_JUMPS})"

# Recursively finds successive alert deadlines within each run of non-decreasing temperatures.
RISE_ALERTS = f"""
    WITH RECURSIVE steps AS (
        SELECT *, lag(temperature) OVER w AS base FROM ({_VALID_READINGS}) {_EVENT_ORDER_WINDOW}
    ), runs AS (
        SELECT *, count(*) FILTER (temperature < base) OVER w AS run FROM steps {_EVENT_ORDER_WINDOW}
    ), rises AS (
        SELECT sensor_id, run, struct_pack(ts, seq) AS rise FROM runs WHERE temperature > base
    ), deadlines AS (
        SELECT sensor_id, run, min(rise) AS rise FROM rises GROUP BY sensor_id, run
        UNION ALL
        SELECT sensor_id, run, min(r.rise) FROM deadlines d JOIN rises r USING (sensor_id, run)
        WHERE r.rise.ts >= d.rise.ts + 10 GROUP BY sensor_id, run
    )
    SELECT rise.seq AS rise_seq, sensor_id, rise.ts + 10 AS alert_ts FROM deadlines d
    WHERE NOT EXISTS (
        FROM runs f WHERE f.sensor_id = d.sensor_id AND f.run = d.run + 1 AND f.ts < d.rise.ts + 10
    )"""

ALL_ALERTS = f"""
    SELECT 'jump' AS kind, seq, sensor_id, ts AS alert_ts FROM ({_JUMPS})
    UNION ALL SELECT 'rise', * FROM ({RISE_ALERTS})"""

_LAGGED_READINGS = f"SELECT *, lag(temperature) OVER w AS x FROM ({_VALID_READINGS}) {_EVENT_ORDER_WINDOW}"

_LINEAR_MODELS = f"""
    SELECT sensor_id, count(x) AS pairs,
           if(pairs >= 30 AND count(DISTINCT x) > 1, regr_slope(temperature, x), NULL) AS slope,
           regr_intercept(temperature, x) AS intercept, arg_max(temperature, (ts, seq)) AS latest
    FROM ({_LAGGED_READINGS}) GROUP BY sensor_id"""

FORECASTS = f"""
    SELECT sensor_id, pairs, slope, intercept + slope * latest AS next_temperature
    FROM ({_LINEAR_MODELS})"""

MISSED_FORECASTS = f"""
    SELECT seq, sensor_id, ts, temperature, intercept + slope * x AS expected_temperature
    FROM ({_LAGGED_READINGS}) JOIN ({_LINEAR_MODELS}) USING (sensor_id)
    QUALIFY abs(temperature - expected_temperature) > greatest(
        1, 4 * sqrt(avg((temperature - expected_temperature) ** 2) OVER (PARTITION BY sensor_id))
    )"""

PROFILES = f"""
    SELECT sensor_id, arg_max(temperature, seq) AS last_temperature,
           list_reverse(arg_max(temperature, seq, 3)) AS recent_temperatures,
           count(*) FILTER (temperature > 30) AS high_readings,
           count(*) FILTER (temperature <= 30) AS low_readings, min(temperature) AS min_temperature
    FROM ({_VALID_READINGS}) GROUP BY ALL"""

DEADLINES = f"""
    SELECT sensor_id, ts + 60 AS deadline,
           coalesce(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) >= deadline, true) AS silent
    FROM (SELECT DISTINCT sensor_id, ts FROM ({_TIMESTAMPED_READINGS}))"""

READING_LINES = rf"""
    SELECT {READING_TEXT} AS line
    FROM ({_VALID_READINGS}) WHERE NOT regexp_matches(sensor_id, '[\r\n]')"""

LATEST_TEMPERATURES = (
    f"SELECT sensor_id, last_temperature AS temperature FROM ({PROFILES})"
)

HASH_FIELDS = f"""
    SELECT 'sensor_temp' AS hash_name, sensor_id AS field_name, {TEMPERATURE_TEXT} AS field_value
    FROM ({LATEST_TEMPERATURES})"""

READING_DOCUMENTS = f"""
    SELECT 'sensor' AS index_name, sensor_id AS id, {TEMPERATURE_TEXT} AS temperature,
           ts::VARCHAR AS ts
    FROM ({_VALID_READINGS})"""
