"""DuckDB reference queries for the topic jobs."""

from pulseloom.jobs.sql_parts import (
    READING_TEXT,
    TEMPERATURE_TEXT,
    end_of,
    parse_sensor_records,
)

# Regexes over hex-encoded UTF-8 that match a complete character or the longest truncated prefix.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE}|ED[89].)"
_UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.)"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_3_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_4_BYTE_PREFIX}|{_UTF8_3_BYTE_PREFIX}|.."

_MESSAGES = f"""
    SELECT shard, msg_offset, timezone('UTC', appended_at) AS appended_at,
           array_to_string([
               decode(unhex(if(regexp_full_match(piece, '{_UTF8_VALID_SEQUENCE}'), piece, 'EFBFBD')))
               FOR piece IN regexp_extract_all(hex(msg_value), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}')
           ], '') AS line
    FROM (SELECT DISTINCT * FROM sensor_topic)"""

MESSAGE_TEXTS = f"SELECT shard, msg_offset, line AS msg_text FROM ({_MESSAGES})"

TYPED_MESSAGES = f"SELECT * EXCLUDE (line, f) FROM ({parse_sensor_records(_MESSAGES)})"

WINDOW_AVERAGES = f"""
    SELECT sensor_id, {end_of("ts", 10)} AS window_end, count(*) AS readings,
           avg(temperature) AS avg_temperature
    FROM ({TYPED_MESSAGES}) WHERE ts BETWEEN 0 AND 4102444799 GROUP BY ALL"""

RELAYED_TEXTS = f"""
    SELECT {READING_TEXT} AS msg_text
    FROM ({TYPED_MESSAGES})"""

ONE_SENSOR_TEXTS = f"""
    SELECT concat(sensor_id, ',', {TEMPERATURE_TEXT}) AS msg_text
    FROM ({TYPED_MESSAGES}) WHERE sensor_id = 'sensor_1'"""
