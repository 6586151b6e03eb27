"""Jobs that consume, parse and republish sensor readings from a topic."""

from pulseloom.jobs.topics.readings import (
    live_window_sql,
    topic_filter_csv,
    topic_read_text,
    topic_relay_text,
    topic_typed_table,
    topic_window_sql,
)

__all__ = [
    "live_window_sql",
    "topic_filter_csv",
    "topic_read_text",
    "topic_relay_text",
    "topic_typed_table",
    "topic_window_sql",
]
