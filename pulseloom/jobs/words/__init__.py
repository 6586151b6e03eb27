"""Text file ingestion and word count jobs."""

from pulseloom.jobs.words.counts import (
    live_running_word_count,
    live_word_count,
    word_count,
    word_count_running,
    word_count_running_stream,
    word_count_stream,
)
from pulseloom.jobs.words.folders import follow_text_folder, scan_text_folder

__all__ = [
    "follow_text_folder",
    "live_running_word_count",
    "live_word_count",
    "scan_text_folder",
    "word_count",
    "word_count_running",
    "word_count_running_stream",
    "word_count_stream",
]
