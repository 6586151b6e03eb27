"""Load raw lines into typed tables. Every line is either loaded or quarantined."""

from pulseloom.jobs.ingest.loads import (
    ingest_access_log,
    ingest_delimited_feeds,
    ingest_files_strict,
)
from pulseloom.jobs.ingest.quality import disorder_tradeoff, feed_rejection_reasons

__all__ = [
    "disorder_tradeoff",
    "feed_rejection_reasons",
    "ingest_access_log",
    "ingest_delimited_feeds",
    "ingest_files_strict",
]
