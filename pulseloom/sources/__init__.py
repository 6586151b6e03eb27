"""Input sources: Parquet logs, text files, raw lines and topics."""
