"""Filters for parser output, which has typed columns and a `reason` that is null for valid lines."""

from pyspark.sql import DataFrame


def select_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records without the `line` and `reason` columns."""
    return parsed_df.where("reason IS NULL").drop("line", "reason")


def select_quarantined(parsed_df: DataFrame, *source_columns: str) -> DataFrame:
    """Return the malformed raw lines with their `source_columns` and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(
        *source_columns, "line", "reason"
    )
