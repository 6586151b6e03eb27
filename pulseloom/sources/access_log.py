"""Parse web server access logs in the format `ip user - dd/MM/yyyy:HH:mm:ss zone method url`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.text import without_carriage_return
from pulseloom.functions.time import DAY, HOUR, MINUTE
from pulseloom.plans.reuse import with_columns_once

# Index of each field in a line's space-separated tokens.
TOKEN_POSITIONS = {"ip": 0, "user_name": 1, "ts": 3, "method": 5, "url": 6}

_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_requests(lines_df: DataFrame) -> DataFrame:
    """Parse the `line` column into the `TOKEN_POSITIONS` fields and add a rejection `reason`.

    Supports batch and streaming DataFrames. A line is valid if it has a valid timestamp and a URL.
    Timestamps are parsed as UTC, regardless of the time zone token.
    """
    split_df = with_columns_once(
        lines_df, _tokens=F.split(without_carriage_return("line"), " ")
    )
    fields = {
        name: F.get("_tokens", position) for name, position in TOKEN_POSITIONS.items()
    }
    parsed_df = with_columns_once(
        split_df, **{**fields, "ts": _parse_epoch_seconds(fields["ts"])}
    )
    reject_reason = F.expr("""
        CASE WHEN line IS NULL THEN 'null_line'
             WHEN url IS NULL THEN 'missing_fields'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN url = '' THEN 'empty_url'
        END""")
    return parsed_df.withColumn("reason", reject_reason).drop("_tokens")


def _parse_epoch_seconds(text: Column) -> Column:
    """Parse `dd/MM/yyyy:HH:mm:ss` by position, ignoring the session time zone and parser policy."""
    date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    days = F.unix_date(date.try_cast("date")).cast("bigint")
    hours, minutes, seconds = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    return F.when(
        text.rlike(_TIME_PATTERN),
        days * DAY + hours * HOUR + minutes * MINUTE + seconds,
    )
