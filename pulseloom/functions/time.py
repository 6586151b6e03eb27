"""Arithmetic on epoch seconds.

Timestamps stay 64-bit integers, so results do not depend on the session time zone, and outliers
such as epoch milliseconds need no special handling. Results that overflow 64 bits are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
YEAR_2100 = 4_102_444_800


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide and round towards negative infinity, so that pre-1970 timestamps also align."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def window_start(ts: Column | str, size: int) -> Column:
    """Return the inclusive start of the epoch-aligned window of `size` seconds containing `ts`."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(size)))


def window_end(ts: Column | str, size: int) -> Column:
    """Return the exclusive end of the window containing `ts` (next UTC midnight if `size=DAY`)."""
    return F.try_add(ts, size - F.pmod(ts, F.lit(size)))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to `ts`."""
    return F.try_add(ts, F.lit(seconds))


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    return F.try_subtract(end_ts, start_ts)


def is_plausible_timestamp(ts: Column | str) -> Column:
    """Check that `ts` falls in the years 1970 to 2099, which rules out epoch milliseconds."""
    return as_column(ts).between(0, YEAR_2100 - 1)


def event_time(ts: Column | str) -> Column:
    """Convert `ts` to a timestamp, or null if it is out of range. The unit is never inferred."""
    return F.when(is_plausible_timestamp(ts), F.timestamp_seconds(ts))


def utc_text(ts: Column | str) -> Column:
    """Format `ts` as `yyyy-MM-dd HH:mm:ss` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", as_column(ts), epoch).cast("string")
