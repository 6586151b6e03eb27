"""Strict numeric parsing and formatting, and NaN-safe comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions import as_column

# Valid number formats. Spark's cast alone would also accept padding, 'NaN', '1d' and '.5'.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def exceeds(value: Column | str, threshold: float) -> Column:
    """Return `value > threshold`, or false if `value` is NaN."""
    return (as_column(value) > threshold) & ~F.isnan(value)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse `text` as an integer; return null if it is malformed or overflows `data_type`."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse `text` as a double; return null if it is malformed or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def decimal_text(value: Column | str) -> Column:
    """Format `value` as the shortest round-trip decimal, with at least one fractional digit.

    Magnitudes below 0.001 or at least 1e7 use scientific notation. For some of those the JVM prints
    extra digits (2e23 as 1.9999999999999998E23), so lower precisions are tried first.
    """
    value = as_column(value)
    default_text = value.cast("string")
    candidates = [
        F.format_string(f"%.{precision}E", value) for precision in (14, 15, 16)
    ]
    lossless = F.coalesce(
        *[F.when(text.try_cast("double") == value, text) for text in candidates]
    )
    trimmed = F.regexp_replace(lossless, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return F.coalesce(F.when(default_text.contains("E"), trimmed), default_text)
