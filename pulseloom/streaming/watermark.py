"""Watermarks on epoch-second timestamps for Spark's built-in stateful operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions import as_column
from pulseloom.functions.time import YEAR_2100, event_time, is_plausible_timestamp

WATERMARK_COLUMN = "clock"


def with_watermark(
    stream_df: DataFrame,
    delay_seconds: int,
    ts: Column | str = "ts",
    end_signal: DataFrame | None = None,
) -> DataFrame:
    """Add `WATERMARK_COLUMN` with a watermark that trails the latest `ts` by `delay_seconds`.

    Rows with implausible timestamps, such as epoch milliseconds, are kept but do not advance the
    watermark. A row in `end_signal` advances it past every possible event time.
    """
    sanitized_ts = F.when(is_plausible_timestamp(ts), as_column(ts)).otherwise(0)
    timestamped_df = stream_df.withColumn(
        WATERMARK_COLUMN, F.timestamp_seconds(sanitized_ts)
    )
    delay_threshold = f"{min(delay_seconds, YEAR_2100)} seconds"
    if end_signal is None:
        return with_state_expiry(
            timestamped_df.withWatermark(WATERMARK_COLUMN, delay_threshold), ts
        )
    sentinel_ts = F.timestamp_seconds(F.lit(3 * YEAR_2100))
    with_sentinel_df = timestamped_df.unionByName(
        end_signal.select(sentinel_ts.alias(WATERMARK_COLUMN)), True
    )
    # `observe` blocks predicate pushdown, which would filter rows before they update the watermark.
    observed_df = with_sentinel_df.withWatermark(
        WATERMARK_COLUMN, delay_threshold
    ).observe(WATERMARK_COLUMN, F.count("*").alias("rows"))
    return with_state_expiry(
        observed_df.where(F.col(WATERMARK_COLUMN) < sentinel_ts), ts
    )


def with_state_expiry(watermarked_df: DataFrame, expiry_ts: Column | str) -> DataFrame:
    """Set `WATERMARK_COLUMN` so Spark evicts a row's state once the watermark passes `expiry_ts`.

    Spark drops rows whose event time equals the watermark, which is common at one-second precision,
    so each timestamp is offset by 500 ms. Values outside 1970 to 2099 are clamped to the nearest
    bound.
    """
    clamped_ts = F.least(F.greatest(expiry_ts, F.lit(0)), F.lit(YEAR_2100))
    return _as_event_time(
        watermarked_df, F.timestamp_millis(clamped_ts * 1000 + 500), WATERMARK_COLUMN
    )


def register_streaming_view(
    stream_df: DataFrame, name: str, delay_seconds: int, end_signal: DataFrame
) -> None:
    """Register `stream_df` as a temporary view with a watermark on `event_time`.

    `event_time` is null for an implausible `ts`. A query that groups by `window(event_time, ...)`
    appends each window as it closes.
    """
    watermarked_df = with_watermark(stream_df, delay_seconds, end_signal=end_signal)
    _as_event_time(
        watermarked_df, event_time("ts"), "event_time"
    ).createOrReplaceTempView(name)


def _as_event_time(
    watermarked_df: DataFrame, timestamp: Column, name: str
) -> DataFrame:
    """Replace `WATERMARK_COLUMN` with `timestamp`, copying its metadata to keep the watermark."""
    event_time_col = timestamp.alias(
        name, metadata=watermarked_df.schema[WATERMARK_COLUMN].metadata
    )
    return watermarked_df.select(
        *watermarked_df.drop(WATERMARK_COLUMN).columns, event_time_col
    )
