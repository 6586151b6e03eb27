"""Data quality reports on the inputs: line rejection reasons and out-of-order events."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.time import HOUR, MINUTE, seconds_between
from pulseloom.operators.lateness import with_row_watermark
from pulseloom.sources.feeds import parse_mixed_feeds
from pulseloom.sources.parsed import select_quarantined
from pulseloom.sources.tables import (
    AD_CLICK_LOG,
    FEED_LINES,
    LOGIN_LOG,
    ORDER_LOG,
    SENSOR_READINGS,
    USER_BEHAVIOR,
    Table,
)

LIVE_LOGS = (AD_CLICK_LOG, LOGIN_LOG, ORDER_LOG, SENSOR_READINGS, USER_BEHAVIOR)
CANDIDATE_WATERMARK_DELAYS = (0, 1, 3, 5, MINUTE, 15 * MINUTE, HOUR)


def feed_rejection_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rejected lines and affected files per feed and reason, and report the first `seq`."""
    bad_lines = select_quarantined(
        parse_mixed_feeds(FEED_LINES.read(spark, input_dir)), "seq", "feed", "file_name"
    )
    return bad_lines.groupBy("feed", "reason").agg(
        F.count("*").alias("bad_lines"),
        F.count_distinct("file_name").alias("files"),
        F.min("seq").alias("first_seq"),
    )


def disorder_tradeoff(
    spark: SparkSession,
    input_dir: str,
    *,
    logs: Sequence[Table] = LIVE_LOGS,
    disorders: Sequence[int] = CANDIDATE_WATERMARK_DELAYS,
) -> DataFrame:
    """For each log and watermark delay, count the rows that a live job could treat as late.

    The delay adds the same latency to every result, so use this report to choose `disorder`.
    """

    def count_late_rows(log: Table) -> DataFrame:
        events = log.read(spark, input_dir).select("seq", "ts").where("ts IS NOT NULL")
        lag = seconds_between("ts", "watermark")
        late_counts = [
            F.struct(
                F.lit(delay).alias("disorder"),
                F.count_if(lag > delay).alias("late_rows"),
            )
            for delay in disorders
        ]
        totals = with_row_watermark(events, disorder=0).agg(
            F.array(*late_counts).alias("outcomes"), F.count("*").alias("total_rows")
        )
        return totals.select(
            F.lit(log.name).alias("log_name"), F.inline("outcomes"), "total_rows"
        )

    return reduce(DataFrame.unionByName, map(count_late_rows, logs)).where(
        "total_rows > 0"
    )
