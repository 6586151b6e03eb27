"""Sliding windows on a stream.

Spark's built-in windows keep one state entry per key and open window, up to 120 for a single
request. This implementation stores one weighted span of windows per key and slide instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.sliding import SlidingWindows, merge_spans
from pulseloom.streaming.carryover import MicroBatch


def watermark_new_rows(batch: MicroBatch, windows: SlidingWindows) -> DataFrame:
    """Return the new rows with their `watermark`.

    Rows that are too late for at least one window are also written to the late-row output.
    """
    first_window_end = windows.end_of(windows.first_ending_after("ts"))
    batch.set_aside(
        batch.watermarked_rows.where(F.col("watermark") >= first_window_end)
    )
    return batch.watermarked_rows


def emit_closed_spans(
    batch: MicroBatch,
    windows: SlidingWindows,
    new_spans_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return new and carried-over spans, clipped to the windows that this batch closes.

    The portions covering open windows are saved for the next batch.
    """
    spans_df = batch.with_carried("open_windows", new_spans_df)
    if batch.frontier == math.inf:
        return spans_df
    last_closed = max(batch.frontier - windows.size, -(2**63)) // windows.slide
    open_df = spans_df.where(F.col("last") > last_closed).withColumn(
        "first", F.greatest("first", F.lit(last_closed + 1))
    )
    batch.carry("open_windows", merge_spans(open_df, keys))
    closed_df = spans_df.where(F.col("first") <= last_closed)
    return closed_df.withColumn("last", F.least("last", F.lit(last_closed)))
