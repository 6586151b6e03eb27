"""Per-row watermarks and late event classification.

Spark's built-in watermark advances once per micro-batch, so which rows are late depends on batch
boundaries. A per-row watermark depends only on arrival order, so the results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.time import add_seconds, window_end
from pulseloom.operators.timeline import ARRIVAL_ORDER, Frame, Timeline, max_over
from pulseloom.plans.segments import Sample

ON_TIME = "on_time"
CORRECTION = "correction"
LATE = "late"


def with_row_watermark(
    events_df: DataFrame,
    disorder: int,
    floor: int | None = None,
    event_time: Column | str = "ts",
    sample: Sample | None = None,
) -> DataFrame:
    """Add `watermark`: the maximum `event_time` among earlier arrivals, minus `disorder` seconds.

    Events are range-partitioned by `seq`. Each range is scanned independently, starting from the
    maximum event time of the preceding ranges. `floor` is the watermark carried over from
    previously processed rows. Without it, the first row's watermark is null.
    """
    timeline = Timeline.of(events_df, [], ARRIVAL_ORDER, sample=sample)
    running_max_df = timeline.aggregate(
        watermark=max_over(event_time, Frame.EARLIER)
    ).rows
    return running_max_df.withColumn(
        "watermark", F.greatest(add_seconds("watermark", -disorder), F.lit(floor))
    )


def with_timeliness(
    watermarked_df: DataFrame, window_size: int, allowed_lateness: int
) -> DataFrame:
    """Add the `window_end` of each row's tumbling window, and its `timeliness` for that window.

    A row is `ON_TIME` until the watermark reaches the window's end, a `CORRECTION` for the next
    `allowed_lateness` seconds, and `LATE` after that.
    """
    end = window_end("ts", window_size)
    watermark = F.col("watermark")
    timeliness = (
        F.when(watermark >= add_seconds(end, allowed_lateness), LATE)
        .when(watermark >= end, CORRECTION)
        .otherwise(ON_TIME)
    )
    return watermarked_df.withColumns({"window_end": end, "timeliness": timeliness})
