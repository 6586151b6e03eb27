"""Shopper behaviour: sessionization and the view-to-purchase conversion funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import MINUTE
from pulseloom.jobs.traffic.views import BUY, VIEW, is_behavior
from pulseloom.operators.patterns import match_followed_by
from pulseloom.operators.timeline import EVENT_ORDER, Timeline
from pulseloom.operators.windows import with_session_start
from pulseloom.sources.tables import USER_BEHAVIOR


def user_sessions(
    spark: SparkSession, input_dir: str, *, gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each user's events, ending a session after more than `gap` seconds of inactivity.

    Returns one row per session: `user_id`, `first_ts`, `last_ts`, the `events`, `views` and `buys`
    counts, and `viewed_items`, the number of distinct items viewed.
    """
    events = USER_BEHAVIOR.read(spark, input_dir).where(all_not_null("user_id", "ts"))
    viewed_item = F.when(is_behavior(VIEW), F.col("item_id"))
    return (
        with_session_start(events, ["user_id"], gap)
        .groupBy("user_id", F.col("session_start").alias("first_ts"))
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("events"),
            F.count_if(is_behavior(VIEW)).alias("views"),
            F.count_if(is_behavior(BUY)).alias("buys"),
            F.count_distinct(viewed_item).alias("viewed_items"),
        )
    )


def view_to_buy_funnel(
    spark: SparkSession, input_dir: str, *, within: int = 15 * MINUTE
) -> DataFrame:
    """Compute per-item conversion, to distinguish items that sell from items that are only viewed.

    A view converts if the same user buys the item less than `within` seconds later. One purchase
    can convert several views. Returns one row per viewed item: `views`, `converted_views`,
    `converted_users` (a distinct count) and `conversion_rate`.
    """
    funnel_events = USER_BEHAVIOR.read(spark, input_dir).where(
        all_not_null("user_id", "item_id", "ts") & F.col("behavior").isin(VIEW, BUY)
    )
    timeline = Timeline.of(funnel_events, ["user_id", "item_id"], EVENT_ORDER)
    views = match_followed_by(
        timeline, is_behavior(VIEW), is_behavior(BUY), max_span=within - 1
    )
    converted_user = F.when(F.isnotnull("follower"), F.col("user_id"))
    item_counts = views.groupBy("item_id").agg(
        F.count("*").alias("views"),
        F.count("follower").alias("converted_views"),
        F.count_distinct(converted_user).alias("converted_users"),
    )
    return item_counts.withColumn(
        "conversion_rate", F.col("converted_views") / F.col("views")
    )
