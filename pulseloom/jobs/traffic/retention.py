"""Visitor retention by daily cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import DAY, floor_div
from pulseloom.jobs.traffic.views import filter_page_views
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import USER_BEHAVIOR


def visitor_retention(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group visitors into cohorts by the day of their first view and compute daily retention.

    The `retention` table has `cohort_start`, `days_since`, `cohort_users`, `active_users` and
    `retention_rate` (active users / cohort users). Views are deduplicated to one row per user and
    day before the shuffle, so a crawler causes no more skew than a daily visitor.
    """
    with JobRun(spark, output_dir) as run:
        views = filter_page_views(USER_BEHAVIOR.read(spark, input_dir)).where(
            all_not_null("user_id", "ts")
        )
        user_days = views.select(
            "user_id", floor_div("ts", DAY).alias("day")
        ).distinct()
        with_cohort = user_days.withColumn(
            "cohort", F.min("day").over(Window.partitionBy("user_id"))
        )
        active_counts = with_cohort.groupBy("cohort", "day").agg(
            F.count("*").alias("active_users")
        )
        # All of a cohort's users are active on its first day, so the maximum is the cohort size.
        cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
        retention = active_counts.select(
            F.try_multiply("cohort", F.lit(DAY)).alias("cohort_start"),
            (F.col("day") - F.col("cohort")).alias("days_since"),
            cohort_size.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_size).alias("retention_rate"),
        )
        run.write("retention", retention)
    return run.read("retention")
