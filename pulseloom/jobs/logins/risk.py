"""Build a daily user watchlist from the click, login and behaviour logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import DAY, seconds_between, window_start
from pulseloom.jobs.ads.cap import DAILY_CAP
from pulseloom.jobs.logins.failures import MAX_SPAN, is_failure, build_user_timeline
from pulseloom.jobs.traffic.views import BUY, is_behavior
from pulseloom.sources.tables import AD_CLICK_LOG, LOGIN_LOG, USER_BEHAVIOR, Table

_USER_DAY_KEY = ("user_id", "day_start")
_METRIC_COLUMNS = ("capped_ads", "dropped_clicks", "rapid_failures", "buys")


def user_risk_daily(
    spark: SparkSession,
    input_dir: str,
    *,
    cap: int = DAILY_CAP,
    max_span: int = MAX_SPAN
) -> DataFrame:
    """Compute daily metrics for users who exceeded the click cap or had rapid login failures.

    Returns one row per flagged user and UTC day with `capped_ads`, `dropped_clicks`,
    `rapid_failures` and `buys`. Purchase counts help distinguish customers from attackers. The
    three logs are unioned and aggregated once to avoid joins.
    """

    def read_with_day_start(table: Table) -> DataFrame:
        events = table.read(spark, input_dir).where(all_not_null("user_id", "ts"))
        return events.withColumn("day_start", window_start("ts", DAY))

    ad_click_counts = (
        read_with_day_start(AD_CLICK_LOG)
        .where("ad_id IS NOT NULL")
        .groupBy(*_USER_DAY_KEY, "ad_id")
        .count()
    )
    cap_violations = ad_click_counts.where(F.col("count") > cap).select(
        *_USER_DAY_KEY,
        F.lit(1).alias("capped_ads"),
        (F.col("count") - cap).alias("dropped_clicks")
    )
    failures = (
        build_user_timeline(read_with_day_start(LOGIN_LOG).where(is_failure()))
        .previous(previous_ts="ts")
        .rows
    )
    rapid_failures = failures.where(
        seconds_between("previous_ts", "ts") <= max_span
    ).select(*_USER_DAY_KEY, F.lit(1).alias("rapid_failures"))
    purchases = (
        read_with_day_start(USER_BEHAVIOR)
        .where(is_behavior(BUY))
        .select(*_USER_DAY_KEY, F.lit(1).alias("buys"))
    )
    return (
        cap_violations.unionByName(rapid_failures, allowMissingColumns=True)
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy(*_USER_DAY_KEY)
        .agg(*[F.zeroifnull(F.sum(metric)).alias(metric) for metric in _METRIC_COLUMNS])
        .where("capped_ads > 0 OR rapid_failures > 0")
    )
