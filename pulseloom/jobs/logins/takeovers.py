"""Detect possible account takeovers: successful logins after repeated failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import DAY, add_seconds
from pulseloom.jobs.logins.failures import is_failure, build_user_timeline
from pulseloom.jobs.traffic.views import filter_purchases
from pulseloom.operators.timeline import Frame, Timeline, total
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import LOGIN_LOG, USER_BEHAVIOR

_MAX_TIMESTAMP = 2**63 - 1


def login_takeover_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_failures: int = 3,
    within: int = DAY,
) -> DataFrame:
    """Alert on successful logins with at least `min_failures` failures since the previous success.

    The `alerts` table has the login's `seq`, `user_id`, `ip` and `ts`, its `failures` count,
    `first_fail_ts` and two risk indicators. `new_ip` is true if the user has no earlier successful
    login from that IP (null if the IP is missing). `buys_after` counts the user's purchases in the
    `within` seconds starting at the login.
    """
    with JobRun(spark, output_dir) as run:
        is_valid_login = all_not_null("user_id", "ts") & F.col("event_type").isin(
            "fail", "success"
        )
        logins = LOGIN_LOG.read(spark, input_dir).where(is_valid_login)
        purchases = filter_purchases(USER_BEHAVIOR.read(spark, input_dir))
        with cached(
            _with_new_ip(_find_successes_after_failures(logins, min_failures), logins)
        ) as alerts:
            run.write("alerts", _with_subsequent_purchases(alerts, purchases, within))
    return run.read("alerts")


def _find_successes_after_failures(logins: DataFrame, min_failures: int) -> DataFrame:
    """Return successful logins that end a streak of at least `min_failures` failures.

    The running count of earlier successes groups each success with the failures leading up to it.
    """
    streaks = build_user_timeline(logins).aggregate(
        streak=total((~is_failure()).cast("int"), Frame.EARLIER)
    )
    streak_stats = streaks.rows.groupBy("user_id", "streak").agg(
        F.max(F.when(~is_failure(), F.struct("seq", "ip", "ts"))).alias("success"),
        F.count_if(is_failure()).alias("failures"),
        F.min("ts").alias("first_fail_ts"),
    )
    return streak_stats.where(
        F.isnotnull("success") & (F.col("failures") >= min_failures)
    ).select(
        "success.seq",
        "user_id",
        "success.ip",
        "success.ts",
        "failures",
        "first_fail_ts",
    )


def _with_new_ip(alerts: DataFrame, logins: DataFrame) -> DataFrame:
    successes_by_user_ip = logins.where(~is_failure()).groupBy("user_id", "ip")
    first_successes = successes_by_user_ip.agg(
        F.min(F.struct("ts", "seq"))["seq"].alias("first_seq")
    ).select("first_seq")
    is_new_ip = F.when(F.col("ip") != "", F.isnotnull("first_seq"))
    joined = alerts.join(first_successes, F.col("seq") == F.col("first_seq"), "left")
    return joined.withColumn("new_ip", is_new_ip).drop("first_seq")


def _with_subsequent_purchases(
    alerts: DataFrame, purchases: DataFrame, within: int
) -> DataFrame:
    """Add `buys_after`, the user's purchase count in the interval `[ts, ts + within)`.

    Computed as the running purchase count at the interval's end minus the count at its start.
    """
    end_ts = F.coalesce(add_seconds("ts", within), F.lit(_MAX_TIMESTAMP))
    boundaries = alerts.withColumn("sign", F.explode(F.lit([-1, 1])))
    boundaries = boundaries.withColumn(
        "at", F.when(F.col("sign") < 0, F.col("ts")).otherwise(end_ts)
    )
    events = boundaries.unionByName(
        purchases.selectExpr("user_id", "ts AS at", "2 AS sign", "seq"), True
    )
    timeline = Timeline.of(events, ["user_id"], ["at", "sign", "seq"])
    is_purchase = F.col("sign") == 2
    boundary_counts = timeline.aggregate(
        buys=total(is_purchase.cast("int"))
    ).rows.where(~is_purchase)
    return boundary_counts.groupBy(*alerts.columns).agg(
        F.sum(F.expr("sign * buys")).alias("buys_after")
    )
