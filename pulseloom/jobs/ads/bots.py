"""Detect users with bot-like click patterns who stay within the daily cap.

Users who exceeded the cap are labelled as bots. A logistic regression model is trained on those
labels, using ratios and averages rather than raw click counts as features, and scores all users.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import DAY, HOUR, MINUTE, seconds_between, window_start
from pulseloom.jobs.ads.cap import USER_AD_KEY, DAILY_CAP, REQUIRED_COLUMNS
from pulseloom.operators.scoring import fit_and_score
from pulseloom.operators.timeline import EVENT_ORDER, Timeline
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import AD_CLICK_LOG, USER_BEHAVIOR

SHORT_GAP_SECONDS = 5 * MINUTE

# Smooth each user's features with this many pseudo-clicks, an hour apart and on different ads, so
# that a single double click does not look like bot activity.
PRIOR_CLICKS = 5
PRIOR_LOG_GAP = math.log(HOUR)

FEATURES = {
    "quick_share": f"quick_gaps / (clicks + {PRIOR_CLICKS})",
    "steady_share": f"steady_gaps / (clicks + {PRIOR_CLICKS})",
    "mean_log_gap": f"(log_gaps + {PRIOR_CLICKS * PRIOR_LOG_GAP}D) / (clicks - 1 + {PRIOR_CLICKS})",
    "repeat_share": f"(clicks - ads) / (clicks + {PRIOR_CLICKS})",
    "ad_share": f"clicks / (clicks + shop_events + {PRIOR_CLICKS})",
}


def build_click_features(
    clicks: DataFrame, behavior: DataFrame, cap: int = DAILY_CAP
) -> DataFrame:
    """Return one row per user who clicked, with `clicks`, `over_cap` and the `FEATURES` columns.

    A gap between a user's clicks is *quick* if it is at most `SHORT_GAP_SECONDS`, and *steady* if
    it is within a factor of two of the previous gap.
    """

    def build_gap_columns(window):
        prev_ts = F.lag("ts").over(window)
        return {
            "gap": seconds_between(prev_ts, "ts"),
            "gap_before": seconds_between(F.lag("ts", 2).over(window), prev_ts),
        }

    with_gaps = (
        Timeline.of(clicks, ["user_id"], EVENT_ORDER)
        .look_back(2, build_gap_columns)
        .rows
    )
    is_steady = F.abs(F.log1p("gap") - F.log1p("gap_before")) <= math.log(2)
    daily_stats = with_gaps.groupBy(*USER_AD_KEY, window_start("ts", DAY)).agg(
        F.count("*").alias("clicks"),
        F.count_if(F.col("gap") <= SHORT_GAP_SECONDS).alias("quick_gaps"),
        F.count_if(is_steady).alias("steady_gaps"),
        F.zeroifnull(F.sum(F.log1p("gap"))).alias("log_gaps"),
    )
    user_stats = daily_stats.groupBy("user_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("clicks", "quick_gaps", "steady_gaps", "log_gaps")
        ],
        F.count_distinct("ad_id").alias("ads"),
        (F.max("clicks") > cap).alias("over_cap"),
    )
    with_event_counts = user_stats.join(
        behavior.groupBy("user_id").count(), "user_id", "left"
    )
    return with_event_counts.withColumn(
        "shop_events", F.zeroifnull("count")
    ).selectExpr(
        "user_id",
        "clicks",
        "over_cap",
        *[f"{sql} AS {name}" for name, sql in FEATURES.items()],
    )


def click_bot_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = DAILY_CAP,
    min_score: float = 0.5,
) -> DataFrame:
    """Score every user who clicked, flag suspected bots within the cap, and save the model.

    Training needs both known bots and other users. If either class is missing, scores are null.
    """
    with JobRun(spark, output_dir) as run:
        clicks = AD_CLICK_LOG.read(spark, input_dir).where(
            all_not_null(*REQUIRED_COLUMNS)
        )
        with cached(
            build_click_features(clicks, USER_BEHAVIOR.read(spark, input_dir), cap)
        ) as users:
            scored = fit_and_score(
                users,
                list(FEATURES),
                "over_cap",
                run.path("model"),
                penalty=0.001,
                balanced=True,
            ).withColumnRenamed("probability", "bot_score")
            is_suspect = ~F.col("over_cap") & (
                F.col("bot_score") >= min_score
            ).eqNullSafe(True)
            run.write("scores", scored.withColumn("is_suspect", is_suspect))
    return run.read("scores")
