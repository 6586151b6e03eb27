"""Last-click attribution of purchases to ad clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.time import DAY, seconds_between
from pulseloom.jobs.ads.cap import DAILY_CAP, filter_clicks_within_cap
from pulseloom.jobs.traffic.views import filter_purchases
from pulseloom.operators.timeline import Timeline, max_over
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import AD_CLICK_LOG, USER_BEHAVIOR


def ad_purchase_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = DAILY_CAP,
    within: int = DAY,
) -> DataFrame:
    """Attribute each purchase to the buyer's last click within the cap and the lookback window.

    The click must be less than `within` seconds before the purchase. The `purchases` table has
    `buy_seq`, `user_id`, `item_id` and `buy_ts`, plus the `click_seq`, `ad_id` and `click_ts` of
    the attributed click, if any. Both logs are unioned into one timeline per user, which avoids
    a range join between clicks and purchases.
    """
    with JobRun(spark, output_dir) as run:
        clicks = filter_clicks_within_cap(
            AD_CLICK_LOG.read(spark, input_dir), cap
        ).selectExpr(
            "user_id", "ts", "false AS is_buy", "seq", "struct(ts, seq, ad_id) AS click"
        )
        purchases = filter_purchases(USER_BEHAVIOR.read(spark, input_dir)).selectExpr(
            "user_id", "ts", "true AS is_buy", "seq", "item_id"
        )
        with cached(clicks.unionByName(purchases, allowMissingColumns=True)) as events:
            timeline = Timeline.of(events, ["user_id"], ["ts", "is_buy", "seq"])
            attributed_click = F.when(
                seconds_between("latest.ts", "ts") < within, F.col("latest")
            )
            with_last_click = timeline.aggregate(latest=max_over("click")).rows.where(
                "is_buy"
            )
            columns = {
                "buy_seq": F.col("seq"),
                "user_id": F.col("user_id"),
                "item_id": F.col("item_id"),
                "buy_ts": F.col("ts"),
                "click_seq": attributed_click["seq"],
                "ad_id": attributed_click["ad_id"],
                "click_ts": attributed_click["ts"],
            }
            run.write(
                "purchases", with_last_click.withColumns(columns).select(*columns)
            )
    return run.read("purchases")
