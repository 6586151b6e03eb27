"""Predict each user's next-day purchase propensity from their daily activity."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import DAY, seconds_between, window_start
from pulseloom.jobs.traffic.views import BUY, CART, FAVOURITE, VIEW, is_behavior
from pulseloom.operators.scoring import fit_and_score, score
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import USER_BEHAVIOR

FEATURES = (VIEW, CART, FAVOURITE, BUY)
REG_PARAM = 0.0005


def build_daily_features(behavior: DataFrame) -> DataFrame:
    """Return one row per user and UTC day, with ln(1 + event count) for each behaviour type."""
    day = window_start("ts", DAY).alias("day_start")
    log_counts = [
        F.log1p(F.count_if(is_behavior(feature))).alias(feature) for feature in FEATURES
    ]
    return (
        behavior.where(all_not_null("user_id", "ts"))
        .groupBy("user_id", day)
        .agg(*log_counts)
    )


def buy_propensity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic regression model of next-day purchases, and score every user-day.

    The latest day has no label yet, so it is scored but not used for training. If the labels do
    not include both classes, no model is saved and the probabilities are null.
    """
    daily_features = _with_next_day(
        build_daily_features(USER_BEHAVIOR.read(spark, input_dir))
    )
    with JobRun(spark, output_dir) as run, cached(daily_features):
        latest_day = daily_features.agg(F.max("day_start")).first()[0]
        label = F.when(F.col("day_start") < latest_day, F.col("bought_next_day"))
        labelled = daily_features.withColumn("bought_next_day", label)
        scored = fit_and_score(
            labelled, FEATURES, "bought_next_day", run.path("model"), REG_PARAM
        )
        run.write("scores", scored.drop(*FEATURES))
    return run.read("scores")


def score_with_saved_model(
    spark: SparkSession, input_dir: str, *, model_dir: str
) -> DataFrame:
    """Score new data without retraining. `model_dir` is the `model` directory of a training run."""
    daily_features = build_daily_features(USER_BEHAVIOR.read(spark, input_dir))
    return score(daily_features, PipelineModel.load(model_dir)).drop(*FEATURES)


def _with_next_day(daily_features: DataFrame) -> DataFrame:
    """Add the `bought_next_day` label.

    There is one row per user and day, so window partitions stay small even for very active users.
    """
    user_window = Window.partitionBy("user_id").orderBy("day_start")
    next_purchase_day = F.lead(F.when(F.col(BUY) > 0, F.col("day_start"))).over(
        user_window
    )
    return daily_features.withColumn(
        "bought_next_day",
        seconds_between("day_start", next_purchase_day).eqNullSafe(DAY),
    )
