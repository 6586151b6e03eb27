"""Forecasts and anomaly alerts from a per-sensor linear regression on the previous temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.jobs.sensors.readings import SENSOR_KEY, load_valid_readings
from pulseloom.operators.timeline import EVENT_ORDER, Timeline
from pulseloom.plans.reuse import materialize

MIN_PAIRS = 30


def _with_previous_temperature(readings: DataFrame) -> DataFrame:
    return (
        Timeline.of(readings, SENSOR_KEY, EVENT_ORDER)
        .previous(previous="temperature")
        .rows
    )


def _fit_linear_models(lagged_readings: DataFrame, min_pairs: int) -> DataFrame:
    """Fit a least-squares model per sensor, using moments that Spark merges across tasks.

    `slope` is null if there are too few pairs or all previous temperatures are equal. `noise` is
    the root mean squared error (RMSE).
    """
    y, x = F.col("temperature"), F.col("previous")
    can_fit = (F.count(x) >= min_pairs) & (F.min(x) < F.max(x))
    residual_sum_squares = F.regr_syy(y, x) - F.regr_slope(y, x) * F.regr_sxy(y, x)
    return lagged_readings.groupBy(*SENSOR_KEY).agg(
        F.count(x).alias("pairs"),
        F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.sqrt(
            F.try_divide(F.greatest(residual_sum_squares, F.lit(0.0)), F.count(x))
        ).alias("noise"),
        F.max(F.struct(*EVENT_ORDER, y))["temperature"].alias("last_temperature"),
    )


def sensor_forecast_model(
    spark: SparkSession, input_dir: str, *, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Fit a linear model for each sensor and predict its next temperature.

    Returns one row per sensor: the number of training `pairs`, `slope` and `next_temperature`.
    The last two are null if no model can be fitted.
    """
    models = _fit_linear_models(
        _with_previous_temperature(load_valid_readings(spark, input_dir)), min_pairs
    )
    return models.selectExpr(
        *SENSOR_KEY,
        "pairs",
        "slope",
        "intercept + slope * last_temperature AS next_temperature",
    )


def sensor_forecast_alerts(
    spark: SparkSession,
    input_dir: str,
    *,
    min_pairs: int = MIN_PAIRS,
    noise_factor: float = 4.0,
    min_degrees: float = 1.0,
) -> DataFrame:
    """Return readings whose forecast error exceeds `noise_factor` times their sensor's RMSE.

    Unlike a fixed threshold, this detects small changes in a stable sensor and tolerates a noisy
    one. Errors of up to `min_degrees` never trigger an alert.
    """
    lagged_readings = _with_previous_temperature(load_valid_readings(spark, input_dir))
    # Materialize so Spark knows the size: it broadcasts a small table, or else splits skewed keys.
    models = materialize(
        _fit_linear_models(lagged_readings, min_pairs)
        .where("slope IS NOT NULL")
        .drop("last_temperature")
    )
    expected = F.col("intercept") + F.col("slope") * F.col("previous")
    tolerance = F.greatest(noise_factor * F.col("noise"), F.lit(min_degrees))
    return (
        lagged_readings.join(models, list(SENSOR_KEY))
        .where(F.abs(F.col("temperature") - expected) > tolerance)
        .select(
            "seq",
            *SENSOR_KEY,
            "ts",
            "temperature",
            expected.alias("expected_temperature"),
        )
    )
