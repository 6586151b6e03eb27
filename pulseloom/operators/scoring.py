"""Train a logistic regression binary classifier and score rows with it."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    balanced: bool = False,
) -> PipelineModel | None:
    """Train on rows with a non-null boolean `label_col`. Return None if either class is missing.

    The loss is the mean log loss plus an L2 term: `penalty` times the sum of squared coefficients.
    Features are not standardised. With `balanced`, both classes get the same total weight.
    """
    train_df = df.where(F.isnotnull(label_col))
    num_positive, num_negative = train_df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not (num_positive and num_negative):
        return None
    weight = F.when(
        F.col(label_col), num_negative / num_positive if balanced else 1.0
    ).otherwise(1.0)
    # Spark's L2 penalty is half of `regParam` times the sum of squared coefficients.
    regression = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        weightCol="weight",
        tol=1e-12,
        maxIter=200,
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    weighted_df = train_df.withColumns(
        {"label": F.col(label_col).cast("double"), "weight": weight}
    )
    return Pipeline(stages=[assembler, regression]).fit(weighted_df)


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the positive-class `probability`. Load saved models with `PipelineModel.load(path)`."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(df).select(*df.columns, probability)


def fit_and_score(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    model_path: str,
    penalty: float,
    balanced: bool = False,
) -> DataFrame:
    """Train and save a model, then score all rows. Scores are null if either class is missing."""
    model = fit_logistic(df, feature_cols, label_col, penalty, balanced)
    if model is None:
        return df.withColumn("probability", F.lit(None).cast("double"))
    model.save(model_path)
    return score(df, model)
