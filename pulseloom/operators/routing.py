"""Route batch or streaming rows to branches. Branches are row labels, so only one scan is needed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.numbers import exceeds

HIGH, LOW = "high", "low"


def classify_by_threshold(value: Column | str, threshold: float) -> Column:
    """Return `HIGH` for values above the threshold and `LOW` otherwise, including for NaN."""
    return F.when(exceeds(value, threshold), HIGH).otherwise(LOW)


def union_branches(
    df: DataFrame, tag: Column, branches: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Union named branches, each filtered to a set of tags, with the branch name in `branch`.

    A row appears once for every branch that includes its tag.
    """
    branch_labels = [F.when(tag.isin(*tags), name) for name, tags in branches.items()]
    labelled_df = df.select(F.explode(F.array(*branch_labels)).alias("branch"), "*")
    return labelled_df.where("branch IS NOT NULL")
