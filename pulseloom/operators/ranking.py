"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.session import parallelism

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per group by `order_by`, numbered from 1 in `rank_col`.

    A large group is never shuffled to a single task in full. Spark pushes the group limit below
    the shuffle, and limits above its pushdown threshold are first applied to salted subgroups.
    """

    def keep_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).where(
            F.col(rank_col) <= limit
        )

    spark = df.sparkSession
    if limit > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(parallelism(spark)))
        df = keep_top_n(df, *group_cols, salt)
    return keep_top_n(df, *group_cols)


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the last `limit` rows per group by `order_by`, without adding a rank column."""
    descending_order = [F.desc(name) for name in order_by]
    return first_per_group(df, group_cols, descending_order, limit, "_from_end").drop(
        "_from_end"
    )
