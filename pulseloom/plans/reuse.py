"""Helpers that avoid recomputing expressions and DataFrames used several times in a plan."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.session import default_settings
from pulseloom.storage import Location, ManagedFolder, shared_folder


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, once per
    reference. It does not do this for generator output.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(columns_struct)))


def materialize(rows: DataFrame, temp_dir: Location | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, so the result survives executor loss.

    Like `checkpoint`, this truncates the lineage. It also gives the planner the actual size,
    whereas a checkpoint keeps the estimate, which compounds with each join in a loop. Pass
    `temp_dir` for tables that are only needed temporarily.
    """
    path = ManagedFolder(
        temp_dir or shared_folder(rows.sparkSession), "pulseloom"
    ).location.path
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    # Without this setting, AQE cannot coalesce or split the partitions of a cached plan.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with default_settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
