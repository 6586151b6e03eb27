"""SparkSession creation and configuration helpers.

The jobs can also run in any other session: their results do not depend on the session time zone
or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a Python call site per column expression dominates small micro-batch runtimes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A class loader per streaming query slows codegen and is unnecessary in a single application.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "pulseloom",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(num_partitions) if num_partitions else spark.sparkContext.defaultParallelism
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply `values` to the session config and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply the entries in `values` that are not already set on the session."""
    defaults = {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }
    return settings(spark, defaults)


def concurrent_writers(
    spark: SparkSession, max_files: int = 8
) -> AbstractContextManager:
    """Temporarily let partitioned writes with up to `max_files` partitions skip the sort."""
    return default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_files + 1)}
    )
