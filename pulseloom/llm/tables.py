"""Corpus table definitions and the holdout split excluded from model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

_BYTES_PER_TASK = 2**20


def read_repartitioned(table: Table, spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a table and repartition it for CPU-heavy work, such as tokenization.

    A Parquet file may contain a single row group, which only one task can read. A table with fewer
    files than cores is therefore hash-partitioned by its first column, unless it is very small.
    """
    df = table.read(spark, input_dir)
    n_cores = spark.sparkContext.defaultParallelism
    if (n_files := len(df.inputFiles())) >= n_cores:
        return df
    n_partitions = min(
        n_cores, table.location(spark, input_dir).size() // _BYTES_PER_TASK
    )
    return df.repartition(n_partitions, df.columns[0]) if n_partitions > n_files else df


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return true for the 20% of IDs held out for model evaluation, and false for null IDs."""
    return (F.crc32(F.col(id_col).cast("string")) % 5).eqNullSafe(0)
