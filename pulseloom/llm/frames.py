"""DataFrame utilities shared by the operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.llm.texts import CHUNK_ROWS, CHUNK_SIZE, chunks

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[dict]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless it is already set on the session.

    Spark's default of 64 MB suits short rows, and a task holds several copies of a batch off-heap.
    The setting must remain in place because Spark reads it only when a DataFrame is executed.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to chunks of `input_col`.

    Only `input_col` is sent to the Python workers, and no shuffle is needed. Existing columns with
    the same names are replaced, and all others are unchanged.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch, chunk_size):
                yield pa.record_batch(
                    dict(compute_fn(chunk)), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in each filter on its output.
    compute_udf = F.arrow_udf(compute_batches, result_type).asNondeterministic()
    result_col = temp_column_name()
    output_columns = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(output_columns)
        .drop(result_col)
    )


def map_rows(df: DataFrame, map_fn: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through `map_fn` as dictionaries, for work such as file I/O.

    Rows are transferred as Arrow batches. Output batches are limited by byte size and row count.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    binary_cols = [
        field.name for field in arrow_schema if pa.types.is_binary(field.type)
    ]

    def iter_rows(batches: Batches) -> Rows:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                yield from batch.slice(start, CHUNK_ROWS).to_pylist()

    def map_batches(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for row in map_fn(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(len(row[name] or b"") for name in binary_cols)
            if buffer_bytes >= CHUNK_SIZE or len(buffer) >= CHUNK_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def resolve_binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one `(doc_id, label)` row per id labelled 0 or 1. Conflicting labels resolve to 0."""
    valid_df = labels_df.where(F.isnotnull("doc_id") & F.col(label_col).isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.min(label_col).cast("int").alias("label"))
