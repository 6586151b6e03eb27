"""Write small test logs in the directory layout the jobs expect."""

import os
import time
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulseloom.sources import tables
from pulseloom.sources.tables import Table

ALL_TABLES = [value for value in vars(tables).values() if isinstance(value, Table)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_log_file(log_dir: Path, table: Table, rows: Iterable[tuple]) -> str:
    """Append `rows` to `table` in `log_dir` as one Parquet file, padding short rows with 0."""
    columns = [column.split() for column in table.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, (*row, *[0] * len(columns)))) for row in rows]
    table_dir = log_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), file_path)
    # The file stream source orders files by modification time, which can tie on rapid writes.
    os.utime(file_path, (time.time() + file_index,) * 2)
    return str(log_dir)
