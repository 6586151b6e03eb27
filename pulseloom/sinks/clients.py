"""`KeyedStore` implementations for a key-value hash and a search index, using the caller's client.

`connect` is a zero-argument factory that holds the connection settings and returns a client.
It runs on the executors, once per partition, and the client is closed afterwards.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

HASH_FIELD_SCHEMA = "hash_name string, field_name string, field_value string"
DOCUMENT_SCHEMA = "index_name string, document_id string, document string"

_SCROLL_TIME = "5m"


@dataclass(frozen=True)
class HashStore:
    """A key-value hash, exposed as rows with `HASH_FIELD_SCHEMA`.

    The client must provide `hset` and `hscan_iter`, as in `redis.Redis(decode_responses=True)`.
    """

    spark: SparkSession
    connect: Callable[[], Any]
    name: str
    request_size: int = 1000

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        hash_name = self.name

        def write_batch(client: Any, rows: list[Row]) -> None:
            client.hset(
                hash_name, mapping={row.field_name: row.field_value for row in rows}
            )

        _send_partitions(df, self.connect, self.request_size, write_batch)

    def read(self) -> DataFrame:
        """Scan the hash page by page. This runs in one task because a hash has a single cursor."""
        hash_name = self.name
        page_size = self.request_size

        def fetch_slice(client: Any, _: int) -> Iterator[tuple]:
            return (
                (hash_name, *field)
                for field in client.hscan_iter(hash_name, count=page_size)
            )

        fields_df = _fetch_slices(
            self.spark, self.connect, page_size, 1, fetch_slice, HASH_FIELD_SCHEMA
        )
        return fields_df.dropDuplicates(["field_name"])


@dataclass(frozen=True)
class SearchIndex:
    """A search index, exposed as rows with `DOCUMENT_SCHEMA`. Documents are upserted by ID.

    The client must provide `bulk`, `search`, `scroll` and `clear_scroll`, as in
    `elasticsearch.Elasticsearch`.
    """

    spark: SparkSession
    connect: Callable[[], Any]
    name: str
    request_size: int = 1000
    read_slices: int = 8

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        index_name = self.name

        def write_batch(client: Any, rows: list[Row]) -> None:
            operations = []
            for row in rows:
                operations += [{"index": {"_id": row.document_id}}, row.document]
            response = client.bulk(index=index_name, operations=operations)
            if response["errors"]:
                results = (item["index"] for item in response["items"])
                error = next(result["error"] for result in results if "error" in result)
                raise OSError(f"index {index_name} rejected a document: {error}")

        _send_partitions(df, self.connect, self.request_size, write_batch)

    def read(self) -> DataFrame:
        """Read the currently searchable documents with a sliced scroll, one slice per task."""
        index_name = self.name
        page_size = self.request_size
        num_slices = max(2, self.read_slices)

        def fetch_slice(client: Any, slice_id: int) -> Iterator[tuple]:
            slice_spec = {"id": slice_id, "max": num_slices}
            page = client.search(
                index=index_name, scroll=_SCROLL_TIME, size=page_size, slice=slice_spec
            )
            while hits := page["hits"]["hits"]:
                yield from (
                    (index_name, hit["_id"], json.dumps(hit["_source"])) for hit in hits
                )
                page = client.scroll(scroll_id=page["_scroll_id"], scroll=_SCROLL_TIME)
            client.clear_scroll(scroll_id=page["_scroll_id"])

        return _fetch_slices(
            self.spark,
            self.connect,
            page_size,
            num_slices,
            fetch_slice,
            DOCUMENT_SCHEMA,
        )


def _send_partitions(
    df: DataFrame,
    connect: Callable[[], Any],
    batch_size: int,
    write_batch: Callable[[Any, list[Row]], None],
) -> None:
    def send_partition(partition: Iterator[Row]) -> None:
        with closing(connect()) as client:
            for batch in _chunks(partition, batch_size):
                write_batch(client, batch)

    df.foreachPartition(send_partition)


def _fetch_slices(
    spark: SparkSession,
    connect: Callable[[], Any],
    page_size: int,
    num_slices: int,
    fetch_slice: Callable[[Any, int], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as client:
            for slice_id in (
                slice_id for batch in batches for slice_id in batch["id"].to_pylist()
            ):
                for page in _chunks(fetch_slice(client, slice_id), page_size):
                    yield pa.record_batch(
                        [list(column) for column in zip(*page)], names=column_names
                    )

    return spark.range(num_slices, numPartitions=num_slices).mapInArrow(
        fetch_partition, schema
    )


def _chunks(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk
