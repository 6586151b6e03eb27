"""Process groups within sorted partitions in Python, one Arrow batch at a time.

Unlike `applyInPandas`, this never buffers a whole group in memory and has no per-group transfer
overhead, so it suits both very large groups and millions of small ones.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_RESULTS_PER_BATCH = 10_000


def reduce_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[tuple, Batches], tuple],
    result_schema: str,
) -> DataFrame:
    """Return one row per key and partition: the keys and the result of `reducer(key, batches)`.

    This does not shuffle. Repartition by the keys first to get one row per key.
    """
    fields = [*df.select(*keys).schema, *StructType.fromDDL(result_schema)]
    arrow_schema = to_arrow_schema(StructType(fields))

    def reduce_partition(batches: Batches) -> Batches:
        groups = groupby(_pieces(batches, keys), key=itemgetter(0))
        results = (
            (*key, *reducer(key, map(itemgetter(1), slices))) for key, slices in groups
        )
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.sortWithinPartitions(*keys).mapInArrow(
        reduce_partition, StructType(fields)
    )


def throttle_events(
    events_df: DataFrame,
    keys: Sequence[str],
    min_interval: int,
    tie_order: Sequence[str] = (),
) -> DataFrame:
    """Keep each key's first event, then each one at least `min_interval` seconds after the last kept.

    Each decision depends on the previous one, which a window function cannot express. A single task
    processes each key, so reduce the input to about one row per key per second first. If duplicate
    timestamps remain, `tie_order` must break the ties.
    """

    def throttle_partition(batches: Batches) -> Batches:
        current_key, next_allowed_ts = None, 0
        for batch in batches:
            timestamps = batch["ts"].to_numpy()
            selected_indices = []
            for key, start, stop in _key_ranges(batch, keys):
                if key != current_key:
                    current_key = key
                    next_allowed_ts = int(timestamps[start])
                while (
                    start := start
                    + timestamps[start:stop].searchsorted(next_allowed_ts)
                ) < stop:
                    selected_indices.append(start)
                    next_allowed_ts = int(timestamps[start]) + min_interval
            yield batch.take(pa.array(selected_indices, pa.int64()))

    if min_interval < 1:
        raise ValueError("the spacing must be at least one second")
    sorted_df = events_df.repartition(*keys).sortWithinPartitions(
        *keys, "ts", *tie_order
    )
    return sorted_df.mapInArrow(throttle_partition, events_df.schema)


def _pieces(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        for key, start, stop in _key_ranges(batch, keys):
            yield key, batch.slice(start, stop - start)


def _key_ranges(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, int, int]]:
    """Yield each key in a sorted batch with the start and stop offsets of its rows."""
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    is_group_start[:1] = True
    for name in keys:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    starts = np.flatnonzero(is_group_start)
    key_values = zip(*(batch[name].take(starts).to_pylist() for name in keys))
    for key, (start, stop) in zip(
        key_values, pairwise([*starts.tolist(), batch.num_rows])
    ):
        yield key, start, stop
