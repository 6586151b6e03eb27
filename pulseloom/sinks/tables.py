"""Parquet tables that commit each micro-batch exactly once, even if it is replayed."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pulseloom.plans.joins import broadcast_if_small
from pulseloom.storage import Location, staging_folder

BATCH_COLUMN = "batch"

_MAX_BATCH_ID = 2**63 - 1


class KeyedStore(Protocol):
    """A store that holds one row per key."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which has one row per key. Retrying the last call must be idempotent."""

    def read(self) -> DataFrame:
        """Return the current contents of the store."""


class AppendTable:
    """An append-only table with one `batch=<id>` partition per micro-batch.

    Partitions are renamed into place once complete, so any Parquet reader can use the table.
    """

    def __init__(self, location: Location, schema: StructType | str):
        self.location = location.create()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition_dir = self.location / f"{BATCH_COLUMN}={batch_id}"
        if partition_dir.exists():
            # Upstream stateful operators commit their state only if the batch is consumed.
            df.write.save(format="noop", mode="append")
            return
        with staging_folder(self.location) as staging_dir:
            df.select(*self.schema.names).write.parquet(
                staging_dir.location.path, mode="append"
            )
        staging_dir.publish_as(partition_dir)

    def batch_ids(self) -> list[int]:
        name_parts = [name.partition("=") for name in self.location.children()]
        return sorted(
            int(value) for column, _, value in name_parts if column == BATCH_COLUMN
        )

    def read_batches(self) -> DataFrame:
        """Read all rows, including their micro-batch ID in `BATCH_COLUMN`."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        return self.location.spark.read.schema(schema).parquet(self.location.path)

    def read(self) -> DataFrame:
        return self.read_batches().drop(BATCH_COLUMN)


class InsertOnlyTable(AppendTable):
    """A `KeyedStore` for keys that are unique across batches, so reads need no merge."""

    upsert = AppendTable.append


class UpsertTable:
    """A file-based, merge-on-read `KeyedStore` for jobs without a database or other store.

    Each micro-batch writes only its changes, and reads return the latest version of each key. A
    full snapshot is written every `snapshot_every` batches, so reads can skip older changes.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        self._changes = AppendTable(location / "changes", schema)
        self._snapshots = AppendTable(location / "snapshots", self._changes.schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._changes.append(df, batch_id)
        if (batch_id + 1) % self._snapshot_every == 0:
            self._snapshots.append(self.read(), batch_id)

    def read(self) -> DataFrame:
        return self._latest(self._versions(before=_MAX_BATCH_ID))

    def look_up(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the latest row prior to batch `before` for each of the distinct `keys`.

        That batch is excluded even if it is already written. Small key sets are broadcast, so
        rows for other keys are filtered out during the scan.
        """
        if (
            min(self._changes.batch_ids() + self._snapshots.batch_ids(), default=before)
            >= before
        ):
            return self._changes.read().limit(0)
        lookup_keys_df = broadcast_if_small(keys.select(*self._keys))
        return self._latest(
            self._versions(before).join(lookup_keys_df, self._keys, "semi")
        )

    def _versions(self, before: int) -> DataFrame:
        snapshot_id = max(
            (batch_id for batch_id in self._snapshots.batch_ids() if batch_id < before),
            default=-1,
        )
        changes_df = self._changes.read_batches().where(
            F.col(BATCH_COLUMN).between(snapshot_id + 1, before - 1)
        )
        if snapshot_id < 0:
            return changes_df
        return changes_df.unionByName(
            self._snapshots.read_batches().where(F.col(BATCH_COLUMN) == snapshot_id)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        column_names = self._changes.schema.names
        latest_values = [
            F.max_by(name, BATCH_COLUMN).alias(name)
            for name in column_names
            if name not in self._keys
        ]
        return (
            versions_df.groupBy(*self._keys).agg(*latest_values).select(*column_names)
        )
