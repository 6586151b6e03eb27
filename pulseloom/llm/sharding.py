"""Assign rows to shards with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards claim their
next free slot in round-robin order until the table is full. Slot counts are therefore balanced to
within one round, and adding or removing a shard reassigns few of the other shards' slots. A row is
assigned to the shard that owns the slot its key hashes to. See Eisenbud et al., "Maglev: a fast
and reliable software network load balancer" (NSDI 2016).

The table depends only on the shard names. Row assignment uses only built-in Spark functions.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.storage import output_folder

DEFAULT_SLOTS = 65_537
# Limits the broadcast size. At 100 slots per shard, this supports 10,000 shards.
MAX_SLOTS = 2**20


@dataclass(frozen=True)
class LookupTable:
    """Maglev lookup table, where `owners[slot]` is an index into the sorted `shards`."""

    shards: Sequence[str]
    owners: Sequence[int]

    @classmethod
    def numbered(cls, n_shards: int, slots: int = DEFAULT_SLOTS) -> "LookupTable":
        """Build a table for `n_shards` equally weighted shards, named `shard-00000` and so on."""
        return cls.fill({f"shard-{index:05d}": 1 for index in range(n_shards)}, slots)

    @classmethod
    def fill(
        cls, weights: Mapping[str, int], slots: int = DEFAULT_SLOTS
    ) -> "LookupTable":
        """Build a table by weighted round-robin; a shard's weight is its slot count per round."""
        if not (slots <= MAX_SLOTS and _is_prime(slots)):
            raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
        if min(weights.values(), default=0) < 1 or sum(weights.values()) > slots:
            raise ValueError(
                "weights must be positive, and add up to no more than the slots"
            )
        shards = sorted(weights)
        preferences = [iter_slot_preferences(name, slots) for name in shards]
        schedule = [
            shard_index
            for shard_index, name in enumerate(shards)
            for _ in range(weights[name])
        ]
        owners: dict[int, int] = {}
        for shard_index in islice(cycle(schedule), slots):
            owners[
                next(slot for slot in preferences[shard_index] if slot not in owners)
            ] = shard_index
        return cls(shards, [owners[slot] for slot in range(slots)])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return `(slot, shard)` rows, built from literals so executors need no Python workers."""
        owners = F.split(F.lit(",".join(map(str, self.owners))), ",")
        slots_df = spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "owner")
        )
        shard = F.get(F.lit(list(self.shards)), F.col("owner").cast("int"))
        return slots_df.select("slot", shard.alias("shard"))


def iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. `slots` is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    start = int.from_bytes(digest[:8], "big") % slots
    stride = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    return ((start + step * stride) % slots for step in range(slots))


def assign_shards(
    df: DataFrame, table: LookupTable, key_col: str = "doc_id"
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle, overwriting them if present.

    The key is hashed as a string, so its type does not matter. Rows with equal keys go to the same
    shard, as do all rows with a null key. No rows are dropped or merged.
    """
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), len(table.owners)).cast(
        "int"
    )
    slotted_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = F.broadcast(table.to_frame(df.sparkSession))
    return slotted_df.join(lookup_df, slotted_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(
    df: DataFrame,
    table: LookupTable,
    output_dir: str | None = None,
    key_col: str = "doc_id",
) -> DataFrame:
    """Write `df` as Parquet to `<output_dir>/shards/shard=<name>` and read it back.

    Fails if the `shards` directory already exists. Large shards are written by multiple tasks.
    """
    path = (output_folder(df.sparkSession, output_dir) / "shards").path
    sharded_df = assign_shards(df, table, key_col)
    sharded_df.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def count_shard_moves(
    df: DataFrame,
    old_table: LookupTable,
    new_table: LookupTable,
    key_col: str = "doc_id",
) -> DataFrame:
    """Count the rows that resharding would move, grouped by `source` and `target` shard."""
    before_df = assign_shards(df.select(F.col(key_col).alias("key")), old_table, "key")
    after_df = assign_shards(
        before_df.withColumnRenamed("shard", "source"), new_table, "key"
    )
    moved_df = after_df.withColumnRenamed("shard", "target").where("source != target")
    return moved_df.groupBy("source", "target").agg(F.count("*").alias("rows"))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
