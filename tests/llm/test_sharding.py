from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.errors import AnalysisException

from pulseloom.llm.sharding import (
    LookupTable,
    assign_shards,
    iter_slot_preferences,
    count_shard_moves,
    write_shards,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

TABLE = LookupTable.numbered(4, slots=101)


def test_shards_claim_first_free_preferred_slot_round_robin():
    preferences = [list(iter_slot_preferences(name, 101)) for name in TABLE.shards]
    assert all(sorted(permutation) == list(range(101)) for permutation in preferences)
    owners = [None] * 101
    for step in range(101):
        owners[[slot for slot in preferences[step % 4] if owners[slot] is None][0]] = (
            step % 4
        )
    assert TABLE.owners == owners


def test_allocates_slots_by_weight():
    assert set(Counter(LookupTable.numbered(64).owners).values()) == {1024, 1025}
    assert Counter(LookupTable.fill({"b": 3, "a": 1}, 101).owners) == {0: 26, 1: 75}


@pytest.mark.parametrize(
    "weights, slots", [({"a": 1}, 100), ({}, 7), ({"a": 0}, 7), ({"a": 8}, 7)]
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError):
        LookupTable.fill(weights, slots)


def test_assigns_shards_by_broadcast_join_without_python_udfs(spark):
    sharded_df = assign_shards(spark.range(50).toDF("doc_id"), TABLE)
    digests = [
        xxhash.xxh64_digest(str(doc_id).encode(), seed=42) for doc_id in range(50)
    ]
    slots = [int.from_bytes(digest, "big", signed=True) % 101 for digest in digests]
    assert collect_by_id(sharded_df, "slot", "shard") == [
        (n, TABLE.shards[TABLE.owners[n]]) for n in slots
    ]
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "hashpartitioning")
    )


def test_adding_shard_rebalances_with_little_extra_movement(spark):
    df = spark.range(22_000).toDF("doc_id")
    moves = collect_sorted_rows(
        count_shard_moves(df, LookupTable.numbered(10), LookupTable.numbered(11))
    )
    moved_to_new_shard = sum(
        count for _, target, count in moves if target == "shard-00010"
    )
    assert moved_to_new_shard == pytest.approx(2000, rel=0.1)
    assert sum(count for *_, count in moves) - moved_to_new_shard < 220


def test_write_shards_round_trips_edge_cases_and_rejects_overwrite(spark, out):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "z" * 2_000_000)]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "slot", "Shard", "owner"
    )
    written_df = write_shards(docs, TABLE, out)
    preserved_columns = ["doc_id", "text", "owner", "odd.name"]
    assert collect_sorted_rows(written_df, *preserved_columns) == collect_sorted_rows(
        docs, *preserved_columns
    )
    assignments = set(collect_sorted_rows(written_df, "doc_id", "shard"))
    assert len(assignments) == 3
    assert all(
        Path(out, "shards", f"shard={shard}").is_dir() for _, shard in assignments
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, TABLE, out)


def test_handles_empty_input(spark):
    assert write_shards(make_documents(spark, []), TABLE).isEmpty()
