"""Near-duplicate detection using LSH banding, exact Jaccard verification and connected components.

Documents whose sketches match in a band share an LSH bucket. Candidate pairs are never enumerated
per bucket. Instead, documents are compared exactly within tiles (pairs of bounded-size blocks),
each of which emits at most one edge per document:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is compared with its anchor, the smallest id it shares a bucket with. This
   connects most of each duplicate cluster at linear cost.
3. Some buckets still span several components. Members of the largest are *inner* documents and the
   rest are *outer* documents. Where there are many outer documents, they are compared with a few
   inner blocks, again at linear cost, for as long as that substantially reduces their number.
4. Oversized buckets may remain, with documents similar enough to collide but not to match, such as
   those quoting the same licence. A single shingle frequency count prunes documents that have too
   many unique shingles to reach the threshold with any other.
5. The remaining outer documents are compared with all others in their bucket. This is the only
   step that can be quadratic.

Every pair in a bucket is therefore compared, transitively connected or proven dissimilar.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.frames import temp_column_name, with_computed_columns
from pulseloom.llm.shingles import ShingleSets
from pulseloom.operators.components import connected_components
from pulseloom.plans.joins import broadcast_if_small
from pulseloom.plans.reuse import materialize
from pulseloom.storage import Location, scratch_folder

_MAX_DOCS_PER_BLOCK = 512
# Buckets with more outer blocks than this first compare them with at most this many inner blocks.
_FEW_BLOCKS = 3


@dataclass(frozen=True)
class Similarity:
    """Shingling, LSH and threshold settings for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles reach the Jaccard
    `threshold`. LSH misses a pair of similarity `s` with probability about
    `(1 - s**rows) ** bands`. With the defaults, that is 1 in 80,000 at 0.8 and 1 in 100 million at
    0.85. A lower threshold needs fewer `rows`. A tile holds two blocks with about `block_bytes` of
    text each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows: int = 7
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), text: str = "text"
) -> DataFrame:
    """Cluster near-duplicates and return `n_shingles`, `component_id` and `kept` per `doc_id`.

    `component_id` is the smallest id in the connected component, and `kept` marks that document.

    Words are split on ASCII whitespace. Null or blank texts never match. Rows with the same id are
    deduplicated, keeping the lexicographically greatest text. Rows with a null id are dropped, and
    other columns are ignored.
    """
    return _compute_components(
        _deduplicate_by_id(docs.select("doc_id", text), text), similarity, text
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), text: str = "text"
) -> DataFrame:
    """Return one unchanged row per `group_near_duplicates` cluster, plus all rows with a null id.

    Ties between rows with the same id and text are broken by a row hash.
    """
    docs = _deduplicate_by_id(docs, text)
    duplicate_id_col = temp_column_name()
    duplicate_ids = (
        _compute_components(docs, similarity, text).where("NOT kept").select("doc_id")
    )
    is_duplicate = F.col("doc_id") == F.col(duplicate_id_col)
    return docs.join(
        broadcast_if_small(duplicate_ids.toDF(duplicate_id_col)), is_duplicate, "anti"
    )


def _deduplicate_by_id(docs: DataFrame, text: str) -> DataFrame:
    """Deduplicate non-null ids, checking the ids first to avoid shuffling text if all are unique."""
    docs_with_id = docs.where(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct("*")
    selected_row = F.max_by(row, F.struct(text, F.xxhash64(F.to_json(row)))).alias(
        "row"
    )
    return (
        docs_with_id.groupBy("doc_id")
        .agg(selected_row)
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _compute_components(
    docs: DataFrame, similarity: Similarity, text: str
) -> DataFrame:
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), text
    )
    texts = texts.toDF("id", "text")
    with scratch_folder(docs.sparkSession) as scratch:
        sketches = materialize(_compute_sketches(texts, similarity), scratch)
        non_empty_sketches = sketches.where("n_shingles > 0")
        digest_matches = _find_key_collisions(
            non_empty_sketches.selectExpr("id", "digest AS key"), scratch
        )
        exact_duplicates = materialize(
            digest_matches.where("id != leader").select("id", "leader"), scratch
        )
        representatives = non_empty_sketches.join(
            broadcast_if_small(exact_duplicates.select("id")), "id", "anti"
        )
        band_keys = representatives.select(
            "id", "weight", F.explode("band_keys").alias("key")
        )
        buckets = materialize(_find_key_collisions(band_keys, scratch), scratch)
        edges = _find_verified_edges(buckets, texts, similarity, scratch)
        components = materialize(
            connected_components(edges.union(exact_duplicates).toDF("a", "b"), scratch),
            scratch,
        )
        labels = _find_key_collisions(components.toDF("id", "key"), scratch).select(
            "id", "leader"
        )
        component_id = F.coalesce("leader", "id")
        return materialize(
            sketches.join(labels, "id", "left").select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("id")).alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's shingle count, digest, band keys and weight (fraction of a block)."""

    def sketch_chunk(chunk: pa.Array) -> dict:
        shingle_sets = ShingleSets.of(chunk, similarity.shingle_words)
        keys = shingle_sets.band_keys(similarity.bands, similarity.rows).ravel()
        offsets = np.arange(len(chunk) + 1) * similarity.bands
        band_keys = pa.ListArray.from_arrays(offsets, keys)
        return {
            "n_shingles": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "band_keys": band_keys,
        }

    block_fraction = F.octet_length("text") / similarity.block_bytes
    weight = F.least(
        F.greatest(block_fraction, F.lit(1 / _MAX_DOCS_PER_BLOCK)), F.lit(1)
    )
    schema = "n_shingles bigint, digest binary, band_keys array<bigint>"
    weighted_texts = texts.withColumn("weight", weight.cast("float"))
    return with_computed_columns(weighted_texts, "text", sketch_chunk, schema).drop(
        "text"
    )


def _find_key_collisions(rows: DataFrame, scratch: Location) -> DataFrame:
    """Return rows whose `key` is shared by multiple ids, adding the smallest `id` as `leader`.

    Uses an aggregate and a join, since a window would need all rows for a key in one task.
    """
    id_ranges = rows.groupBy("key").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    duplicate_keys = materialize(id_ranges.where("leader < last").drop("last"), scratch)
    return rows.join(broadcast_if_small(duplicate_keys), "key")


def _find_verified_edges(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity, scratch: Location
) -> DataFrame:
    """Return `(id, label)` edges that connect all near-duplicates within each bucket."""
    doc_anchors = buckets.groupBy("id", "weight").agg(F.min("leader").alias("anchor"))
    doc_anchors = materialize(doc_anchors, scratch)
    texts = materialize(
        texts.join(broadcast_if_small(doc_anchors.select("id")), "id", "semi"), scratch
    )

    non_anchors = doc_anchors.where("id != anchor").withColumn(
        "is_inside", F.lit(False)
    )
    anchors = non_anchors.selectExpr(
        "anchor AS id", "1F AS weight", "anchor", "true"
    ).distinct()
    tiles = _assign_block_pairs(
        _assign_blocks(non_anchors.union(anchors), scratch), exhaustive=False
    )
    edges = materialize(_compare(tiles, texts, similarity), scratch)

    labels = edges.groupBy("id").agg(F.min("label").alias("label"))
    prev_outer_count = math.inf
    while True:
        members = _assign_blocks(_find_mixed_buckets(buckets, labels, scratch), scratch)
        oversized_buckets = members.where(F.col("outer") > _FEW_BLOCKS)
        outer_count = oversized_buckets.where("NOT is_inside").count()
        if not 0 < outer_count < 0.9 * prev_outer_count:
            break
        tiles = _assign_block_pairs(
            _assign_blocks(_assign_primary_anchors(oversized_buckets), scratch),
            exhaustive=False,
        )
        new_edges = _compare(tiles, texts, similarity)
        components = connected_components(
            edges.union(new_edges).toDF("a", "b"), scratch
        )
        labels = edges = materialize(components.toDF("id", "label"), scratch)
        prev_outer_count = outer_count
    if outer_count:
        candidates = _assign_blocks(
            _prune_unmatchable_docs(oversized_buckets, texts, similarity, scratch),
            scratch,
        )
        members = members.where(F.col("outer") <= _FEW_BLOCKS).unionByName(candidates)
    return edges.union(
        _compare(_assign_block_pairs(members, exhaustive=True), texts, similarity)
    )


def _prune_unmatchable_docs(
    oversized_buckets: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    scratch: Location,
) -> DataFrame:
    """Drop outer documents whose shingle overlap with all others combined is below the threshold."""

    def extract_shingles(chunk: pa.Array) -> dict:
        shingle_sets = ShingleSets.of(chunk, similarity.shingle_words)
        return {
            "shingles": pa.ListArray.from_arrays(
                shingle_sets.bounds, shingle_sets.hashes.view(np.int64)
            )
        }

    ids = broadcast_if_small(
        materialize(oversized_buckets.select("id").distinct(), scratch)
    )
    shingled_docs = with_computed_columns(
        texts.join(ids, "id", "semi"),
        "text",
        extract_shingles,
        "shingles array<bigint>",
    )
    doc_shingles = shingled_docs.selectExpr(
        "id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    doc_frequencies = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("id").alias("id"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        doc_frequencies.where("holders = 1")
        .groupBy("id", "size")
        .agg(F.count("*").alias("own"))
    )
    size = F.col("size")
    shared_count = F.col("size") - F.col("own")
    ratio = similarity.ratio
    unmatchable_docs = unique_counts.where(
        shared_count * ratio.denominator < size * ratio.numerator
    )
    keys_to_drop = broadcast_if_small(
        materialize(unmatchable_docs.selectExpr("id", "false AS is_inside"), scratch)
    )
    candidates = oversized_buckets.join(keys_to_drop, ["id", "is_inside"], "anti")
    return candidates.select("id", "weight", "anchor", "is_inside")


def _find_mixed_buckets(
    buckets: DataFrame, labels: DataFrame, scratch: Location
) -> DataFrame:
    """Return the members of buckets with multiple `labels`, using the most frequent as `anchor`.

    Buckets with the same anchor are merged to avoid repeating comparisons in every band.
    """
    labelled_members = buckets.join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )
    labelled_members = materialize(labelled_members.drop("leader"), scratch)
    most_frequent_label = F.max_by(
        "label", F.struct("count", F.bitwise_not("label"))
    ).alias("anchor")
    label_counts = labelled_members.groupBy("key", "label").count().groupBy("key")
    mixed_buckets = (
        label_counts.agg(most_frequent_label, F.count("*").alias("groups"))
        .where("groups > 1")
        .drop("groups")
    )
    members = labelled_members.join(
        broadcast_if_small(materialize(mixed_buckets, scratch)), "key"
    )
    merged_members = members.selectExpr(
        "id", "weight", "anchor", "label = anchor AS is_inside"
    ).distinct()
    return materialize(merged_members, scratch)


def _assign_primary_anchors(members: DataFrame) -> DataFrame:
    """Keep all inner documents, and for each outer one the anchor with the most inner blocks."""
    primary_anchor = F.max_by("anchor", F.struct("inner", F.bitwise_not("anchor")))
    return members.groupBy("id", "weight", "is_inside").agg(
        primary_anchor.alias("anchor")
    )


def _assign_blocks(members: DataFrame, scratch: Location) -> DataFrame:
    """Hash-partition each anchor's outer and inner documents into `outer` and `inner` blocks."""
    is_inside = F.col("is_inside")
    n_outer_blocks = F.col("outer")
    n_inner_blocks = F.col("inner")
    block_counts = members.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(~is_inside, F.col("weight")))).alias("outer"),
        F.ceil(F.sum(F.when(is_inside, F.col("weight")))).alias("inner"),
    )
    id_hash = F.xxhash64("id")
    block = F.when(
        is_inside, n_outer_blocks + F.pmod(id_hash, n_inner_blocks)
    ).otherwise(F.pmod(id_hash, n_outer_blocks))
    members_with_counts = members.join(
        broadcast_if_small(materialize(block_counts, scratch)), "anchor"
    )
    return members_with_counts.withColumn("block", block)


def _assign_block_pairs(members: DataFrame, exhaustive: bool) -> DataFrame:
    """List the `partners` to compare each member's `block` with, skipping inner-inner pairs.

    Inner documents are already connected, so they never need to be compared with each other.
    """
    n_outer_blocks = F.col("outer")
    n_inner_blocks = F.col("inner")
    block = F.col("block")
    block_limit = n_outer_blocks + (
        n_inner_blocks if exhaustive else F.least(n_inner_blocks, F.lit(_FEW_BLOCKS))
    )
    partners_for_outer = F.sequence(
        F.lit(0) if exhaustive else n_outer_blocks, block_limit - 1
    )
    partners = F.when(
        block >= n_outer_blocks, F.sequence(F.lit(0), n_outer_blocks - 1)
    ).otherwise(partners_for_outer)
    return members.where(block < block_limit).select(
        "id", "anchor", "block", F.array_remove(partners, block).alias("partners")
    )


def _compare(tiles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges from each document to the smallest id in its component within each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        shingle_sets = ShingleSets.of(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        labels = ids[shingle_sets.groups(similarity.ratio)]
        return pa.table({"id": ids[labels < ids], "label": labels[labels < ids]})

    exploded_docs = tiles.join(texts, "id").withColumn("partner", F.explode("partners"))
    tiled_docs = exploded_docs.select(
        "anchor",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "id",
        F.make_valid_utf8("text").alias("text"),
    )
    return tiled_docs.groupBy("anchor", "low", "high").applyInArrow(
        compare_tile, "id bigint, label bigint"
    )
