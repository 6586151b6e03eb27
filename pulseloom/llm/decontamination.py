"""Detect benchmark text in training documents with suffix arrays and drop contaminated documents.

Each task splits its documents into shards, builds a suffix array over each shard's words and
searches it for every suffix of every benchmark item. This finds the longest exact matches and their
positions, and the search needs no shuffle. See Lee et al., "Deduplicating training data makes
language models better" (2022).

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.frames import Batches, temp_column_name, with_computed_columns
from pulseloom.llm.suffix_array import SENTINEL, SuffixArray
from pulseloom.llm.texts import (
    chunks,
    offsets_to_doc_indices,
    concat_ranges,
    split_words,
)
from pulseloom.plans.joins import broadcast_if_small
from pulseloom.plans.reuse import materialize
from pulseloom.storage import scratch_folder

NGRAM_SIZE = 13
MIN_PERCENT = 5

SHARD_BYTES = 5 * 2**20
# Approximate size of the benchmark blocks sent to tasks. Each block costs one pass over the corpus.
BLOCK_BYTES = 8 * 2**20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_SCHEMA = (
    "struct<start: bigint, length: bigint, item_id: string, item_start: bigint>"
)
_MATCH_RESULT_SCHEMA = (
    f"struct<n_words: bigint, item_ids: array<string>, matches: array<{_MATCH_SCHEMA}>>"
)
_BYTES_PER_ITEM = 64


def find_contamination(
    docs_df: DataFrame,
    items: DataFrame,
    window: int = NGRAM_SIZE,
    min_percent: int = MIN_PERCENT,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each document's full text against the benchmark `items` (`item_id`, `text`).

    A match is `window` or more consecutive words of an item, or all words of a shorter item. These
    columns are added, replacing any of the same name:

    - `n_words` and `n_hit`: the total word count and the number of words covered by matches.
    - `item_ids`: the ids of all matching items, as sorted strings.
    - `matches`: the matches not nested in a longer one, with `start` and `length` in words and the
      source `item_id` and `item_start`. If several sources match, the first is used.
    - `contaminated`: true if there are matches and they cover at least `min_percent` of the words.

    Null text is treated as empty in both inputs. Each row is evaluated independently. Duplicate
    item ids are listed once, and an item with a null id produces matches but is not listed.
    """
    result_col = temp_column_name()
    result = F.col(result_col)
    output_columns = {
        "n_words": result.n_words,
        "n_hit": _count_matched_words(result),
        "item_ids": F.array_sort(F.array_distinct(F.array_compact(result.item_ids))),
        "matches": result.matches,
        "contaminated": _is_contaminated(result, min_percent),
    }
    results_df = _with_match_results(
        docs_df, items, result_col, window, text_col, block_bytes
    )
    return results_df.withColumns(output_columns).drop(result_col)


def decontaminate(
    docs_df: DataFrame,
    items: DataFrame,
    window: int = NGRAM_SIZE,
    min_percent: int = MIN_PERCENT,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    result_col = temp_column_name()
    results_df = _with_match_results(
        docs_df, items, result_col, window, text_col, block_bytes
    )
    return results_df.where(~_is_contaminated(F.col(result_col), min_percent)).drop(
        result_col
    )


def find_longest_matches(
    docs_df: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's longest matching word sequence in any document, with no minimum length.

    The columns are `item_id` (as a string), `length`, `doc_id`, `start` (offset in the document)
    and `item_start` (offset in the item). Ties are broken by the smallest `doc_id`, `start` and
    `item_start`. Items without a match are omitted.
    """
    schema = (
        "item_id string, length bigint, doc_id bigint, start bigint, item_start bigint"
    )
    corpus_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.col(text_col).alias("text")
    )
    sort_key = F.struct(-F.col("length"), "doc_id", "start", "item_start")
    longest_df = docs_df.sparkSession.createDataFrame([], schema)
    for block in _build_benchmark_blocks(items, block_bytes):
        candidates_df = corpus_df.mapInArrow(
            partial(_find_longest_matches_per_shard, block), schema
        ).unionByName(longest_df)
        best_per_item_df = candidates_df.groupBy("item_id").agg(
            F.min_by(F.struct("*"), sort_key).alias("match")
        )
        longest_df = materialize(best_per_item_df.select("match.*"))
    return longest_df


class _BenchmarkBlock:
    """Benchmark items encoded as one array of word ids, with a `SENTINEL` after each item."""

    def __init__(self, items: pa.Table):
        texts = items["text"].combine_chunks()
        word_ids, offsets, self.vocabulary = split_words(
            pc.ascii_lower(texts), _SEPARATORS
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.words, self.bounds = _insert_stop_markers(word_ids + 1, offsets)
        self.owners = offsets_to_doc_indices(self.bounds)

    def index(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        """Return a shard's suffix array, built with this block's word ids, and its text offsets."""
        words = split_words(pc.ascii_lower(texts), _SEPARATORS)
        block_word_ids = pc.add(
            pc.index_in(words.vocabulary, self.vocabulary), 1
        ).fill_null(SENTINEL)
        word_ids, offsets = _insert_stop_markers(
            block_word_ids.to_numpy()[words.ids], words.bounds
        )
        return SuffixArray(word_ids), offsets


def _insert_stop_markers(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(
        word_ids.astype(np.int32), offsets[1:], SENTINEL
    ), offsets + np.arange(len(offsets))


def _build_benchmark_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Deduplicate and hash-partition the items into one or more blocks of roughly equal size."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    distinct_df = items.select(
        F.col("item_id").cast("string"), text.alias("text")
    ).distinct()
    total_bytes = (
        distinct_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        block_df = distinct_df.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_index
        )
        yield _BenchmarkBlock(
            block_df.toArrow().sort_by(
                [("item_id", "ascending"), ("text", "ascending")]
            )
        )


def _with_match_results(
    docs_df: DataFrame,
    items: DataFrame,
    result_col: str,
    window: int,
    text_col: str,
    block_bytes: int,
) -> DataFrame:
    """Add the match results as the struct column `result_col`.

    The first block is searched inline, and matches from the remaining blocks are joined in. A task
    holds one block at a time, and document text is never materialized.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = _build_benchmark_blocks(items, block_bytes)
    results_df = _search_block(docs_df, next(blocks), result_col, window, text_col)
    if (second_block := next(blocks, None)) is None:
        return results_df
    digest_col = temp_column_name()
    extra_result_col = temp_column_name()
    extra_results_df = _find_matches_by_digest(
        docs_df.select(text_col).toDF("text"), chain([second_block], blocks), window
    )
    join_condition = _digest(text_col) == F.col(digest_col)
    joined_df = results_df.join(
        broadcast_if_small(extra_results_df.toDF(digest_col, extra_result_col)),
        join_condition,
        "left",
    )
    first_result = F.col(result_col)
    extra_result = F.col(extra_result_col)
    merged_result = F.struct(
        first_result.n_words.alias("n_words"),
        F.concat(first_result.item_ids, extra_result.item_ids).alias("item_ids"),
        _drop_nested_matches(
            F.concat(first_result.matches, extra_result.matches)
        ).alias("matches"),
    )
    result = F.when(F.isnull(extra_result), first_result).otherwise(merged_result)
    return joined_df.withColumn(result_col, result).drop(digest_col, extra_result_col)


def _search_block(
    df: DataFrame, block: _BenchmarkBlock, result_col: str, window: int, text_col: str
) -> DataFrame:
    def search(texts: pa.Array) -> dict:
        return {result_col: _search_shard(block, window, texts)}

    return with_computed_columns(
        df, text_col, search, f"{result_col} {_MATCH_RESULT_SCHEMA}", SHARD_BYTES
    )


def _find_matches_by_digest(
    texts_df: DataFrame, blocks: Iterator[_BenchmarkBlock], window: int
) -> DataFrame:
    """Return the digest and combined results from all `blocks` for each distinct matching text."""

    def find_block_matches(block: _BenchmarkBlock) -> DataFrame:
        matched_df = _search_block(texts_df, block, "found", window, "text").where(
            F.size("found.matches") > 0
        )
        return matched_df.select(
            _digest("text").alias("digest"), "found.*"
        ).dropDuplicates(["digest"])

    merged_arrays = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "matches")
    ]
    with scratch_folder(texts_df.sparkSession) as scratch_dir:
        matches_df = reduce(
            DataFrame.union,
            (materialize(find_block_matches(block), scratch_dir) for block in blocks),
        )
        return materialize(
            matches_df.groupBy("digest").agg(F.struct(*merged_arrays).alias("found"))
        )


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))


def _search_shard(block: _BenchmarkBlock, window: int, texts: pa.Array) -> pa.Array:
    """Return a `_MATCH_RESULT_SCHEMA` struct for each text in the shard."""
    suffix_array, offsets = block.index(texts)
    doc_by_position = offsets_to_doc_indices(offsets)
    n_items = max(len(block.item_ids), 1)
    min_lengths = np.minimum(np.diff(block.bounds) - 1, window)
    match_lengths, block_positions = np.zeros((2, len(doc_by_position)), dtype=np.int64)
    doc_item_keys = [np.zeros(0, dtype=np.int64)]
    for length, starts, low, high in suffix_array.search(
        block.words, complete_up_to=window
    ):
        item_indices = block.owners[starts]
        match_indices = np.flatnonzero(min_lengths[item_indices] <= length)
        # Identical n-grams share a suffix array range, so deduplicate to visit each range once.
        unique_indices = match_indices[
            np.unique(low[match_indices], return_index=True)[1]
        ]
        counts = high[unique_indices] - low[unique_indices]
        positions = suffix_array.positions[concat_ranges(low[unique_indices], counts)]
        match_lengths[positions], block_positions[positions] = length, starts[
            unique_indices
        ].repeat(counts)
        if len(window_indices := np.flatnonzero(min_lengths[item_indices] == length)):
            ngram_doc_keys = np.unique(
                low[unique_indices].repeat(counts) * len(texts)
                + doc_by_position[positions]
            )
            key_starts, key_ends = (
                ngram_doc_keys.searchsorted((low[window_indices] + n) * len(texts))
                for n in (0, 1)
            )
            doc_indices = ngram_doc_keys[
                concat_ranges(key_starts, key_ends - key_starts)
            ] % len(texts)
            doc_item_keys.append(
                np.unique(
                    doc_indices * n_items
                    + item_indices[window_indices].repeat(key_ends - key_starts)
                )
            )
    doc_indices, item_indices = np.divmod(
        np.unique(np.concatenate(doc_item_keys)), n_items
    )

    positions = np.flatnonzero(match_lengths)
    positions = positions[
        np.diff(np.maximum.accumulate(positions + match_lengths[positions]), prepend=0)
        > 0
    ]
    source_items = block.owners[block_positions[positions]]
    matches = {
        "start": positions - offsets[doc_by_position[positions]],
        "length": match_lengths[positions],
        "item_id": block.item_ids.take(source_items),
        "item_start": block_positions[positions] - block.bounds[source_items],
    }
    item_id_offsets = doc_indices.searchsorted(np.arange(len(texts) + 1))
    results = {
        "n_words": np.diff(offsets) - 1,
        "item_ids": pa.ListArray.from_arrays(
            item_id_offsets, block.item_ids.take(item_indices)
        ),
        "matches": pa.ListArray.from_arrays(
            positions.searchsorted(offsets), pa.record_batch(matches).to_struct_array()
        ),
    }
    return pa.record_batch(results).to_struct_array()


def _find_longest_matches_per_shard(
    block: _BenchmarkBlock, batches: Batches
) -> Batches:
    for batch in batches:
        # Sort by id so that ties can be broken by the earliest position in the shard.
        batch = batch.sort_by("doc_id")
        doc_ids = batch["doc_id"]
        for texts in chunks(batch["text"], SHARD_BYTES):
            suffix_array, offsets = block.index(texts)
            match_lengths, positions, block_positions = np.zeros(
                (3, len(block.item_ids)), dtype=np.int64
            )
            padded_positions = np.append(suffix_array.positions, 0)
            for length, starts, low, high in suffix_array.search(
                block.words, complete_up_to=1
            ):
                range_bounds = np.unique(np.concatenate([low, high]))
                first_positions = np.minimum.reduceat(padded_positions, range_bounds)[
                    range_bounds.searchsorted(low)
                ]
                order = np.lexsort((starts, first_positions))
                item_indices, best_indices = np.unique(
                    block.owners[starts[order]], return_index=True
                )
                match_lengths[item_indices] = length
                positions[item_indices], block_positions[item_indices] = (
                    first_positions[order[best_indices]],
                    starts[order[best_indices]],
                )
            item_indices = np.flatnonzero(match_lengths)
            doc_indices = (
                offsets.searchsorted(positions[item_indices], side="right") - 1
            )
            yield pa.record_batch(
                {
                    "item_id": block.item_ids.take(item_indices),
                    "length": match_lengths[item_indices],
                    "doc_id": doc_ids.take(doc_indices),
                    "start": positions[item_indices] - offsets[doc_indices],
                    "item_start": block_positions[item_indices]
                    - block.bounds[item_indices],
                }
            )
            doc_ids = doc_ids.slice(len(texts))


def _match_end(match: Column) -> Column:
    return match["start"] + match["length"]


def _drop_nested_matches(matches: Column) -> Column:
    """Sort matches by start offset and drop those contained in another match."""

    def with_sort_key(match: Column) -> Column:
        return F.struct(match["start"], -match["length"], match.alias("match"))

    def append_unless_nested(acc: Column, entry: Column) -> Column:
        is_nested = _match_end(entry["match"]) <= _match_end(
            F.try_element_at(acc, F.lit(-1))
        )
        return F.when(is_nested, acc).otherwise(F.array_append(acc, entry["match"]))

    empty_matches = F.array().cast(f"array<{_MATCH_SCHEMA}>")
    return F.aggregate(
        F.sort_array(F.transform(matches, with_sort_key)),
        empty_matches,
        append_unless_nested,
    )


def _count_matched_words(result: Column) -> Column:
    """Count the words covered by at least one match.

    Start and end offsets are both increasing, so each match adds only the words past the end of
    the previous one.
    """

    def count_new_words(match: Column, index: Column) -> Column:
        return _match_end(match) - F.greatest(
            match["start"], _match_end(F.get(result.matches, index - 1))
        )

    new_word_counts = F.transform(result.matches, count_new_words)
    return F.aggregate(
        new_word_counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )


def _is_contaminated(result: Column, min_percent: int) -> Column:
    return (F.size(result.matches) > 0) & (
        100 * _count_matched_words(result) >= min_percent * result.n_words
    )
