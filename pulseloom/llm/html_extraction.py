"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages with adjacent URLs share a site template. Each host's pages are sorted by path, the lines of
adjacent pages are aligned by longest common subsequence, and the shared lines are removed.

Diffing alone would keep ads and menus that vary between pages, and would remove a paragraph quoted
by both articles, so markup-based rules take precedence. See `page_lines`.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.frames import Rows, map_rows, with_computed_columns
from pulseloom.llm.html_lines import page_lines
from pulseloom.llm.urls import extract_host, extract_path
from pulseloom.operators.timeline import Timeline
from pulseloom.plans.joins import broadcast_if_small
from pulseloom.plans.reuse import materialize
from pulseloom.session import settings

# Pages sharing at least this fraction of both texts have the same article, not just a template.
NEAR_DUPLICATE_THRESHOLD = 0.9
# Paths are sorted by a prefix of this length and then by hash, which keeps sort keys small.
_MAX_PATH_CHARS = 256

_OUTLINE_SCHEMA = (
    "struct<hashes: array<bigint>, sizes: array<int>, is_certain: array<boolean>>"
)
# Pages with the same host and identical lines share this key.
_CONTENT_KEY = ["host", "digest"]
_CANDIDATE_SCHEMA = "host bigint, digest bigint, nearness int, shared array<int>"


def extract_main_text(pages_df: DataFrame, trust_articles: bool = True) -> DataFrame:
    """Replace `html` in `(page_id, url, html)` with `text`, `n_chars` and `n_shared_lines`.

    `text` is the remaining blocks joined by single spaces, and `n_shared_lines` counts the blocks
    removed by diffing. With `trust_articles`, prose inside an `article` element is never removed.

    Each page is diffed against the neighbour with the longer common path prefix, preferring the
    earlier one on a tie and skipping duplicates. Pages with the same host and identical lines all
    use the nearest of their neighbours, so they produce the same text. A page with no eligible
    neighbour or no host keeps all its lines. Null or empty HTML produces empty text. Duplicate rows
    and null ids are preserved; other columns are ignored.
    """
    with settings(
        pages_df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        parsed_df = materialize(
            _parse_pages(pages_df.select("page_id", "url", "html"), trust_articles)
        )
    shared_lines_df = broadcast_if_small(
        materialize(_find_lines_shared_with_nearest(parsed_df))
    )
    line_indices = F.transform("lines", lambda _, index: index)
    remaining_lines = F.transform(
        F.array_except(line_indices, "shared"), lambda index: F.get("lines", index)
    )
    text = F.array_join(
        F.when(F.isnull("shared"), F.col("lines")).otherwise(remaining_lines), " "
    )
    return parsed_df.join(shared_lines_df, "row", "left").select(
        "page_id",
        "url",
        text.alias("text"),
        F.length(text).cast("bigint").alias("n_chars"),
        F.zeroifnull(F.array_size("shared")).cast("bigint").alias("n_shared_lines"),
    )


def longest_common_subsequence(
    first: np.ndarray, second: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the indices of a longest common subsequence in each array, using linear memory.

    Uses Hirschberg's algorithm. Before each split, values unique to one side are dropped and the
    common prefix and suffix are trimmed. For pages that share a template, this usually leaves
    nothing to split.
    """
    first_indices, second_indices = [], []
    stack = [(np.arange(len(first)), np.arange(len(second)))]
    while stack:
        a, b = stack.pop()
        a, b = a[np.isin(first[a], second[b])], b[np.isin(second[b], first[a])]
        for _ in ("front", "back"):
            min_length = min(len(a), len(b))
            prefix_length = np.append(
                first[a[:min_length]] == second[b[:min_length]], False
            ).argmin()
            first_indices += a[:prefix_length].tolist()
            second_indices += b[:prefix_length].tolist()
            a = a[prefix_length:][::-1]
            b = b[prefix_length:][::-1]
        if len(a) and len(b):
            mid = len(a) // 2
            forward_lengths = _lcs_prefix_lengths(first[a[:mid]], second[b])
            backward_lengths = _lcs_prefix_lengths(
                first[a[mid:]][::-1], second[b][::-1]
            )
            split_index = (forward_lengths + backward_lengths[::-1]).argmax()
            stack += [(a[:mid], b[:split_index]), (a[mid:], b[split_index:])]
    return sorted(first_indices), sorted(second_indices)


def _lcs_prefix_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length of `first` and each prefix of `second`."""
    lengths = np.zeros(len(second) + 1, dtype=np.int32)
    for value in first:
        candidate_lengths = lengths[:-1] + (second == value)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], candidate_lengths))
    return lengths


def _parse_pages(pages_df: DataFrame, trust_articles: bool) -> DataFrame:
    """Parse each page into `lines` and a compact `outline`, so pairing need not shuffle text."""

    def parse_chunk(chunk: pa.Array) -> dict:
        texts, outlines = [], []
        for lines in map(page_lines, chunk.to_pylist()):
            texts.append([line.text for line in lines])
            hashes = [
                xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines
            ]
            is_certain = [trust_articles and line.is_certain for line in lines]
            outlines.append((hashes, [len(line.text) for line in lines], is_certain))
        return {"lines": texts, "outline": outlines}

    parsed_df = with_computed_columns(
        pages_df, "html", parse_chunk, f"lines array<string>, outline {_OUTLINE_SCHEMA}"
    )
    return parsed_df.drop("html").withColumn("row", F.monotonically_increasing_id())


def _find_lines_shared_with_nearest(parsed_df: DataFrame) -> DataFrame:
    """Return each `row` that has lines to remove, with their indices in `shared`."""
    keyed_df = parsed_df.where(extract_host("url") != "").select(
        F.xxhash64(extract_host("url")).alias("host"),
        F.xxhash64("outline").alias("digest"),
        F.left(extract_path("url"), F.lit(_MAX_PATH_CHARS)).alias("path"),
        F.xxhash64("url", "page_id", "outline").alias("tiebreak"),
        "row",
        "outline",
    )
    host_timeline = Timeline.of(
        keyed_df, ["host"], ["path", "tiebreak", "row"], reach=1
    )
    page = F.struct(
        *_CONTENT_KEY, "path", "outline.hashes", "outline.sizes", "outline.is_certain"
    )
    pairs_df = host_timeline.previous(before=page).rows.select(
        "before", page.alias("after")
    )
    differing_df = pairs_df.where("before.digest != after.digest")
    overlapping_df = differing_df.where(
        F.arrays_overlap("before.hashes", "after.hashes")
    )
    candidates_df = map_rows(overlapping_df, _diff_page_pairs, _CANDIDATE_SCHEMA)
    best_shared_indices = F.max(F.struct("nearness", F.size("shared"), "shared"))[
        "shared"
    ]
    nearest_df = (
        candidates_df.groupBy(*_CONTENT_KEY)
        .agg(best_shared_indices.alias("shared"))
        .where(F.size("shared") > 0)
    )
    return keyed_df.join(
        broadcast_if_small(materialize(nearest_df)), _CONTENT_KEY
    ).select("row", "shared")


def _diff_page_pairs(pairs: Rows) -> Rows:
    """Yield the removable line indices for both pages of each pair, skipping near-duplicates."""
    for pair in pairs:
        previous_page, current_page = pages = pair["before"], pair["after"]
        shared_indices = longest_common_subsequence(
            *(np.array(page["hashes"]) for page in pages)
        )
        n_shared_chars = sum(
            previous_page["sizes"][index] for index in shared_indices[0]
        )
        if all(
            n_shared_chars >= NEAR_DUPLICATE_THRESHOLD * sum(page["sizes"])
            for page in pages
        ):
            continue
        path_prefix_length = len(
            commonprefix([previous_page["path"], current_page["path"]])
        )
        for page, line_indices in zip(pages, shared_indices):
            yield {
                "host": page["host"],
                "digest": page["digest"],
                "nearness": 2 * path_prefix_length + (page is current_page),
                "shared": [
                    index for index in line_indices if not page["is_certain"][index]
                ],
            }
