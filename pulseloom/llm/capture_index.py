"""A sorted, compressed index that maps URL keys to record locations in web archives.

Index lines, `key {json}`, are globally sorted by key and split into gzip blocks. Each index file
ends with a sparse block index holding the first key, last key and byte range of every block. A
lookup is a binary search in the block index, a range read, and a binary search in the block. This
is the ZipNum layout used by web archives.

Only each file's key range is collected to the driver, and there are at most `MAX_FILES` files.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.frames import Rows, map_rows
from pulseloom.llm.members import MEMBER_SCHEMA, MemberFolder, MemberWriter
from pulseloom.llm.urls import reversed_host, url_key
from pulseloom.session import parallelism
from pulseloom.storage import Location

BLOCK_LINES = 1024
MAX_FILES = 2**15

# For a revisit record, `original` is the location of the record that holds the payload.
CAPTURE_SCHEMA = f"url string, {MEMBER_SCHEMA}, original struct<{MEMBER_SCHEMA}>"

_KEY_RANGE_SCHEMA = f"low string, high string, {MEMBER_SCHEMA}"
# Block indexes store only key prefixes. This can cause an extra read, but never a missed capture.
_MAX_KEY_CHARS = 200


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in the `location` directory."""

    location: Location

    def write(self, captures: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Index rows of `CAPTURE_SCHEMA`. A large host, or even one URL, may span several files."""
        entry = F.to_json(F.struct("url", "file", "offset", "length", "original"))
        lines = captures.select(url_key("url").alias("key"), entry.alias("entry"))
        num_files = min(parallelism(captures.sparkSession), MAX_FILES)
        sorted_lines = lines.repartitionByRange(num_files, *lines).sortWithinPartitions(
            *lines
        )
        write_blocks = partial(
            _write_blocks,
            MemberFolder((self.location / "blocks").create()),
            block_lines,
        )
        map_rows(sorted_lines, write_blocks, _KEY_RANGE_SCHEMA).repartition(
            1
        ).write.parquet(self._files_path)

    def of_urls(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Return the captures whose key matches a URL in `url_col`, without duplicates."""
        return self.between(
            urls.select(url_key(url_col).alias("low"), url_key(url_col).alias("high"))
        )

    def of_domain(self, domain: str) -> DataFrame:
        """Return the captures for a host and all of its subdomains, on any port."""
        key_prefix = reversed_host(F.lit(domain))
        delimiters = self.location.spark.range(1).select(
            F.explode(F.lit(list("),:"))).alias("mark")
        )
        next_char = F.char(F.ascii("mark") + 1)
        return self.between(
            delimiters.select(
                F.concat(key_prefix, "mark"), F.concat(key_prefix, next_char)
            )
        )

    def between(self, key_ranges: DataFrame) -> DataFrame:
        """Return the captures in each distinct (low, high) key range, with both bounds inclusive.

        Blocks are repartitioned after the block index lookup, so a wide range is read in parallel.
        """
        spark = self.location.spark
        folder = MemberFolder(self.location / "blocks")
        files = spark.read.parquet(self._files_path).toArrow().to_pylist()
        find_blocks = partial(
            _find_blocks, folder, sorted(files, key=itemgetter("low", "high"))
        )
        distinct_ranges = key_ranges.toDF("low", "high").distinct().orderBy("low")
        blocks = map_rows(distinct_ranges, find_blocks, _KEY_RANGE_SCHEMA)
        repartitioned = blocks.repartition(parallelism(spark), "file", "offset")
        read_blocks = partial(_read_blocks, folder)
        entries = map_rows(
            repartitioned.sortWithinPartitions("file", "offset"),
            read_blocks,
            "entry string",
        )
        return entries.select(F.inline(F.array(F.from_json("entry", CAPTURE_SCHEMA))))

    @property
    def _files_path(self) -> str:
        return (self.location / "files").path


def _write_blocks(folder: MemberFolder, block_lines: int, lines: Rows) -> Rows:
    """Write one index file and yield its key range and the location of its block index."""
    block_index = []
    with closing(MemberWriter(folder, ".cdx.gz")) as writer:
        while block := list(islice(lines, block_lines)):
            location = writer.append(
                "".join(map("{key} {entry}\n".format_map, block)).encode()
            )
            low, high = (
                block[0]["key"][:_MAX_KEY_CHARS],
                block[-1]["key"][:_MAX_KEY_CHARS],
            )
            block_index.append({"low": low, "high": high, **location})
        if block_index:
            location = writer.append(json.dumps(block_index).encode())
            yield {
                "low": block_index[0]["low"],
                "high": block_index[-1]["high"],
                **location,
            }


def _find_blocks(folder: MemberFolder, files: Sequence[dict], key_ranges: Rows) -> Rows:
    @lru_cache(maxsize=4)
    def load_block_index(file: str, offset: int, length: int) -> list[dict]:
        return json.loads(folder.read(file, offset, length))

    for key_range in key_ranges:
        for file in _find_overlapping_ranges(files, **key_range):
            blocks = load_block_index(file["file"], file["offset"], file["length"])
            yield from (
                block | key_range
                for block in _find_overlapping_ranges(blocks, **key_range)
            )


def _find_overlapping_ranges(
    ranges: Sequence[dict], low: str, high: str
) -> Sequence[dict]:
    start = bisect_left(ranges, low[:_MAX_KEY_CHARS], key=itemgetter("high"))
    return ranges[
        start : bisect_right(ranges, high[:_MAX_KEY_CHARS], key=itemgetter("low"))
    ]


def _read_blocks(folder: MemberFolder, requests: Rows) -> Rows:
    for block, group in groupby(folder.read_all(requests), key=itemgetter(1)):
        keys, entries = zip(
            *(line.decode().split(" ", 1) for line in block.splitlines())
        )
        for request, _ in group:
            matches = entries[
                bisect_left(keys, request["low"]) : bisect_right(keys, request["high"])
            ]
            yield from ({"entry": entry} for entry in matches)
