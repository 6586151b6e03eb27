"""Write pages to WARC 1.1 archives (ISO 28500), and read them back through a capture index.

Each record is a separate gzip member, so it can be fetched with one range read. Payloads are
deduplicated: a duplicate is written as a short `revisit` record that references the original.
"""

import hashlib
import uuid
from base64 import b32encode
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm.capture_index import BLOCK_LINES, CaptureIndex
from pulseloom.llm.frames import Rows, map_rows
from pulseloom.llm.members import MEMBER_SCHEMA, MemberFolder, MemberWriter
from pulseloom.plans.joins import broadcast_if_small
from pulseloom.plans.reuse import materialize
from pulseloom.session import parallelism
from pulseloom.storage import Location, output_folder, scratch_folder

RESPONSE, REVISIT = "response", "revisit"
FILE_BYTES = 10**9
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_digest string"
)

_SUFFIX = ".warc.gz"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_LOCATION_SCHEMA = (
    f"url string, record_type string, digest string, {MEMBER_SCHEMA}"
)
# Files are read in stripes of this size. Records in the same stripe are fetched by the same task.
_STRIPE_BYTES = 2**20


@dataclass(frozen=True)
class Archive:
    """A folder of `.warc.gz` files and their capture index."""

    records: Location
    index: CaptureIndex

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Archive":
        """Return the archive in `folder`, using the directory layout of `write_archive`."""
        location = output_folder(spark, folder)
        return cls(location / "warc", CaptureIndex(location / "index"))

    def manifest(self) -> DataFrame:
        """Return `records` and `bytes` per `file`. Unlisted files are orphans from failed tasks."""
        captures = self.index.between(
            self.records.spark.sql(r"SELECT '', '\U0010FFFF'")
        )
        return captures.groupBy("file").agg(
            F.count("*").alias("records"), F.sum("length").alias("bytes")
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the record for each index entry in `captures`, as rows of `RECORD_SCHEMA`.

        A revisit gets the payload of its original response, or null if that is not in the archive.
        `payload_digest` is the base32 SHA-1 of the bytes that were read.
        """
        stripe = F.floor(F.col("offset") / _STRIPE_BYTES)
        partitioned_df = captures.repartition(
            parallelism(captures.sparkSession), "file", stripe
        )
        fetch = partial(_fetch_records, MemberFolder(self.records))
        return map_rows(
            partitioned_df.sortWithinPartitions("file", "offset"), fetch, RECORD_SCHEMA
        )


def write_archive(
    pages: DataFrame,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> Archive:
    """Write one record for each row of `(page_id, url, html)` into a new or empty folder.

    The payload is `html` encoded as UTF-8, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the smallest ID become responses and the rest
    become revisits. Null IDs sort last. Duplicate rows and rows with null URLs are all written, and
    extra columns are ignored. The archive is complete once its index has been written.
    """
    archive = Archive.at(pages.sparkSession, output_dir)
    if archive.records.exists():
        raise FileExistsError(archive.records.path)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    with scratch_folder(pages.sparkSession) as scratch:
        eligible_df = hashed_df.where(F.octet_length("payload") >= min_revisit_bytes)
        first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias(
            "first"
        )
        duplicates_df = (
            eligible_df.groupBy("sha1")
            .agg(first_page, F.count("*").alias("n"))
            .where("n > 1")
        )
        originals_df = duplicates_df.selectExpr(
            "sha1", "first.page_id AS first_id", "first.url AS first_url"
        )
        records_df = hashed_df.join(
            broadcast_if_small(materialize(originals_df, scratch)), "sha1", "left"
        )
        write = partial(
            _write_records, MemberFolder(archive.records.create()), date, file_bytes
        )
        locations_df = materialize(
            map_rows(records_df, write, _RECORD_LOCATION_SCHEMA), scratch
        )
        archive.index.write(_resolve_revisits(locations_df, scratch), block_lines)
    return archive


def index_archive(
    spark: SparkSession,
    records_dir: str,
    index_dir: str,
    block_lines: int = BLOCK_LINES,
) -> Archive:
    """Index the responses and revisits in a folder of `.warc.gz` files from any crawler."""
    archive = Archive(
        Location(spark, records_dir), CaptureIndex(Location(spark, index_dir))
    )
    file_names = [
        (name,) for name in archive.records.children() if name.endswith(_SUFFIX)
    ]
    files_df = spark.createDataFrame(file_names, "file string").repartition(
        max(len(file_names), 1)
    )
    locations_df = map_rows(
        files_df,
        partial(_scan_records, MemberFolder(archive.records)),
        _RECORD_LOCATION_SCHEMA,
    )
    with scratch_folder(spark) as scratch:
        archive.index.write(
            _resolve_revisits(materialize(locations_df, scratch), scratch), block_lines
        )
    return archive


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields, keyed by lowercase name, and its HTTP body."""
    header, _, rest = record.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    return fields, rest[: int(fields["content-length"])].partition(_BLANK_LINE)[2]


def _resolve_revisits(locations_df: DataFrame, scratch: Location) -> DataFrame:
    """Add `original` to each revisit: the location of a response with the same digest."""
    is_revisit = F.col("record_type") == REVISIT
    revisits_df = locations_df.where(is_revisit)
    responses_df = locations_df.where(~is_revisit)
    referenced_df = responses_df.join(
        revisits_df.select("digest").distinct(), "digest", "semi"
    )
    original = F.min(F.struct("file", "offset", "length")).alias("original")
    originals_df = materialize(referenced_df.groupBy("digest").agg(original), scratch)
    return revisits_df.join(originals_df, "digest", "left").unionByName(
        responses_df, True
    )


def _write_records(
    folder: MemberFolder, date: str, file_bytes: int, pages: Rows
) -> Rows:
    with closing(MemberWriter(folder, _SUFFIX, file_bytes)) as writer:
        for page in pages:
            record_type = (
                RESPONSE if page["first_id"] in (None, page["page_id"]) else REVISIT
            )
            location = writer.append(_serialize_record(record_type, date, **page))
            yield {
                "url": page["url"],
                "record_type": record_type,
                "digest": page["sha1"],
                **location,
            }


def _serialize_record(
    record_type: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    first_id: int | None,
    first_url: str | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), payload if record_type == RESPONSE else b"")
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page_id, url, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(sha1)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record_type == REVISIT:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(first_id, first_url, sha1),
            "WARC-Refers-To-Target-URI": _escape_target_uri(first_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": first_id,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_id(page_id: int | None, url: str | None, sha1: str) -> str:
    """Build a deterministic ID so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {sha1} {url}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace in the URL to prevent header injection."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _fetch_records(folder: MemberFolder, captures: Rows) -> Rows:
    read_original = lru_cache(maxsize=16)(folder.read)
    for capture, record in folder.read_all(captures):
        fields, payload = parse_record(record)
        if fields["warc-type"] == REVISIT:
            payload = (
                capture["original"]
                and parse_record(read_original(**capture["original"]))[1]
            )
        page_id, refers_to = (
            fields.get(name) for name in ("page-id", "refers-to-page-id")
        )
        digest = (
            None
            if payload is None
            else b32encode(hashlib.sha1(payload).digest()).decode()
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": capture["url"],
            "record_type": fields["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "payload": payload,
            "payload_digest": digest,
        }


def _scan_records(folder: MemberFolder, files: Rows) -> Rows:
    for file in files:
        for location, record in folder.scan(file["file"]):
            fields, _ = parse_record(record)
            if (record_type := fields["warc-type"]) in (RESPONSE, REVISIT):
                url = fields["warc-target-uri"]
                digest = fields.get("warc-payload-digest")
                yield {
                    "url": url.strip("<>"),
                    "record_type": record_type,
                    "digest": digest,
                    **location,
                }
