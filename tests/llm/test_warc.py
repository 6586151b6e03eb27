"""All pages and records in this module are synthetic test data."""

import gzip
import hashlib
from base64 import b32encode
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from pulseloom.llm.tables import PAGES
from pulseloom.llm.urls import url_key
from pulseloom.llm.warc import Archive, index_archive, parse_record, write_archive
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

HOSTS = [
    "a.example",
    "www.a.example",
    "m.a.example",
    "a.example:8080",
    "ab.example",
    "b.test",
]
HOT_URL = "http://busy.test/" + "x" * 300
SITE_PAGES = [
    (n, f"http://{HOSTS[n % 6]}/{n}", make_prose(n % 50, 10)) for n in range(120)
]
SITE_PAGES += [(n, HOT_URL + "y" * (n % 2), "same") for n in range(120, 180)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("an archive")
    write_archive(
        make_df(spark, SITE_PAGES, PAGES.schema),
        str(path),
        file_bytes=8000,
        block_lines=7,
    )
    return path


def read_back(archive: Archive, urls_df, *columns: str) -> list[tuple]:
    return collect_sorted_rows(archive.read(archive.index.of_urls(urls_df)), *columns)


def test_url_key_reverses_host_and_normalizes_url(spark):
    expected_keys = {
        "https://me@WWW.Example.com:443/A?b=1#c": "com,example)/A?b=1",
        "http://m.example.com:8080?q": "com,example,m:8080)/?q",
        "example.com/a b\r\n": "com,example)/a%20b%20%20",
        None: ")/",
    }
    urls_df = make_df(spark, enumerate(expected_keys), "doc_id bigint, url string")
    assert collect_by_id(urls_df.withColumn("key", url_key("url")), "key") == list(
        expected_keys.values()
    )


def test_edge_case_rows_round_trip_unchanged(spark):
    header_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    expected = [
        (None, "http://a.example/none", header_like_html, "revisit", 3),
        (0, None, None, "response", None),
        (2, "", "", "revisit", 0),
        (
            3,
            "http://a.example/é \r\nWARC-Type: revisit",
            header_like_html,
            "response",
            None,
        ),
        (4, "http://a.example/", "z" * 3_000_000, "response", None),
        (5, "http://a.example/", "twice", "response", None),
        (5, "http://a.example/", "twice", "response", None),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, expected, PAGES.schema), "payload", "sha1", "low", "n"
    )
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_digest",
    ]
    payloads = [(html or "").encode() for _, _, html, _, _ in expected]
    assert read_back(write_archive(pages_df), pages_df, *columns) == [
        (
            *row[:2],
            *row[3:],
            payload,
            b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for row, payload in zip(expected, payloads)
    ]


def test_records_follow_warc_spec_and_small_payloads_are_not_deduplicated(spark, out):
    rows = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate(["abc", "abc", "x", "x"])
    ]
    captured_at = datetime(2024, 2, 29, 12, tzinfo=timezone.utc)
    write_archive(
        make_df(spark, rows, PAGES.schema),
        out,
        min_revisit_bytes=3,
        captured_at=captured_at,
    )
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(out, "warc").glob("*.warc.gz")
    )
    records = [b"WARC/1.1\r\n" + part for part in content.split(b"WARC/1.1\r\n")[1:]]
    parsed = sorted(map(parse_record, records), key=lambda record: record[0]["page-id"])
    assert [payload for _, payload in parsed] == [b"abc", b"", b"x", b"x"]
    (response, _), (revisit, _), *_ = parsed
    assert (response["warc-type"], response["warc-date"]) == (
        "response",
        "2024-02-29T12:00:00Z",
    )
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert revisit["warc-payload-digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, rows, PAGES.schema), out)


def test_lookups_return_only_matching_captures_across_blocks(spark, folder):
    archive = Archive.at(spark, str(folder))
    lookup_urls = [
        HOT_URL,
        "https://b.test/5#part",
        "http://b.test/5",
        "http://b.test/6",
        "zz.zz",
        None,
    ]
    urls_df = make_df(spark, [(url,) for url in lookup_urls], "url string")
    assert read_back(archive, urls_df, "page_id") == [
        (5,),
        *((n,) for n in range(120, 180, 2)),
    ]
    domain_urls = sorted((url,) for n, url, _ in SITE_PAGES[:120] if n % 6 < 4)
    assert (
        collect_sorted_rows(archive.index.of_domain("A.example"), "url") == domain_urls
    )


def test_lookup_skips_unrelated_blocks_and_orphan_files(spark, out):
    pages_df = make_df(
        spark, [(n, f"http://a.test/{n:03d}", str(n)) for n in range(100)], PAGES.schema
    )
    archive = write_archive(pages_df, out, block_lines=5)
    # Intentionally corrupt the first block of each index file and a lost task's orphan file.
    for file in Path(out, "index", "blocks").glob("*.gz"):
        file.write_bytes(bytes(20) + file.read_bytes()[20:])
    Path(out, "warc", "lost.warc.gz").write_bytes(b"half a record")
    assert read_back(archive, pages_df.where("page_id = 99"), "payload") == [(b"99",)]


def test_index_is_rebuilt_from_warc_files(spark, folder, out):
    archive = index_archive(spark, str(folder / "warc"), out)
    files = sorted(
        (file.name, file.stat().st_size) for file in (folder / "warc").iterdir()
    )
    assert (
        collect_sorted_rows(archive.manifest(), "file", "bytes") == files
        and len(files) > 3
    )
    actual = read_back(
        archive, make_df(spark, SITE_PAGES, PAGES.schema), "page_id", "url", "payload"
    )
    assert actual == [(n, url, html.encode()) for n, url, html in SITE_PAGES]


def test_truncated_file_raises_error(spark, inbox, out):
    (inbox / "cut.warc.gz").write_bytes(gzip.compress(make_prose(1).encode())[:-20])
    with pytest.raises(PythonException, match="ends inside the member at 0"):
        index_archive(spark, str(inbox), out)


def test_empty_table_round_trips(spark):
    pages_df = make_df(spark, [], PAGES.schema)
    assert read_back(write_archive(pages_df), pages_df) == []
