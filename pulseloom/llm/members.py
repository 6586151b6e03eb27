"""Multi-member gzip files, with streaming writes and random access to individual members.

Tasks access the files through `pyarrow.fs`, so the folder can be on any supported file system:
a shared mount, HDFS, S3 or GCS. Each member is located by an index entry with `MEMBER_SCHEMA`.
"""

import gzip
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from pulseloom.storage import Location

MEMBER_SCHEMA = "file string, offset bigint, length bigint"

_GZIP_LEVEL = 3
_GZIP_FORMAT = 31
_BUFFER_BYTES = 2**16


class MemberFolder:
    """Provides executor-side access to a folder of multi-member gzip files."""

    def __init__(self, location: Location):
        self._uri = location.qualified()

    def create(self, filename: str) -> pa.NativeFile:
        fs, path = self._resolve(filename)
        return fs.open_output_stream(path, compression=None, buffer_size=_BUFFER_BYTES)

    def read(self, filename: str, offset: int, length: int) -> bytes:
        with self._open(filename) as stream:
            return zlib.decompress(stream.read_at(length, offset), _GZIP_FORMAT)

    def read_all(self, entries: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
        """Yield each index entry with its decompressed content.

        If `entries` is sorted, each file is opened once and each member is read once.
        """
        for filename, file_entries in groupby(entries, key=itemgetter("file")):
            with self._open(filename) as stream:
                for (offset, length), member_entries in groupby(
                    file_entries, itemgetter("offset", "length")
                ):
                    content = zlib.decompress(
                        stream.read_at(length, offset), _GZIP_FORMAT
                    )
                    yield from ((entry, content) for entry in member_entries)

    def scan(self, filename: str) -> Iterator[tuple[dict, bytes]]:
        """Yield each member's index entry and content. Raise on a corrupt or truncated member."""
        with self._open(filename) as stream:
            offset, buffer = 0, b""
            while buffer := buffer or stream.read(_BUFFER_BYTES):
                decompressor = zlib.decompressobj(_GZIP_FORMAT)
                chunks = [decompressor.decompress(buffer)]
                while not decompressor.eof:
                    if not (buffer := stream.read(_BUFFER_BYTES)):
                        raise EOFError(f"{filename} ends inside the member at {offset}")
                    chunks.append(decompressor.decompress(buffer))
                buffer = decompressor.unused_data
                end = stream.tell() - len(buffer)
                yield {
                    "file": filename,
                    "offset": offset,
                    "length": end - offset,
                }, b"".join(chunks)
                offset = end

    def _open(self, filename: str) -> pa.NativeFile:
        fs, path = self._resolve(filename)
        return fs.open_input_file(path)

    def _resolve(self, filename: str) -> tuple[FileSystem, str]:
        if self._uri.startswith("file:"):
            return LocalFileSystem(), f"{self._uri.removeprefix('file:')}/{filename}"
        fs, path = FileSystem.from_uri(self._uri)
        return fs, f"{path}/{filename}"


class MemberWriter:
    """Appends gzip members, rolling over to a new file once `file_bytes` is reached.

    File names are unique, so retried or speculative tasks never overwrite another task's output.
    Only index entries committed by Spark are used, so files from failed tasks are never read.
    """

    def __init__(self, folder: MemberFolder, suffix: str, file_bytes: float = math.inf):
        self._folder = folder
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._file, self._stream, self._size = "", None, 0

    def append(self, content: bytes) -> dict:
        """Write `content` as a gzip member and return its index entry."""
        if self._stream is None or self._size >= self._file_bytes:
            self.close()
            self._file, self._size = f"{uuid.uuid4().hex}{self._suffix}", 0
            self._stream = self._folder.create(self._file)
        compressed = gzip.compress(content, _GZIP_LEVEL, mtime=0)
        offset = self._size
        self._size += self._stream.write(compressed)
        return {"file": self._file, "offset": offset, "length": len(compressed)}

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
