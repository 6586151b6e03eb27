"""Path utilities for Hadoop-compatible file systems and the cluster's shared scratch space."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from pulseloom.session import is_single_machine


@dataclass(frozen=True)
class Location:
    """A file or directory path. Handles only metadata and small control files, never table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves identically on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        parquet = self.spark._jvm.org.apache.parquet
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        input_file = parquet.hadoop.util.HadoopInputFile.fromPath(
            self._hadoop_path, hadoop_conf
        )
        with closing(parquet.hadoop.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount()

    def create(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write `text` to a new UTF-8 file, failing if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


class ManagedFolder:
    """A uniquely named directory created by this run. Only these directories are ever deleted.

    When used as a context manager, it is deleted if the block raises.
    """

    def __init__(self, parent: Location, prefix: str):
        self.location = (parent / f"{prefix}-{uuid.uuid4().hex}").create()

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            self.remove()

    def publish_as(self, target: Location) -> None:
        """Publish the completed directory with a single rename to `target`."""
        self.location.move_to(target)
        self.location = target

    def remove(self) -> None:
        self.location._file_system.delete(self.location._hadoop_path, True)


def staging_folder(parent: Location) -> ManagedFolder:
    """Create a staging directory, hidden from Spark readers by its leading underscore."""
    return ManagedFolder(parent, "_draft")


def shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in `spark.checkpoint.dir`, seen by all its machines.

    A session on a single machine that names none gets a temporary one, until Python exits.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="pulseloom-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
        sc.setCheckpointDir(path)
    return Location(spark, path)


def output_folder(spark: SparkSession, path: str | None = None) -> Location:
    """Return `path` as a `Location`, or create a directory in shared storage if it is None."""
    if path is not None:
        return Location(spark, str(path))
    return ManagedFolder(shared_folder(spark), "pulseloom").location


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary directory in shared storage and delete it on exit."""
    folder = ManagedFolder(shared_folder(spark), "pulseloom-scratch")
    try:
        yield folder.location
    finally:
        folder.remove()
