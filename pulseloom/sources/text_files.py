"""Read directories of UTF-8 text files as one row per line."""

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.sources.tables import file_stream

# Explicit line separator. By default, Spark also splits on a lone carriage return.
LINE_FEED = "\n"

# Session config key. Spark strips a leading U+FEFF from each file, so a line's content would depend
# on its position. To restore it, Python tasks read each file's first bytes through `pyarrow.fs`.
# Set this to false if U+FEFF only ever appears as a byte order mark (BOM).
KEEP_BOM_SETTING = "spark.pulseloom.keepByteOrderMark"


def read_lines(
    spark: SparkSession, input_dir: str, line_end: str = LINE_FEED
) -> DataFrame:
    """Read all files under `input_dir` recursively into `file_name` and `line` columns.

    The final line separator is optional. Lines from CRLF files keep their carriage return, which
    the parsers strip.
    """
    return _with_file_name(
        spark.read.text(str(input_dir), lineSep=line_end, recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    max_files: int | None = None,
    line_end: str = LINE_FEED,
) -> DataFrame:
    """Stream the same rows as `read_lines`, processing each file once, even across restarts."""
    reader = file_stream(spark, max_files)
    return _with_file_name(
        reader.text(str(input_dir), lineSep=line_end, recursiveFileLookup=True)
    )


def _with_file_name(text_df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    line = F.make_valid_utf8("value")
    if text_df.sparkSession.conf.get(KEEP_BOM_SETTING, "true").lower() == "true":
        detect_bom_udf = F.arrow_udf(
            _detect_stripped_boms, "boolean"
        ).asNondeterministic()
        first_split_path = F.when(F.col("_metadata.file_block_start") == 0, file_path)
        bom = F.when(detect_bom_udf(first_split_path), BOM_UTF8.decode()).otherwise("")
        line = F.concat(bom, line)
    return text_df.select(file_path.alias("file_name"), line.alias("line"))


def _detect_stripped_boms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first row of each file that starts with U+FEFF."""
    previous_uri = None
    for uris in batches:
        runs = pc.run_end_encode(uris)
        bom_stripped = np.zeros(len(uris), dtype=bool)
        for start, uri in zip([0, *runs.run_ends.to_pylist()], runs.values.to_pylist()):
            if uri not in (None, previous_uri):
                fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                with fs.open_input_stream(path) as stream:
                    bom_stripped[start] = stream.read(len(BOM_UTF8)) == BOM_UTF8
            previous_uri = uri
        yield pa.array(bom_stripped)
