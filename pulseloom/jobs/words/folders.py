"""Load a directory of text files into a table with one row per line. Supports LF and CRLF."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions.text import without_carriage_return
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.text_files import read_lines, stream_lines
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob


def _normalise_line_endings(lines: DataFrame) -> DataFrame:
    return lines.select(without_carriage_return("line").alias("line"))


def scan_text_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every line of every file in `input_dir` into the `lines` table."""
    with JobRun(spark, output_dir) as run:
        run.write("lines", _normalise_line_endings(read_lines(spark, input_dir)))
    return run.read("lines")


def follow_text_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append the lines of each file in `input_dir` once; a restart reads only new files."""
    with StreamJob(spark, output_dir, schedule) as job:
        records = _normalise_line_endings(
            stream_lines(spark, input_dir, schedule.max_files)
        )
        job.append_files("lines", records)
    return job.read_files("lines", records.schema)
