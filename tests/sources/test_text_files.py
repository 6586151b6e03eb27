import gzip

import pytest

from pulseloom.jobs import words
from pulseloom.session import settings
from pulseloom.sources.text_files import KEEP_BOM_SETTING, read_lines
from tests.support.compare import collect_sorted_rows

LINE_WITH_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}line"


@pytest.mark.parametrize("job", [words.scan_text_folder, words.follow_text_folder])
def test_bom_is_preserved_regardless_of_line_position(spark, inbox, job):
    (inbox / "one line%20.txt").write_text(LINE_WITH_BOM)
    (inbox / "many.txt").write_text(f"{LINE_WITH_BOM}\n" * 30)
    (inbox / "plain.txt").write_text(f"line\n{LINE_WITH_BOM}\n")
    (inbox / "packed.txt.gz").write_bytes(gzip.compress(LINE_WITH_BOM.encode()))
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "100",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with settings(spark, conf_overrides):
        assert collect_sorted_rows(job(spark, str(inbox))) == [
            ("line",),
            *[(LINE_WITH_BOM,)] * 33,
        ]


def test_read_lines_supports_bom_stripping_and_custom_line_separator(spark, inbox):
    (inbox / "a.txt").write_text(f"{LINE_WITH_BOM}\nmore;{LINE_WITH_BOM}")
    with settings(spark, {KEEP_BOM_SETTING: "false"}):
        lines_df = read_lines(spark, str(inbox), line_end=";")
    assert collect_sorted_rows(lines_df, "line") == [("line\nmore",), (LINE_WITH_BOM,)]
