import pytest

from pulseloom.cli import JOBS, main
from pulseloom.sinks.runs import read_output
from pulseloom.sources.tables import USER_BEHAVIOR
from tests.support.compare import collect_sorted_rows
from tests.support.logs import append_log_file


@pytest.fixture
def views(inbox) -> str:
    return append_log_file(
        inbox, USER_BEHAVIOR, [(1, 7, 1, 0, "pv", 0), (2, 7, 2, 0, "pv", 100)]
    )


def test_batch_job_accepts_parameters(spark, views, out):
    main(["hot_items", views, out, "--set", "top=1"], spark)
    assert set(
        collect_sorted_rows(read_output(spark, out, "rankings"), "rank", "item_id")
    ) == {(1, 1)}


def test_query_result_is_published(spark, views, out):
    main(["user_sessions", views, out, "--set", "gap=99"], spark)
    assert collect_sorted_rows(read_output(spark, out, "result"), "first_ts") == [
        (0,),
        (100,),
    ]


def test_streaming_job_accepts_schedule_options(spark, views, out):
    main(["live_hourly_traffic", views, out, "--end-of-input"], spark)
    assert collect_sorted_rows(spark.read.parquet(f"{out}/hourly_traffic")) == [
        (3600, 2, 1)
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_help_supports_custom_job_with_percent_sign_in_docstring(capsys):
    def own_job(spark, input_dir):
        """Keep 80% of the rows."""

    with pytest.raises(SystemExit):
        main(["--help"], jobs={"own_job": own_job})
    assert "Keep 80% of the rows." in capsys.readouterr().out
