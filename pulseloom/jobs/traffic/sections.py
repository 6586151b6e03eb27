"""Daily traffic aggregated by URL path hierarchy, or by the output of a custom table function."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.table_functions import TableFunction
from pulseloom.functions.time import DAY, window_start
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.access_log import parse_requests
from pulseloom.sources.parsed import select_quarantined, select_valid
from pulseloom.sources.tables import ACCESS_LOG

_PATH_SEGMENTS = "array_remove(split(substring_index(url, '?', 1), '/'), '')"

# Expands a URL into all of its path prefixes: `/a//b?x` yields `/`, `/a` and `/a/b`.
URL_SECTIONS = TableFunction(
    name="url_sections",
    reads="url string",
    schema="section string, depth int",
    body=f"""transform(
        sequence(0, size({_PATH_SEGMENTS})),
        depth -> struct('/' || array_join(slice({_PATH_SEGMENTS}, 1, depth), '/'), depth)
    )""",
)


def site_section_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    function: TableFunction = URL_SECTIONS,
    use_sql: bool = False,
) -> DataFrame:
    """Count requests and distinct IP addresses, grouped by day and the output of `function`.

    The default function expands each request's URL into sections, showing which parts of the site
    attract visitors. The `sections` table has `day_start`, the function's output columns,
    `requests` and `addresses`. Malformed lines go to `quarantine`.
    """
    call_sql = function.register(spark)
    with JobRun(spark, output_dir) as run:
        parsed = parse_requests(ACCESS_LOG.read(spark, input_dir))
        if use_sql:
            select_valid(parsed).createOrReplaceTempView("web_requests")
            joined = spark.sql(f"SELECT * FROM web_requests, LATERAL {call_sql}")
        else:
            joined = function.join(select_valid(parsed))
        counts = joined.groupBy(
            window_start("ts", DAY).alias("day_start"), *function.columns
        ).agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("addresses"))
        run.write_all(
            {"sections": counts, "quarantine": select_quarantined(parsed, "seq")}
        )
    return run.read("sections")
