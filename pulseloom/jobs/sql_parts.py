"""SQL fragments shared by the `sql` modules of the job packages.

Those modules define each job's expected result as a DuckDB reference query, written for
simplicity rather than scale. The tests compare job output against these queries.
"""


def floor_to(expr: str, size: int) -> str:
    return f"({expr} - (({expr} % {size}) + {size}) % {size})"


def end_of(expr: str, size: int) -> str:
    return f"({floor_to(expr, size)} + {size})"


def sliding_window_ends(expr: str, size: int, slide: int) -> str:
    """Return SQL for the end of each sliding window containing `expr`, one row per window."""
    return f"{floor_to(expr, slide)} + {slide} * unnest(generate_series(1, {size // slide}))"


def top_three(
    query: str, item_column: str, count_alias: str, groups: str = "window_end"
) -> str:
    return f"""
        SELECT {groups},
               row_number() OVER (
                   PARTITION BY {groups} ORDER BY count(*) DESC, {item_column}
               )::INT AS rank,
               {item_column}, count(*) AS {count_alias}
        FROM ({query}) GROUP BY {groups}, {item_column} QUALIFY rank <= 3"""


def strip_trailing_cr(expr: str) -> str:
    return rf"regexp_replace({expr}, '\r\z', '')"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS {data_type}), NULL)"


def parse_finite_double(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({expr}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    )
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def decimal_text(expr: str) -> str:
    """Return SQL that formats a double as its shortest round-trip string.

    Uses scientific notation (`1.5E7`, `1.5E-4`) for non-zero magnitudes >= 1e7 or < 1e-3.
    """
    candidates = f"[printf('%.' || digits || 'E', {expr}) FOR digits IN range(1, 17)]"
    shortest = (
        f"list_filter({candidates}, lambda text: TRY_CAST(text AS DOUBLE) = {expr})[1]"
    )
    scientific = rf"regexp_replace({shortest}, 'E\+?(-?)0*', 'E\1')"
    use_fixed_point = f"{expr} = 0 OR abs({expr}) >= 1e-3 AND abs({expr}) < 1e7"
    return f"if({use_fixed_point}, {expr}::VARCHAR, {scientific})"


def split_fields(lines_query: str) -> str:
    return f"SELECT *, string_split({strip_trailing_cr('line')}, ',') AS f FROM ({lines_query})"


def parse_sensor_records(lines_query: str) -> str:
    """Return SQL that parses `id,ts,temperature` lines and drops invalid ones."""
    return f"""
        SELECT *, f[1] AS sensor_id, {parse_integer("f[2]")} AS ts, {parse_finite_double("f[3]")} AS temperature
        FROM ({split_fields(lines_query)}) WHERE ts IS NOT NULL AND temperature IS NOT NULL"""


# Maximum event time among the rows that arrived before the current one.
MAX_PRECEDING_TS = (
    "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

TEMPERATURE_TEXT = decimal_text("temperature")
READING_TEXT = (
    f"concat('SensorReading(', sensor_id, ',', ts, ',', {TEMPERATURE_TEXT}, ')')"
)
