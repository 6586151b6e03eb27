"""DuckDB reference queries for the word count jobs."""

from pulseloom.jobs.sql_parts import strip_trailing_cr

_TOKENS = f"""
    SELECT seq, generate_subscripts(words, 1)::INT AS token_no, unnest(words) AS word
    FROM (
        SELECT seq, {strip_trailing_cr("line")} AS text, string_split(rtrim(text, ' '), ' ') AS words
        FROM word_lines
    )
    WHERE NOT regexp_full_match(text, ' +')"""

WORD_COUNTS = f"SELECT word, count(*) AS occurrences FROM ({_TOKENS}) GROUP BY word"
NON_EMPTY_WORD_COUNTS = f"SELECT * FROM ({WORD_COUNTS}) WHERE word != ''"

RUNNING_WORD_COUNTS = f"""
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, token_no) AS running_count
    FROM ({_TOKENS})"""
