import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseloom.llm.frames import with_computed_columns
from pulseloom.llm.texts import chunks, to_code_points, split_words
from tests.llm.corpus import collect_by_id, make_documents


@settings(deadline=None)
@given(st.lists(st.text("ab é😀\t\n\xa0", max_size=12), min_size=2, max_size=6))
def test_words_and_code_points_of_sliced_array_match_python(texts):
    column = pa.array(texts).slice(1)
    texts = texts[1:]
    word_ids, word_offsets, vocabulary = split_words(column)
    code_points, char_offsets = to_code_points(column)
    for i, text in enumerate(texts):
        words = vocabulary.take(
            word_ids[word_offsets[i] : word_offsets[i + 1]]
        ).to_pylist()
        assert words == re.findall(rb"\S+", text.encode())
        assert (
            "".join(map(chr, code_points[char_offsets[i] : char_offsets[i + 1]]))
            == text
        )


def test_chunks_respect_size_limit_without_splitting_texts():
    texts = pa.array(["ab", None, "cd", "too long", "e"])
    assert [chunk.to_pylist() for chunk in chunks(texts, 4)] == [
        ["ab", "", "cd"],
        ["too long"],
        ["e"],
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    df = spark.sql("SELECT 0 AS doc_id, string(X'61FF') AS text")
    result_df = with_computed_columns(
        df, "text", lambda texts: {"text": texts}, "text string"
    )
    assert collect_by_id(result_df, "text") == ["a�"]


def test_filter_on_computed_column_evaluates_udf_once(spark):
    result_df = with_computed_columns(
        make_documents(spark, ["a"]), "text", lambda t: {"b": t}, "b string"
    )
    plan = result_df.where("b = 'a'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
