import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseloom.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from pulseloom.llm.suffix_array import SENTINEL, SuffixArray
from pulseloom.llm.tables import BENCHMARK
from pulseloom.plans.joins import BROADCAST_SETTING
from pulseloom.session import settings as session_settings
from pulseloom.storage import shared_folder
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(20))
WORD_IDS = st.lists(st.sampled_from([SENTINEL, 1, 1, 1, 2, 2, 3]), max_size=40)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_occurrences(phrase: list, words: list) -> list[int]:
    return [
        start
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def make_random_texts(seed: int, count: int, word_limit: int) -> list[str]:
    rng = random.Random(seed)
    pieces = ["a ", "A, ", "b_", "c\n", "é ", "É ", "7-"]
    return [
        "".join(rng.choices(pieces, k=rng.randrange(word_limit))) for _ in range(count)
    ]


@settings(deadline=None)
@given(WORD_IDS, WORD_IDS)
def test_suffix_array_finds_all_phrase_occurrences(words, query):
    index = SuffixArray(np.array([*words, SENTINEL]))
    actual = {
        (start, length): sorted(index.positions[low:high])
        for length, starts, lower_bounds, upper_bounds in index.search(
            np.array([*query, SENTINEL])
        )
        for start, low, high in zip(starts, lower_bounds, upper_bounds)
    }
    phrases = {(a, b - a): query[a:b] for b in range(len(query) + 1) for a in range(b)}
    expected = {
        key: find_occurrences(phrase, words)
        for key, phrase in phrases.items()
        if SENTINEL not in phrase
    }
    assert actual == {
        key: positions for key, positions in expected.items() if positions
    }


def test_long_match_is_extended_only_from_first_word():
    words = np.array([*range(1, 2000), SENTINEL])
    starts_by_step = [
        matches.starts.tolist()
        for matches in SuffixArray(words).search(words, complete_up_to=13)
    ]
    assert (
        starts_by_step[12] == list(range(1987)) and starts_by_step[13:] == [[0]] * 1986
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 600])
def test_contamination_matches_brute_force_ngram_scan(spark, block_bytes):
    texts = [*make_random_texts(1, 150, 60), None, ""]
    items = [
        *enumerate(make_random_texts(2, 14, 12)),
        (3, "c c c c c"),
        (None, "7 7 b"),
        (20, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_hit", "matches", "item_id"
    )
    benchmark = make_df(spark, items * 2, BENCHMARK.schema)
    result = find_contamination(
        docs, benchmark, window=4, min_percent=30, block_bytes=block_bytes
    )
    rows = collect_by_id(
        result, "n_words", "n_hit", "item_ids", "contaminated", "matches"
    )
    for words, (*stats, matches) in zip(map(words_of, texts), rows, strict=True):
        hits, matched_ids = set(), set()
        for item_id, item in ((item_id, words_of(text)) for item_id, text in items):
            size = min(len(item), 4)
            for item_start in range(len(item) - size + 1 if item else 0):
                for start in find_occurrences(
                    item[item_start : item_start + size], words
                ):
                    hits.update(range(start, start + size))
                    matched_ids.add(item_id)
        is_contaminated = bool(hits) and 10 * len(hits) >= 3 * len(words)
        assert stats == [
            len(words),
            len(hits),
            sorted(map(str, matched_ids - {None})),
            is_contaminated,
        ]
        assert {m["start"] + n for m in matches for n in range(m["length"])} == hits


def test_multi_block_benchmark_stores_no_text_and_needs_no_broadcast(spark):
    items = [make_prose(seed, 20, "south") for seed in range(8)]
    texts = [
        *[make_prose(seed, 20_000) for seed in range(10)],
        *items,
        *[" ".join(items)] * 3,
        None,
    ]
    benchmark = make_df(spark, enumerate(items), BENCHMARK.schema)
    size_before = shared_folder(spark).size()
    no_broadcast_conf = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf):
        result = find_contamination(
            make_documents(spark, texts), benchmark, block_bytes=500
        )
        assert collect_by_id(result, "n_hit") == [*[0] * 10, *[20] * 8, *[160] * 3, 0]
    assert shared_folder(spark).size() - size_before < 20_000


def test_default_thresholds_are_13_words_and_5_percent(spark):
    def make_overlapping_text(overlap_words: int, total_words: int) -> str:
        return " ".join(
            [
                make_prose(1, total_words - overlap_words),
                *BENCHMARK_ITEM.split()[2 : 2 + overlap_words],
            ]
        )

    texts = [
        make_overlapping_text(12, 20),
        make_overlapping_text(13, 260),
        make_overlapping_text(13, 261),
        make_overlapping_text(18, 700_000),
        None,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "contaminated")
    benchmark = make_df(
        spark, [(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)], BENCHMARK.schema
    )
    clean_df = decontaminate(docs.union(docs.where("doc_id = 0")), benchmark)
    assert collect_by_id(clean_df, "doc_id", "contaminated") == [
        (n, "mine") for n in (0, 0, 2, 3, 4)
    ]
    assert collect_by_id(find_contamination(docs, benchmark), "item_ids", "matches")[
        3
    ] == (
        ["10", "9"],
        [{"start": 699_982, "length": 18, "item_id": "10", "item_start": 2}],
    )


def test_finds_first_occurrence_of_longest_match_per_item(spark):
    texts = make_random_texts(3, 40, 30)
    items = [*make_random_texts(4, 10, 12), "unseen"]
    expected = []
    for item_id, item in enumerate(map(words_of, items)):
        candidates = [
            (a - b, doc_id, start, a)
            for b in range(len(item) + 1)
            for a in range(b)
            for doc_id, text in enumerate(texts)
            for start in find_occurrences(item[a:b], words_of(text))
        ]
        if candidates:
            negated_length, *location = min(candidates)
            expected.append((str(item_id), -negated_length, *location))
    benchmark = make_df(spark, enumerate(items), BENCHMARK.schema)
    assert (
        collect_sorted_rows(
            find_longest_matches(
                make_documents(spark, texts), benchmark, block_bytes=500
            )
        )
        == expected
    )


def test_handles_empty_inputs(spark):
    docs = make_documents(spark, [BENCHMARK_ITEM])
    benchmark = make_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK.schema)
    assert collect_by_id(
        find_contamination(docs, benchmark.limit(0)), "n_words", "n_hit"
    ) == [(20, 0)]
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
