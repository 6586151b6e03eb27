import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pulseloom.llm import near_duplicates
from pulseloom.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from pulseloom.llm.shingles import ShingleSets
from pulseloom.plans.joins import BROADCAST_SETTING
from pulseloom.session import settings as session_settings
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(
    texts: list, width: int, may_meet=lambda a, b: True
) -> list[int]:
    sets, labels = [reference_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            sets[a]
            and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
            and may_meet(a, b)
        ):
            pair = labels[a], labels[b]
            labels = [min(pair) if label in pair else label for label in labels]
    return labels


def make_number_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def make_near_duplicates(count: int, max_edits: int, seed: int = 1) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = make_prose(seed, 60).split()
        for position in rng.sample(range(60), rng.randint(1, max_edits)):
            words[position] = rng.choice("xy")
        texts.append(" ".join(words))
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé  \n", max_size=16), min_size=1, max_size=10),
    st.integers(1, 3),
)
def test_shingle_counts_and_groups_match_reference(texts, width):
    sets = ShingleSets.of(pa.array(texts), width)
    assert sets.sizes.tolist() == [
        len(reference_shingles(text, width)) for text in texts
    ]
    assert sets.groups(Fraction(4, 5)).tolist() == reference_components(texts, width)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(30, 39)), min_size=2, max_size=4)
)
@example([(0, 10), (0, 8)])
def test_grouping_is_exact_near_jaccard_threshold(spans):
    texts = [make_number_text(*span) for span in spans]
    groups = ShingleSets.of(pa.array(texts), 1).groups(Fraction(4, 5))
    assert groups.tolist() == reference_components(texts, 1)


def test_union_sketch_is_elementwise_minimum_with_no_empty_bins():
    texts = [*map(str, range(40)), make_number_text(0, 40)]
    *element_sketches, union_sketch = ShingleSets.of(pa.array(texts), 1).sketches(64)
    assert np.max(element_sketches) < np.iinfo(np.uint64).max
    assert np.array_equal(union_sketch, np.min(element_sketches, axis=0))


@pytest.mark.parametrize("unit", [1, 100])
def test_sketches_estimate_jaccard_as_accurately_as_independent_hashes(unit):
    starts = [(20 * pair + side) * unit for pair in range(200) for side in (0, 1)]
    texts = [make_number_text(start, start + 9 * unit) for start in starts]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(128)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5


def test_groups_match_brute_force(spark):
    chain = [make_number_text(start, start + 10) for start in range(1000, 1012)]
    below_threshold = [make_number_text(0, 90), make_number_text(10, 100)]
    long_text = make_prose(3, 200_000)
    edge_cases = [
        None,
        "",
        " \n",
        None,
        "One",
        "one",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts = [
        *make_near_duplicates(60, 6),
        *chain,
        *below_threshold,
        *[make_prose(9)] * 30,
        *edge_cases,
    ]
    random.Random(2).shuffle(texts)
    groups = group_near_duplicates(
        make_documents(spark, texts), Similarity(shingle_words=2)
    )
    assert collect_by_id(groups, "n_shingles", "component_id", "kept") == [
        (len(reference_shingles(text, 2)), label, label == doc_id)
        for doc_id, (text, label) in enumerate(
            zip(texts, reference_components(texts, 2))
        )
    ]


def test_multi_tile_buckets_lose_no_edges_with_broadcast_disabled(spark):
    """Use only two coarse LSH bands so other buckets cannot mask a missed edge."""
    texts = make_near_duplicates(70, 7) + make_near_duplicates(30, 4, seed=2)
    keys = ShingleSets.of(pa.array(texts), 2).band_keys(2, 1)
    expected = reference_components(
        texts, 2, may_meet=lambda a, b: (keys[a] == keys[b]).any()
    )
    assert 5 < len(set(expected)) < 80
    similarity = Similarity(shingle_words=2, bands=2, rows=1, block_bytes=2000)
    no_broadcast_conf = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf):
        groups = group_near_duplicates(make_documents(spark, texts), similarity)
    assert collect_by_id(groups, "component_id") == expected


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments in each comparison round."""
    counts = []
    original_compare = near_duplicates._compare

    def compare_spy(tiles, *args):
        counts.append(tiles.selectExpr("explode(partners)").count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return counts


def test_large_group_has_linear_cost_even_if_first_candidate_is_not_duplicate(
    spark, seats
):
    texts = [
        make_number_text(0, 75),
        *[f"{make_number_text(0, 100)} copy{n}" for n in range(600)],
    ]
    similarity = Similarity(shingle_words=1, block_bytes=6000)
    groups = group_near_duplicates(make_documents(spark, texts), similarity)
    assert collect_by_id(groups, "component_id") == [0, *[1] * 600]
    assert sum(seats) < 8 * len(texts)


def test_texts_sharing_a_passage_are_grouped_correctly_at_linear_cost(spark, seats):
    passage = make_number_text(0, 80)
    below_threshold = [
        f"{passage} {make_number_text(100 * n, 100 * n + 21)}" for n in range(1, 601)
    ]
    on_threshold = [
        f"{passage} {make_number_text(100 * n, 100 * n + 20)}" for n in range(601, 611)
    ]
    near_duplicate_texts = [f"{text} more" for text in below_threshold[::100]]
    texts = [*below_threshold, *near_duplicate_texts, *on_threshold, passage]
    similarity = Similarity(shingle_words=1, block_bytes=6000)
    groups = group_near_duplicates(make_documents(spark, texts), similarity)
    assert collect_by_id(groups, "component_id") == reference_components(texts, 1)
    assert sum(seats) < 4 * len(texts)


def test_deduplication_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = make_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} end"),
        (None, text),
        (8, None),
        (9, "a"),
        (9, "b"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "id", "kept", "count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (5, text),
        (8, None),
        (9, "b"),
    ]
