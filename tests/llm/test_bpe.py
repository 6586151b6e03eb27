import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseloom.llm.bpe import decode, encode
from pulseloom.llm.pretokenizer import Pretokenizer
from pulseloom.llm.queries import RANKS_FILE
from pulseloom.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_df,
    make_prose,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''  \n\t\xa0\x1c\x85stmdrevllS1²Ⅷ.é́中😀\0"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer() -> Pretokenizer:
    return Pretokenizer()


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=20), min_size=1, max_size=8))
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(texts))
    actual = pa.ListArray.from_arrays(offsets, pieces.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text("aeht é中", min_size=1, max_size=40), max_size=8))
def test_batch_merge_matches_per_piece_merge(vocabulary, texts):
    pieces = [text.encode() for text in texts]
    merged = vocabulary.merge_all(pa.array(pieces, pa.large_binary()))
    assert merged.to_pylist() == [vocabulary.merge(piece) for piece in pieces]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, library, packed):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(30))) for _ in range(3000)
    ]
    cache_filling_text = " ".join(map(str, range(10**9, 10**9 + 150_000)))
    texts += [
        None,
        "",
        texts[0],
        "<|endoftext|>",
        "a" * 20_001,
        cache_filling_text,
        make_prose(1, 5000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "decoded"
    )
    decoded_df = decode(encode(docs, vocabulary, packed=packed), vocabulary)
    rows = collect_by_id(decoded_df, "token_ids", "token_offsets", "decoded")
    for text, (ids, offsets, decoded) in zip(texts, rows, strict=True):
        expected = library.encode_ordinary(text or "")
        assert (np.frombuffer(ids, "<u4").tolist() if packed else ids) == expected
        assert (
            offsets
            == [0, *accumulate(map(len, library.decode_tokens_bytes(expected)))][:-1]
        )
        assert decoded == (text or "").encode()


def test_decode_handles_empty_input_partial_utf8_and_invalid_ids(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    token_lists = [None, [], [partial_utf8_id], [1, None], [-1], [1, vocabulary.size]]
    df = make_df(spark, enumerate(token_lists), "doc_id bigint, token_ids array<int>")
    assert collect_by_id(decode(df, vocabulary), "decoded") == [
        b"",
        b"",
        b"\xc3",
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark, vocabulary):
    assert decode(encode(make_documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
