"""Byte-level byte pair encoding (BPE) and decoding, with tiktoken-compatible token IDs.

Texts are pretokenized in batches, pieces missing from the task's cache are merged in batches, and
token IDs are gathered with vectorized operations. Neither encoding nor decoding needs a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pulseloom.llm.frames import with_computed_columns
from pulseloom.llm.pretokenizer import Pretokenizer
from pulseloom.llm.texts import lengths_to_offsets, to_binary_array, to_utf8_bytes
from pulseloom.llm.vocabulary import Vocabulary

PACKED_ID = np.dtype("<u4")
CACHE_BYTES = 4 * 2**20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add `token_ids` and `token_offsets`, each token's starting byte offset in the UTF-8 text.

    The IDs are an array or, if `packed`, a binary value of little-endian 32-bit integers as used by
    training data loaders. Existing columns with these names are replaced. Each row is encoded
    independently and without truncation, and null or empty text yields no tokens. Special token
    strings are encoded as ordinary text.
    """
    encoder = _Encoder(vocabulary, packed)
    return with_computed_columns(docs, text_col, encoder.columns, encoder.schema)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token IDs into a `decoded` column, replacing any existing one.

    The output is binary because a token range may start or end inside a multi-byte character. An
    empty or null input yields empty bytes. An input containing a null or unknown ID yields null.
    """
    return with_computed_columns(
        df, ids_col, partial(_decode_ids, vocabulary.tokens), "decoded binary"
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Encode and then decode in one Python worker per task, for verifying a lossless round trip."""
    encoder = _Encoder(vocabulary, packed)

    def round_trip(texts: pa.Array) -> dict:
        encoded = encoder.columns(texts)
        return encoded | _decode_ids(vocabulary.tokens, encoded["token_ids"])

    return with_computed_columns(
        docs, text_col, round_trip, f"{encoder.schema}, decoded binary"
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, packed: bool):
        self.schema = f"token_ids {'binary' if packed else 'array<int>'}, token_offsets array<int>"
        self._pretokenizer = Pretokenizer()
        self._cache = _MergeCache(vocabulary)
        self._token_sizes = pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()
        self._packed = packed

    def columns(self, texts: pa.Array) -> dict:
        pieces, piece_bounds = self._pretokenizer.split(texts)
        ids_by_piece = self._cache.ids_of(pieces)
        ids = ids_by_piece.values.to_numpy()
        bounds = ids_by_piece.offsets.to_numpy()[piece_bounds]
        positions = lengths_to_offsets(self._token_sizes.take(ids))
        offsets = (
            positions[:-1] - positions[bounds[:-1]].repeat(np.diff(bounds))
        ).astype(np.int32)
        ids_by_text = (
            _pack_ids(ids, bounds)
            if self._packed
            else pa.ListArray.from_arrays(bounds, ids)
        )
        return {
            "token_ids": ids_by_text,
            "token_offsets": pa.ListArray.from_arrays(bounds, offsets),
        }


class _MergeCache:
    """Per-task cache of token IDs by piece, seeded with the vocabulary's tokens.

    New pieces are added until the cache is full. Frequent pieces tend to appear early, so entries
    are never evicted.
    """

    def __init__(self, vocabulary: Vocabulary):
        offsets = np.arange(vocabulary.size + 1, dtype=np.int32)
        self._vocabulary = vocabulary
        self._pieces = vocabulary.tokens
        self._ids = pa.ListArray.from_arrays(offsets, offsets[:-1])

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        # Dictionary indices follow first-appearance order, so cached pieces keep their indices.
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode(
            "encode"
        )
        num_cached = len(self._pieces)
        new_ids = self._vocabulary.merge_all(dict_array.dictionary.slice(num_cached))
        ids = pa.concat_arrays([self._ids, new_ids])
        if dict_array.dictionary.nbytes + ids.nbytes <= CACHE_BYTES:
            self._pieces, self._ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices.slice(num_cached))


def _decode_ids(tokens: pa.Array, values: pa.Array) -> dict:
    id_lists = values if pa.types.is_nested(values.type) else _unpack_ids(values)
    ids = id_lists.flatten()
    bounds = lengths_to_offsets(pc.list_value_length(id_lists))
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    data, offsets = to_utf8_bytes(token_bytes)
    is_valid = np.diff(np.flatnonzero(token_bytes.is_null()).searchsorted(bounds)) == 0
    return {
        "decoded": pc.if_else(is_valid, to_binary_array(data, offsets[bounds]), None)
    }


def _pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(
        ids.astype(PACKED_ID).tobytes(), bounds.astype(np.int64) * PACKED_ID.itemsize
    )


def _unpack_ids(values: pa.Array) -> pa.Array:
    data, bounds = to_utf8_bytes(values)
    if (bounds % PACKED_ID.itemsize).any():
        raise ValueError("packed ids must have four bytes each")
    return pa.ListArray.from_arrays(
        bounds // PACKED_ID.itemsize, np.frombuffer(data, PACKED_ID)
    )
