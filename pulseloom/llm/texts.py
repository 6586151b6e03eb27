"""Convert Arrow text columns to flat NumPy arrays for vectorized processing of documents.

Each flat array has *offsets* (`bounds` in fields): document `i` spans `offsets[i]:offsets[i + 1]`.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ASCII_SPACE = b" \t\n\v\f\r"

# Intermediate arrays are roughly a dozen times the chunk size, regardless of Spark's batch size.
CHUNK_SIZE = 2**20
CHUNK_ROWS = 2048


def chunks(values: pa.Array, max_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of a string, binary or list array with at most `max_size` bytes or elements.

    An oversized value gets its own slice. Nulls become empty values, and invalid UTF-8 in strings
    is replaced with U+FFFD.
    """
    if pa.types.is_nested(values.type):
        values = values.fill_null([]) if values.null_count else values
        offsets = lengths_to_offsets(pc.list_value_length(values))
    else:
        values = _valid_text(values.fill_null("") if values.null_count else values)
        offsets = lengths_to_offsets(pc.binary_length(values))
    start = 0
    while start < len(values):
        n_rows = (
            int(offsets.searchsorted(offsets[start] + max_size, side="right"))
            - 1
            - start
        )
        chunk = values.slice(start, min(max(n_rows, 1), CHUNK_ROWS))
        start += len(chunk)
        yield chunk


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def offsets_to_doc_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the document index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts))


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts, space, separator)


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def character_table(test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Evaluate an Arrow predicate such as `utf8_is_alpha` for every code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    byte_lengths = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, side="right"
    )
    characters = to_binary_array(
        code_points.tobytes().decode("utf-32-le").encode(),
        lengths_to_offsets(byte_lengths),
    )
    return test(characters.cast(pa.large_string())).to_numpy(zero_copy_only=False)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, encoded as indices into a `vocabulary` of byte strings."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word IDs, hashes are stable across chunks."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.ids]


def split_words(texts: pa.Array, separators: bytes = ASCII_SPACE) -> TokenizedTexts:
    """Split each text into words on runs of the ASCII `separators`."""
    data, offsets = to_utf8_bytes(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    words = to_binary_array(
        data.translate(None, separators), lengths_to_offsets(lengths)
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(), starts.searchsorted(offsets), words.dictionary
    )


def _valid_text(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in raw], pa.large_string()
        )
    return texts
