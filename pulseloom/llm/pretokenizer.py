r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

The pre-tokens are the matches of the GPT-2 pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With lookahead encoded in the character classes, an eight-state finite-state machine finds the
matches. Each class defines a state transition function, and function composition is associative,
so a parallel prefix scan computes the state after every character in O(log n) array operations.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseloom.llm.texts import (
    character_table,
    to_code_points,
    to_binary_array,
    to_utf8_bytes,
)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3  # Whitespace followed by more whitespace or the end of the text
    LAST_SPACE = 4  # A space before non-whitespace; prefixes the next pre-token
    LAST_BLANK = 5  # Other whitespace before non-whitespace; forms its own pre-token
    APOSTROPHE_1 = 6  # Starts a one-letter contraction
    APOSTROPHE_2 = 7


class State(IntEnum):
    """Pre-tokenizer states. The first four are runs of the `CharClass` with the same value."""

    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    BLANKS = 3
    AFTER_SPACE = 4
    BETWEEN = 5
    OWES_1 = 6  # One letter of a contraction remains
    OWES_2 = 7


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if state in (State.OWES_1, State.OWES_2):
        return State.OWES_1 if state is State.OWES_2 else State.BETWEEN, False
    base_class = CharClass.OTHER if char_class >= CharClass.APOSTROPHE_1 else char_class
    if base_class <= CharClass.BLANK and state in (
        State(base_class),
        State.AFTER_SPACE,
    ):
        return State(base_class), False
    token_start_states = {
        CharClass.LAST_SPACE: State.AFTER_SPACE,
        CharClass.LAST_BLANK: State.BETWEEN,
        CharClass.APOSTROPHE_1: State.OWES_1,
        CharClass.APOSTROPHE_2: State.OWES_2,
    }
    return token_start_states.get(char_class, State(base_class)), True


class Pretokenizer:
    """Splits texts using precomputed character class and transition composition tables."""

    def __init__(self) -> None:
        predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        tables = map(character_table, predicates)
        classes = [CharClass.LETTER, CharClass.NUMBER, CharClass.BLANK]
        self._classes = np.select(list(tables), classes, CharClass.OTHER).astype(
            np.uint8
        )
        # Arrow treats the four ASCII information separators as whitespace, but Unicode does not.
        self._classes[0x1C:0x20] = CharClass.OTHER

        transitions = np.array(
            [
                [_transition(state, char_class) for state in State]
                for char_class in CharClass
            ]
        )
        next_states = transitions[..., 0]
        self._begins_piece = transitions[..., 1].astype(bool).ravel()
        # Reset the state at each text's first character so it does not leak between texts.
        reset_transitions = next_states[:, [State.BETWEEN] * len(State)]
        generators = [
            *map(tuple, next_states.tolist()),
            *map(tuple, reset_transitions.tolist()),
        ]
        functions = _composition_closure(generators)
        function_to_id = {function: index for index, function in enumerate(functions)}
        self._generators = np.array(
            [function_to_id[generator] for generator in generators], dtype=np.int32
        )
        self._composed = np.array(
            [[function_to_id[_then(f, g)] for g in functions] for f in functions],
            dtype=np.int32,
        )
        self._outcomes = np.array(functions, dtype=np.uint8)[:, State.BETWEEN]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a flat binary array, and each text's offsets into it."""
        code_points, offsets = to_code_points(texts)
        classes = self._classify(code_points, offsets)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        function_ids = self._generators.take(classes)
        function_ids[text_starts] = self._generators[
            len(CharClass) + classes[text_starts]
        ]
        prev_states = np.roll(self._outcomes.take(self._scan(function_ids)), 1)
        prev_states[text_starts] = State.BETWEEN
        is_token_start = self._begins_piece.take(classes * len(State) + prev_states)
        data, byte_offsets = to_utf8_bytes(texts)
        token_starts = np.flatnonzero(
            np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        ).compress(is_token_start)
        return to_binary_array(
            data, np.append(token_starts, len(data))
        ), token_starts.searchsorted(byte_offsets)

    def _classify(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_whitespace = classes == CharClass.BLANK.value
        is_non_whitespace = np.append(~is_whitespace, False)
        is_non_whitespace[offsets] = False
        whitespace_ends = np.flatnonzero(is_whitespace & is_non_whitespace[1:])
        classes[whitespace_ends] = np.where(
            code_points[whitespace_ends] == ord(" "),
            CharClass.LAST_SPACE,
            CharClass.LAST_BLANK,
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            offsets[offsets.searchsorted(apostrophes, side="right")] - apostrophes - 1
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars >= len(suffix)]
            for distance, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + distance] == ord(letter)]
            classes[matches] = (
                CharClass.APOSTROPHE_1 if len(suffix) == 1 else CharClass.APOSTROPHE_2
            )
        return classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill the gaps."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            self._compose(function_ids[:-1:2], function_ids[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], function_ids[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return all transition functions composable from `generators` (only a few hundred)."""
    visited, frontier = set(), set(generators)
    while frontier:
        visited |= frontier
        frontier = {_then(f, g) for f in frontier for g in generators} - visited
    return sorted(visited)
