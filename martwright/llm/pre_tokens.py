r"""Vectorised pre-tokenization for byte-level BPE, without a regex engine.

BPE merges never cross a pre-token boundary. The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class that encodes the pattern's lookahead, so a small finite automaton can find
the matches. Each class defines a state transition function. Function composition is associative, so a prefix scan
gives the state at every position in a logarithmic number of array operations.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.batches import unflatten_bytes

# The code points with the Unicode property White_Space.
WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# English contraction suffixes that, with the preceding apostrophe, form their own pre-token.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """Character class of a code point. Whitespace directly before non-whitespace is ``SPACE`` or ``BREAK``."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    SPACE = 4
    BREAK = 5
    APOSTROPHE_BEFORE_ONE = 6
    APOSTROPHE_BEFORE_TWO = 7


class State(IntEnum):
    """Automaton state: which characters can extend the current pre-token."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    WHITES = 4
    ANY_RUN = 5
    ONE_MORE = 6
    TWO_MORE = 7


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether this code point starts a pre-token."""
    run_states = {
        CharClass.LETTER: State.LETTERS,
        CharClass.NUMBER: State.NUMBERS,
        CharClass.WHITE: State.WHITES,
    }
    if state in (State.ONE_MORE, State.TWO_MORE):
        return (State.NOTHING if state == State.ONE_MORE else State.ONE_MORE), False
    if char_class in (CharClass.SPACE, CharClass.BREAK):
        return (State.ANY_RUN if char_class == CharClass.SPACE else State.NOTHING), True
    run_state = run_states.get(char_class, State.OTHERS)
    if state in (run_state, State.ANY_RUN):
        return run_state, False
    return {
        CharClass.APOSTROPHE_BEFORE_ONE: State.ONE_MORE,
        CharClass.APOSTROPHE_BEFORE_TWO: State.TWO_MORE,
    }.get(char_class, run_state), True


class _Automaton(NamedTuple):
    """Lookup tables for the transition functions and all their compositions, each identified by an integer id."""

    function_of: np.ndarray  # [is text start, character class] -> function id
    then: (
        np.ndarray
    )  # [first function id, second function id] -> id of their composition
    outcome: np.ndarray  # [function id] -> state reached from the initial state
    starts_slice: np.ndarray  # [state, character class] -> whether a pre-token starts


@cache
def _build_automaton() -> _Automaton:
    transitions = np.array(
        [
            [_transition(state, char_class) for state in State]
            for char_class in CharClass
        ]
    )
    next_states = transitions[:, :, 0]
    base_functions = np.stack(
        (next_states, next_states[:, [State.NOTHING] * len(State)])
    )
    # Encode each function as one integer whose digits are its output states.
    place_values = len(State) ** np.arange(len(State))
    codes = np.unique(base_functions @ place_values)
    num_known = 0
    while len(codes) > num_known:
        functions = codes[:, None] // place_values % len(State)
        num_known = len(codes)
        codes = np.union1d(codes, next_states[:, functions] @ place_values)
    return _Automaton(
        function_of=np.searchsorted(codes, base_functions @ place_values).astype(
            np.int32
        ),
        then=np.searchsorted(codes, functions[:, functions] @ place_values).T.astype(
            np.int32, order="C"
        ),
        outcome=functions[:, State.NOTHING].astype(np.uint8),
        starts_slice=transitions[:, :, 1].T.astype(bool, order="C"),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map code points to classes. Unicode categories L and N come from Arrow, whose tables are newer than Python's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = unflatten_bytes(
        data, np.append(_character_starts(data), len(data))
    ).cast(pa.large_string())
    char_classes = np.full(sys.maxunicode + 1, CharClass.OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = (
        CharClass.LETTER
    )
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = (
        CharClass.NUMBER
    )
    char_classes[WHITE_SPACE] = CharClass.WHITE
    return char_classes


def find_pre_token_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token in concatenated UTF-8 texts, followed by the end offset."""
    automaton = _build_automaton()
    char_offsets = _character_starts(data)
    is_text_start = np.zeros(len(char_offsets) + 2, bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    char_classes = _classify_code_points(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4"), is_text_start
    )
    text_starts = np.flatnonzero(is_text_start[:-2])
    function_ids = automaton.function_of[0].take(char_classes)
    function_ids[text_starts] = automaton.function_of[1].take(char_classes[text_starts])
    prev_states = np.roll(
        automaton.outcome.take(_scan(function_ids, automaton.then)), 1
    )
    prev_states[text_starts] = State.NOTHING
    is_pre_token_start = automaton.starts_slice.take(
        prev_states * np.uint8(len(CharClass)) + char_classes
    )
    return np.append(char_offsets.compress(is_pre_token_start), len(data))


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return the character class of each code point. Lookahead never crosses a text boundary."""
    char_classes = _build_char_class_table().take(code_points)
    is_whitespace = char_classes == np.uint8(CharClass.WHITE)
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1 : len(code_points)]
    )
    char_classes[whitespace_ends] = np.where(
        code_points[whitespace_ends] == ord(" "), CharClass.SPACE, CharClass.BREAK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                ~is_text_start[matches + offset]
                & (code_points.take(matches + offset, mode="clip") == ord(letter))
            ]
        char_classes[matches] = (
            CharClass.APOSTROPHE_BEFORE_ONE
            if len(suffix) == 1
            else CharClass.APOSTROPHE_BEFORE_TWO
        )
    return char_classes


def _scan(function_ids: np.ndarray, compositions: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan under composition: compose pairs, recurse, then fill in the even positions."""
    if len(function_ids) < 2:
        return function_ids
    prefixes = function_ids.copy()
    prefixes[1::2] = _scan(
        compositions.take(function_ids[:-1:2] * len(compositions) + function_ids[1::2]),
        compositions,
    )
    prefixes[2::2] = compositions.take(
        prefixes[1:-1:2] * len(compositions) + function_ids[2::2]
    )
    return prefixes
