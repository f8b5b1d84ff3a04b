r"""Pre-tokenise text for byte-level BPE using vectorised array operations instead of a regular expression.

The resulting pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is mapped to a symbol using its character class and two code points of lookahead. Each
symbol defines a state transition function. Composition is associative, so a single prefix scan yields
the state at every position, and the state and symbol together determine where a piece starts.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Symbol = IntEnum(
    "Symbol",
    "LETTER NUMBER OTHER BLANK LAST_SPACE LAST_BLANK SHORT_SUFFIX LONG_SUFFIX",
    start=0,
)
State = IntEnum(
    "State",
    "BETWEEN LETTERS NUMBERS OTHERS BLANKS AFTER_SPACE ONE_MORE TWO_MORE",
    start=0,
)

# Suffixes that follow the apostrophe in English contractions.
CONTRACTION_SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")
# The information separators, which Arrow treats as whitespace but Unicode does not.
NON_WHITESPACE_CONTROLS = range(0x1C, 0x20)
SURROGATES = range(0xD800, 0xE000)
RUN_STATES = {Symbol.LETTER: State.LETTERS, Symbol.NUMBER: State.NUMBERS}


def piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece in concatenated UTF-8 texts, followed by the end offset."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(byte_offsets, text_bounds)] = True

    symbols = _classify_symbols(code_points, is_text_start)
    symbols[is_text_start[:-2]] += len(Symbol)
    symbol_function_ids, composition_table, piece_start_table = _build_automaton()
    prefixes = np.zeros_like(symbols)
    prefixes[1:] = _prefix_scan(
        symbol_function_ids.take(symbols[:-1]), composition_table
    )
    return np.append(
        byte_offsets[_look_up(piece_start_table, prefixes, symbols)], len(data)
    )


def _classify_symbols(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    symbols = _build_code_point_classes().take(code_points)
    is_blank = symbols == Symbol.BLANK.value
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-2])
    symbols[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), Symbol.LAST_SPACE, Symbol.LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        symbols[matches] = (
            Symbol.SHORT_SUFFIX if len(suffix) == 1 else Symbol.LONG_SUFFIX
        )
    return symbols


def _step(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if symbol == Symbol.LETTER and state in (State.ONE_MORE, State.TWO_MORE):
        return State.ONE_MORE if state == State.TWO_MORE else State.BETWEEN, False
    if symbol == Symbol.BLANK:
        return State.BLANKS, state != State.BLANKS
    if symbol in (Symbol.LAST_SPACE, Symbol.LAST_BLANK):
        return State.AFTER_SPACE if symbol == Symbol.LAST_SPACE else State.BETWEEN, True
    run_state = RUN_STATES.get(symbol, State.OTHERS)
    if state in (run_state, State.AFTER_SPACE):
        return run_state, False
    return {
        Symbol.SHORT_SUFFIX: State.ONE_MORE,
        Symbol.LONG_SUFFIX: State.TWO_MORE,
    }.get(symbol, run_state), True


def _prefix_scan(function_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose every prefix in linear work: compose adjacent pairs, scan them recursively, then fill in the rest."""
    if len(function_ids) < 2:
        return function_ids
    prefixes = function_ids.copy()
    prefixes[1::2] = _prefix_scan(
        _look_up(composition_table, function_ids[:-1:2], function_ids[1::2]),
        composition_table,
    )
    prefixes[2::2] = _look_up(composition_table, prefixes[1:-1:2], function_ids[2::2])
    return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for the small set of transition functions reachable by composition, indexed by id.

    The tables give each symbol's function, the composition of two functions, and whether a symbol starts a
    piece after a given function. A second set of symbols marks the start of a text and ignores the previous state.
    """
    transitions = [[_step(state, symbol) for state in State] for symbol in Symbol]
    transitions += [[_step(State.BETWEEN, symbol)] * len(State) for symbol in Symbol]
    symbol_functions = [
        tuple(next_state for next_state, _ in row) for row in transitions
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(dict.fromkeys([tuple(State), *symbol_functions]))
    for function in functions:
        functions += sorted(
            {compose(function, other) for other in symbol_functions}.difference(
                functions
            )
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    return (
        np.array([function_ids[function] for function in symbol_functions], np.uint8),
        np.array(
            [
                [function_ids[compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint8,
        ),
        np.array(
            [
                [row[function[State.BETWEEN]][1] for row in transitions]
                for function in functions
            ]
        ),
    )


@cache
def _build_code_point_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than the interpreter's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[[*NON_WHITESPACE_CONTROLS, *SURROGATES]] = ord("?")
    characters = pa.array(code_points.view("<U1"))
    predicates = {
        Symbol.LETTER: pc.utf8_is_alpha,
        Symbol.NUMBER: pc.utf8_is_numeric,
        Symbol.BLANK: pc.utf8_is_space,
    }
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in predicates.values()
    ]
    return np.select(masks, list(predicates), Symbol.OTHER).astype(np.uint8)
