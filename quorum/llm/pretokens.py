"""Cuts texts into the pieces that byte-level BPE merges separately.

The cuts are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found without a regular expression. Every code point has a class, and every class is
a function from automaton states to states. Composing functions is associative, so
the state at each position comes from a blocked prefix scan over whole arrays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import tiktoken

# Classes of code points. END stands between texts; ONE, E, RV and L are the letters
# that can follow an apostrophe in a contraction.
END, SPACE, WHITE, LETTER, NUMBER, OTHER, QUOTE, ONE, E, RV, L = range(11)
LETTERS = {LETTER, ONE, E, RV, L}
# States: what the piece so far is. AFTER_RV and AFTER_L follow an apostrophe and a letter.
START, IN_SPACE, IN_WHITE, IN_LETTERS, IN_NUMBER, IN_OTHER, AT_QUOTE, AFTER_RV, AFTER_L = range(9)
CUT_HERE, CUT_BEFORE = 1, 2  # a piece starts at this code point, or at the one before it

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _begin(kind: int) -> int:
    """The state after a piece starts with a code point of this class."""
    if kind in LETTERS:
        return IN_LETTERS
    return {END: START, SPACE: IN_SPACE, WHITE: IN_WHITE, NUMBER: IN_NUMBER,
            OTHER: IN_OTHER, QUOTE: AT_QUOTE}[kind]


def _step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where pieces start."""
    white = kind in (SPACE, WHITE)
    if state in (IN_SPACE, IN_WHITE):
        if white or kind == END:
            return _begin(kind), CUT_HERE if kind == END else 0
        if state == IN_WHITE:
            return _begin(kind), CUT_HERE | CUT_BEFORE
        return (IN_OTHER if kind == QUOTE else _begin(kind)), CUT_BEFORE  # the space joins the piece
    if state == AT_QUOTE:
        if kind in (ONE, RV, L):
            return {ONE: START, RV: AFTER_RV, L: AFTER_L}[kind], 0
        if kind in (OTHER, QUOTE):
            return IN_OTHER, 0
    if (state, kind) in ((AFTER_RV, E), (AFTER_L, L)):
        return START, 0
    if state in (AFTER_RV, AFTER_L):  # no contraction: the letter began a word
        after, cut = _step(IN_LETTERS, kind)
        return after, cut | CUT_BEFORE
    if (state == IN_LETTERS and kind in LETTERS or state == IN_NUMBER and kind == NUMBER
            or state == IN_OTHER and kind in (OTHER, QUOTE)):
        return state, 0
    return _begin(kind), CUT_HERE


def matched(pattern: str) -> np.ndarray:
    """All code points that the pattern matches in the tokenizer library, whose Unicode version may not be Python's."""
    ranks = {bytes([b]): b for b in range(256)}
    found = tiktoken.Encoding("matched", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    return np.frombuffer(found.decode_bytes(found.encode_ordinary(every)).decode().encode("utf-32-le"), dtype=np.uint32)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, ...]:
    """Classes by code point; functions by class; compositions; results from START; cuts."""
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    kinds[matched(r"\p{L}")] = LETTER
    kinds[matched(r"\p{N}")] = NUMBER
    kinds[WHITE_SPACE] = WHITE
    for letters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", ONE), ("e", E), ("rv", RV), ("l", L)):
        kinds[[ord(x) for x in letters]] = kind
    basic = [tuple(_step(s, k)[0] for s in range(9)) for k in range(11)]
    known = {tuple(range(9)): 0}  # the identity comes first
    todo = [*known]
    while todo:  # all functions that compositions of the basic ones give
        f = todo.pop()
        for g in basic:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    functions = np.array([*known], dtype=np.intp)
    compose = np.array([[known[tuple(g[f].tolist())] for g in functions] for f in functions], dtype=np.intp)
    cuts = np.array([[_step(s, k)[1] for k in range(11)] for s in range(9)], dtype=np.uint8)
    return kinds, np.array([known[f] for f in basic], dtype=np.intp), compose, functions[:, START], cuts


def _scan(items: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Inclusive prefix compositions: columns side by side, then the carries of whole rows."""
    n, flat, size = len(items), compose.ravel(), len(compose)
    if n < 64:
        out = items.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], out[i]]
        return out
    width = int(n**0.5) + 1
    rows = -(-n // width)
    grid = np.zeros(rows * width, dtype=np.intp)
    grid[:n] = items
    grid = grid.reshape(rows, width).T.copy()
    for i in range(1, width):
        grid[i] = flat[grid[i - 1] * size + grid[i]]
    carry = np.concatenate(([0], _scan(grid[-1], compose)[:-1]))
    return flat[carry * size + grid].T.ravel()[:n]


def split_pieces(texts: list[str]) -> Iterator[list[bytes]]:
    """The pieces of each text, in UTF-8; joined they give the text."""
    if not texts:
        return
    kinds, functions, compose, states, cuts = _tables()
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1) - 1
    kind = kinds[points]
    kind[ends] = END
    state = states[_scan(functions[kind], compose)]
    cut = cuts[np.concatenate(([START], state[:-1])), kind]
    starts = (cut & CUT_HERE).astype(bool)
    starts[:-1] |= (cut[1:] & CUT_BEFORE).astype(bool)
    at = np.flatnonzero(starts)
    firsts = np.searchsorted(at, np.concatenate(([0], ends[:-1] + 1))).tolist()
    lasts = np.searchsorted(at, ends).tolist()
    data = joined.encode()
    if len(data) > len(points):
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        at = (np.cumsum(width) - width)[at]
    pieces = [data[a:b] for a, b in pairwise(at.tolist())]
    for first, last in zip(firsts, lasts, strict=True):
        yield pieces[first:last]
