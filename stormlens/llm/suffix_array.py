"""Maximal repeats of a few texts, by an enhanced suffix array.

The tree of common-prefix intervals is scanned with a stack.  An interval is a group of
suffixes that begin with the same string; if the characters before them differ, that string
is a maximal repeat, and the interval has all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MIXED = -1                  # the suffixes of an interval follow different characters


_PACKED = 7                  # symbols of 9 bits that one number holds
_QUARTERS = 4                # ranks in a row that cover the longest text


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of numbers, and the order that sorts them."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return rank, order


def _ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The values ``width`` places on, 0 beyond the end."""
    return np.append(values[width:], np.zeros(min(width, len(values)), values.dtype))


def _sorted_suffixes(symbols: np.ndarray, longest: int, chosen: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all suffixes by their first 7, 14, 28, ... symbols, and the chosen ones in
    order of ``longest`` symbols or more.

    Ranks go up to a quarter of ``longest``; four in a row then order the chosen suffixes.
    """
    keys = np.zeros(len(symbols), np.int64)
    for i in range(_PACKED):
        keys = keys << 9 | _ahead(symbols, i)
    ranks, width = [_ranked(keys)[0]], _PACKED
    joined = lambda rank, after: rank * (len(symbols) + 1) + after
    while _QUARTERS * width < longest:
        ranks.append(_ranked(joined(ranks[-1], _ahead(ranks[-1] + 1, width)))[0])
        width *= 2
    first, *others = [_ahead(ranks[-1] + 1, i * width)[chosen] for i in range(_QUARTERS)]
    halves = _ranked(joined(first, others[0]))[0], _ranked(joined(others[1], others[2]))[0]
    return ranks, chosen[np.argsort(joined(*halves))]


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, and text numbers and offsets of all occurrences, of each maximal repeat.

    Repeats have ``least`` bytes or more and lie within texts.  A repeat is maximal if its
    occurrences don't all go on, or all begin, with the same byte.
    """
    if not texts:
        return
    sizes = np.array([len(t) for t in texts])
    begins = np.append(0, np.cumsum(sizes + 1)[:-1])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[begins + sizes] = 0                                  # ends a text
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    left = (begins + sizes)[text_of] - np.arange(len(symbols))   # bytes up to the text's end
    ranks, order = _sorted_suffixes(symbols, int(sizes.max()), np.flatnonzero(left >= max(least, 1)))
    if not len(order):
        return
    a, b = order[:-1].copy(), order[1:].copy()
    room = np.minimum(left[a], left[b])
    shared = np.zeros(len(a), np.int64)                          # symbols that neighbours have in common
    steps = [(r, _PACKED << i) for i, r in reversed(list(enumerate(ranks)))] + [(symbols, 1)] * (_PACKED - 1)
    steps = steps[:1] * (_QUARTERS - 1) + steps
    for values, width in steps:
        inside = np.maximum(a, b) < len(symbols)
        equal = np.zeros(len(a), bool)                           # once unequal, the next symbols stay so
        equal[inside] = values[a[inside]] == values[b[inside]]
        shared += equal * width
        a += equal * width
        b += equal * width
    common = np.append(0, np.minimum(shared, room))
    before = np.where(order == begins[text_of[order]], _MIXED, symbols[order - 1])
    # Only stretches of suffixes that share enough with their neighbours hold repeats.
    long = np.append(common[1:] >= least, False)
    first = np.flatnonzero(long & ~np.append(False, long[:-1]))
    last = np.flatnonzero(~long & np.append(False, long[:-1]))
    for lo, hi in zip(first.tolist(), last.tolist(), strict=True):
        shared, chars = common[lo + 1:hi + 1].tolist() + [0], before[lo:hi + 1].tolist()
        stack: list[list[int]] = []                              # length, first suffix, character before
        for i, length in enumerate(shared):
            start, char = i, chars[i]
            while stack and stack[-1][0] > length:
                size, start, above = stack.pop()
                char = char if char == above else _MIXED
                if char == _MIXED:
                    found = order[lo + start:lo + i + 1]
                    yield size, text_of[found], found - begins[text_of[found]]
            if stack and stack[-1][0] == length:
                stack[-1][2] = char if char == stack[-1][2] else _MIXED
            elif length:
                stack.append([length, start, char])
