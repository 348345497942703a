"""Suffix arrays by induced sorting, with permuted common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of the suffixes of `symbols` in order; the last symbol must be the only 0.

    A suffix is small if it sorts before the one that follows it, else large. Sorted
    leftmost small substrings are named and their order found by recursion; one pass
    over the array then induces the large suffixes and one the small ones.
    """
    n = len(symbols)
    if n == 1:
        return [0]
    values = np.array(symbols)
    small = _small_suffixes(values)
    leftmost = (np.flatnonzero(small[1:] > small[:-1]) + 1).tolist()
    ends = np.cumsum(np.bincount(values)).tolist()
    flags = small.tobytes()
    order = [i for i in _induce(symbols, flags, ends, leftmost) if flags[i] and i and not flags[i - 1]]
    stop = dict(zip(leftmost, [*(i + 1 for i in leftmost[1:]), n]))
    name, names, before = 0, {}, None
    for i in order:
        now = symbols[i : stop[i]]
        name += now != before
        names[i], before = name - 1, now
    if name < len(order):
        order = [leftmost[i] for i in suffix_array([names[i] for i in leftmost])]
    return _induce(symbols, flags, ends, order)


def _small_suffixes(values: np.ndarray) -> np.ndarray:
    """1 where a suffix sorts before the next one; equal neighbours take the kind of what follows them."""
    n = len(values)
    rises = np.r_[values[:-1] < values[1:], True]
    differs = np.r_[values[:-1] != values[1:], True]
    following = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return rises[following].astype(np.uint8)


def _induce(symbols: list[int], small: bytes, ends: list[int], leftmost: list[int]) -> list[int]:
    """All suffixes in order, given the order of the leftmost small ones (or of their first symbols)."""
    array = [0] * len(symbols)
    tails = ends.copy()
    for i in reversed(leftmost):
        tails[symbols[i]] -= 1
        array[tails[symbols[i]]] = i
    heads = [0, *ends]
    for i in array:
        if i and not small[i - 1]:
            symbol = symbols[i - 1]
            array[heads[symbol]] = i - 1
            heads[symbol] += 1
    tails = ends.copy()
    for i in reversed(array):
        if i and small[i - 1]:
            symbol = symbols[i - 1]
            tails[symbol] -= 1
            array[tails[symbol]] = i - 1
    return array


def permuted_common_prefixes(symbols: list[int], array: list[int]) -> list[int]:
    """For each start in text order, the length it shares with the suffix just before it in `array`."""
    before = [0] * len(symbols)
    for previous, start in zip(array, array[1:]):
        before[start] = previous
    shared = [0] * len(symbols)
    length = 0
    for start in range(len(symbols) - 1):
        other = before[start]
        while symbols[start + length] == symbols[other + length]:
            length += 1
        shared[start] = length
        if length:
            length -= 1
    return shared
