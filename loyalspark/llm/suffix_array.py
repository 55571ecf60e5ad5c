"""Suffix arrays by induced sorting, in whole-array steps, with permuted common prefixes.

A suffix is S-type when it is smaller than the one after it, else L-type; S-type suffixes that
follow an L-type one are "leftmost smaller" (LMS).  Sorting the LMS substrings and then the LMS
suffixes fixes the order of all others, which is induced bucket by bucket.  The string of LMS
names is sorted the same way while its alphabet is small, and by rank doubling otherwise.
"""

from __future__ import annotations

import numpy as np

from loyalspark.llm.blocks import span_hashes

_NONE = np.uint16(0xFFFF)
_RECURSE_BELOW = 300  # distinct names up to which a pass over buckets is worth it


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``text`` (small unsigned integers ending in a unique 0).

    Suffixes that agree on at least ``depth`` symbols may stand in any order among themselves.
    """
    text = text.astype(np.uint16)
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int32))).astype(np.int8)
    decided = np.flatnonzero(step)
    smaller = np.ones(n, bool)
    smaller[:n - 1] = np.repeat(step[decided] > 0, np.diff(decided, prepend=-1))
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    before = np.full((2, n), _NONE)  # the symbol before a suffix, by the type of the suffix it starts
    before[0, 1:] = np.where(smaller[:-1], _NONE, text[:-1])
    before[1, 1:] = np.where(smaller[:-1], text[:-1], _NONE)
    sizes = np.bincount(text)
    if len(lms) <= 1:
        return _induce(text, before, sizes, lms)

    number = np.full(n, -1, np.int32)
    number[lms] = np.arange(len(lms))
    found = number[_induce(text, before, sizes, lms[np.argsort(text[lms], kind="stable")])]
    found = found[found >= 0]
    until = np.append(lms[1:] + 1, n)
    content = span_hashes(text.astype(np.uint64) + np.uint64(1), lms, until)[found]
    names = np.empty(len(lms), np.int64)
    names[found] = np.cumsum(np.append(0, content[1:] != content[:-1]))
    distinct = int(names.max()) + 1
    if distinct == len(lms):
        order = found
    elif distinct < _RECURSE_BELOW:
        order = suffix_array(names, depth)
    else:
        order = _doubled(names, depth)
    return _induce(text, before, sizes, lms[order])


def _induce(text, before, sizes, lms) -> np.ndarray:
    """Induce the order of all suffixes from LMS positions given in order of their first symbols."""
    out = np.empty(len(text), np.int32)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    firsts = text[lms]
    seeds = np.bincount(firsts, minlength=len(sizes))
    seeded = ends - seeds
    out[np.repeat(seeded - (np.cumsum(seeds) - seeds), seeds) + np.arange(len(lms))] = lms
    used = np.flatnonzero(sizes)

    filled = heads.copy()
    for c in used:
        done = heads[c]
        while done < filled[c]:
            upto = filled[c]
            _put(out, out[done:upto], before[0], filled, 1)
            done = upto
        if seeds[c]:
            _put(out, out[seeded[c]:ends[c]], before[0], filled, 1)
    tails = ends.copy()
    for c in used[::-1]:
        done = ends[c]
        while done > tails[c]:
            downto = tails[c]
            _put(out, out[downto:done][::-1], before[1], tails, -1)
            done = downto
        if filled[c] > heads[c]:
            _put(out, out[heads[c]:filled[c]][::-1], before[1], tails, -1)
    out[0] = len(text) - 1
    return out


def _put(out, suffixes, before, ends, way) -> None:
    """Put the suffixes that start one symbol earlier into the free ends of their buckets."""
    symbols = before[suffixes]
    some = np.flatnonzero(symbols != _NONE)
    if not len(some):
        return
    symbols, earlier = symbols[some], suffixes[some] - 1
    order = np.argsort(symbols, kind="stable")
    symbols, earlier = symbols[order], earlier[order]
    first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    counts = np.diff(np.append(first, len(symbols)))
    kinds = symbols[first]
    rank = np.arange(len(symbols)) - np.repeat(first, counts)
    if way > 0:
        out[np.repeat(ends[kinds], counts) + rank] = earlier
        ends[kinds] += counts
    else:
        out[np.repeat(ends[kinds], counts) - 1 - rank] = earlier
        ends[kinds] -= counts


def _doubled(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by the ranks of ever longer prefixes."""
    rank, length = names, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:len(rank) - length] = rank[length:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        length *= 2
        if 2 * length >= depth + 2 or rank[order[-1]] == len(rank) - 1:  # a name spans two new symbols at least
            return order


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text position, the suffix sorted just before it and the length of their common prefix.

    Where the symbols before both agree, the length is one less than the position before has; only
    the other positions are compared, eight symbols at a time.
    """
    n = len(text)
    previous = np.full(n, -1, np.int32)
    previous[order[1:]] = order[:-1]
    padded = np.append(text, np.full(8, 0, text.dtype)).astype(np.uint8)
    eight = np.lib.stride_tricks.as_strided(padded, (n, 8), (1, 1)).copy().view(np.uint64).ravel()
    at = np.arange(n)
    fresh = np.ones(n, bool)
    inner = (at > 0) & (previous > 0)
    fresh[inner] = text[at[inner] - 1] != text[previous[inner] - 1]
    fresh[1:] |= previous[1:] != previous[:-1] + 1  # equal prefixes may be sorted in any order
    heads = np.flatnonzero(fresh)
    lengths = np.zeros(len(heads), np.int32)
    active = np.flatnonzero(previous[heads] >= 0)
    a, b = heads[active], previous[heads[active]].astype(np.int64)
    while len(active):
        differ = eight[a] ^ eight[b]
        low = differ & (~differ + np.uint64(1))  # little-endian: the lowest set bit is in the first byte that differs
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int32) >> 3)
        lengths[active] += same
        more = (differ == 0) & (np.maximum(a, b) + 8 < n)
        active, a, b = active[more], a[more] + 8, b[more] + 8
    common = np.repeat(lengths, np.diff(np.append(heads, n))) - (at - np.repeat(heads, np.diff(np.append(heads, n))))
    return previous, np.maximum(common, 0)
