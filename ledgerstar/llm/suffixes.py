"""Suffix arrays by induced sorting, and common prefixes, on arrays of bytes.

The steps are those of induced sorting, taken for many suffixes at a time: a bucket's suffixes
place the suffixes before them, in order, in one operation.
"""

from __future__ import annotations

import numpy as np


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is not."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change + 1] > text[change], False)
    return np.repeat(rises, np.diff(np.concatenate([[0], change + 1, [len(text)]])))


def leftmost_smaller(smaller: np.ndarray) -> np.ndarray:
    """Places where a smaller suffix follows a larger one."""
    return np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in theirs, in linear time."""
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends.copy()
    out = np.full(len(text), -1, dtype=np.int64)
    of_seed = text[seeds]
    seeds = seeds[np.argsort(of_seed, kind="stable")]
    seed_ends = np.cumsum(np.bincount(of_seed, minlength=256))

    def place(suffixes: np.ndarray, upward: bool) -> None:
        """Put suffixes, given in scanning order, next into the buckets of their first bytes."""
        first = text[suffixes]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        rank = np.arange(len(suffixes)) - np.repeat(np.cumsum(counts) - counts, counts)
        byte = first[order]
        if upward:
            out[heads[byte] + rank] = suffixes[order]
            heads[:] += counts
        else:
            out[tails[byte] - 1 - rank] = suffixes[order]
            tails[:] -= counts

    def before(suffixes: np.ndarray, wanted: bool) -> np.ndarray:
        earlier = suffixes[suffixes > 0] - 1
        return earlier[smaller[earlier] == wanted]

    place(np.array([len(text) - 1]), True)  # the end of the text is smaller than any byte
    for byte in np.flatnonzero(sizes):
        done = ends[byte] - sizes[byte]
        while done < heads[byte]:  # a bucket may still fill while it is read
            done, upto = heads[byte], out[done : heads[byte]]
            place(before(upto, False), True)
        place(before(seeds[seed_ends[byte - 1] if byte else 0 : seed_ends[byte]], False), True)
    for byte in np.flatnonzero(sizes)[::-1]:
        done = ends[byte]
        while done > tails[byte]:
            done, upto = tails[byte], out[tails[byte] : done][::-1]
            place(before(upto, True), False)
        place(before(out[ends[byte] - sizes[byte] : heads[byte]][::-1], True), False)
    return out


def sort_ranks(ranks: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a string of ranks, by ranks of pairs of doubling length."""
    reach = 1
    order = np.argsort(ranks, kind="stable")
    ranks = _dense(ranks[order], order)
    while True:
        # Suffixes that still share a rank are the only ones to sort again.
        counts = np.bincount(ranks)
        open_ = np.flatnonzero(counts[ranks] > 1)
        if not len(open_):
            out = np.empty(len(ranks), dtype=np.int64)
            out[np.cumsum(counts)[ranks] - 1] = np.arange(len(ranks))
            return out
        follow = np.where(open_ + reach < len(ranks), ranks[np.minimum(open_ + reach, len(ranks) - 1)] + 1, 0)
        key = ranks[open_] * (len(ranks) + 1) + follow
        by = np.argsort(key, kind="stable")
        key, own = key[by], open_[by]
        # The new rank of a group is its old one plus how many smaller ones shared that.
        new = np.concatenate([[True], key[1:] != key[:-1]])
        old = np.concatenate([[True], ranks[own][1:] != ranks[own][:-1]])
        place = np.arange(len(own))
        within = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(old, place, 0))
        ranks = ranks.copy()
        ranks[own] += within
        reach *= 2


def _dense(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks that leave room: how many values are smaller."""
    ranks = np.empty(len(order), dtype=np.int64)
    new = np.concatenate([[True], values[1:] != values[:-1]])
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return ranks


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = smaller_types(text)
    seeds = leftmost_smaller(smaller)
    if len(seeds) > 1:
        # Inducing from unsorted places sorts the stretches between them; equal ones get one rank.
        order = induce(text, smaller, seeds)
        is_seed = np.zeros(len(text), dtype=bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        length = np.zeros(len(text), dtype=np.int64)
        length[seeds] = np.diff(np.append(seeds, len(text) - 1)) + 1
        same = (length[order[1:]] == length[order[:-1]]) & (order[1:] != seeds[-1]) & (order[:-1] != seeds[-1])
        same[same] = common_prefixes(text, order[1:][same], order[:-1][same], length[order[1:][same]]) >= length[order[1:][same]]
        rank = np.empty(len(text), dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(~same)])
        seeds = seeds[sort_ranks(rank[seeds])]
    return induce(text, smaller, seeds)


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, at least up to ``most``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    limit = np.minimum(len(text) - np.maximum(a, b), most)
    length = np.zeros(len(a), dtype=np.int64)
    going = np.flatnonzero(limit > 0)
    while len(going):
        equal = words[a[going] + length[going]] == words[b[going] + length[going]]
        step = np.where(equal.all(axis=1), 8, equal.argmin(axis=1))
        length[going] += step
        going = going[(step == 8) & (length[going] < limit[going])]
    return np.minimum(length, limit)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the text, the bytes its suffix shares with the one before it in order.

    Where the bytes before two neighbours are equal, the value is one less than that of the
    place before, so only the other places are compared.
    """
    n = len(text)
    if n == 0:
        return np.empty(0, np.int64)
    previous = np.empty(n, dtype=np.int64)
    previous[order[1:]], previous[order[0]] = order[:-1], -1
    place = np.arange(n)
    follows = (place > 0) & (previous > 0)
    follows[follows] = text[place[follows] - 1] == text[previous[follows] - 1]
    compared = np.flatnonzero(~follows)
    shared = np.zeros(len(compared), dtype=np.int64)
    some = previous[compared] >= 0
    shared[some] = common_prefixes(text, compared[some], previous[compared[some]], n)
    last = np.cumsum(~follows) - 1
    return np.maximum(shared[last] - (place - compared[last]), 0)
