"""Suffix arrays by induced sorting, and permuted common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (non-negative integers), in lexicographic order.

    Suffixes are smaller or larger than their right neighbour.  Those that are
    smaller while their left neighbour isn't are sorted first, by recursion on
    the names of the pieces between them; one sweep in each direction then
    induces the order of all others.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = np.unique(np.append(text, -1), return_inverse=True)[1]  # the end is smallest
    n += 1
    differs = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, bool)
    smaller[-1] = True
    # Equal neighbours share the type of the next different pair.
    rises = text[differs] < text[differs + 1]
    smaller[:-1] = np.repeat(np.append(rises, False), np.diff(np.concatenate([[0], differs + 1, [n - 1]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    name = np.zeros(n, np.int64)
    name[ranked] = np.cumsum(_differ(text, smaller, ranked, np.append(leftmost, n)))
    names = name[leftmost]
    if len(leftmost) > 1 and names.max() < len(leftmost):
        order = _induce(text, smaller, leftmost[suffix_array(names)])
    elif len(leftmost) > 1:
        order = _induce(text, smaller, leftmost[np.argsort(names)])
    return order[1:]


def _differ(text: np.ndarray, smaller: np.ndarray, ranked: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """1 for each piece that differs from the one ranked before it, else 0; a piece reaches to the next leftmost position."""
    at = np.searchsorted(ends, ranked)
    length = np.minimum(ends[np.minimum(at + 1, len(ends) - 1)], len(text) - 1) - ranked + 1
    new = np.ones(len(ranked), np.int64)
    open_ = np.flatnonzero(length[1:] == length[:-1]) + 1
    step = 0
    while len(open_):
        same = text[ranked[open_] + step] == text[ranked[open_ - 1] + step]
        open_, step = open_[same], step + 1
        done = length[open_] == step
        new[open_[done]] = 0
        open_ = open_[~done]
    return new


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order."""
    n = len(text)
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    order = np.full(n, -1, np.int64)
    # Seeds go to the ends of their buckets, in order.
    letters = text[seeds]
    by_letter = np.argsort(letters, kind="stable")
    held = np.bincount(letters, minlength=len(counts))
    place = np.arange(len(seeds)) - np.repeat(np.cumsum(held) - held, held) + np.repeat(ends - held, held)
    order[place] = seeds[by_letter]

    # For each suffix the bucket of the one before it, if that is larger or smaller than its neighbour; -1 for all others.
    larger, less = np.full((2, n + 1), -1)
    larger[1:n] = np.where(smaller[:-1], -1, text[:-1])
    less[1:n] = np.where(smaller[:-1], text[:-1], -1)
    order, larger, less = order.tolist(), larger.tolist(), less.tolist()
    free = (ends - counts).tolist()
    for j in order:  # from the front; the loop comes to what it puts in
        c = larger[j]
        if c >= 0:
            order[free[c]] = j - 1
            free[c] += 1
    free = (ends - 1).tolist()
    for j in reversed(order):
        c = less[j]
        if c >= 0:
            order[free[c]] = j - 1
            free[c] -= 1
    return np.array(order, np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each position, in text order: the length that its suffix has in common with the one sorted before it.

    Lengths stop at ``limit``, and text beyond the end counts as zeros.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text.astype(np.uint8), np.zeros(limit + 8, np.uint8)])
    eight = np.zeros(n + limit, np.uint64)
    for k in range(8):
        eight |= padded[k : k + n + limit].astype(np.uint64) << np.uint64(8 * k)
    length = np.zeros(n, np.int64)
    open_ = np.flatnonzero(before >= 0)
    for step in range(0, limit, 8):
        differ = eight[open_ + step] ^ eight[before[open_] + step]
        same = differ == 0
        low = differ[~same] & (~differ[~same] + np.uint64(1))  # the lowest bit that differs
        length[open_[~same]] = step + np.log2(low.astype(np.float64)).astype(np.int64) // 8
        open_ = open_[same]
    length[open_] = limit
    return np.minimum(length, limit)
