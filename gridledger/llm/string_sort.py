"""Deep-shallow sorting of long, overlapping strings that lie in one buffer.

The shallow step is a multikey quicksort: strings are sorted by their first eight bytes, those
that agree by their next eight, and so on down to a small depth. Texts with copied passages leave
groups that agree far beyond it. The deep step orders each such group by a blind trie, which keeps
only where strings branch off and by which bytes. The tries of all groups grow together: every
group reads one string down to its end, all others branch off that path or end with it, and those
that branch off alike form the groups of the next round.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32
_STEP = 8


def _split(rank: np.ndarray, group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings numbered in ``group`` within their ranks by ``keys``, the last key first.

    Returns the strings that still share a rank, and where they stood in ``group``.
    """
    order = np.lexsort((*keys, rank[group]))
    old = rank[group[order]]
    place = np.arange(len(order))
    first = np.append(True, old[1:] != old[:-1])[:len(order)]
    apart = first.copy()
    for key in keys:
        apart[1:] |= key[order[1:]] != key[order[:-1]]
    start = np.maximum.accumulate(np.where(apart, place, 0))
    rank[group[order]] = old + start - np.maximum.accumulate(np.where(first, place, 0))
    shared = order[~(apart & np.append(apart[1:], True)[:len(order)])]
    return group[shared], shared


def string_ranks(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """For each string ``data[start:start + length]``, how many of the strings are smaller.

    Equal strings have equal ranks. ``length`` is at least 40.
    """
    rank, group = np.zeros(len(starts), np.int64), np.arange(len(starts))
    if len(starts) < 2:
        return rank
    words = np.ndarray(len(data) - _STEP + 1, ">u8", data, 0, (1,)).astype(np.uint64)
    for depth in range(0, SHALLOW, _STEP):
        group, _ = _split(rank, group, words[starts[group] + depth])
    # The last step overlaps the one before it where the length is no multiple of the step.
    depths = [*range(SHALLOW, length - _STEP, _STEP), length - _STEP]
    while len(group):
        first = np.append(True, rank[group[1:]] != rank[group[:-1]])
        path = starts[group[np.flatnonzero(first)[np.cumsum(first) - 1]]]
        # Smaller strings come first, those that branch off early before those that do so late; larger ones mirror that.
        branch, label = np.full(len(group), length), np.zeros(len(group), np.uint64)
        along = np.flatnonzero(~first)
        for depth in depths:
            own, other = words[starts[group[along]] + depth], words[path[along] + depth]
            off = own != other
            branch[along[off]] = np.where(own[off] < other[off], depth, 2 * length - depth)
            label[along[off]] = own[off]
            along = along[~off]
        group, stood = _split(rank, group, label, branch)
        group = group[branch[stood] != length]
    return rank
