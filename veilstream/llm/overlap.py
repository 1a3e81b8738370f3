"""Exact overlaps of a bounded number of hashed sets inside one task."""

from __future__ import annotations

import numpy as np

FRAGMENT = 8192  # elements counted at once


def linked_sets(sizes: np.ndarray, sets: list[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Which of the sets are linked: a square matrix of booleans."""
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.diff(grams, prepend=grams[:1] ^ 1) != 0
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
    overlap = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        a, b = np.searchsorted(column, (low, low + FRAGMENT))
        member = np.zeros((len(sets), FRAGMENT), np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        overlap += member @ member.T
    union = sizes[:, None] + sizes[None, :] - overlap
    return 100 * overlap >= threshold_pct * union


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by links."""
    label = ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], top).min(axis=1))
        if (new == label).all():
            return label
        label = new
