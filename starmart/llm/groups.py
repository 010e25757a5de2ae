"""Joining what a comparison of two blocks has found into groups."""

from __future__ import annotations

import numpy as np


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (``left[i]``, ``right[i]``) as stars: each member of a group with the group's smallest id.

    The result connects the same ids and has fewer rows than there are ids, however many
    links lie within a group.
    """
    ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    low = np.arange(len(ids))
    while len(a):
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        low = low[low]
        apart = low[a] != low[b]
        a, b = a[apart], b[apart]
    while (low[low] != low).any():
        low = low[low]
    member = low != np.arange(len(ids))
    return ids[member], ids[low[member]]
