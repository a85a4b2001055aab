"""Groups of fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np

#: Fingerprints compared with all others at a time.
BLOCK_ROWS = 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of every row of ``a`` against every row of ``b`` (unsigned 64-bit words)."""
    total = np.zeros((len(a), len(b)), dtype=np.uint16)
    for k in range(a.shape[1]):
        total += np.bitwise_count(a[:, None, k] ^ b[None, :, k])
    return total


def close_links(home: np.ndarray, visitors: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links, as row numbers, that join all fingerprints which chains of close pairs join.

    Rows of ``visitors`` are numbered after those of ``home``.  Each fingerprint of ``home`` is compared with all others, but a large group of
    close ones gets links in proportion to its size, not to its pairs: every fingerprint
    carries the label of the group it is in, and a link is made when labels meet.
    """
    everyone = np.concatenate([home, visitors])
    label = np.arange(len(everyone))
    left, right = [label[:0]], [label[:0]]
    for k in range(0, len(home), BLOCK_ROWS):
        close = distances(home[k : k + BLOCK_ROWS], everyone) <= max_distance
        close = close[close.sum(axis=1) > 1]
        columns = np.flatnonzero(close.any(axis=0))
        close = close[:, columns]
        while len(columns):
            old = label[columns]
            lowest = np.where(close, old, len(everyone)).min(axis=1)
            new = np.minimum(old, np.where(close, lowest[:, None], len(everyone)).min(axis=0))
            moved = new < old
            if not moved.any():
                break
            left.append(old[moved])
            right.append(new[moved])
            label[columns] = new
    return np.concatenate(left), np.concatenate(right)
