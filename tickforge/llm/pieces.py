"""Token ids of many texts from few calls to a tokenizer, which sees each frequent piece once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tickforge.llm import text as tx

#: Bytes that one worker keeps for each tokenizer, and what a piece takes besides its text and ids.
CACHED_BYTES, ENTRY_BYTES = 48 << 20, 41


class PieceIds:
    """The ids of pieces of text; ``ask`` gives those of a list of new ones.

    Known pieces lie in flat arrays in the order of their hashes.  When they take more than
    ``share`` of ``CACHED_BYTES``, those that no later call has needed are dropped.
    """

    def __init__(self, ask: Callable[[list[bytes]], list[list[int]]], share: float = 1):
        self.ask, self.share = ask, share
        self.clear()

    def clear(self) -> None:
        self.hashes, self.needed = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.start, self.size, self.at, self.n = (np.zeros(0, np.int64) for _ in range(4))
        self.text, self.ids = np.zeros(0, np.uint8), np.zeros(0, np.uint32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans of ``data``, one after another, and the number of ids of each span."""
        example, which = tx.distinct_spans(data, starts, ends)
        starts, sizes = starts[example], (ends - starts)[example]
        if len(self.text) + self.ids.nbytes + ENTRY_BYTES * len(self.hashes) > self.share * CACHED_BYTES:
            self._drop()
        hashes = tx.span_hashes(data, starts, starts + sizes)
        slot, known = self._find(hashes, data, starts, sizes)
        self.needed[slot[known]] = True
        at, n = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        at[known], n[known] = self.at[slot[known]], self.n[slot[known]]
        new = np.flatnonzero(~known)
        if len(new):
            found = self.ask([data[s:e].tobytes() for s, e in zip(starts[new].tolist(), (starts + sizes)[new].tolist())])
            n[new] = np.fromiter(map(len, found), np.int64, len(found))
            at[new] = len(self.ids) + np.cumsum(n[new]) - n[new]
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(n[new].sum()))])
            self._add(new, hashes, data, starts, sizes, at, n)
        return self.ids[tx.ragged(at[which], n[which])], n[which]

    def _find(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece would lie, and whether it does: hashes find it, then its bytes are compared."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        slot = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = (self.hashes[slot] == hashes) & (self.size[slot] == sizes)
        size = np.where(known, sizes, 0)
        unequal = np.flatnonzero(data[tx.ragged(starts, size)] != self.text[tx.ragged(self.start[slot], size)])
        known[np.searchsorted(np.cumsum(size), unequal, "right")] = False
        return slot, known

    def _add(self, new: np.ndarray, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray, n: np.ndarray) -> None:
        new = new[np.argsort(hashes[new])]
        start = len(self.text) + np.cumsum(sizes[new]) - sizes[new]
        self.text = np.concatenate([self.text, data[tx.ragged(starts[new], sizes[new])]])
        place = np.searchsorted(self.hashes, hashes[new])
        self.hashes, self.needed = np.insert(self.hashes, place, hashes[new]), np.insert(self.needed, place, False)
        self.start, self.size = np.insert(self.start, place, start), np.insert(self.size, place, sizes[new])
        self.at, self.n = np.insert(self.at, place, at[new]), np.insert(self.n, place, n[new])

    def _drop(self) -> None:
        """Keep the pieces that were needed again, or none if these are still too many."""
        kept = np.flatnonzero(self.needed)
        if 2 * len(kept) > len(self.hashes):
            return self.clear()
        self.text, self.ids = self.text[tx.ragged(self.start[kept], self.size[kept])], self.ids[tx.ragged(self.at[kept], self.n[kept])]
        self.hashes, self.size, self.n = self.hashes[kept], self.size[kept], self.n[kept]
        self.start, self.at = np.cumsum(self.size) - self.size, np.cumsum(self.n) - self.n
        self.needed = np.zeros(len(kept), bool)
