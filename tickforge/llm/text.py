"""Array operations on whole batches of text.

Texts stay in Arrow's layout, one byte buffer and row offsets, so splitting and
hashing millions of words takes a few numpy passes instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(WHITE_SPACE)] = False

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def chunks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``max_bytes`` of text each; a longer text is a slice of its own."""
    _, offsets = buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each one (nulls are empty), starting at 0."""
    kind = pa.large_binary()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = texts.cast(pa.large_string()).cast(kind) if pa.types.is_string(texts.type) else texts.cast(kind)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int, base: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _MULTIPLIER) -> np.ndarray:
    """A 64-bit hash of each range of ``values``, from running sums of one polynomial over all of them."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(len(values), base), out=sums[1:])
    inverse = _power_table(len(values) + 1, pow(base, -1, 2**64))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span; other seeds give independent hashes."""
    values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed * 1_000_003))
    return range_hashes(values[data], starts, ends, (_MULTIPLIER + 2 * seed) % 2**64)


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of an example of each distinct byte span, and which example every span equals.

    Hashes find the candidates; every span is then compared with its example byte by byte.
    """
    hashes, which = np.unique(span_hashes(data, starts, ends), return_inverse=True)
    example = np.empty(len(hashes), dtype=np.int64)
    example[which] = np.arange(len(which))
    size, other = ends - starts, example[which]
    wrong = size != size[other]
    size = np.where(wrong, 0, size)
    here = ragged(starts, size)
    unequal = np.flatnonzero(data[here] != data[here + np.repeat(starts[other] - starts, size)])
    wrong[np.searchsorted(np.cumsum(size), unequal, "right")] = True
    more: dict[bytes, int] = {}
    for k in np.flatnonzero(wrong).tolist():
        span = data[starts[k] : ends[k]].tobytes()
        if span not in more:
            more[span] = len(example) + len(more)
            other[k] = k
        which[k] = more[span]
    added = [k for k in np.flatnonzero(wrong).tolist() if other[k] == k]
    return np.concatenate([example, np.array(added, dtype=np.int64)]), which


@dataclass
class Words:
    """Words of a batch: byte spans in ``data`` and, per text, the index of its first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, seed)


def word_checks(words: Words) -> np.ndarray:
    """A second 64-bit hash of every word, by another function than ``hashes``."""
    example, which = distinct_spans(words.data, words.starts, words.ends)
    raw, spans = words.data.tobytes(), zip(words.starts[example].tolist(), words.ends[example].tolist())
    return np.fromiter((xxhash.xxh3_64_intdigest(raw[s:e]) for s, e in spans), np.uint64, len(example))[which]


def split_words(texts: pa.Array, is_word: np.ndarray = IS_WORD, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that ``is_word`` accepts, after mapping bytes through ``fold``."""
    data, offsets = buffers(texts)
    if fold is not None:
        data = fold[data]
    inside = is_word[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[edges] = False
    after[edges[1:] - 1] = False
    if len(after):
        after[-1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def windows(first: np.ndarray, size: int) -> np.ndarray:
    """Indices of the words at which a window of ``size`` words fits within its text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ragged(first[:-1], counts)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``starts[i]`` to ``starts[i] + counts[i] - 1``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def window_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word hashes from each position of ``at`` on."""
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += words[k : k + len(total)]
    return mix(total[at])
