"""Documents that contain benchmark items, found by greedy string tiling.

Two texts are covered by tiles: the longest run of words that both share is marked first,
then the next longest among unmarked words, and so on.  Because tiles may lie in any
order, an item whose sentences were moved around is still covered.  Karp-Rabin hashes of a
few words at every position give the places where tiles can start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import text as tx

#: Words of benchmark text that are sent to all tasks at once; larger benchmarks take several passes.
BLOCK_WORDS = 2_000_000
TABLE_BITS = 20

_byte = np.arange(256, dtype=np.uint8)
_upper = (_byte >= ord("A")) & (_byte <= ord("Z"))
LOWER = np.where(_upper, _byte + 32, _byte).astype(np.uint8)
#: Letters, digits and everything outside ASCII belong to words; the rest parts them.
IN_WORD = ((LOWER >= ord("a")) & (LOWER <= ord("z"))) | ((_byte >= ord("0")) & (_byte <= ord("9"))) | (_byte >= 128)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the index of each text's first word."""
    words = tx.split_words(texts, IN_WORD, LOWER)
    return words.hashes(), words.first


@dataclass
class Benchmark:
    """Words of a block of items and the sorted hashes of their seeds (``seed_words`` words each)."""

    item_ids: list
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    seed_words: int
    table: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, seed_words: int) -> Benchmark:
        words, first = word_hashes(items.column("text").combine_chunks())
        places = tx.windows(first, seed_words)
        seeds = tx.window_hashes(words, places, seed_words)
        order = np.argsort(seeds, kind="stable")
        table = np.zeros(1 << TABLE_BITS, dtype=bool)
        table[seeds >> np.uint64(64 - TABLE_BITS)] = True
        return cls(items.column("item_id").to_pylist(), words, first, seeds[order], places[order], seed_words, table)


def runs_of(free: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` free words in a row start."""
    total = np.concatenate([[0], np.cumsum(free)])
    return np.flatnonzero(total[size:] - total[:-size] == size)


def tiles(doc: np.ndarray, item: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the document, start in the item, words) of two sequences of word hashes.

    Each round finds the greatest length at which unmarked words of both have a window in
    common, by Karp-Rabin hashes of all windows of a length, and marks all matches of that
    length.  Memory follows the number of words, however often they repeat.
    """
    known = np.sort(item)
    free = known[np.minimum(np.searchsorted(known, doc), len(known) - 1)] == doc
    # Only stretches of words that the item has, each with one other word behind it, are searched.
    edges = np.zeros(len(doc) + 1, dtype=np.int64)
    starts = runs_of(free, seed_words)
    edges[starts] += 1
    edges[starts + seed_words] -= 1
    free = np.cumsum(edges[:-1]) > 0
    kept = np.flatnonzero(free | np.concatenate([[False], free[:-1]]))
    doc, doc_free, item_free = doc[kept], free[kept], np.ones(len(item), dtype=bool)

    def shared(size: int) -> tuple[np.ndarray, ...]:
        d, i = runs_of(doc_free, size), runs_of(item_free, size)
        of_doc, of_item = tx.range_hashes(doc, d, d + size), tx.range_hashes(item, i, i + size)
        both = np.isin(of_doc, of_item)
        return d[both], of_doc[both], i, of_item

    found, longest = [], min(len(doc), len(item))
    while longest >= seed_words:
        low, high, size, windows = seed_words - 1, longest, longest, None
        while low < high:
            common = shared(size)
            low, high, windows = (size, high, common) if len(common[0]) else (low, size - 1, windows)
            size = (low + high + 1) // 2
        if windows is None:
            break
        places: dict[int, list[int]] = {}
        for i, h in zip(windows[2][::-1].tolist(), windows[3][::-1].tolist()):
            places.setdefault(h, []).append(i)
        end = 0
        for d, h in zip(windows[0].tolist(), windows[1].tolist()):
            at = places[h] if d >= end else []
            while at and not (item_free[at[-1]] and item_free[at[-1] + low - 1]):
                at.pop()
            if at:
                end = d + low
                doc_free[d:end] = item_free[at[-1] : at[-1] + low] = False
                found.append((int(kept[d]), at[-1], low))
        longest = low - 1
    return found


def candidates(doc: np.ndarray, seeds: np.ndarray, items: Benchmark, least_coverage: float) -> Iterator[tuple[int, int]]:
    """Pairs of a text and an item whose shared seeds could reach ``least_coverage``.

    ``doc`` and ``seeds`` hold each distinct seed of each text once, by text; so a text meets
    every place of the benchmark at most once, and texts are taken together up to that many.
    """
    low = np.searchsorted(items.seeds, seeds, "left")
    n = np.searchsorted(items.seeds, seeds, "right") - low
    edges = np.append(np.flatnonzero(np.diff(doc, prepend=-1)), len(doc))
    total = np.concatenate([[0], np.cumsum(n)])[edges]
    start = 0
    while start < len(edges) - 1:
        stop = max(int(np.searchsorted(total, total[start] + len(items.seeds), "right")) - 1, start + 1)
        part = slice(edges[start], edges[stop])
        item = np.searchsorted(items.first, items.places[tx.ragged(low[part], n[part])], "right") - 1
        pairs, places = np.unique(np.repeat(doc[part], n[part]) * len(items.item_ids) + item, return_counts=True)
        which = pairs % len(items.item_ids)
        enough = places * items.seed_words >= least_coverage * np.diff(items.first)[which]
        yield from zip((pairs[enough] // len(items.item_ids)).tolist(), which[enough].tolist())
        start = stop


def matches(texts: pa.Array, items: Benchmark, least_coverage: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, covered words, words of the item, tiles) for each pair of enough coverage."""
    words, first = word_hashes(texts)
    at = tx.windows(first, items.seed_words)
    seeds = tx.window_hashes(words, at, items.seed_words)
    maybe = np.flatnonzero(items.table[seeds >> np.uint64(64 - TABLE_BITS)])
    doc, seeds = np.searchsorted(first, at[maybe], "right") - 1, seeds[maybe]
    order = np.lexsort((seeds, doc))
    doc, seeds = doc[order], seeds[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (seeds[1:] != seeds[:-1])
    for text, item in candidates(doc[new], seeds[new], items, least_coverage):
        theirs, own = words[first[text] : first[text + 1]], items.words[items.first[item] : items.first[item + 1]]
        found = tiles(theirs, own, items.seed_words)
        # Equal hashes are checked word by word before a tile counts.
        covered = sum(k for d, i, k in found if np.array_equal(theirs[d : d + k], own[i : i + k]))
        if covered >= least_coverage * len(own):
            yield text, item, covered, len(own), len(found)


def contaminated(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.8, seed_words: int = 5
) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers to at least ``least_coverage``.

    Returns doc_id, item_id, coverage (share of the item's words in tiles), covered_words,
    item_words and n_tiles.  Words are compared without case and punctuation; a tile has at
    least ``seed_words`` words, so shorter items match nothing.  Null texts match nothing;
    repeated rows give repeated pairs; clean documents give no row.  Very long
    texts and texts of few different words are compared whole, in memory that follows their length.
    """
    items = benchmark.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    blocks = int(total // BLOCK_WORDS) + 1
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    kind = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64())]
        + [(x, pa.int64()) for x in ("covered_words", "item_words", "n_tiles")]
    )
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(Benchmark.of(part, seed_words))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for docs in tx.chunks(batch, max_bytes=1 << 20):
                    pairs = [
                        (docs.column("doc_id")[d].as_py(), shared.value.item_ids[i], n / size, n, size, k)
                        for d, i, n, size, k in matches(docs.column("text"), shared.value, least_coverage)
                    ]
                    if pairs:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*pairs), kind.types)], schema=kind)

        pairs = rows.mapInArrow(
            match, "doc_id long, item_id long, coverage double, covered_words long, item_words long, n_tiles long"
        )
        found = pairs if found is None else found.unionByName(pairs)
    return found
