"""Near-duplicate documents by SimHash fingerprints, linked with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a fixed point: those
up to the median distance go left, the others right.  By the triangle inequality two
fingerprints on different sides differ by at least the gap between their distances, so
only rows near the border need to visit the other side.

Each level measures distance on one of four groups of bits.  Differences in separate
groups add up, so a row whose visits already need ``max_distance`` differing bits is not
sent any further; this keeps the number of visits small in deep trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import text as tx
from tickforge.llm.files import shared_folder, stored
from tickforge.llm.hamming import close_links
from tickforge.operators.components import connected_components

#: Fingerprints that a shard of the tree holds on average.
SHARD_ROWS = 2000
BIT_GROUPS = np.array([0xFFFF << k for k in (0, 16, 32, 48)], dtype=np.uint64)


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``simhash`` of each whole text.

    A-Z are lower-cased; words are runs of characters other than ASCII white space; a
    text with fewer words than a shingle is one shingle.  A bit is set if it is set in
    over half of the shingles' XXH64 hashes, repeats included.  Null texts and texts
    without words have fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, max_bytes=1 << 20):
                prints = simhashes(part.column("text"), shingle_words, seed)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "simhash"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id long, simhash long")


def simhashes(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """The SimHash of each text as unsigned 64-bit integers."""
    data, offsets = tx.buffers(texts)
    raw, hashes, counts = data.tobytes(), [], np.zeros(len(texts), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        words = raw[start:end].lower().split()
        if not words:
            continue
        line = b" ".join(words)
        if len(words) <= shingle_words:
            found = [digest(line, seed)]
        else:
            spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
            starts = [0, *(spaces[: len(words) - shingle_words] + 1).tolist()]
            ends = [*spaces[shingle_words - 1 :].tolist(), len(line)]
            found = [digest(line[s:e], seed) for s, e in zip(starts, ends)]
        hashes.append(np.array(found, dtype=np.uint64))
        counts[k] = len(found)
    out = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.concatenate(hashes).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.cumsum(counts[full]) - counts[full]
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def tree_levels(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage point and bit mask of each of ``n`` levels."""
    points = tx.mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return points, np.resize(BIT_GROUPS, n)


def borders(prints: DataFrame, points: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """The median distance at each level: one number for each level reaches the driver."""
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    away = [
        F.bit_count(F.col("simhash").bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(m)))
        for p, m in zip(points.view(np.int64).tolist(), masks.view(np.int64).tolist())
    ]
    row = prints.agg(*[F.percentile_approx(d, 0.5, 1000) for d in away]).first()
    return np.array([8 if x is None else x for x in row], dtype=np.int64)


def routes(prints: np.ndarray, tree: tuple[np.ndarray, ...], max_distance: int) -> tuple[np.ndarray, ...]:
    """(row, shard, is home) for the home shard of each fingerprint and the shards it visits.

    Of two close fingerprints, the one on the right at the first level that parts them
    visits the home of the other, so each such pair meets once.
    """
    row, shard = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
    home = np.ones(len(prints), dtype=bool)
    needs = np.zeros((len(prints), len(BIT_GROUPS)), dtype=np.int64)
    for level, (point, mask, border) in enumerate(zip(*tree)):
        beyond = np.bitwise_count((prints[row] ^ point) & mask).astype(np.int64) - border
        right, group = beyond > 0, level % len(BIT_GROUPS)
        gap = np.maximum(needs[:, group], np.where(right, beyond, 1 - beyond))
        visits = (needs.sum(axis=1) - needs[:, group] + gap <= max_distance) & (right | ~home)
        crossed = needs[visits]
        crossed[:, group] = gap[visits]
        shard = np.concatenate([2 * shard + right, 2 * shard[visits] + ~right[visits]])
        needs = np.concatenate([needs, crossed])
        home = np.concatenate([home, np.zeros(len(crossed), dtype=bool)])
        row = np.concatenate([row, row[visits]])
    return row, shard, home


def links(prints: DataFrame, max_distance: int = 3, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``src``, ``dst`` that join all fingerprints which chains of close pairs join.

    Close means at most ``max_distance`` differing bits; ``prints`` holds one row per distinct ``simhash``.
    """
    points, masks = tree_levels(max(0, math.ceil(math.log2(max(prints.count(), 1) / shard_rows))))
    tree = points, masks, borders(prints, points, masks)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("simhash").to_numpy(zero_copy_only=False).view(np.uint64)
            for k in range(0, len(column), 10_000):
                row, shard, home = routes(column[k : k + 10_000], tree, max_distance)
                sent = column[k : k + 10_000][row].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(home), pa.array(sent)], ["shard", "home", "simhash"])

    def compare(key: tuple, shard: pa.Table) -> pa.Table:
        home = shard.column("home").to_numpy()
        all_prints = shard.column("simhash").to_numpy().view(np.uint64)
        src, dst = close_links(all_prints[home, None], all_prints[~home, None], max_distance)
        src, dst = (np.concatenate([all_prints[home], all_prints[~home]])[x].view(np.int64) for x in (src, dst))
        return pa.table({"src": src, "dst": dst})

    routed = prints.select("simhash").mapInArrow(route, "shard long, home boolean, simhash long")
    return routed.groupBy("shard").applyInArrow(compare, "src long, dst long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id``: the smallest doc_id reachable over close fingerprints.

    Equal fingerprints are compared once, whatever the number of their documents.  Null
    and repeated doc_ids are kept; a component of null doc_ids only has a null id.  Other
    columns are ignored.
    """
    folder = shared_folder(spark, "simhash")
    hashed = stored(fingerprints(docs, shingle_words), folder, "fingerprints")
    distinct = stored(hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), folder, "distinct")
    groups = connected_components(stored(links(distinct, max_distance), folder, "links"))
    named = distinct.join(groups.withColumnRenamed("v", "simhash"), "simhash", "left")
    named = named.select("simhash", "first_id", F.coalesce("label", "simhash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("simhash", "component_id")
    return hashed.join(named, "simhash").select("doc_id", "simhash", "component_id")
