"""Document fingerprints that follow edit distance, by randomised edit embedding.

A walk over a text copies its current character at every tick of a clock and then either
stays or steps on, as a shared random bit for the tick and the character says.  Two walks
over texts that differ by a few edits fall back into step soon after each edit, so the
walks' outputs differ in few places: edit distance becomes Hamming distance.

The outputs are folded into a fixed number of bits: each bit is the sign of a sum of random
+1 and -1 over the (tick, character) pairs that fall to it.  Fingerprints are matched by
bands of sampled bits and verified by their Hamming distance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm import text as tx
from tickforge.llm.files import shared_folder, stored
from tickforge.llm.hamming import close_links
from tickforge.operators.components import connected_components

#: Bits of a fingerprint.
BITS = 512
#: The random bits of the walk repeat after this many ticks.
CLOCK = 1 << 12
#: Characters are told apart by one of this many classes.
CLASSES = 256
#: Characters, and texts, that a task embeds at a time.
CHUNK_CHARS, CHUNK_TEXTS = 1 << 20, 2048
#: Fingerprints of one band that a task holds; larger bands are compared block by block.
BAND_ROWS = 4096
#: Fingerprints that share the bits of a band on average, if bits were even.
SHARED_ROWS = 1000
#: Below this many walks, one at a time is faster than all together.
FEW_WALKS = 48


def _moves(seed: int = 7) -> np.ndarray:
    """What a walk does that arrives at tick t on a character of class c: ``[c * CLOCK + t]``.

    The lower 12 bits hold the ticks that it stays, the upper ones the fingerprint bit
    that the pair falls to and the sign that it adds.
    """
    random = np.random.default_rng(seed)
    steps = random.random((CLASSES, CLOCK)) < 0.5
    steps[:, -1] = True
    stay, following = np.empty((CLASSES, CLOCK), dtype=np.int32), np.zeros(CLASSES, dtype=np.int32)
    for t in range(CLOCK - 1, -1, -1):
        following = np.where(steps[:, t], 1, following + 1)
        stay[:, t] = following
    return (stay | (random.integers(0, 2 * BITS, stay.shape, dtype=np.int32) << 12)).ravel()


MOVES = _moves()
MOVES_BY_CLASS = MOVES.reshape(CLASSES, CLOCK).tolist()
#: Every round of the clock deals the pairs to other bits and signs.
ROUNDS = np.random.default_rng(8).integers(0, 2 * BITS, 1 << 16, dtype=np.int32)


def walk(codes: np.ndarray, offsets: np.ndarray, clock: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk over each text from tick ``clock`` on; returns the bit and sign, and the tick, of each character.

    All texts walk together, the longest first, so each step is one array operation.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    place, clock = offsets[:-1][order].copy(), clock[order]
    dealt, ticks = np.empty(len(codes), dtype=np.int32), np.empty(len(codes), dtype=np.int32)
    rows = codes.astype(np.int32) * CLOCK
    walking = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    for n in walking.tolist():
        if n < FEW_WALKS:
            break
        at, now = place[:n], clock[:n]
        move = MOVES[rows[at] + (now & (CLOCK - 1))]
        ticks[at] = now
        dealt[at] = move >> 12
        now += move & 0xFFF
        at += 1
    for start, end, now in zip(place.tolist(), offsets[1:][order].tolist(), clock.tolist()):
        seen, moves = [], []
        for code in codes[start:end].tolist():
            move = MOVES_BY_CLASS[code][now & (CLOCK - 1)]
            seen.append(now)
            moves.append(move)
            now += move & 0xFFF
        ticks[start:end] = seen
        dealt[start:end] = np.array(moves, dtype=np.int32) >> 12
    return dealt ^ ROUNDS[(ticks >> 12) & 0xFFFF], ticks


def character_classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character of all texts, and where each text starts."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(points < 128, points, 128 + points % 128).astype(np.uint8)
    return codes, np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])


def sums(dealt: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row and bit, the characters that add to it less those that take from it."""
    counts = np.bincount(row * (2 * BITS) + dealt, minlength=rows * 2 * BITS).reshape(rows, BITS, 2)
    return counts[:, :, 1] - counts[:, :, 0]


def signs(total: np.ndarray) -> np.ndarray:
    """Fingerprints, as rows of ``BITS // 8`` bytes; a balanced bit takes a fixed value."""
    ties = np.arange(BITS) % 2 == 1
    return np.packbits(np.where(total == 0, ties, total > 0), axis=1)


def embed(texts: list[str], heads: list[str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of each text, and of the text with its last characters replaced by ``heads``.

    Both walks are the same up to the replaced part, so that part alone is walked twice.
    """
    codes, offsets = character_classes(texts)
    n = len(texts)
    dealt, ticks = walk(codes, offsets, np.zeros(n, dtype=np.int64))
    if heads is None:
        prints = signs(sums(dealt, np.repeat(np.arange(n), np.diff(offsets)), n))
        return prints, prints
    new, new_offsets = character_classes(heads)
    cut = offsets[1:] - [len(x) // 3 for x in texts]
    parts = np.diff(np.stack([offsets[:-1], cut, offsets[1:]], axis=1), axis=1)
    halves = sums(dealt, np.repeat(np.arange(2 * n), parts.ravel()), 2 * n)
    ticks = np.append(ticks, 0)[np.where(cut < offsets[1:], cut, len(ticks))].astype(np.int64)
    dealt, _ = walk(new, new_offsets, ticks)
    changed = halves[::2] + sums(dealt, np.repeat(np.arange(n), np.diff(new_offsets)), n)
    return signs(halves[::2] + halves[1::2]), signs(changed)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of the walks' outputs that agree, from 0 to 1, estimated from differing bits."""
    differing = np.bitwise_count(a ^ b).sum(axis=1) / BITS
    return np.clip(np.cos(np.pi * differing), 0, 1)


def band_plan(n: int, most: int, least_recall: float) -> tuple[int, int]:
    """Bands, and bits of each, that let fingerprints with ``most`` differing bits meet with chance ``least_recall``.

    Bits grow with the number ``n`` of fingerprints, so that about ``SHARED_ROWS`` share a
    band's bits; bands grow with the bits, so that the chance stays.  Few fingerprints are
    all compared with one another.
    """
    bits = max(0, math.ceil(math.log2(max(n, 1) / SHARED_ROWS)))
    agree = math.comb(BITS - most, bits) / math.comb(BITS, bits)
    return (math.ceil(math.log(1 - least_recall) / math.log(1 - agree)) if agree < 1 else 1), bits


def band_keys(prints: np.ndarray, bands: int, bits_per_band: int, seed: int = 11) -> np.ndarray:
    """For each fingerprint and band, the band's number and the ``bits_per_band`` bits sampled for it."""
    bits, sampler = np.unpackbits(prints, axis=1), np.random.default_rng(seed)
    places = 1 << np.arange(bits_per_band, dtype=np.int64)
    samples = [bits[:, sampler.choice(BITS, bits_per_band, replace=False)] @ places for _ in range(bands)]
    return np.stack(samples, axis=1) + (np.arange(bands, dtype=np.int64) << bits_per_band)


def near_copies(prints: DataFrame, least_likeness: float = 0.9, least_recall: float = 0.98) -> DataFrame:
    """Label each distinct ``fingerprint`` that has exact or near copies with its group, ``near_group``.

    Fingerprints that share a band are compared bit by bit; those of at least
    ``least_likeness`` are linked, and chains of links form a group.  A pair that is just
    alike enough shares a band with chance ``least_recall``, closer pairs more often.  A band that many
    fingerprints share is dealt into blocks, and every pair of blocks is a group of its own,
    so no task holds more than two blocks.  Returns v, the fingerprint's 64-bit hash.
    """
    most = int(BITS * np.arccos(least_likeness) / np.pi)
    folder = shared_folder(prints.sparkSession, "near-copies")
    rows = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    rows = stored(rows.select(F.xxhash64("fingerprint").alias("v"), "fingerprint", "n"), folder, "distinct")
    # A fingerprint of several documents is in a group with itself.
    repeated = rows.where("n > 1").select(F.col("v").alias("src"), F.col("v").alias("dst"))
    bands, bits_per_band = band_plan(rows.count(), most, least_recall)

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                prints = np.frombuffer(b"".join(batch.column("fingerprint").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                keys = band_keys(prints, bands, bits_per_band)
                for band in range(bands):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[:, band]), batch.column("v"), batch.column("fingerprint")], ["band", "v", "fingerprint"]
                    )

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(rows.column("fingerprint").to_pylist()), np.uint64).reshape(rows.num_rows, -1)
        at_home = rows.column("block").to_numpy() == key[1].as_py()
        names = rows.column("v").to_numpy()
        # Column by column in memory, fingerprints are compared about three times as fast.
        src, dst = close_links(np.asfortranarray(words[at_home]), np.asfortranarray(words[~at_home]), most)
        names = np.concatenate([names[at_home], names[~at_home]])
        return pa.table({"src": names[src], "dst": names[dst]})

    rows = rows.select("v", "fingerprint").mapInArrow(banded, "band long, v long, fingerprint binary")
    # Only bands of several blocks are listed, so the list is short and no fingerprint moves to meet it.
    blocks = F.ceil(F.count("*") / BAND_ROWS).alias("blocks")
    large = stored(rows.groupBy("band").agg(blocks).where("blocks > 1"), folder, "large-bands")
    dealt = rows.join(large, "band", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("block", F.pmod(F.hash("v"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = dealt.select("band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "v", "fingerprint")
    links = stored(pairs.groupBy("band", "one", "two").applyInArrow(compare, "src long, dst long"), folder, "links")
    return connected_components(links.unionByName(repeated)).withColumnRenamed("label", "near_group")


EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double, shard int, edge string, text string"
)


def _edited(doc_ids: list, texts: list[str], shard: int) -> Iterator[pa.RecordBatch]:
    """Results for all but the last text, each edited with the text after it."""
    start = 0
    while start < len(texts) - 1:
        stop, held = start, 0
        while stop < len(texts) - 1 and (stop == start or held < CHUNK_CHARS and stop - start < CHUNK_TEXTS):
            held += len(texts[stop])
            stop += 1
        own = texts[start : stop + 1]
        heads = [y[: len(x) // 3] for x, y in zip(own, own[1:])]
        edited = [x[: len(x) - len(x) // 3] + y for x, y in zip(own, heads)]
        prints, changed = embed(own, [*heads, ""])
        n = stop - start
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[start:stop], pa.int64()),
                pa.array([len(x) for x in own[:-1]], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array([x.tobytes() for x in prints[:-1]], pa.binary()),
                pa.array([x.tobytes() for x in changed[:-1]], pa.binary()),
                pa.array(likeness(prints[:-1], changed[:-1])),
                pa.array(likeness(prints[:-1], prints[1:])),
                pa.array([shard] * n, pa.int32()),
                pa.nulls(n, pa.string()),
                pa.nulls(n, pa.string()),
            ],
            [x.split()[0] for x in EDITED.split(", ")],
        )
        start = stop


def _edge(doc_id: int | None, text: str, shard: int, edge: str) -> pa.RecordBatch:
    names = [x.split()[0] for x in EDITED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
    row = {"doc_id": doc_id, "shard": shard, "edge": edge, "text": text}
    return pa.RecordBatch.from_arrays([pa.array([row.get(n)], k) for n, k in zip(names, kinds)], names)


def edited_neighbours(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a copy whose last third is replaced by the start of the next text.

    The next document has the next smaller doc_id; after the smallest comes the largest.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next (likeness of the fingerprint from 0 to 1) and near_group, equal for documents
    whose fingerprints are exact or near copies and null for those without copies.  Null texts are empty; null doc_ids come last; rows
    with equal doc_ids are ordered by text; a single document is its own next one.
    """
    folder = shared_folder(spark, "edit-fingerprints")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, doc_ids, texts = TaskContext.get().partitionId(), [], []
        for batch in batches:
            for part in tx.chunks(batch, max_bytes=CHUNK_CHARS):
                if not texts and part.num_rows:
                    yield _edge(part.column("doc_id")[0].as_py(), part.column("text")[0].as_py(), shard, "first")
                doc_ids, texts = doc_ids + part.column("doc_id").to_pylist(), texts + part.column("text").to_pylist()
                yield from _edited(doc_ids, texts, shard)
                doc_ids, texts = doc_ids[-1:], texts[-1:]
        if texts:
            yield _edge(doc_ids[0], texts[0], shard, "last")

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    falling = F.col("doc_id").desc_nulls_last()
    ordered = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), falling)
    found = stored(ordered.sortWithinPartitions(falling, "text").mapInArrow(neighbours, EDITED), folder, "sections")

    # The last document of each section meets the first one of the next: two rows a section.
    place = F.row_number().over(Window.partitionBy("edge").orderBy("shard"))
    edges = found.where("edge is not null").select("doc_id", "text", "edge", place.alias("place"))
    last = edges.where("edge = 'last'").withColumn("n", F.count("*").over(Window.partitionBy()))
    first = edges.where("edge = 'first'").select(F.col("text").alias("next_text"), F.col("place").alias("p"))
    pairs = last.join(first, F.col("p") == F.col("place") % F.col("n") + 1).select("doc_id", "text", "next_text")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _edited([row["doc_id"], None], [row["text"], row["next_text"]], 0)

    inner = found.where("edge is null").unionByName(pairs.mapInArrow(meet, EDITED)).drop("shard", "edge", "text")
    inner = stored(inner, folder, "fingerprints")
    return inner.withColumn("v", F.xxhash64("fingerprint")).join(near_copies(inner), "v", "left").withColumns(
        {x: F.lower(F.hex(x)) for x in ("fingerprint", "edited_fingerprint")}
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "near_group")
