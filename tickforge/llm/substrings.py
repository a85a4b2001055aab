"""Removing long passages that an earlier document already has, by recompression.

Recompression shortens texts in rounds: runs of a repeated word get one name, then pairs of
neighbours do, where a name's hash says whether it may be the left or the right part of a
pair.  Names depend on nothing but the words around them, so equal passages get the same
names in their interior, wherever they occur.

Documents lie in block files in the shared folder.  Tasks name the symbols of each block
and ask, bucket by bucket, which ones other blocks have too; a window that contains a symbol
of one document only can't be a repeat.  The few windows that are left are compared by
their own hashes, and each block learns which of them start in an earlier document.
Questions hold each symbol or window once per block and answers one bit for each, so
passages that very many documents share cost no more than others.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import text as tx
from tickforge.llm.files import open_store, shared_folder, stored

BLOCK_BYTES = 6 << 20
#: Hashes that one task compares at a time, on average.
BUCKET_HASHES = 2_000_000
PAIR_ROUNDS = 3
NO_ID = np.iinfo(np.int64).max


# ---- naming ---------------------------------------------------------------------


def symbols(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The span of words that fixes each top-level symbol of the texts: (start, end) indices.

    Any other place with the same words has a symbol there, too.  Symbols that also
    depend on where a text starts or ends are left out.
    """
    n = len(words)
    opens = np.zeros(n + 1, dtype=bool)
    opens[first] = True
    # Runs: a word is fixed together with its neighbours, which say where its run ends.
    starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]) | opens[:n]) if n else np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)[: len(starts)]
    names = tx.mix(words[starts] + (ends - starts).astype(np.uint64))
    head, tail = opens[starts], opens[ends]
    low, high = np.where(head, -1, starts - 1), np.where(tail, n + 1, ends + 1)
    for salt in range(1, PAIR_ROUNDS + 1):
        left = tx.mix(names + np.uint64(salt)) >> np.uint64(63) == 1
        joins = left[:-1] & ~left[1:] & ~head[1:]
        joins_next, joined = np.append(joins, False)[: len(names)], np.concatenate([[False], joins])[: len(names)]
        after, before = np.arange(1, len(names) + 1), np.arange(-1, len(names) - 1)
        # What a symbol does depends on the neighbour it looks at; at an end of a text there is none.
        looks = np.where(left, np.where(tail, -1, after), np.where(head, -1, before))
        alone = looks < 0
        low, high = (
            np.where(alone, -1, np.minimum(low, low[looks])) if len(names) else low,
            np.where(alone, n + 1, np.maximum(high, high[looks])) if len(names) else high,
        )
        merged = tx.mix(names * np.uint64(0x9E3779B97F4A7C15) + np.append(names[1:], np.uint64(0))[: len(names)])
        names = np.where(joins_next, merged, names)[~joined]
        tail = np.where(joins_next, np.append(tail[1:], False)[: len(names) + joined.sum()], tail)[~joined]
        head, low, high = head[~joined], low[~joined], high[~joined]
    inside = (low >= 0) & (high <= n)
    return low[inside], high[inside]


class Block:
    """The words of one block file and the symbols that fix their repeats."""

    def __init__(self, path: str, size: int):
        store, inner = open_store(path)
        with store.open_input_file(inner) as file:
            rows = pa.ipc.open_file(file).read_all().combine_chunks()
        self.size, self.doc_ids, self.texts = size, rows.column("doc_id"), rows.column("text")
        self.chunks = list(tx.chunks(rows.to_batches()[0], max_bytes=1 << 19)) if len(rows) else []
        parts = [tx.split_words(x.column("text")) for x in self.chunks]
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *(x.hashes() for x in parts)])
        self.counts = np.concatenate([np.zeros(0, np.int64), *(x.counts for x in parts)])
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.order = np.repeat(self.doc_ids.combine_chunks().fill_null(NO_ID).to_numpy(), self.counts)

    @cached_property
    def checks(self) -> np.ndarray:
        """A second hash of each word, which tells words apart that the first one doesn't."""
        return np.concatenate([np.zeros(0, np.uint64), *(tx.word_checks(tx.split_words(x.column("text"))) for x in self.chunks)])

    @cached_property
    def symbols(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of each symbol's words, if a window can contain them."""
        low, high = symbols(self.hashes, self.first)
        fits = high - low <= self.size
        low, high = low[fits], high[fits]
        return low, high, tx.range_hashes(self.hashes, low, high)

    def candidates(self, shared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """First words of the windows in which every symbol is shared with another document."""
        low, high, keys = self.symbols
        alone = ~shared(keys)
        ruled_out = np.zeros(len(self.hashes) + 2, dtype=np.int64)
        ruled_out += np.bincount(np.maximum(high[alone] - self.size, 0), minlength=len(ruled_out))
        ruled_out -= np.bincount(low[alone] + 1, minlength=len(ruled_out))
        at = tx.windows(self.first, self.size)
        return at[np.cumsum(ruled_out)[at] == 0]


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` (doc_id, text) as files of about ``BLOCK_BYTES``; returns block, path and n_words."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, max_bytes=BLOCK_BYTES):
                name = uuid.uuid4()
                store, path = open_store(f"{folder}/{name.hex}.arrow")
                store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with store.open_output_stream(path) as out:
                    options = pa.ipc.IpcWriteOptions(compression="zstd")
                    with pa.ipc.new_file(out, part.schema, options=options) as file:
                        file.write_batch(part)
                n = int(tx.split_words(part.column("text")).first[-1])
                yield pa.RecordBatch.from_pydict({"block": [name.int >> 65], "path": [f"{folder}/{name.hex}.arrow"], "n_words": [n]})

    return docs.mapInArrow(write, "block long, path string, n_words long")


# ---- questions and answers ----------------------------------------------------------


def by_bucket(keys: np.ndarray, bits: int) -> list[slice]:
    """Slices of sorted 64-bit keys that share their first ``bits`` bits."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def joined_bits(answers: list[dict] | None, n: int) -> np.ndarray:
    """The answers for ``n`` sorted keys from their buckets."""
    found = [np.zeros(0, dtype=bool)]
    for answer in sorted(answers or [], key=lambda x: x["bucket"]):
        found.append(np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=answer["n"]).astype(bool))
    found = np.concatenate(found)
    if len(found) != n:
        raise ValueError(f"{len(found)} answers for {n} questions")
    return found


ANSWERS = "block long, bucket int, n int, bits binary"


def _answers(rows: pa.Table, bits: np.ndarray, sizes: list[int]) -> pa.Table:
    ends = np.cumsum(sizes)
    packed = [np.packbits(bits[e - s : e]).tobytes() for s, e in zip(sizes, ends)]
    return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "n": pa.array(sizes, pa.int32()), "bits": packed})


def shared_symbols(key: tuple, rows: pa.Table) -> pa.Table:
    """For each block's symbols of one bucket: does another block have them?"""
    parts = [np.frombuffer(x, np.uint32) for x in rows.column("keys").to_pylist()]
    _, which, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    return _answers(rows, n[which] > 1, [len(x) for x in parts])


def earlier_windows(key: tuple, rows: pa.Table) -> pa.Table:
    """For each block's windows of one bucket: does another block have them in an earlier document?"""
    parts = [np.frombuffer(x, WINDOW) for x in rows.column("keys").to_pylist()]
    sizes, every = [len(x) for x in parts], np.concatenate(parts)
    order = np.lexsort((every["first"], every["check"], every["key"]))
    ranked = every[order]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = (ranked["key"][1:] != ranked["key"][:-1]) | (ranked["check"][1:] != ranked["check"][:-1])
    least = ranked["first"][new][np.cumsum(new) - 1]
    earlier = np.empty(len(ranked), dtype=bool)
    earlier[order] = least < ranked["first"]
    return _answers(rows, earlier, sizes)


#: A window's hash, bits of an unrelated one to tell equal hashes apart, and its first document in a block.
WINDOW = np.dtype([("key", "<u8"), ("check", "<u4"), ("first", "<i8")])


def window_keys(block: Block, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows that start at ``at``, sorted, and the one that each place has."""
    found = np.empty(len(at), dtype=WINDOW)
    found["key"] = tx.window_hashes(block.hashes, at, block.size)
    found["check"] = tx.window_hashes(block.checks, at, block.size) >> np.uint64(32)
    found["first"] = block.order[at]
    order = np.lexsort((found["first"], found["check"], found["key"]))
    ranked = found[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (ranked["key"][1:] != ranked["key"][:-1]) | (ranked["check"][1:] != ranked["check"][:-1])
    which = np.empty(len(at), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], which


def local_symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct symbol hashes of a block, sorted, and whether several of its documents have them."""
    low, _, keys = block.symbols
    owner = block.order[low]
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    last = np.append(starts[1:], len(keys))[: len(starts)] - 1
    return keys[starts], owner[starts] != owner[last]


def remove_repeats(spark: SparkSession, docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that also starts in an earlier document.

    Earlier means a smaller doc_id; windows are judged on the input.  Returns doc_id,
    n_words, n_removed and kept (binary: the kept words joined by one space).  Null texts
    are empty; null doc_ids are later than all others; rows with equal doc_ids don't remove
    words from each other.  Other columns are ignored.
    """
    folder = shared_folder(spark, "substrings")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = stored(write_blocks(rows, f"{folder}/blocks"), folder, "list")
    n_blocks, n_words = blocks.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    bits = max(0, math.ceil(math.log2(max(1, n_words / 2 / BUCKET_HASHES))))
    tasks = max(1, n_blocks // 2)

    def asking(ask: Callable[[dict], tuple[np.ndarray, Callable]]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    keys, sent = ask(row)
                    for bucket, part in enumerate(by_bucket(keys, bits)):
                        if part.stop > part.start:
                            yield pa.RecordBatch.from_pydict(
                                {"bucket": pa.array([bucket], pa.int32()), "block": [row["block"]], "keys": [sent(part).tobytes()]}
                            )

        return run

    def answered(questions: DataFrame, answer: Callable, name: str) -> DataFrame:
        answers = questions.groupBy("bucket").applyInArrow(answer, ANSWERS)
        return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias(name))

    def ask_symbols(row: dict) -> tuple[np.ndarray, Callable]:
        keys, _ = local_symbols(Block(row["path"], window_words))
        # The bucket and 32 more bits tell symbols apart well enough to rule windows out.
        return keys, lambda part: (keys[part] >> np.uint64(32 - bits)).astype(np.uint32)

    def candidates(block: Block, row: dict) -> np.ndarray:
        keys, several = local_symbols(block)
        shared = several | joined_bits(row["symbols"], len(keys))
        return block.candidates(lambda x: shared[np.searchsorted(keys, x)])

    def ask_windows(row: dict) -> tuple[np.ndarray, Callable]:
        block = Block(row["path"], window_words)
        found, _ = window_keys(block, candidates(block, row))
        return found["key"], lambda part: found[part]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                block = Block(row["path"], window_words)
                at = candidates(block, row)
                found, which = window_keys(block, at)
                repeated = joined_bits(row["windows"], len(found))[which] | (block.order[at] > found["first"][which])
                change = np.zeros(len(block.hashes) + 1, dtype=np.int64)
                change[at[repeated]] += 1
                change[at[repeated] + window_words] -= 1
                yield from kept_words(block, np.cumsum(change[:-1]) == 0)

    questions = blocks.repartition(tasks, "path").mapInArrow(asking(ask_symbols), "bucket int, block long, keys binary")
    known = stored(blocks.join(answered(questions, shared_symbols, "symbols"), "block", "left"), folder, "symbols")
    questions = known.repartition(tasks, "path").mapInArrow(asking(ask_windows), "bucket int, block long, keys binary")
    known = stored(known.join(answered(questions, earlier_windows, "windows"), "block", "left"), folder, "windows")
    return known.repartition(tasks, "path").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")


def kept_words(block: Block, keep: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Results for the documents of a block, a few at a time."""
    first, texts = block.first, block.texts.combine_chunks().cast(pa.large_string()).cast(pa.large_binary())
    removed = np.concatenate([[0], np.cumsum(~keep)])
    gone = np.diff(removed[first])
    for k in range(0, len(texts), 500):
        kept = []
        for i, text in enumerate(texts[k : k + 500].to_pylist(), k):
            words = text.split()
            kept.append(b" ".join(compress(words, keep[first[i] : first[i + 1]].tolist()) if gone[i] else words))
        yield pa.RecordBatch.from_arrays(
            [block.doc_ids[k : k + 500].combine_chunks(), pa.array(block.counts[k : k + 500]), pa.array(gone[k : k + 500]), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )
