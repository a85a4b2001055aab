"""How the tokens of two tokenizers correspond over a corpus.

Documents are shuffled by their full text, so every distinct text is encoded and aligned
once, whatever the number of its copies.  Places where tokens of both tokenizers end cut a
text into groups; a token of one side is linked to all tokens of the other side in its
group.  A pair of token ids counts the documents that link it, copies included.

A task sums up the pairs of a block of texts before they are counted over the corpus, and
each block gets back the counts of its own pairs.  Results are joined to documents by the
SHA-256 of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickforge.llm import text as tx
from tickforge.llm.files import shared_folder, stored
from tickforge.llm.pieces import PieceIds
from tickforge.llm.token_files import BYTE_NAMES, Encoder

#: Bytes of text whose pairs are summed up together, and distinct pairs that end a block early.
BLOCK_BYTES, BLOCK_PAIRS = 12 << 20, 1_000_000
#: Pairs of a block in one row; Spark unfolds a row's pairs in memory.
ROW_PAIRS = 1 << 14
#: Groups with more links than this are summed up by distinct tokens.
LARGE_GROUP = 1024
#: Texts with more than this share of all documents are joined by broadcast; there are fewer than 1,000 of them.
HOT_SHARE = 0.001

MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: A text with its distinct pairs, or (without digest) some distinct pairs of a block; ``n`` counts links or documents.
ALIGNED = f"block long, digest string, copies long, {MEASURES}, a array<int>, b array<int>, n array<long>"


# ---- tokens ---------------------------------------------------------------------


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(x) for x in tokens], dtype=np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spell(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, whether its tokens' bytes are the text."""
        ends = np.concatenate([[0], np.cumsum(self.size[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        right = np.diff(ends) == np.diff(offsets)
        ids = ids[np.repeat(right, counts)]
        spelled = self.data[tx.ragged(self.at[ids], self.size[ids])]
        lengths = np.diff(offsets)[right]
        wrong = np.flatnonzero(spelled != data[tx.ragged(offsets[:-1][right], lengths)])
        right[np.flatnonzero(right)[np.searchsorted(np.cumsum(lengths), wrong, "right")]] = False
        return right


def byte_level_tokens(model: Encoder) -> list[bytes]:
    byte = {BYTE_NAMES.get(b, chr(b)): b for b in range(256)}
    tokens = (model.tokenizer.id_to_token(i) or "" for i in range(model.tokenizer.get_vocab_size()))
    return [bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode() for token in tokens]


class SpacedPieces:
    """Ids of texts that start with a space, which this kind of model puts before every text itself.

    Where no token holds a space after another character, what a text's words become
    does not depend on their neighbours, so each distinct word is encoded once.
    """

    SPACE = "▁"

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.cuts = not any(self.SPACE in name.lstrip(self.SPACE) for name in names)
        self.tokens = TokenBytes(
            [bytes([int(x[1:-1], 16)]) if self.model.is_byte(i) else x.replace(self.SPACE, " ").encode() for i, x in enumerate(names)]
        )
        self.pieces = PieceIds(self._ask, share=0.5)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each text."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        if self.cuts:
            cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        ids, sizes = self.pieces(data, edges[:-1], edges[1:])
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(total[np.searchsorted(edges, offsets)])

    def _ask(self, pieces: list[bytes]) -> list[list[int]]:
        found = self.model.encode([x[1:].decode() for x in pieces], num_threads=1)
        return [ids if len(x) > 1 else [self.model.piece_to_id(self.SPACE)] for x, ids in zip(pieces, found)]


# ---- alignment ------------------------------------------------------------------


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order and the sum of ``n`` for each."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(n, starts)


class Aligner:
    """Aligns batches of texts that are encoded by both tokenizers."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = Encoder(path_a, plain=True, share=0.5), SpacedPieces(path_b)
        self.bytes_a = TokenBytes(byte_level_tokens(self.a))
        # Ids as text, followed by what stands before the next token on the same side and at the end of a side.
        self.names_a = [np.array([f"{i}{x}".encode() for i in range(len(self.bytes_a.size))], dtype=object) for x in ",|"]
        self.names_b = [np.array([f"{i}{x}".encode() for i in range(len(self.b.tokens.size))], dtype=object) for x in ",;"]
        self.base = len(self.b.tokens.size)

    def align(self, texts: pa.Array) -> tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The measures of each text, and (text, pair, links) of all distinct pairs, in that order."""
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))
        data, offsets = tx.buffers(spaced)
        a, n_a = self.a.encode(spaced)
        b, n_b = self.b.encode(data, offsets)
        right = self.bytes_a.spell(a, n_a, data, offsets) & self.b.tokens.spell(b, n_b, data, offsets) & (np.diff(offsets) > 1)
        a, b = a[np.repeat(right, n_a)].astype(np.int64), b[np.repeat(right, n_b)].astype(np.int64)
        n_a, n_b = np.where(right, n_a, 0), np.where(right, n_b, 0)

        ends_a, ends_b = np.cumsum(self.bytes_a.size[a]), np.cumsum(self.b.tokens.size[b])
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text_of = np.repeat(np.arange(len(texts)), n_a)[last_a]
        in_a, in_b = np.bincount(group_a, minlength=len(text_of)), np.bincount(group_b, minlength=len(text_of))
        first = np.searchsorted(text_of, np.arange(len(texts) + 1))
        links = np.concatenate([[0], np.cumsum(in_a * in_b)])[first]

        measures = pa.RecordBatch.from_pydict(
            {
                "n_a": n_a, "n_b": n_b, "n_groups": np.diff(first), "n_links": np.diff(links),
                "groups_sha256": self._listed(a, b, last_a, last_b, group_a, group_b, in_a, in_b, n_a + n_b),
            }
        )
        return measures, self._pairs(a, b, group_a, in_a, in_b, text_of)

    def _listed(self, a, b, last_a, last_b, group_a, group_b, in_a, in_b, sizes) -> list[str]:
        """The hash of each text's groups, written as ``a1,a2|b1;a3|b2``."""
        names = np.empty(len(a) + len(b), dtype=object)
        before_a, before_b = np.cumsum(in_a), np.cumsum(in_b) - in_b
        at_a, at_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + before_a[group_b]
        for name, ids, at, last in ((self.names_a, a, at_a, last_a), (self.names_b, b, at_b, last_b)):
            names[at[~last]] = name[0][ids[~last]]
            names[at[last]] = name[1][ids[last]]
        ends = np.cumsum(sizes)
        texts = (b"".join(names[e - n : e].tolist())[:-1] for n, e in zip(sizes.tolist(), ends.tolist()))
        return [hashlib.sha256(x).hexdigest() if x else "" for x in texts]

    def _pairs(self, a, b, group_a, in_a, in_b, text_of) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        large = in_a * in_b > LARGE_GROUP
        times = np.where(large[group_a], 0, in_b[group_a])
        left, right = np.repeat(a, times), b[tx.ragged(first_b[group_a], times)]
        span = len(self.bytes_a.size) * self.base
        keys, n = np.unique(np.repeat(text_of[group_a], times) * span + left * self.base + right, return_counts=True)
        for g in np.flatnonzero(large).tolist():
            ids_a, links_a = np.unique(a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
            ids_b, links_b = np.unique(b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
            more = text_of[g] * span + (ids_a[:, None] * self.base + ids_b).ravel()
            keys, n = np.concatenate([keys, more]), np.concatenate([n, np.outer(links_a, links_b).ravel()])
        if large.any():
            keys, n = summed(keys, n)
        return keys // span, keys % span, n


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner, which keeps its tables between tasks."""
    return Aligner(path_a, path_b)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def align_texts(texts: DataFrame, path_a: str, path_b: str, block_bytes: int) -> DataFrame:
    """Encode and align ``texts`` (text, copies); rows as in ``ALIGNED``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model, block, seen = aligner(path_a, path_b), TaskContext.get().partitionId() << 32, 0
        pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(measures: dict, a_b: np.ndarray, n: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            links = {"a": lists(a_b // model.base, counts, pa.int32()), "b": lists(a_b % model.base, counts, pa.int32()), "n": lists(n, counts, pa.int64())}
            return pa.RecordBatch.from_pydict({"block": pa.array([block] * len(counts), pa.int64()), **measures, **links})

        def block_rows() -> pa.RecordBatch:
            names = [x.split()[0] for x in f"copies long, {MEASURES}".split(", ")]
            counts = np.diff([*range(0, len(pairs), ROW_PAIRS), len(pairs)])
            k = len(counts)
            empty = {"digest": pa.nulls(k, pa.string()), **{x: pa.nulls(k, pa.string() if x == "groups_sha256" else pa.int64()) for x in names}}
            return rows(empty, pairs, docs, counts)

        for batch in batches:
            for part in tx.chunks(batch, max_bytes=1 << 20):
                measures, (text, pair, n) = model.align(part.column("text"))
                copies = part.column("copies").to_numpy()
                own = {"digest": part.column("digest"), "copies": part.column("copies")} | {x: measures.column(x) for x in measures.schema.names}
                yield rows(own, pair, n, np.bincount(text, minlength=part.num_rows))
                pairs, docs = summed(np.concatenate([pairs, pair]), np.concatenate([docs, copies[text]]))
                seen += part.column("text").nbytes
                if seen > block_bytes or len(pairs) > BLOCK_PAIRS:
                    yield block_rows()
                    block, seen, pairs, docs = block + 1, 0, pairs[:0], docs[:0]
        if len(pairs):
            yield block_rows()

    return texts.select("text", "digest", "copies").mapInArrow(run, ALIGNED)


# ---- counts ---------------------------------------------------------------------


def rate_texts(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text's links by the counts of their pairs: ``n_best`` and ``count_sum``."""
    aligner.cache_clear()  # all texts are aligned by now, so the worker can free the tokenizers
    names = [*texts.schema.names[1:-3], "n_best", "count_sum"]
    a, b, n = (texts.column(x).combine_chunks() for x in "abn")
    known, rating = counts.column("pair").to_numpy(), counts.column("rating").to_numpy()
    order = np.argsort(known)
    own = a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy()
    at = order[np.searchsorted(known, own, sorter=order)] if len(own) else np.zeros(0, np.int64)
    links, rating = n.flatten().to_numpy(), rating[at]
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(a).to_numpy())])
    sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (links * (rating & 1), links * (rating >> 1))]
    return pa.table([texts.column(x) for x in names[:-2]] + [pa.array(x) for x in sums], names=names)


def joined_by_text(docs: DataFrame, found: DataFrame, n_docs: int) -> DataFrame:
    """Add the results of each text to its documents; ``found`` has ``digest`` and ``copies``.

    The few texts with very many copies are broadcast, so no task gets all documents of one text.
    """
    hot, other = (found.where(x).drop("copies") for x in (F.col("copies") > n_docs * HOT_SHARE, F.col("copies") <= n_docs * HOT_SHARE))
    hot = F.broadcast(hot)
    rest = docs.where(F.col("digest").isNotNull()).join(hot, "digest", "left_anti").join(other, "digest", "left")
    without = docs.where(F.col("digest").isNull())
    return docs.join(hot, "digest").unionByName(rest).unionByName(without, allowMissingColumns=True)


def align_corpus(
    spark: SparkSession, docs: DataFrame, path_a: str, path_b: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Align the tokens of a byte-level (``path_a``) and a sentence piece (``path_b``) tokenizer.

    Both encode each text with a space before it, and names of special tokens as plain text.
    Returns for each row of ``docs`` (doc_id, text) doc_id, the numbers of tokens (n_a, n_b),
    groups and links, groups_sha256, n_best (links whose pair has the highest count of all
    pairs of its first token) and count_sum (the counts of its links' pairs).  Texts that are
    null, empty or changed by a tokenizer have zeros and an empty ``groups_sha256``.  A task
    holds all distinct pairs of the longest text.  Other columns are ignored.
    """
    folder = shared_folder(spark, "alignment")
    text = F.nullif(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.sha2(text, 256).alias("digest"))
    rows = stored(rows, folder, "documents")
    texts = docs.select(text.alias("text")).where("text IS NOT NULL").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(align_texts(texts.withColumn("digest", F.sha2("text", 256)), path_a, path_b, block_bytes), folder, "aligned")

    shares = aligned.where("digest IS NULL").select(F.col("block").alias("asker"), F.inline(F.arrays_zip("a", "b", F.col("n").alias("n"))))
    counts = stored(shares.groupBy("a", "b").agg(F.sum("n").alias("docs")), folder, "counts")
    # One row for each id of the first tokenizer.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("highest")))
    # Two numbers for each pair, as a block's pairs are sorted in memory: both ids, and twice the count plus 1 for the highest.
    rating = F.col("docs") * 2 + (F.col("docs") == F.col("highest")).cast("long")
    counts = counts.join(highest, "a").select("a", "b", rating.alias("rating"))
    pair = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long"))
    asked = shares.drop("n").join(counts, ["a", "b"]).select("asker", pair.alias("pair"), "rating")
    measured = aligned.where("digest IS NOT NULL").groupBy("block").cogroup(asked.groupBy("asker")).applyInArrow(
        rate_texts, f"digest string, copies long, {MEASURES}, n_best long, count_sum long"
    )
    measured = stored(measured, folder, "measured")
    found = joined_by_text(rows, measured, rows.count())
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select("doc_id", *[F.coalesce(x, F.lit(0)).alias(x) for x in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
