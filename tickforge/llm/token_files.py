"""Token ids of a corpus in fixed-width, bit-packed files.

Every id takes the fewest bits that hold the vocabulary's largest id.  Ids are packed
in blocks of ``BLOCK_IDS``; a file's index holds the byte offset of each block and the
first id of each document, so a reader can fetch any document by reading only the
blocks it lies in, and unpacks a block with a few numpy calls.

File layout: the blocks, the index as an Arrow stream (documents), the block offsets
(unsigned 64-bit), then the footer: magic, bits per id, number of ids, bytes of the
index, number of blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickforge.llm import text as tx
from tickforge.llm.files import open_store, shared_folder, stored
from tickforge.llm.pieces import PieceIds

MAGIC = b"BITPACK1"
FOOTER = struct.Struct("<8sQQQQ")
BLOCK_IDS = 1 << 16
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64())])
SHARDS = "path string, shard int, n_ids long, n_docs long"
#: Byte-level vocabularies write visible bytes as themselves and the others as the characters from 256 on.
HIDDEN_BYTES = [b for b in range(256) if b == 32 or not chr(b).isprintable()]
BYTE_NAMES = {b: chr(256 + k) for k, b in enumerate(HIDDEN_BYTES)}


# ---- encoding -----------------------------------------------------------------


class Encoder:
    """Ids of whole texts, from a tokenizer that is asked once per distinct piece.

    A byte-level tokenizer with the usual split pattern never joins a word with the
    white space or punctuation after it, so texts are cut there and the ids of the
    pieces are joined.  Tokenizers of other kinds get every text whole.  If ``plain``, the
    names of special tokens are ordinary text; ``share`` is that of ``PieceIds``.
    """

    def __init__(self, path: str, plain: bool = False, share: float = 1):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.bits = max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        split = self.tokenizer.pre_tokenizer.__getstate__() if self.tokenizer.pre_tokenizer else b""
        self.cuts = self.tokenizer.normalizer is None and all(
            x in split.replace(b" ", b"") for x in (b'"ByteLevel"', b'"add_prefix_space":false', b'"use_regex":true')
        )
        byte = np.arange(256)
        letter = ((byte | 32) >= ord("a")) & ((byte | 32) <= ord("z"))
        self.letter = letter & (byte < 128)
        self.stop = (byte < 128) & ~letter & ~((byte >= ord("0")) & (byte <= ord("9")))
        # A space starts a piece when a character that is surely not white space follows it.
        self.solid = ((byte > 32) & (byte < 127)) | ((byte >= 0xC3) & ~np.isin(byte, (0xE1, 0xE2, 0xE3)))
        self.mark, self.line_break = (byte > 32) & (byte < 127), byte == 10
        for token in self.tokenizer.get_added_tokens_decoder().values():
            inside = np.frombuffer(token.content.encode(), dtype=np.uint8)
            self.stop[inside] = False
            self.line_break &= ~np.isin(byte, inside)
            self.cuts &= b" " not in inside.tobytes()
        self.pieces = PieceIds(self._pieces, share)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each text."""
        if not self.cuts:
            found = [x.ids for x in self._ask(texts.fill_null("").to_pylist())]
            counts = np.array([len(x) for x in found], dtype=np.int64)
            return np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in found)]), counts
        data, offsets = tx.buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = self.letter[data[:-1]] & self.stop[data[1:]]
        cut[:-2] |= (data[:-1] == 32) & self.solid[data[1:]]
        # A single line break between a visible character and a letter ends a piece.
        cut[2:-1] |= self.mark[data[:-2]] & self.line_break[data[1:-1]] & self.letter[data[2:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        ids, sizes = self.pieces(data, starts, ends)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def _pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of distinct pieces; a plain word goes straight to the tokenizer's model, with its bytes written as characters."""
        tokenize, found, rest = self.tokenizer.model.tokenize, [], []
        for k, piece in enumerate(pieces):
            text = piece.decode()
            word = text[1:] if text[0] == " " else text
            if word.isalpha() and (word.isascii() or max(word) < "\u0180"):
                found.append([x.id for x in tokenize(piece.decode("latin-1").translate(BYTE_NAMES))])
            else:
                found.append([])
                rest.append(k)
        for k, x in zip(rest, self._ask([pieces[k].decode() for k in rest])):
            found[k] = x.ids
        return found

    def _ask(self, texts: list[str]) -> list:
        out: list = []
        for k in range(0, len(texts), 2000):
            out += self.tokenizer.encode_batch_fast(texts[k : k + 2000], add_special_tokens=False)
        return out


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it keeps what it has learned between tasks."""
    return Encoder(path)


# ---- files --------------------------------------------------------------------


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive little-endian fields of ``bits`` bits, padded to a whole byte."""
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(fields[:, :bits], bitorder="little").tobytes()


def unpack(block: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a packed block."""
    fields = np.unpackbits(np.frombuffer(block, dtype=np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    whole = np.zeros((n, 32), dtype=np.uint8)
    whole[:, :bits] = fields
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class Writer:
    """Writes one file of packed ids; holds at most one block and the document index."""

    def __init__(self, uri: str, bits: int):
        store, path = open_store(uri)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out, self.bits = store.open_output_stream(path), bits
        self.rest, self.n_ids, self.offsets, self.index = np.zeros(0, np.uint32), 0, [], []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        first = self.n_ids + np.cumsum(counts) - counts
        self.index.append(pa.record_batch([doc_ids.cast(pa.int64()), pa.array(first), pa.array(counts)], schema=DOCUMENTS))
        self.n_ids += len(ids)
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK_IDS:
            self._block(self.rest[:BLOCK_IDS])
            self.rest = self.rest[BLOCK_IDS:]

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.out.tell())
        self.out.write(pack(ids, self.bits))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        index = pa.BufferOutputStream()
        with pa.ipc.new_stream(index, DOCUMENTS) as stream:
            for batch in self.index:
                stream.write_batch(batch)
        index = index.getvalue()
        self.out.write(index)
        self.out.write(np.array(self.offsets, dtype="<u8").tobytes())
        self.out.write(FOOTER.pack(MAGIC, self.bits, self.n_ids, index.size, len(self.offsets)))
        self.out.close()


class Reader:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        magic, self.bits, self.n_ids, index, blocks = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a file of packed token ids")
        end = size - FOOTER.size - 8 * blocks
        self.offsets = np.frombuffer(self.file.read_at(8 * blocks, end), dtype="<u8")
        self.documents = pa.ipc.open_stream(self.file.read_at(index, end - index)).read_all().combine_chunks()

    def ids(self, first: int, n: int) -> np.ndarray:
        """``n`` ids from position ``first`` on, reading only the blocks that hold them."""
        if not n:
            return np.zeros(0, np.uint32)
        blocks = range(first // BLOCK_IDS, (first + n - 1) // BLOCK_IDS + 1)
        parts = [self.block(k) for k in blocks]
        skip = first - blocks[0] * BLOCK_IDS
        return np.concatenate(parts)[skip : skip + n]

    def block(self, k: int) -> np.ndarray:
        n = min(BLOCK_IDS, self.n_ids - k * BLOCK_IDS)
        return unpack(self.file.read_at((n * self.bits + 7) // 8, int(self.offsets[k])), self.bits, n)


def write_token_files(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shards: int | None = None
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in ascending doc_id order; one row per file.

    ``shard`` numbers the files in that order.  A null text has no ids but the end id; null
    doc_ids come first; rows with equal doc_ids are ordered by text.  Other columns are
    ignored.  An empty table gives no files.
    """
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, encode, out, docs_seen = TaskContext.get(), encoder(tokenizer_path), None, 0
        # An attempt writes a file of its own; only files in the returned list are ever read.
        path = f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        for batch in batches:
            for part in tx.chunks(batch):
                out = out or Writer(path, encode.bits)
                ids, counts = encode.encode(part.column("text"))
                ends = np.cumsum(counts)
                out.add(part.column("doc_id"), np.insert(ids, ends, end_id), counts + 1)
                docs_seen += part.num_rows
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "shard": pa.array([task.partitionId()], pa.int32()), "n_ids": [out.n_ids], "n_docs": [docs_seen]}
            )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, SHARDS)


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the listed files: ``start`` (ids before it, over all files), ``n_tokens``, ``ids_crc32``.

    ``files`` is the list that ``write_token_files`` returns, stored.
    """
    before = F.sum("n_ids").over(_earlier_files())
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                reader, k, held = Reader(file["path"]), 0, np.zeros(0, np.uint32)
                first = reader.documents["first"].to_numpy()
                n = reader.documents["n_ids"].to_numpy()
                sums = np.zeros(len(n), dtype=np.int64)
                base = 0  # position of held[0]; blocks are read once, in order
                for i, (at, size) in enumerate(zip(first.tolist(), n.tolist())):
                    parts = [held[at - base :]]
                    have = len(parts[0])
                    while have < size:
                        parts.append(reader.block(k))
                        have += len(parts[-1])
                        k += 1
                    held, base = (parts[0] if len(parts) == 1 else np.concatenate(parts)), at
                    sums[i] = zlib.crc32(held[:size].astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": reader.documents["doc_id"].combine_chunks(),
                        "start": pa.array(first + file["before"]),
                        "n_tokens": pa.array(n),
                        "ids_crc32": pa.array(sums),
                    }
                )

    spread = placed.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _earlier_files():
    """All files before a row's file: one row per file, so one task orders them."""
    from pyspark.sql import Window

    return Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)


def token_file_round_trip(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and read every document back."""
    folder = shared_folder(spark, "token-files")
    files = stored(write_token_files(spark, docs, f"{folder}/ids", tokenizer_path, end_id), folder, "files")
    return read_token_files(files)
