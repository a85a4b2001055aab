"""Web archives in the Zstandard form of WARC (``.warc.zst``).

An archive starts with a skippable frame that holds the compression dictionary, followed
by one Zstandard frame for each record, so a record can be decoded on its own.  Pages
that repeat an earlier payload are stored as revisit records without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.files import open_store, shared_folder, stored

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Payload bytes at the start of an archive from which its dictionary is trained.
TRAINING_BYTES = 4 << 20
#: A new archive is started once one holds this many payload bytes.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
#: What a record takes beside its payload, so that empty pages fill an archive, too.
ROW_BYTES = 1 << 10
VERSIONS = ("WARC/1.1", "WARC/1.0")
REQUIRED = ("WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length")


class BadArchive(ValueError):
    """An archive breaks the format; the message names the archive and the record."""


class Headers(dict):
    """Header fields by name, in upper or lower case; they are kept in lower case."""

    def __getitem__(self, name: str) -> str:
        return super().__getitem__(name.lower())

    def __contains__(self, name: object) -> bool:
        return super().__contains__(str(name).lower())

    def get(self, name: str, default: str | None = None) -> str | None:
        return super().get(name.lower(), default)


@dataclass
class Record:
    headers: Headers
    payload: bytes


# ---- one archive ----------------------------------------------------------------


def record_bytes(headers: dict[str, str], payload: bytes) -> bytes:
    """A WARC record: version line, headers, empty line, payload and two line ends."""
    lines = [VERSIONS[0], *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """Read one record and check its version, required headers, length and payload digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or lines[0] not in VERSIONS:
        raise BadArchive(f"no {' or '.join(VERSIONS)} header")
    fields = (line.partition(":") for line in lines[1:])
    headers = Headers((name.lower(), value.strip()) for name, _, value in fields)
    if missing := [x for x in REQUIRED if x not in headers]:
        raise BadArchive(f"missing {', '.join(missing)}")
    length = headers["Content-Length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise BadArchive(f"Content-Length {length} but {len(rest) - 4} bytes")
    payload = rest[:-4]
    if headers["WARC-Type"] == "response" and not has_digest(http_body(headers, payload), headers.get("WARC-Payload-Digest")):
        raise BadArchive("the payload differs from its digest")
    if not has_digest(payload, headers.get("WARC-Block-Digest")):
        raise BadArchive("the record differs from its digest")
    return Record(headers, payload)


def digest(payload: bytes) -> str:
    return "sha256:" + hashlib.sha256(payload).hexdigest()


def has_digest(data: bytes | None, expected: str | None) -> bool:
    """Whether ``data`` has the digest of a header: an algorithm's name and its value in base 16 or 32.

    What can't be checked, for want of data, a digest or its algorithm, counts as right.
    """
    name, _, value = (expected or "").partition(":")
    name = name.lower().replace("-", "")
    if data is None or name not in hashlib.algorithms_guaranteed or name.startswith("shake"):
        return True
    found = hashlib.new(name, data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def http_body(headers: Headers, block: bytes) -> bytes | None:
    """What a payload digest covers: the body of an HTTP message, else the whole record; none if it was sent in chunks."""
    if not headers.get("Content-Type", "").lower().startswith("application/http"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    return None if b"transfer-encoding:" in head.lower() else body


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for small records, or none if the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


class ArchiveWriter:
    """Writes one archive, record by record."""

    def __init__(self, uri: str, dictionary: bytes):
        store, path = open_store(uri)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out, self.payload_bytes, self.records = store.open_output_stream(path, compression=None), 0, 0
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.frames = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)

    def add(self, headers: dict[str, str], payload: bytes) -> None:
        self.out.write(self.frames.compress(record_bytes(headers, payload)))
        self.payload_bytes += len(payload)
        self.records += 1

    def close(self) -> None:
        self.out.close()


def read_archive(uri: str) -> Iterator[Record]:
    """The records of one archive in order; holds one record at a time.

    The dictionary may be compressed itself, or missing if the archive starts with a record.
    Raises BadArchive at anything else before the records, a broken or cut-off frame, and a
    record with wrong headers, lengths or digests.
    """
    store, path = open_store(uri)
    with store.open_input_stream(path, compression=None) as file:
        data, dictionary = file.read(8), b""
        magic, size = struct.unpack("<II", data.ljust(8, b"\0"))
        if magic == DICTIONARY_FRAME:
            data, dictionary = b"", file.read(size)
        if len(dictionary) != size if magic == DICTIONARY_FRAME else data and not data.startswith(zstandard.FRAME_HEADER):
            raise BadArchive(f"{uri}: it doesn't start with a whole dictionary frame or a record")
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        frames, n = zstandard.ZstdDecompressor(dict_data=shared), 0
        while data := data or file.read(READ_BYTES):
            frame, parts = frames.decompressobj(), []
            try:
                while not frame.eof:
                    if not data:
                        raise BadArchive("its frame is cut off")
                    parts.append(frame.decompress(data))
                    data = frame.unused_data if frame.eof else file.read(READ_BYTES)
                yield parse_record(b"".join(parts))
            except (BadArchive, zstandard.ZstdError, UnicodeDecodeError) as error:
                raise BadArchive(f"{uri}, record {n}: {error}") from error
            n += 1


# ---- tables ---------------------------------------------------------------------


def plan_records(pages: DataFrame, min_revisit_bytes: int = 100) -> DataFrame:
    """Add payload_digest, record_type and refers_to to ``pages`` (page_id, url, html).

    Among equal payloads of at least ``min_revisit_bytes`` UTF-8 bytes the one with the
    smallest page_id is the response that the others revisit; shorter ones are all
    responses.  A null html is an empty payload.  Rows that repeat the smallest page_id
    are responses too; a null page_id is never the one referred to if another exists.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    copied = rows.where(long_enough).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    copied = copied.where("n > 1 and first_id is not null").drop("n")
    rows = rows.join(copied, "payload_digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.select(
        "page_id", "url", "payload", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
    )


def write_archives(planned: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write planned records into archives under ``folder``; returns one row per archive.

    Each archive's dictionary is trained on its first responses.  An attempt that is
    repeated writes archives of its own; only those listed in the result count.
    """

    def headers(row: dict) -> dict[str, str]:
        found = {
            "WARC-Record-ID": f"<urn:page:{'null' if row['page_id'] is None else row['page_id']}>",
            "WARC-Date": date,
            "WARC-Type": row["record_type"],
            # Line ends and other control characters would break the header.
            "WARC-Target-URI": "".join(c for c in row["url"] or "" if c.isprintable()),
            "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
            "X-Payload-Length": str(len(row["payload"])),
        }
        if row["record_type"] == "revisit":
            found["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            found["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        return found

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(0, batch.num_rows, 64) for row in batch.slice(k, 64).to_pylist())
        while True:
            first, size = [], 0
            for row in rows:
                first.append(row)
                size += len(row["payload"]) + ROW_BYTES
                if size >= TRAINING_BYTES:
                    break
            if not first:
                return
            samples = [record_bytes(headers(x), x["payload"])[:DICTIONARY_BYTES] for x in first if x["record_type"] == "response"]
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            archive = ArchiveWriter(path, train_dictionary(samples))
            for row in chain(first, rows):
                archive.add(headers(row), row["payload"] if row["record_type"] == "response" else b"")
                if archive.records >= len(first) and archive.payload_bytes + archive.records * ROW_BYTES >= ARCHIVE_BYTES:
                    break
            archive.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [archive.records]})

    return planned.mapInArrow(write, "path string, n_records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives, from what the archives hold.

    Returns page_id, url, payload_bytes, payload_digest, record_type and refers_to.  An
    archive that breaks the format, or holds another number of records than listed, fails.
    """

    def page(uri: str) -> int | None:
        name = uri.removeprefix("<urn:page:").removesuffix(">")
        return None if name == "null" else int(name)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, n_records in zip(*(x.to_pylist() for x in batch.columns)):
                rows = []
                for record in read_archive(path):
                    head = record.headers
                    refers_to = head.get("WARC-Refers-To")
                    rows.append(
                        {
                            "page_id": page(head["WARC-Record-ID"]),
                            "url": head["WARC-Target-URI"],
                            "payload_bytes": int(head.get("X-Payload-Length") or len(record.payload)),
                            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "record_type": head["WARC-Type"],
                            "refers_to": page(refers_to) if refers_to else None,
                        }
                    )
                if len(rows) != n_records:
                    raise BadArchive(f"{path}: {len(rows)} records instead of {n_records}")
                yield pa.RecordBatch.from_pylist(rows, schema=pa_schema)

    long, text = pa.int64(), pa.string()
    kinds = {"page_id": long, "url": text, "payload_bytes": long, "payload_digest": text, "record_type": text, "refers_to": long}
    pa_schema = pa.schema(kinds.items())
    spread = archives.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, ", ".join(f"{k} {'long' if v == long else 'string'}" for k, v in kinds.items()))


def archive_round_trip(spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 100) -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back."""
    folder = shared_folder(spark, "warc")
    written = write_archives(plan_records(pages, min_revisit_bytes), f"{folder}/archives")
    return read_archives(stored(written, folder, "list"))
