"""Runnable training-data jobs over the corpus tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import alignment, chat, decontaminate, edit_fingerprints, language, manifest, mixing, neighbours, secrets, simhash, substrings, token_files, warc
from tickforge.sources.tables import read_table

#: Marks the end of each document in token files.
END_ID = 2


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder named by ``TOKENIZER_DIR``, the byte-level one by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into packed token files and read each document's ids back.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id)
    and ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    docs = read_table(spark, data_dir, "documents")
    return token_files.token_file_round_trip(spark, docs, tokenizer_path(), END_ID)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents whose fingerprints of 3-word shingles differ in at most 3 bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links lead to.
    """
    docs = read_table(spark, data_dir, "documents")
    found = simhash.near_duplicates(spark, docs, shingle_words=3, max_distance=3)
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def warc_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as compressed WARC records and list what the archives hold.

    Returns page_id, payload_bytes and payload_digest (of the full payload), record_type
    and, for pages that repeat another page's payload, refers_to.
    """
    found = warc.archive_round_trip(spark, read_table(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights 5, 2, 1 at 150% of the corpus's words.

    Returns doc_id, size, source_size, target (of its source) and taken (words, repeats counted).
    """
    found = mixing.mix_sources(spark, read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2)
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents, with sources as owners and documents as repositories.

    Returns doc_id, the number of named assignments, access keys and hexadecimal keys, the
    hash of their spans, and ``spans``, which also lists bare keys that one owner holds.
    ``n_live`` counts the spans whose value looks live.
    """
    found = secrets.secret_spans(spark, read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    named = F.filter("spans", lambda x: x.kind != "bare")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(named), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x.live)).cast("long").alias("n_live"),
    )


def edit_fingerprints_of_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of a copy whose last third comes from the next document.

    Shows how far the fingerprints' likeness follows an edit: near_edited compares a document
    with its edited copy, near_next with the next document in descending doc_id order.
    """
    return edit_fingerprints.edited_neighbours(spark, read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or in moved parts, with the item and its coverage."""
    docs, items = (read_table(spark, data_dir, x) for x in ("documents", "benchmark"))
    return decontaminate.contaminated(spark, docs, items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Returns doc_id, held_out (not learned from), lang_pred (``und`` without letters) and score.
    """
    return language.identify_languages(spark, read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with their turn order repaired at least cost, formatted turn by turn."""
    return chat.format_chats(spark, read_table(spark, data_dir, "conversations"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that a document with a smaller doc_id also has.

    Returns doc_id, n_words, n_removed and the hash of the kept words joined by one space.
    """
    found = substrings.remove_repeats(spark, read_table(spark, data_dir, "documents"), window_words=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, tested with a change to every third document.

    Documents whose id's CRC-32 is divisible by 3 get their text's A-Z in lower case.  Returns
    doc_id, leaf, subroot (of the document's language), root, proof_sha256 (of its siblings),
    folded_root (the root that the changed document leads to) and verified (it is the root).
    """
    docs = read_table(spark, data_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    text = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, lower).otherwise(F.col("text"))
    leaf, changed = (manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), x) for x in (F.col("text"), text))
    return manifest.fold_changes(spark, docs, "lang", "doc_id", leaf, changed).withColumnRenamed("id", "doc_id")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentence piece tokenizer cut all documents, and how usual each document's token pairs are.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.
    """
    docs = read_table(spark, data_dir, "documents")
    return alignment.align_corpus(spark, docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth id, searched among all embeddings.

    Returns query_id, rank, vec_id and score.
    """
    rows = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(spark, rows, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)
