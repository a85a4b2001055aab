"""Credentials in documents, told apart from copied examples by who uses them.

A value that many owners or repositories share is an example from documentation; a value
that belongs to one owner looks like a live credential.  Pattern matches are found in each
document, then their values are counted over the whole corpus.  Bare keys, long mixed
strings without a telling name beside them, are only reported when one owner holds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.files import shared_folder, stored

#: Pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A bare key has at least this many characters, with upper and lower case and digits.
BARE_KEY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}"
ORDER = {kind: k for k, kind in enumerate([*KINDS, "bare"])}

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of each match, by start and then kind."""
    found = []
    for kind, (pattern, group, least) in _compiled.items():
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((kind, m.start(), m.end(), m[group]))
    # Both lists are in order, so one pass finds overlaps: how far do the spans reach that start before a key's end?
    taken, k, reach = sorted((start, end) for _, start, end, _ in found), 0, 0
    for m in _bare.finditer(text):
        value = m[0]
        while k < len(taken) and taken[k][0] < m.end():
            k, reach = k + 1, max(reach, taken[k][1])
        mixed = re.search("[A-Z]", value) and re.search("[a-z]", value) and len(re.findall("[0-9]", value)) >= 3
        if mixed and reach <= m.start():
            found.append(("bare", m.start(), m.end(), value))
    return sorted(found, key=lambda x: (x[1], ORDER[x[0]]))


_compiled = {kind: (re.compile(pattern), group, least) for kind, (pattern, group, least) in KINDS.items()}
_bare = re.compile(BARE_KEY)


def scan(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """``doc_id``, ``owner``, ``repository``, a hash of the text and the ``spans`` of each whole text; a null text has none."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = ("doc_id", "owner", "repository", "text_hash")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end", "value"), x)) for x in find_spans(text.as_py() or "")]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found, kind)], [*kept, "spans"]
            )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )
    return rows.mapInArrow(spans, f"doc_id long, owner string, repository string, text_hash long, spans array<{SPAN}>")


def ownership(scanned: DataFrame, max_owners: int = 1, max_repositories: int = 3) -> DataFrame:
    """Each distinct ``value_hash`` with n_owners, n_repositories and whether it looks ``live``.

    Owners and repositories are counted exactly; copies within one are collapsed on every
    task before anything is shuffled.  Copies of one text that an owner has in several
    repositories count as one.  A null owner or repository counts as one of its own.
    """
    values = scanned.select("owner", "repository", "text_hash", F.explode("spans").alias("span"))
    values = values.groupBy(F.sha2("span.value", 256).alias("value_hash"), "owner", "text_hash").agg(F.min("repository").alias("repository"))
    values = values.select("value_hash", "owner", "repository").distinct()
    by_owner = values.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    counted = by_owner.groupBy("value_hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    return counted.withColumn("live", live)


def secret_spans(
    spark: SparkSession, docs: DataFrame, owner: str = "source", repository: str = "doc_id",
    max_owners: int = 1, max_repositories: int = 3,
) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, sorted by start and then kind.

    A span has kind, start and end (code points, end exclusive), value, n_owners,
    n_repositories and live.  Spans of the named patterns are always kept, bare keys only
    if they look live.  Repeated rows stay; an empty table gives no rows.
    """
    folder = shared_folder(spark, "secrets")
    row = F.monotonically_increasing_id()
    scanned = stored(scan(docs, owner, repository).withColumn("row", row), folder, "scanned")
    found = scanned.where(F.size("spans") > 0)
    counts = ownership(found, max_owners, max_repositories)
    spans = found.select("row", F.explode("spans").alias("span")).withColumn("value_hash", F.sha2("span.value", 256))
    judged = spans.join(counts, "value_hash").where("span.kind <> 'bare' or live")
    order = F.create_map(*[x for kind, k in ORDER.items() for x in (F.lit(kind), F.lit(k))])
    fields = F.struct(
        "span.start", order[F.col("span.kind")].alias("rank"), "span.end", "span.kind", "span.value", "n_owners", "n_repositories", "live"
    )
    per_doc = judged.groupBy("row").agg(F.sort_array(F.collect_list(fields)).alias("judged"))
    none = F.array().cast(per_doc.schema["judged"].dataType)
    return scanned.join(per_doc, "row", "left").select("doc_id", F.coalesce("judged", none).alias("spans"))
