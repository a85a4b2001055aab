"""Web archives, chat formatting and the corpus pipeline on small rows that the tests build."""

import hashlib
import random
from collections import Counter

import pytest

from tickforge.llm import chat, mixing, warc


def test_archives_round_trip(spark):
    long, rows = "<p>é" + "x" * 200, []
    rows = [(5, "http://a", long), (3, "http://b\r\nX: y", long), (9, None, long), (1, "u", None), (2, "u", "short"), (4, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_round_trip(spark, pages).collect()}
    for page_id, _, html in rows:
        body = (html or "").encode()
        copy = page_id in (5, 9)
        assert got[page_id] == (len(body), hashlib.sha256(body).hexdigest(), "revisit" if copy else "response", 3 if copy else None)
    assert warc.archive_round_trip(spark, pages.limit(0)).collect() == []


def test_broken_archives_are_refused(tmp_path):
    path = str(tmp_path / "x.warc.zst")
    samples = [f"page {k} with words {k * 7}".encode() * 20 for k in range(300)]
    writer = warc.ArchiveWriter(path, warc.train_dictionary(samples))
    head = {"WARC-Record-ID": "<urn:page:1>", "WARC-Date": "2025-01-01T00:00:00Z", "WARC-Type": "response"}
    for body in samples[:3]:
        writer.add(head | {"WARC-Payload-Digest": warc.digest(body)}, body)
    writer.close()
    assert [r.payload for r in warc.read_archive(path)] == samples[:3]
    data = (tmp_path / "x.warc.zst").read_bytes()
    # The archives below are damaged on purpose.
    for damaged, reason in ((data[:-5], "cut off"), (data[20:], "dictionary frame"), (data[:-20] + bytes(20), "record 2")):
        (tmp_path / "bad.warc.zst").write_bytes(damaged)
        with pytest.raises(warc.BadArchive, match=reason):
            list(warc.read_archive(str(tmp_path / "bad.warc.zst")))
    with pytest.raises(warc.BadArchive, match="Content-Length"):
        warc.parse_record(warc.record_bytes(head, b"abc").replace(b"Length: 3", b"Length: 4"))


def test_archives_of_other_writers(tmp_path):
    """Records made up for the test, with what other tools write differently."""
    import base64
    import struct

    import zstandard

    body = b"<p>hello</p>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def record(payload_digest):
        head = ["WARC/1.0", "warc-type: response", "warc-record-id: <urn:uuid:1>", "WARC-DATE: 2025-01-01T00:00:00Z",
                "content-type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest}", f"content-length: {len(http)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"

    dictionary = warc.train_dictionary([f"page {k} with words {k * 7}".encode() * 20 for k in range(300)])
    packed = zstandard.compress(dictionary)
    with_dictionary = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress(record(sha1))
    path = tmp_path / "other.warc.zst"
    for archive in (zstandard.compress(record(sha1)), struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + with_dictionary):
        path.write_bytes(archive)
        (found,) = warc.read_archive(str(path))
        assert found.payload == http and found.headers["WARC-Type"] == "response" and found.headers["Content-Length"] == str(len(http))
    path.write_bytes(zstandard.compress(record("A" * 32)))
    with pytest.raises(warc.BadArchive, match="digest"):
        list(warc.read_archive(str(path)))


def least_cost(roles, state="start"):
    if not roles:
        return chat.ENDING[chat.STATES.index(state)]
    costs = []
    for role in chat.ROLES:
        own = 0 if role == roles[0] else chat.RELABEL
        ways = [chat.MERGE] * (role == state) + [0] * (role in chat.NEXT[state])
        ways += [chat.INSERT for between in chat.NEXT[state] if role in chat.NEXT[between]]
        costs += [own + way + least_cost(roles[1:], role) for way in ways]
    return min(costs)


def test_repairs_cost_as_little_as_possible(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 2)
    rng, rows = random.Random(5), []
    for conv in range(60):  # conversations with made-up, often wrong roles
        rows += [(conv or None, turn, rng.choice([*chat.ROLES, "tool", None]), f"t{turn}") for turn in range(rng.randint(1, 6))]
    got = chat.format_chats(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).toPandas()
    assert len(got) == len(rows)
    for _, turns in got.groupby("conv_id", dropna=False):
        turns = turns.sort_values("position")
        roles = [chat.step_of(x) for x in turns.role]
        assert turns.cost.sum() + chat.ENDING[chat.STATES.index(turns.new_role.iloc[-1])] == least_cost(roles)
        text = "".join(turns.piece)
        heads = [x.split("\n")[0] for x in text.split("<|im_start|>")[1:]]
        heads = heads[1:] if heads[0] == "system" else heads
        assert heads == ["user", "assistant"] * (len(heads) // 2)
        assert text.count("<|im_start|>") == text.count("<|im_end|>")


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline as pipeline

    text = "the quick brown fox jumps over the lazy dog while many small birds sing in tall green trees"
    rows = [(k, f"{text} number {k} " + " ".join(f"w{(k * 31 + j * 7) % 97}" for j in range(60)), "en", f"s{k % 3}", 1) for k in range(30)]
    rows += [(100, rows[4][1], "en", "s1", 1), (101, "12 34", "en", "s1", 1), (102, None, None, None, None), (3, *rows[3][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(30), 100, 3])
    single = pipeline.drop_near_duplicates(spark, kept, "")
    ids = [r.doc_id for r in single.collect()]
    assert len(ids) == len(set(ids)) and 100 not in ids
    mixed = pipeline.mix_to_weights(spark, single, "")
    words = {r.text: len(r.text.split()) for r in single.collect()}
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += words[r.text]  # every text is whole
    targets = {r.source: r.target for r in mixing.mix_sources(spark, single).collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(abs(taken[source] - target) <= max(words.values()) / 2 + 0.5 for source, target in targets.items())
    assert mixed.columns == list(pipeline.COLUMNS)


def test_equal_rows_share_whole_copies(spark):
    import corpus_pipeline as pipeline

    text = "first line\nsecond  line\n"
    docs = spark.createDataFrame([(None, text, "en", "a", 24)] * 5, "doc_id long, text string, lang string, source string, n_chars long")
    got = [r.text for r in pipeline.mix_to_weights(spark, docs, "").collect()]
    assert got in ([text] * 7, [text] * 8)  # 1.5 times five texts


def test_unlabelled_documents_are_kept(spark):
    import corpus_pipeline as pipeline

    rows = [(1, "some words", None, "a", 10), (2, "12 34", None, "a", 5), (3, None, None, "a", None), (4, "\u00fc", None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_different_texts_under_one_id_are_kept(spark):
    import corpus_pipeline as pipeline

    texts = ["a red fox ran over the old stone bridge at dawn", "nine ships left port before heavy rain reached town"]
    rows = [(i, text, "en", "a", 50) for i in (None, None, 7) for text in texts] + [(8, "12 34", "en", "a", 5), (8, texts[0] * 2, "en", "a", 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    alone = docs.where("doc_id is null")
    assert sorted(r.text for r in pipeline.drop_near_duplicates(spark, alone, "").collect()) == texts
    single = pipeline.drop_near_duplicates(spark, docs.where("doc_id is null or doc_id = 7"), "").collect()
    assert sorted((r.doc_id, r.text) for r in single) == [(7, text) for text in texts]
    assert [r.text for r in pipeline.keep_known_languages(spark, docs.where("doc_id = 8"), "").collect()] == [texts[0] * 2]
