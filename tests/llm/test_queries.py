"""Digest columns of the document queries against plain-Python versions, on small tables that the tests build."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tickforge.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up credentials, none of which opens anything.
MADE_UP = [
    'password = "hunter-2-made-up"', "API_KEY: 'abc'", "secret=a.b/c+d==", "passſwd=longenough", "token:  tok_123456,", "AKIA" + "Z9" * 8, "AKIA" + "Q" * 15,
    "0123456789abcdef" * 2, "deadbeef" * 2, "token=" + "abcdef01" * 4, "secret:AKIA" + "B7" * 9, "Ab3" * 12, "apikey=été", "api_key=passwd=secret=123456",
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [None, "", "é 😀 " + MADE_UP[0], " \n\t", "word " * 20_000]
    texts += ["".join(rng.choice([*MADE_UP, "plain words ", "ß😀", "\n", " "]) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    return [(k * 7, t, "en", rng.choice(["web", "web", "web", "code", "books", "ünï", None]), len(t or "")) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    return path


def named_spans(text):
    """(kind, start, end) of the named patterns, found by trying every start in turn."""
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    value = set(letters + letters.upper() + digits + "+/_.=-")

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(at):
        low = "".join(c.lower() if c.isascii() else c for c in text[at : at + 8])
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if low.startswith(name):
                k = at + len(name)
                k = run(k + (text[k : k + 1] in ("'", '"') and k < len(text)), " ")
                if text[k : k + 1] not in (":", "="):
                    return None
                k = run(k + 1, " ")
                k += k < len(text) and text[k] in "'\""
                return (k, run(k, value)) if run(k, value) > k else None
        return None

    found = []
    for rank, (kind, least) in enumerate([("assign", 6), ("access", 20), ("hex", 24)]):
        at = 0
        while at < len(text):
            if kind == "assign":
                span = assigned(at)
            elif kind == "access":
                end = run(at + 4, letters.upper() + digits)
                span = (at, end) if text.startswith("AKIA", at) and end > at + 4 else None
            else:
                end = run(at, digits + "abcdef")
                span = (at, end) if end > at else None
            if span and span[1] - span[0] >= least:
                found.append((at, rank, kind, span[1]))
            at = span[1] if span else at + 1
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_named_secrets_equal_a_search_from_every_start(spark, rows, folder):
    got = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    assert len(got) == len(rows)
    total = 0
    for doc_id, text, *_ in rows:
        want, r = named_spans(text or ""), got[doc_id]
        total += len(want)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == x for k, *_ in want) for x in ("assign", "access", "hex"))
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x and not x.startswith("bare")] == [x for x in listed.split(",") if x]
    assert total > 300


def test_mixing_targets_equal_repeated_sharing(spark, rows, folder):
    got = queries.mixed_sources(spark, folder).collect()
    sizes, by_source = {d: len(re.findall("[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows}, defaultdict(int)
    for doc_id, _, _, source, _ in rows:
        by_source[source] += sizes[doc_id]
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left = {}, 1.5 * sum(by_source.values())
    while True:
        still = [s for s in order if s not in target]
        shares = {s: left * weight[s] / sum(weight[x] for x in still) for s in still}
        over = [s for s in still if shares[s] > 2 * by_source[s]]
        if not over:
            target |= shares
            break
        for s in over:
            target[s] = 2 * by_source[s]
            left -= target[s]
    taken = defaultdict(int)
    for r in got:
        assert (r.size, r.source_size) == (sizes[r.doc_id], by_source[r.source])
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert sorted(got) == sorted(queries.mixed_sources(spark, folder).collect())
