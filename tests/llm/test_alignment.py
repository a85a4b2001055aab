"""Token alignment against a plain version that compares every token of a text with every other."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tickforge.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(tokens):
    end, found = 0, []
    for i, x in tokens:
        found.append((i, end, end + len(x)))
        end += len(x)
    return found


def groups_of(text, a, b, bytes_of):
    """Lists of (a ids, b ids), or None if a tokenizer changes the text."""
    if not text:
        return None
    left = [(i, bytes_of[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in
             ((i, b.id_to_piece(i)) for i in b.encode(text))]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (left, right)):
        return None
    left, right = spans(left), spans(right)
    cuts = sorted({e for *_, e in left} & {e for *_, e in right})
    return [([i for i, _, e in left if s < e <= t], [i for i, _, e in right if s < e <= t]) for s, t in zip([0, *cuts], cuts)]


def expected(rows):
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    chars = sorted({c for t in a.get_vocab() for c in t})
    visible = {c: ord(c) for c in chars if ord(c) < 256}
    byte = visible | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in visible.values())}
    bytes_of = {i: bytes(byte[c] for c in t) for t, i in a.get_vocab().items()}
    groups = {t: groups_of(t, a, b, bytes_of) for _, t in rows}
    links = {t: [(x, y) for xs, ys in g or [] for x in xs for y in ys] for t, g in groups.items()}
    counts = Counter(pair for _, t in rows for pair in set(links[t]))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    found = []
    for i, t in rows:
        g, own = groups[t] or [], links[t]
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in g)
        found.append((
            i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own), sum(counts[p] == best[p[0]] for p in own),
            sum(counts[p] for p in own), sha256(listed.encode()).hexdigest() if g else "",
        ))
    return found


def test_empty_table(spark):
    assert alignment.align_corpus(spark, spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []


def test_many_pairs_of_a_block_take_several_rows(spark):
    rng = random.Random(5)
    texts = [(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(500)), str(k), 1) for k in range(60)]
    df = spark.createDataFrame(texts, "text string, digest string, copies long").coalesce(1)
    rows = alignment.align_texts(df, A, B, alignment.BLOCK_BYTES).where("digest IS NULL").select("block", "a", "b").collect()
    pairs = [pair for r in rows for pair in zip(r.a, r.b)]
    assert len({r.block for r in rows}) == 1 and len(pairs) == len(set(pairs)) > alignment.ROW_PAIRS
    assert max(len(r.a) for r in rows) <= alignment.ROW_PAIRS
