"""Language identification with a linear-chain conditional random field.

Every word gets a language: its affixes, character n-grams and its entry in a hashed
lexicon speak for each language, and learned transitions say how readily a text switches
from one to another.  Forward-backward gives each word's probabilities in the light of the
whole text, so text that mixes languages is labelled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm import text as tx

#: Labelled documents of each language that the model is fitted on.
TRAINING_DOCS = 300
#: Words of training text, in runs of ``RUN_WORDS`` words of one language.
TRAINING_WORDS = 150_000
RUN_WORDS = 8
RUNS_IN_SEQUENCE = 6
BATCH = 64
ROUNDS = 2
#: Weights of n-grams and of whole words are kept under this many hash values each.
TABLE_BITS = 16
NGRAMS = (2, 3, 4)
UNKNOWN = "und"

_byte = np.arange(256, dtype=np.uint8)
_upper = (_byte >= ord("A")) & (_byte <= ord("Z"))
LOWER = np.where(_upper, _byte + 32, _byte).astype(np.uint8)
IN_WORD = ((LOWER >= ord("a")) & (LOWER <= ord("z"))) | (_byte >= 128)


@dataclass
class Model:
    """Feature weights by table, hash and language, and the log weights of transitions."""

    languages: list[str]
    ngrams: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray


def words_of(texts: pa.Array) -> tx.Words:
    """Runs of letters, lower-cased (ASCII and Latin-1 letters); bytes between words become spaces."""
    data, offsets = tx.buffers(texts)
    data = LOWER[data]
    if len(data):
        latin = np.zeros(len(data), dtype=bool)
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        data = np.where(latin, data + 32, data).astype(np.uint8)
    data[~IN_WORD[data]] = 32
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return tx.split_words(texts, IN_WORD)


def ngram_features(words: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams (one column for each length) and, per word, where its n-grams start.

    An n-gram starts at the space before a word or inside it; those that touch the space
    before or after the word are its affixes.
    """
    n = max(NGRAMS)
    data = np.concatenate([[32], words.data, np.full(n, 32)]).astype(np.uint32)
    sizes = words.ends - words.starts + 1
    at = tx.ragged(words.starts, sizes)  # shifted by one: the byte before the word
    out, value = [], data[at]
    # A word at the start of a text is preceded by another text's last byte, not by a space.
    heads = np.cumsum(sizes) - sizes
    value[heads] = 32
    for k in range(1, n):
        value = value * np.uint32(0x01000193) + data[at + k] + np.uint32(k)
        if k + 1 in NGRAMS:
            out.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS))
    return np.stack(out, axis=1), heads


def lexicon_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def emissions(model: Model, words: tx.Words) -> np.ndarray:
    """The weight of each word's features for each language; equal words are scored once."""
    hashes, example, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    total = model.lexicon[lexicon_features(hashes)]
    if len(total):
        grams, heads = ngram_features(tx.Words(words.data, words.starts[example], words.ends[example], words.first))
        summed = sum(model.ngrams[k][grams[:, k]] for k in range(len(NGRAMS)))
        total = total + np.add.reduceat(summed, heads, axis=0)
    return total[which]


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's probabilities by language; texts are handled together, the longest first."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, end = first[:-1][order], first[1:][order]
    speaking = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) + np.float32(1e-30)
    moves = np.exp(transitions).astype(scores.dtype)
    ahead = np.empty_like(speaking)
    active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    state = np.ones((len(order), scores.shape[1]), dtype=scores.dtype)
    for t, n in enumerate(active.tolist()):
        at = begin[:n] + t
        state = (state[:n] if not t else state[:n] @ moves) * speaking[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    state = np.ones((len(order), scores.shape[1]), dtype=scores.dtype)
    for t, n in enumerate(active.tolist()):
        at = end[:n] - 1 - t
        state = state[:n]
        ahead[at] *= state
        state = (state * speaking[at]) @ moves.T
        state /= state.sum(axis=1, keepdims=True)
    return ahead / ahead.sum(axis=1, keepdims=True)


# ---- learning -------------------------------------------------------------------


def fit(texts: list[str], labels: list[str], seed: int = 5) -> Model:
    """Fit the field by gradient steps on the likelihood of mixed-language sequences.

    Labels are known by document only, so runs of words from documents of all languages are
    joined to sequences whose word labels, and switches, are known.
    """
    languages = sorted(set(labels))
    words = words_of(pa.array(texts, pa.string()))
    grams, heads = ngram_features(words)
    heads, lexicon = np.append(heads, len(grams)), lexicon_features(words.hashes())
    random = np.random.default_rng(seed)
    runs = [
        np.stack([np.arange(a, b - RUN_WORDS + 1, RUN_WORDS), np.full(max(0, (b - a) // RUN_WORDS), languages.index(label))])
        for a, b, label in zip(words.first[:-1], words.first[1:], labels)
        if b - a >= RUN_WORDS
    ]
    k = len(languages)
    model = Model(languages, np.zeros((len(NGRAMS), 1 << TABLE_BITS, k), np.float32), np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((k, k), np.float32))
    if not runs:
        return model
    runs = random.permutation(np.concatenate(runs, axis=1).T)[: TRAINING_WORDS // RUN_WORDS]
    size, length = RUNS_IN_SEQUENCE * RUN_WORDS, RUNS_IN_SEQUENCE
    for step in range(ROUNDS * max(1, len(runs) // (BATCH * length))):
        chosen = runs[random.integers(0, len(runs), BATCH * length)]
        at = (chosen[:, :1] + np.arange(RUN_WORDS)).ravel()
        truth = np.eye(k, dtype=np.float32)[np.repeat(chosen[:, 1], RUN_WORDS)]
        counts = heads[at + 1] - heads[at]
        used = grams[tx.ragged(heads[at], counts)]
        owner = np.repeat(np.arange(len(at)), counts)
        starts = np.cumsum(counts) - counts
        scores = model.lexicon[lexicon[at]] + np.add.reduceat(
            sum(model.ngrams[j][used[:, j]] for j in range(len(NGRAMS))), starts, axis=0
        )
        belief = forward_backward(scores, np.arange(0, len(at) + 1, size), model.transitions)
        rate = 0.5 / (1 + step / 50)
        gap = (truth - belief) * np.float32(rate)
        np.add.at(model.lexicon, lexicon[at], gap)
        for j in range(len(NGRAMS)):
            np.add.at(model.ngrams[j], used[:, j], gap[owner] * np.float32(0.3))
        # Transitions: seen switches less expected ones, from neighbouring words' beliefs.
        inner = np.arange(len(at)) % size != size - 1
        now, after = np.flatnonzero(inner), np.flatnonzero(inner) + 1
        speaking = np.exp(scores - scores.max(axis=1, keepdims=True))
        pair = belief[now][:, :, None] * np.exp(model.transitions) * (speaking[after] * 1.0)[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        model.transitions += np.float32(rate) * (truth[now].T @ truth[after] - pair.sum(axis=0)) / len(now)
    return model


def training_sample(docs: DataFrame, usable: Column, per_language: int = TRAINING_DOCS) -> tuple[list[str], list[str]]:
    """Up to ``per_language`` labelled texts of each language: the only rows that reach the driver."""
    rows = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull())
    # Input partitions are ranked in groups first, so that no task ranks all texts of a frequent language.
    picked = rows.select("doc_id", "lang", (F.spark_partition_id() % 512).alias("share"))
    for group in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        picked = picked.withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    ids = [r.doc_id for r in picked.select("doc_id").collect()]
    # Long texts only contribute a random stretch, so the sample's size is bounded as well.
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 4000, F.lit(1))) + 1
    stretch = F.substring(F.col("text"), start.cast("int"), F.lit(4000))
    sample = rows.where(F.col("doc_id").isin(ids)).select("lang", stretch.alias("text"), "doc_id").toArrow().sort_by("doc_id")
    return sample.column("text").to_pylist(), sample.column("lang").to_pylist()


# ---- prediction -----------------------------------------------------------------


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def identify(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each whole text.

    ``score`` is the mean probability of the predicted language over all words.  Texts that
    are null or without a letter are ``und`` with score 0.  Ties go to the first of the model's
    languages.  Repeated rows each get their row; columns other than doc_id and text are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in tx.chunks(batch):
                words = words_of(part.column("text"))
                full = np.flatnonzero(words.counts)
                mean = np.zeros((part.num_rows, len(names) - 1))
                if len(full):
                    belief = forward_backward(emissions(model, words), words.first, model.transitions)
                    mean[full] = np.add.reduceat(belief, words.first[full], axis=0, dtype=np.float64) / words.counts[full, None]
                best = mean.argmax(axis=1) if len(names) > 1 else np.zeros(part.num_rows, dtype=np.int64)
                score = np.clip(mean.max(axis=1, initial=0), 0, 1)
                # Bytes outside ASCII count as letters above; texts without ASCII letters are looked at again.
                for k in np.flatnonzero(~_has_ascii_letter(words)):
                    if not has_letter(part.column("text")[int(k)].as_py()):
                        best[k], score[k] = len(names) - 1, 0
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(label, "doc_id long, lang_pred string, score double")


def _has_ascii_letter(words: tx.Words) -> np.ndarray:
    starts_plain = words.data[words.starts] < 128
    total = np.concatenate([[0], np.cumsum(starts_plain)])
    return np.diff(total[words.first]) > 0


def held_out(fold: int = 2, folds: int = 4) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out and label every document.

    Returns doc_id, held_out, lang_pred and score.  Without any labelled text all
    documents are ``und``.
    """
    model = fit(*training_sample(docs, ~held_out()))
    found = identify(spark, docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
