"""Text quality by logistic regression on hashed word n-grams.

Features are single words and word pairs, as written and as shapes: a shape keeps what a word looks
like (capitals, digits, symbols) and not which word it is, and a pair of one word twice has a shape
of its own. The weights come from follow-the-regularised-leader updates over a bounded sample of
labelled documents; a score is the sparse dot product of the weights with a text's n-gram shares.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.labels import fold, labelled_sample
from linkfunnel.llm.text import free_name, map_rows, of_text, word_blocks

BUCKETS = 1 << 18
SAMPLE_ROWS = 12_000
#: Learning rate, its offset, and the L1 and L2 penalties; passes over the sample.
RATE, OFFSET, L1, L2, PASSES = 1.0, 1.0, 1e-3, 1e-3, 4
#: Remembered words per Python worker.
CACHE_WORDS = 1_500_000

_CLASSES = [(re.compile(p), by) for p, by in (
    (r"\d+", "0"), (r"[^\W\d_]+", lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"))]


def shape(word: str) -> str:
    """What a word looks like: a for letters, A for letters all in capitals, 0 for digits."""
    for pattern, by in _CLASSES:
        word = pattern.sub(by, word)
    return word[:12]


class NgramHasher:
    """Feature numbers of texts. Codes of words are remembered within a task."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def _codes(self, words: list[bytes]) -> np.ndarray:
        try:
            return np.array([self.known[w] for w in words], np.uint64)
        except KeyError:
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            for w in set(words).difference(self.known):
                self.known[w] = zlib.crc32(w) << 32 | zlib.crc32(shape(w.decode("utf-8", "replace")).encode())
            return np.array([self.known[w] for w in words], np.uint64)

    def features(self, text: bytes | None) -> Iterator[np.ndarray]:
        """Feature numbers of a text's n-grams, repeats included, in blocks; 4 or less a word."""
        for words in word_blocks(text):
            codes = self._codes(words)
            word, form = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
            follow = np.where(word[1:] == word[:-1], np.uint64(1), form[1:])
            odd = np.uint64(0x9E3779B97F4A7C15)
            grams = np.concatenate([word, form ^ np.uint64(0x5BD1E995), word[:-1] * odd + word[1:],
                                    form[:-1] * odd + follow + np.uint64(7)])
            yield ((grams * odd) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights, the bias last, from (feature numbers, shares, label) by the leader's updates."""
    total, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at=slice(None)):
        z = total[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((OFFSET + np.sqrt(squares[at])) / RATE + L2)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            at, x, label = examples[k]
            w = weights(at)
            slope = (_chance(w @ x) - label) * x
            grown = squares[at] + slope * slope
            total[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * w
            squares[at] = grown
    return weights().astype(np.float32)


def _chance(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


#: Shares are scaled so that a feature of every word weighs as much as this many biases.
SCALE = 8.0


def fit_quality(sample: DataFrame) -> np.ndarray:
    """Weights from labelled texts (text as bytes, label), which must be a bounded number."""

    def count():
        hasher = NgramHasher()

        def each(text, label):
            seen = np.concatenate([*hasher.features(text), np.zeros(0, np.int64)])
            at, n = np.unique(seen, return_counts=True)
            x = np.r_[SCALE * n / max(n.sum(), 1), 1.0].astype("<f4")
            return [(np.r_[at, BUCKETS].astype("<i4").tobytes(), x.tobytes(), label)]

        return each

    counted = map_rows(sample.select("text", F.col("label").cast("int")), count, pa.schema(
        [("at", pa.binary()), ("x", pa.binary()), ("label", pa.int32())]))

    def learn(batches):
        rows = [(np.frombuffer(a, "<i4"), np.frombuffer(x, "<f4"), y)
                for b in batches for a, x, y in zip(*(c.to_pylist() for c in b.columns))]
        yield pa.record_batch([pa.array([train(rows).tobytes()], pa.binary())], ["weights"])

    # One task: the sample and the model have a fixed size, whatever the corpus.
    return np.frombuffer(counted.repartition(1).mapInArrow(learn, "weights binary").first()[0], "<f4")


def quality_score(docs: DataFrame, weights: np.ndarray) -> Column:
    """Score of the column text: near 1 for good quality; an empty or NULL text has the bias alone."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        hasher, w = NgramHasher(), model.value

        def score(text):
            total = n = 0
            for seen in hasher.features(text):
                total, n = total + float(w[seen].sum(dtype=np.float64)), n + len(seen)
            return _chance(SCALE * total / max(n, 1) + float(w[-1]))

        return lambda texts: [score(t) for t in texts]

    return of_text(make, "double")


def learnt_weights(docs: DataFrame, labels: DataFrame, folds: int = 5) -> np.ndarray:
    """Weights from labelled documents outside fold 0 of ``folds``."""
    return fit_quality(labelled_sample(docs, labels, "quality", fold(folds) != 0, SAMPLE_ROWS))


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Fold 0 of ``folds`` is held out: its labels are never learnt from. Repeated rows are scored each;
    NULL texts count as empty. Without any usable label all scores are 0.5.
    """
    scored = docs.select(F.col("doc_id").cast("long"),
                         quality_score(docs, learnt_weights(docs, labels, folds)).alias("score"))
    return scored.select(
        "doc_id", (fold(folds) == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with their columns as they are."""
    name = free_name(docs, "score")
    scored = docs.withColumn(name, quality_score(docs, learnt_weights(docs, labels)))
    return scored.filter(F.col(name) >= threshold).drop(name)
