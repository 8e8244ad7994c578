"""Language identification by letter n-grams in Bloom filters, one filter per language and all side by side.

A slot of the table holds one bit for each language. The slots of an n-gram, ANDed, give a bitmask of all languages
that have it. Added up over a text, the bits give each language's number of known n-grams; what its filter would
report by mistake is taken off, and the language with most of the text's n-grams wins.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.llm.labels import fold
from linkfunnel.llm.text import map_rows, of_text, stored, text_blocks
from linkfunnel.sources.tables import broadcast_if_small

UNKNOWN = "und"
#: Documents learnt from per language, n-grams kept per language, and languages kept: the commonest of each.
SAMPLE_ROWS, GRAMS, LANGUAGES = 1500, 40_000, 256
#: A language has an n-gram if it is this common among its documents, compared with the language where it is commonest.
LEAST_SHARE = 0.2
#: Slots of the table, as a power of two, and slots per n-gram.
SLOT_BITS, PROBES = 20, 3
#: Letters in an n-gram; the edge of a word counts as one.
SIZES = (3, 4)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@lru_cache(1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, 0 if it is neither a letter nor a mark on one."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if unicodedata.category(chr(point))[0] in "LM":
            table[point] = ord(chr(point).lower()[0])
    return table


def has_letter(letters: np.ndarray) -> bool:
    """Whether folded code points hold a letter; marks alone are none."""
    return any(chr(c).isalpha() for c in np.unique(letters).tolist())


def letter_grams(text: bytes) -> tuple[np.ndarray, bool]:
    """Hashes of a text's letter n-grams, repeats included, and whether it has a letter."""
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    letters = np.concatenate([[0], letter_table()[points], [0]]).astype(np.uint64)
    letters = letters[np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]]  # one edge between words
    found = []
    for size in SIZES:
        n = len(letters) - size + 1
        if n > 0:
            gram, inside = letters[:n], np.ones(n, bool)
            for k in range(1, size):
                gram = gram * np.uint64(0x100000001B3) + letters[k:k + n]
                if k < size - 1:
                    inside &= letters[k:k + n] != 0
            found.append(gram[inside] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size))
    return np.concatenate(found) if found else np.zeros(0, np.uint64), has_letter(letters)


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram, one array for each of its probes."""
    first, step = grams >> np.uint64(64 - SLOT_BITS), (grams >> np.uint64(20)) | np.uint64(1)
    return [((first + np.uint64(k) * step) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(PROBES)]


class LanguageFilters(NamedTuple):
    """Bloom filters of several languages, with a byte of every slot for each eight languages."""

    names: list[str]
    table: np.ndarray
    mistaken: np.ndarray

    @classmethod
    def of(cls, names: list[str], language: np.ndarray, grams: np.ndarray) -> "LanguageFilters":
        """Filters of the languages ``names``; n-gram k belongs to language number k of ``language``."""
        table = np.zeros((1 << SLOT_BITS, -(-max(len(names), 1) // 8)), np.uint8)
        for at in slots(grams):
            np.bitwise_or.at(table, (at, language // 8), (1 << language % 8).astype(np.uint8))
        full = np.concatenate([np.bincount(column, minlength=256) @ _BITS / len(table) for column in table.T])
        return cls(names, table, full[:len(names)] ** PROBES)

    def languages(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the languages that have it, as the bits of its row of bytes."""
        first, *others = slots(grams)
        found = self.table[first]
        for at in others:
            found &= self.table[at]
        return found

    def identify(self, text: bytes | None) -> tuple[str, float]:
        """Language of a text and the share of its n-grams that the language has."""
        hits, n, letter = np.zeros(8 * self.table.shape[1], np.int64), 0, False
        for block in text_blocks(text):
            grams, some = letter_grams(block)
            masks = self.languages(grams)
            hits += np.concatenate([np.bincount(column, minlength=256) @ _BITS for column in masks.T])
            n, letter = n + len(grams), letter or some
        if not letter or not self.names:
            return UNKNOWN, 0.0
        shares = (hits[:len(self.names)] / max(n, 1) - self.mistaken) / (1 - self.mistaken)
        best = int(np.argmax(shares))
        return self.names[best], float(np.clip(shares[best], 0, 1))


def language_sample(docs: DataFrame, folds: int, rows: int) -> DataFrame:
    """At most ``rows`` documents of each language outside fold 0 of ``folds``: text (bytes), language, size.

    They are the first in hash order of doc_id. ``language`` numbers the languages from the commonest on, and
    ``size`` is how many of its documents the sample has.
    """
    known = docs.select("doc_id", "lang").filter(F.col("lang").isNotNull() & (fold(folds) != 0))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    sizes = stored(sizes.withColumn("language", F.row_number().over(Window.orderBy(F.desc("n"), "lang")) - 1),
                   "languages")
    # Twice the share that is needed, so that the ranking below meets few rows however large the language is.
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(2 * rows * (1 << 30)) / F.col("n")
    ranks = Window.partitionBy("language")
    first = (known.join(F.broadcast(sizes), "lang").filter(chance).dropDuplicates(["doc_id"])
             .withColumn("rank", F.row_number().over(ranks.orderBy(F.xxhash64("doc_id"), "doc_id")))
             .filter(F.col("rank") <= rows).withColumn("size", F.count(F.lit(1)).over(ranks)))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    first = stored(first.select("doc_id", "lang", "language", "size"), "language-sample")
    return texts.join(broadcast_if_small(first), "doc_id").dropDuplicates(["doc_id"]).drop("doc_id")


def learnt_filters(docs: DataFrame, folds: int = 5, rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Filters with the n-grams of each language in a bounded sample of documents outside fold 0 of ``folds``."""

    def grams():
        def each(text, language, size):
            found = np.unique(np.concatenate([np.zeros(0, np.uint64), *(letter_grams(b)[0] for b in text_blocks(text))]))
            return [(language, size, found.view(np.int64).tolist())]

        return each

    sample = stored(language_sample(docs, folds, rows), "language-texts")
    listed = map_rows(sample.select("text", "language", "size"), grams, pa.schema(
        [("language", pa.int32()), ("size", pa.int64()), ("grams", pa.list_(pa.int64()))]), 50)
    common = (listed.select("language", "size", F.explode("grams").alias("gram")).groupBy("gram", "language")
              .agg((F.count(F.lit(1)) / F.first("size")).alias("share")))
    most = F.max("share").over(Window.partitionBy("gram"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("share"), "gram"))
    kept = (common.withColumn("most", most).filter(F.col("share") >= LEAST_SHARE * F.col("most"))
            .withColumn("rank", rank).filter(F.col("rank") <= GRAMS).select("language", "gram").toArrow())
    names = dict(sample.select("language", "lang").distinct().collect())  # at most LANGUAGES rows
    language = kept["language"].to_numpy()
    present = np.array(sorted(names), np.int64)
    return LanguageFilters.of([names[k] for k in present.tolist()], np.searchsorted(present, language),
                              kept["gram"].to_numpy().view(np.uint64))


def identified_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Language of every document (doc_id, text, lang): doc_id, held_out, lang_pred, score.

    ``lang`` is only learnt from, in documents outside fold 0 of ``folds``. A text that is NULL or has no letter is
    ``und`` with score 0, and so is every text if no document has a language. Repeated rows are judged each.
    """
    model = docs.sparkSession.sparkContext.broadcast(learnt_filters(docs, folds))

    def make():
        identify = model.value.identify
        return lambda texts: [identify(t) for t in texts]

    found = docs.select(F.col("doc_id").cast("long"), "text").select(
        "doc_id", (fold(folds) == 0).alias("held_out"), of_text(make, "lang_pred string, score double").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
