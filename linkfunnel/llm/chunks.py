"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text. Where it is low at the start of a word, a chunk ends, so the cuts
depend on the few bytes before them only: text inserted earlier moves them along and changes no other
chunk. Chunks are compared by digest, each together with the next one: common phrases that follow each other in
another order are no repeat. A run of chunks that came before, long enough to be a passage and not a phrase, is
taken out; the first document that has it keeps it. What a text repeats of itself is no matter of this module.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.text import free_name, map_rows, stored, with_row_id

#: Share of word starts that end a chunk, in 256ths; words of the shortest chunk.
CUTS, LEAST_WORDS = 52, 3
#: A repeated run of this many words is a passage. The ends of a repeat of 50 words lie in chunks shared
#: with the text around it, so what is left to compare is shorter.
PASSAGE_WORDS = 16
#: A digest is hot with more than one in so many of all repeated chunks, and more than so many chunks in all.
HOT, LEAST_HOT = 10_000, 1000
#: Bytes hashed at a time.
BLOCK = 1 << 20

_GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes up to each position, from its high bits."""
    h = _GEAR[data]
    for k in (1, 2, 4, 8):
        moved = h[:-k] << np.uint32(k)
        h = h.copy()
        h[k:] += moved
    return (h >> np.uint32(16)) & np.uint32(0xFF)


def chunk_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts of a text's chunks in bytes, and the number of words in each. The first start is 0."""
    data = np.frombuffer(text, np.uint8)
    starts, cuts, words = [], [], 0
    for at in range(0, len(data), BLOCK):
        back = min(at, 16)
        part = data[at - back:at + BLOCK]
        space = (part == 32) | ((part >= 9) & (part <= 13))
        begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        begins = begins[begins > max(back - 1, 0)] if at else begins
        if at == 0 and len(part) and not space[0]:
            begins = np.r_[0, begins]
        starts.append(begins + at - back)
        # The hash of the bytes before the blank: what stands between words doesn't matter.
        cuts.append(rolling_hash(part)[np.maximum(begins - 2, 0)] < CUTS)
    starts = np.concatenate([*starts, np.zeros(0, np.int64)]).astype(np.int64)
    places = np.flatnonzero(np.concatenate([*cuts, np.zeros(0, bool)])).tolist()
    chosen = [0] if len(starts) else []
    for k in places:
        if k - chosen[-1] >= LEAST_WORDS:
            chosen.append(k)
    bounds = starts[chosen]
    if len(bounds):
        bounds[0] = 0
    return bounds, np.diff([*chosen, len(starts)])


def compared_chunks(words: np.ndarray) -> np.ndarray:
    """How many chunks are compared as one from each chunk on: it and the next, but a passage of its own alone."""
    size = np.where(words >= PASSAGE_WORDS, 1, 2)
    size[-1:] = 1
    return size


def _chunked():
    import xxhash

    digest = xxhash.xxh3_64_intdigest

    def each(row_id, text):
        text = text or b""
        starts, words = chunk_text(text)
        bounds = np.r_[starts, len(text)]
        ends = bounds[np.arange(len(starts)) + compared_chunks(words)]
        marks = [digest(b" ".join(text[a:b].split())) for a, b in zip(starts.tolist(), ends.tolist())]
        return [(row_id, np.array(marks, np.uint64).view(np.int64))]

    return each


def repeated_chunks(chunks: DataFrame) -> DataFrame:
    """Which chunks an earlier row has: ``chunks`` has row_id and digests; returns row_id and places (array).

    Digests are counted first, which needs no chunk's place and adds up before the shuffle; only those seen
    twice are then looked up. The lowest row_id with a digest is the first. Digests with more than one in
    HOT of the repeated chunks are fewer than HOT: they are broadcast, and their chunks stay where they are.
    """
    each = chunks.select("row_id", F.posexplode("digests").alias("place", "digest"))
    counts = stored(each.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1"), "chunk-counts")
    most = (counts.agg(F.sum("n")).first()[0] or 0) // HOT
    hot = F.broadcast(counts.filter(F.col("n") > most).filter(f"n > {LEAST_HOT}").select("digest", F.lit(True).alias("hot")))
    marked = each.join(hot, "digest", "left")
    rare = marked.filter("hot is null").join(counts.select("digest"), "digest")
    again = stored(marked.filter("hot").unionByName(rare), "chunks-again")
    first = stored(again.groupBy("digest", "hot").agg(F.min("row_id").alias("first")), "chunks-first")
    later = (again.filter("hot").drop("hot").join(F.broadcast(first.filter("hot").drop("hot")), "digest")
             .unionByName(again.filter("hot is null").drop("hot").join(first.filter("hot is null").drop("hot"), "digest")))
    return later.filter("row_id > first").groupBy("row_id").agg(F.collect_list("place").alias("places"))


def cut_repeats(text: bytes | None, places: list[int]) -> tuple[str, list[int], list[int], int]:
    """A text without its runs of repeated chunks that are long enough; starts and lengths of what went, in
    code points, and its number of words."""
    text = text or b""
    starts, words = chunk_text(text)
    seen, size = np.zeros(len(starts) + 2, np.int8), compared_chunks(words)
    seen[np.array(places, np.int64) + 1] = 1
    edges = [(a, b - 1 + size[b - 1]) for a, b in np.flatnonzero(np.diff(seen)).reshape(-1, 2)]
    total, ends = np.r_[0, np.cumsum(words)], np.r_[starts, len(text)]
    cut = [(int(ends[a]), int(ends[b])) for a, b in edges if total[b] - total[a] >= PASSAGE_WORDS]
    n_words = sum(int(total[b] - total[a]) for a, b in edges if total[b] - total[a] >= PASSAGE_WORDS)
    kept, begins, sizes, at, place = [], [], [], 0, 0
    for a, b in cut:
        kept.append(text[at:a].decode())
        begins.append(place + len(kept[-1]))
        sizes.append(len(text[a:b].decode()))
        at, place = b, begins[-1] + sizes[-1]
    return "".join([*kept, text[at:].decode()]), begins, sizes, n_words


def _cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = [(None, None, None, 0) if p is None else cut_repeats(t, p) for t, p in zip(texts, places)]
    return pd.DataFrame(rows, columns=["left", "begins", "sizes", "n_words"], dtype=object)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with their columns, text without passages that an earlier row has, and one more column,
    :func:`cut_column`: what went, as its spans (start and length in code points of the whole text) and its
    number of words, 0 where nothing did.

    Earlier means earlier in the table, so of repeated rows the first stays whole. A passage that only one text
    has stays there as often as it comes. A row that is all repeats stays with the text ''; NULL texts stay NULL.
    """
    row, cut_name = free_name(docs, "row"), cut_column(docs)
    places_name = free_name(docs, "places")
    rows = with_row_id(docs, "substring-rows", row)
    chunks = stored(map_rows(rows.select(row, F.col("text").cast("binary")), _chunked, pa.schema(
        [("row_id", pa.int64()), ("digests", pa.list_(pa.int64()))])), "chunks")
    places = repeated_chunks(chunks).select(F.col("row_id").alias(row), F.col("places").alias(places_name))
    cut = F.pandas_udf(_cut, "left string, begins array<bigint>, sizes array<bigint>, n_words bigint")
    cut = cut.asNondeterministic()(F.col("text").cast("binary"), F.col(places_name))
    # The texts are shuffled once, to meet the places of their repeats.
    found = rows.join(places, row, "left").withColumn(cut_name, cut)
    spans = F.zip_with(f"{cut_name}.begins", f"{cut_name}.sizes", lambda a, n: F.struct(a.alias("start"), n.alias("length")))
    words = F.coalesce(F.col(f"{cut_name}.n_words"), F.lit(0).cast("long"))
    return (found.withColumn("text", F.when(words > 0, F.col(f"{cut_name}.left")).otherwise(F.col("text")))
            .withColumn(cut_name, F.struct(spans.alias("spans"), words.alias("words"))).drop(row, places_name))


def cut_column(docs: DataFrame) -> str:
    """The name of the column that :func:`remove_repeats` adds to ``docs``."""
    return free_name(docs, "cut")


def substring_dedup(docs: DataFrame) -> DataFrame:
    """Every document (doc_id, text) without repeated passages: doc_id, text, removed, removed_words.

    NULL texts come out empty; see :func:`remove_repeats`.
    """
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("cut.spans", none).alias("removed"),
        F.col("cut.words").alias("removed_words"))
