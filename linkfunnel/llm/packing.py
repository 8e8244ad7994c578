"""Packing of tokenised documents into as few sequences of a fixed length as possible.

Placement is a grouping genetic algorithm. A solution is a list of sequences, not of single
documents: crossover injects whole well-filled sequences of one parent into the other, takes out
the sequences that now hold a document twice, and best-fits the displaced documents. Pieces are
dealt to blocks of bounded size. Every block evolves on several islands, in different tasks; their
best solutions then migrate to one place and evolve together. Pieces of badly filled sequences are
pooled and packed once more, so that a block costs no half-empty sequence of its own.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.bpe import PLAIN
from linkfunnel.llm.text import map_rows, stored, with_row_id, word_blocks

#: Solutions on an island.
PEOPLE = 6
#: Pieces per block, islands per block, and crossovers per island and after migration.
BLOCK_PIECES = 2000
ISLANDS = 2
CROSSOVERS = 200
#: Sequences filled less than this share are packed once more across blocks.
WELL_FILLED = 0.995
#: Marks that a tokenizer keeps apart from letters before them; an apostrophe may begin an ending.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Bytes of remembered words per Python worker; beyond them it starts anew.
CACHE_BYTES = 330 << 20


class WordTokenizer:
    """Token ids of texts by a tokenizer that ignores case and never joins text across white space, nor
    letters with punctuation.

    Ids of a word are kept, so each worker runs the tokenizer once per distinct word.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.word_end[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        out = []
        for words in word_blocks(text):
            try:
                out.append(b"".join([self.known[w] for w in words]))
            except KeyError:
                self._learn(words)
                out.append(b"".join([self.known[w] for w in words]))
        return b"".join(out)

    def _learn(self, words: list[bytes]) -> None:
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.held = 0
        new = set(words).difference(self.known)
        text = b" ".join(new).decode()
        plain = "<|" not in text and PLAIN.fullmatch(text) is not None
        parted = {w: self._parts(w, plain) for w in new}
        letters, others = [], []
        for w in {part for parts in parted.values() for part in parts}.difference(self.known):
            (letters if w.isalpha() or w.decode().lower().isalpha() else others).append(w)
        ids = np.frombuffer(self._ids(b" ".join(letters).decode()), "<u4")
        ends = np.flatnonzero(self.word_end[ids]).tolist()
        if len(ends) == len(letters):
            ids = ids.tobytes()
            for w, a, b in zip(letters, [0, *(4 * e + 4 for e in ends)], ends):
                self.known[w] = ids[a:4 * b + 4]
        else:  # rare letters that come apart: each word on its own
            others += letters
        for w in others:
            self.known[w] = self._ids(w.decode())
        for w, parts in parted.items():
            self.known[w] = self.known[parts[0]] if len(parts) == 1 else b"".join([self.known[p] for p in parts])
        self.held += sum(180 + 3 * len(w) for w in new)

    @staticmethod
    def _parts(word: bytes, plain: bool) -> tuple[bytes, ...]:
        """A word in lower case, without the punctuation marks that follow its letters, and those.

        Special tokens count only as they are written, and rare characters may change when they are normalised: words
        with them are left to the tokenizer as they are. ``plain`` tells that the word has neither.
        """
        if not plain and (b"<|" in word or not PLAIN.fullmatch(word.decode())):
            return (word,)
        word = word.lower()
        head = word.rstrip(MARKS)
        if head and len(head) < len(word) and (head[-1:].isalnum() or head.decode().lower().isalpha()):
            return head, word[len(head):]
        return (word,)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()


@lru_cache(1)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents (doc_id, text) as token ids, cut into pieces of at most ``length``.

    Columns: doc_id, piece (from 0), start (ids before it), length, ids (little-endian unsigned
    32-bit). Every document ends with ``end_id``; a NULL or empty text has that id alone.
    """
    last = np.array([end_id], "<u4").tobytes()

    def make():
        encode = _word_tokenizer(tokenizer).encode

        def cut(doc_id, text):
            ids, step = encode(text) + last, 4 * length
            return [(doc_id, k, at // 4, len(ids[at:at + step]) // 4, ids[at:at + step])
                    for k, at in enumerate(range(0, len(ids), step))]

        return cut

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_rows(rows, make, PIECES)


class Solution:
    """Pieces dealt to sequences: ``bins`` lists piece numbers, ``free`` the room left in each."""

    def __init__(self, sizes: list[int], capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []

    def best_fit(self, items: list[int], shuffle: np.random.Generator | None = None) -> "Solution":
        """Put every item, longest first or in random order, where it leaves the least room."""
        room = sorted((f, k) for k, f in enumerate(self.free))
        order = sorted(items, key=self.sizes.__getitem__, reverse=True)
        if shuffle is not None:
            shuffle.shuffle(order)
        for i in order:
            size = self.sizes[i]
            at = bisect_left(room, (size, -1))
            if at < len(room):
                left, k = room.pop(at)
                self.bins[k].append(i)
            else:
                left, k = self.capacity, len(self.bins)
                self.bins.append([i])
                self.free.append(left)
            self.free[k] = left - size
            insort(room, (left - size, k))
        return self

    def worth(self) -> tuple[int, int]:
        """Fewer sequences first, then room gathered in few of them."""
        return -len(self.bins), sum(f * f for f in self.free)


def cross(into: Solution, donor: Solution, rng: np.random.Generator) -> Solution:
    """A child of two solutions, by the injection of well-filled sequences of ``donor``."""
    order = np.argsort(np.array(donor.free) + rng.integers(0, 1 + donor.capacity // 16, len(donor.free)))
    picked = order[: max(1, int(len(order) * rng.uniform(0.2, 0.6)))].tolist()
    taken = {i for k in picked for i in donor.bins[k]}
    child = Solution(into.sizes, into.capacity)
    child.bins = [list(donor.bins[k]) for k in picked]
    child.free = [donor.free[k] for k in picked]
    displaced = []
    for items, free in zip(into.bins, into.free):
        if taken.isdisjoint(items):
            child.bins.append(list(items))
            child.free.append(free)
        else:
            displaced += [i for i in items if i not in taken]
    # The emptiest sequence and a random one are dissolved too, so that single pieces get to move.
    for k in sorted({int(np.argmax(child.free)), int(rng.integers(len(child.free)))}, reverse=True):
        displaced += child.bins.pop(k)
        child.free.pop(k)
    # Every other time in random order: longest first alone leads back to the same places.
    return child.best_fit(displaced, rng if rng.random() < 0.5 else None)


def evolve(sizes: list[int], capacity: int, seed: int, start: list[Solution] = (),
           crossovers: int = CROSSOVERS) -> Solution:
    """The best solution found from ``start`` and new ones; stops where none can be better."""
    rng, least = np.random.default_rng(seed), -(-sum(sizes) // capacity)
    people = list(start) or [Solution(sizes, capacity).best_fit(range(len(sizes)))]
    while len(people) < PEOPLE and len(max(people, key=Solution.worth).bins) > least:
        random = Solution(sizes, capacity)
        order = rng.permutation(len(sizes)).tolist()
        random.best_fit(order[: len(order) // 3]).best_fit(order[len(order) // 3:])
        people.append(random)
    for _ in range(crossovers):
        people.sort(key=Solution.worth, reverse=True)
        if len(people[0].bins) <= least:
            break
        a, b = rng.choice(len(people), 2, replace=False).tolist()
        people[-1] = max(cross(people[a], people[b], rng), people[-1], key=Solution.worth)
    return max(people, key=Solution.worth)


def _placed(pieces: DataFrame, capacity: int, level: int) -> DataFrame:
    """One packing of ``pieces`` (row_id, length): row_id, length, sequence_id, offset, fill."""
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    block = F.pmod(F.xxhash64("row_id", F.lit(level)), F.lit(blocks)).alias("block")

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row_id", ignore_index=True)
        found = evolve(rows["length"].tolist(), capacity, int(key[0]) * ISLANDS + int(key[1]))
        place = np.empty(len(rows), np.int64)
        for k, items in enumerate(found.bins):
            place[items] = k
        return rows.assign(bin=place)

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        elites, own = [], None
        for _, part in rows.sort_values("row_id").groupby("island"):
            own = part.reset_index(drop=True)
            sizes = own["length"].tolist()
            elite = Solution(sizes, capacity)
            elite.bins = [g.tolist() for g in own.groupby("bin").indices.values()]
            elite.free = [capacity - sum(sizes[i] for i in g) for g in elite.bins]
            elites.append(elite)
        found = evolve(sizes, capacity, int(key[0]), elites)
        order = [i for items in found.bins for i in items]
        at = np.repeat(np.arange(len(found.bins)), [len(items) for items in found.bins])
        out = own.loc[order, ["row_id", "length"]].reset_index(drop=True)
        ends = out["length"].groupby(at).cumsum()
        return out.assign(sequence_id=(level << 56) + (int(key[0]) << 20) + at,
                          offset=ends - out["length"],
                          fill=out["length"].groupby(at).transform("sum"))

    islands = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
    grown = (pieces.select("row_id", "length", block, islands).groupBy("block", "island")
             .applyInPandas(island, "row_id long, length long, block long, island int, bin long"))
    return stored(grown.groupBy("block").applyInPandas(
        settle, "row_id long, length long, sequence_id long, offset long, fill long"), "packed")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (row_id unique, length from 1 to ``capacity``) with sequence_id and offset.

    Offsets of a sequence run from 0 without gaps. An empty table gives an empty result.
    """
    lengths = pieces.select("row_id", "length")
    whole = lengths.filter(F.col("length") == capacity).select(
        "row_id", (F.lit(3 << 56) + F.col("row_id")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    first = _placed(lengths.filter(F.col("length") < capacity), capacity, 1)
    good = F.col("fill") >= int(WELL_FILLED * capacity)
    second = _placed(first.filter(~good).select("row_id", "length"), capacity, 2)
    columns = ["row_id", "sequence_id", "offset"]
    places = whole.union(first.filter(good).select(*columns)).union(second.select(*columns))
    return pieces.join(places, "row_id")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Where every document's tokens go: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only documents longer than a sequence are cut. A NULL or empty text has its end token alone. Repeated rows are packed as often as they come.
    """
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(with_row_id(pieces, "pieces"), capacity).drop("row_id")
