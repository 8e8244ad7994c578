"""Alignment of two tokenizers: where their tokens of one text end together.

Each text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B). Two dictionaries lead from the
byte offset at which a token ends to its index; the offsets that both have, in order, cut the two id lists into
groups that cover the same bytes. The last tokens of a group end together: they are linked. How often two ids are
linked in the whole corpus tells which ids of A an id of B stands for.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.llm.bpe import GAP, PLAIN, WORDS, byte_letters, text_parts
from linkfunnel.llm.text import map_rows, stored

#: Characters of a text that are taken at a time, and bytes of remembered words per Python worker.
BLOCK_CHARS = 1 << 21
CACHE_BYTES = 270 << 20


class PairAligner:
    """Encoder of words by both vocabularies, with the groups in which their tokens end together."""

    def __init__(self, letters_file: str, pieces_file: str) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(letters_file)
        self.a.encode_special_tokens = True  # their strings are plain text
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=pieces_file)
        self.bytes_a, self.bytes_b = letter_tokens(letters_file), piece_tokens(self.b)
        ranks = {token: i for i, token in enumerate(self.bytes_a) if i not in self.a.get_added_tokens_decoder()}
        self.plain_a = tiktoken.Encoding("letters", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.size_a, self.size_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.shown = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.number = {pair: n for n, pair in enumerate(possible_links(self.bytes_a, self.bytes_b))}
        self.known: dict[str, tuple | None] = {}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.held = 0
        new = list(set(words).difference(self.known))
        joined = " ".join(new)
        if GAP.split(joined) == new:
            self._learn_joined(new, joined)
        else:  # a word with white space at its ends
            for w in new:
                self._learn_joined([w], w)
        self.held += sum(330 + 7 * len(w) for w in new)

    def _learn_joined(self, new: list[str], joined: str) -> None:
        """Align words that the tokenizers keep apart, all in one go."""
        text = f" {joined}".encode()
        if PLAIN.fullmatch(joined):  # the same ids, found faster
            a = self.plain_a.encode_ordinary(f" {joined}")
        else:
            a = self.a.encode(f" {joined}", add_special_tokens=False).ids
        b = list(chain.from_iterable(self.b.encode(new, num_threads=1)))
        if b"".join([self.bytes_a[i] for i in a]) != text or b"".join([self.bytes_b[i] for i in b]) != text:
            if len(new) == 1:
                self.known[new[0]] = None  # the tokens don't give the word back
            else:
                for w in new:
                    self._learn_joined([w], w)
            return
        ends_a, ends_b = ends(a, self.size_a), ends(b, self.size_b)
        common = sorted(ends_a.keys() & ends_b.keys())
        at_a, at_b = [0, *map(ends_a.__getitem__, common)], [0, *map(ends_b.__getitem__, common)]
        shown_a, shown_b = [*map(self.shown.__getitem__, a)], [*map(self.shown.__getitem__, b)]
        groups = [f"{shown_a[i] if k - i == 1 else ','.join(shown_a[i:k])}|"
                  f"{shown_b[j] if m - j == 1 else ','.join(shown_b[j:m])}"
                  for i, k, j, m in zip(at_a, at_a[1:], at_b, at_b[1:])]
        links = array("i", [self.number[a[k - 1], b[m - 1]] for k, m in zip(at_a[1:], at_b[1:])]).tobytes()
        group = dict(zip(common, range(1, len(common) + 1)))
        end = last = 0
        for w in new:
            end += 1 + (len(w) if w.isascii() else len(w.encode()))
            at = group[end]  # both vocabularies end a token with the word
            self.known[w] = (at_a[at] - at_a[last], at_b[at] - at_b[last], ";".join(groups[last:at]),
                             links[4 * last:4 * at])
            last = at

    def align(self, text: str | None) -> tuple[int, int, str, bytes]:
        """Numbers of A and B tokens, digest of the groups, and the links as 32-bit numbers of pairs."""
        n_a = n_b = 0
        shown, links = sha256(), []
        for part in text_parts(text or "", BLOCK_CHARS):
            words = GAP.split(part[1:] if links else part)  # later parts begin with a gap
            if not all(map(self.known.__contains__, words)):
                self._learn(words)
            found = [self.known[w] for w in words]
            if None in found:
                return 0, 0, "", b""
            if links:
                shown.update(b";")
            counts_a, counts_b, groups, pairs = zip(*found)
            n_a, n_b = n_a + sum(counts_a), n_b + sum(counts_b)
            shown.update(";".join(groups).encode())
            links.append(b"".join(pairs))
        return n_a, n_b, shown.hexdigest() if links else "", b"".join(links)


def ends(ids: list[int], size: list[int]) -> dict[int, int]:
    """For each byte offset at which a token ends, the number of tokens up to there. Every token has bytes."""
    return dict(zip(accumulate(map(size.__getitem__, ids)), count(1)))


def letter_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    found = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
    found |= {i: t.encode() for t, i in special.items()}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a piece vocabulary: U+2581 is a space, and <0x41> the byte 41."""
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


def possible_links(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """All pairs of ids that can end together: one token's bytes end with the other's.

    Their number depends on the vocabularies alone: at most one for each token, each length of its ending and
    each id with these bytes, about 324,000 for two vocabularies of 50,257 and 32,000 ids.
    """
    ids_a, ids_b = _by_bytes(a), _by_bytes(b)
    found = {(i, j) for w, same in ids_a.items() for k in range(len(w)) for j in ids_b.get(w[k:], ()) for i in same}
    found |= {(i, j) for w, same in ids_b.items() for k in range(len(w)) for i in ids_a.get(w[k:], ()) for j in same}
    return sorted(found)


def _by_bytes(token: list[bytes]) -> dict[bytes, list[int]]:
    found: dict[bytes, list[int]] = {}
    for i, w in enumerate(token):
        found.setdefault(w, []).append(i)
    return found


@lru_cache(1)
def pair_aligner(letters_file: str, pieces_file: str) -> PairAligner:
    return PairAligner(letters_file, pieces_file)


ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("groups_sha256", pa.string()), ("links", pa.binary())])


def _link_counts(links: DataFrame, letters_file: str, pieces_file: str) -> DataFrame:
    """How often each pair of ids is linked in ``links`` (32-bit numbers of pairs): a, b, pair, n."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.array(list(pair_aligner(letters_file, pieces_file).number), np.int64)
        total = np.zeros(len(pairs), np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4")
            total += np.bincount(links, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.record_batch([pairs[at, 0], pairs[at, 1], at, total[at]], ["a", "b", "pair", "n"])

    return (links.mapInArrow(tally, "a long, b long, pair long, n long")
            .groupBy("a", "b", "pair").agg(F.sum("n").alias("n")))


def aligned_documents(docs: DataFrame, letters_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two vocabularies align in every text of ``docs`` (doc_id, text).

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the commonest of its B id
    in the corpus, ties included), count_sum (how often the pairs of the links are linked in the corpus, summed),
    groups_sha256 (digest of the groups, written like ``a1,a2|b1;a3|b2,b3``).

    A text is encoded with a space before it. Texts that are NULL or empty, or that a vocabulary can't give back byte
    by byte, have no tokens: zeros and ''. Repeated rows count each. An empty table gives an empty result.
    """

    def make():
        align = pair_aligner(letters_file, pieces_file).align
        return lambda doc_id, text: [(doc_id, *align(text))]

    encoded = stored(map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, ALIGNED), "aligned")
    counts = _link_counts(encoded.select("links"), letters_file, pieces_file)
    most = F.max("n").over(Window.partitionBy("b"))
    # The pairs are bounded by the vocabularies (see possible_links), whatever the corpus.
    table = counts.select("pair", "n", (F.col("n") == most).alias("best")).toArrow()
    model = docs.sparkSession.sparkContext.broadcast(
        tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = model.value
        counts, commonest = np.zeros(1 + pair.max(initial=-1), np.int64), np.zeros(1 + pair.max(initial=-1), np.int64)
        counts[pair], commonest[pair] = n, best
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), "<i4") for x in batch["links"]]
            size = pa.array([len(x) for x in links], pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], batch["n_a"], batch["n_b"], size, size,
                 pa.array([int(commonest[x].sum()) for x in links], pa.int64()),
                 pa.array([int(counts[x].sum()) for x in links], pa.int64()), batch["groups_sha256"]], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return encoded.mapInArrow(score, ", ".join(f"{c} long" for c in names[:-1]) + ", groups_sha256 string")
