"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a word's prefix ends in exactly one token, whatever follows. For each prefix an
automaton lists the tokens that end there; the last token is the one that may stand next to the
last token of the prefix before it, that is, whose pair byte-pair merging leaves as it is. Walking
back from the end of the word gives the ids that merging the whole word would give.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.text import map_rows

#: How byte-level vocabularies part a text before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts of these characters are split alike by every version of the libraries' patterns. They also stay as they are
#: when a text is normalised.
PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-\u0233\u0401-\u045f\u2010-\u2027\u2030-\u2038\u4e00-\u9fa5]*")
#: A single space between other characters: every text is parted there. The excluded ones are white space for some
#: libraries and not for others.
GAP = re.compile(r"(?<=[^ ]) (?=[^\s\u180e\u200b\ufeff])")
#: Words looked up at a time, and bytes of remembered words per Python worker.
BLOCK_WORDS = 1 << 20
CACHE_BYTES = 250 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: letter to byte.

    Printable bytes stand for themselves; the others take letters from code point 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def text_parts(text: str, size: int) -> Iterator[str]:
    """A text in pieces of ``size`` characters or more, cut at gaps; each piece but the first begins with the space."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + size) if start + size < len(text) else None
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


class PrefixEncoder:
    """Encoder and decoder for a byte-level vocabulary file (JSON with vocab and merges)."""

    def __init__(self, path: str) -> None:
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, model = byte_letters(), spec["model"]
        to_bytes = lambda token: bytes(letters[c] for c in token)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {to_bytes(t): i for t, i in model["vocab"].items() if t not in special}
        self.token = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merge = {}
        for rank, (a, b) in enumerate(pairs):
            a, b = to_bytes(a), to_bytes(b)
            self.merge[ids[a], ids[b]] = rank, ids[a + b]
        self.byte = [ids[bytes([b])] for b in range(256)]
        self.ends = ahocorasick.Automaton()
        for token, i in ids.items():
            if self._merged(token) == [i]:  # others never come out of merging
                self.ends.add_word(token.decode("latin-1"), (len(token), i))
        self.ends.make_automaton()
        self.special = special
        self.parts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(WORDS)
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _merged(self, text: bytes) -> list[int]:
        """The ids of a short text by merging the best pair again and again."""
        ids, none = [self.byte[b] for b in text], (len(self.merge), 0)
        while len(ids) > 1:
            ranks = [self.merge.get(p, none) for p in zip(ids, ids[1:])]
            best = min(ranks)
            if best is none or best == none:
                break
            at = ranks.index(best)
            ids[at:at + 2] = [best[1]]
        return ids

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word by its prefixes."""
        last: list[tuple[int, int]] = [(0, -1)] * (len(word) + 1)
        for at, (size, token) in self.ends.iter(word.decode("latin-1")):
            end = at + 1
            if last[end][0]:
                continue
            start = end - size
            if start:
                pair = last[start][1], token
                fits = self.fits.get(pair)
                if fits is None:
                    joined = self.token[pair[0]] + self.token[token]
                    fits = self.fits[pair] = self._merged(joined) == [*pair]
                if not fits:
                    continue
            last[end] = size, token
        ids, end = [], len(word)
        while end:
            size, token = last[end]
            ids.append(token)
            end -= size
        return ids[::-1]

    def _learn(self, words: list[str]) -> None:
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.fits.clear()
            self.held = 0
        new = set(words).difference(self.known)
        for w in new:
            self.known[w] = array("I", self.encode_word(w.encode())).tobytes()
        self.held += sum(200 + 5 * len(w) for w in new)

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers in the machine's (little-endian) order."""
        out = []
        for part in self.parts.split(text) if self.parts else [text]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            for words in map(self._words, text_parts(part, 4 * BLOCK_WORDS)):
                try:
                    out.append(b"".join([self.known[w] for w in words]))
                except KeyError:
                    self._learn(words)
                    out.append(b"".join([self.known[w] for w in words]))
        return b"".join(out)

    def _words(self, text: str) -> list[str]:
        """A text parted as the vocabulary's library does it, by that library where patterns may differ."""
        if PLAIN.fullmatch(text):
            return self.words.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids`` as :meth:`encode` gives them, special tokens included."""
        return b"".join(map(self.token.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(1)
def prefix_encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(path)


def encoded_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) as token ids, and decoded again.

    Columns: doc_id, ids (little-endian unsigned 32-bit integers), decoded. A NULL text counts as
    empty: no ids, and an empty decoded text.
    """

    def make():
        encoder = prefix_encoder(vocabulary)

        def each(doc_id, text):
            ids = encoder.encode(text or "")
            return [(doc_id, ids, encoder.decode(ids))]

        return each

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_rows(rows, make, pa.schema(
        [("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())]))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and its decoded text. Repeated rows stay."""
    return encoded_texts(docs, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
