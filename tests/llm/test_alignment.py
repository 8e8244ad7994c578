"""Tokenizer alignment against whole texts encoded by the libraries, on small made-up rows."""

import hashlib
import os
import random
import unicodedata
from collections import Counter

import regex
import sentencepiece
from tokenizers import Tokenizer

from linkfunnel.llm import alignment
from linkfunnel.llm.bpe import PLAIN, WORDS

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["", None, " ", "   ", "a", " a", "a ", "the cat's hat\n\n  x   y", "<|endoftext|> <s> </s> é́ ÄÖ 12³", "▁x y",
       "\x85\xa0​ ok\x1c \x00", "x \x85y \x1cz", "日本語 テキスト 😀", "unbelievable " * 400, "nospace" * 900]


def plain(texts):
    """The expected columns, from whole texts and byte offsets in lists."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    bytes_a, bytes_b = alignment.letter_tokens(A), alignment.piece_tokens(b)
    rows, count = [], Counter()
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[t[i] for i in x] for t, x in zip((bytes_a, bytes_b), ids)]
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            rows.append(([], [], [], []))
            continue
        at = [[len(b"".join(t[:k + 1])) for k in range(len(t))] for t in tokens]
        both = [e for e in at[0] if e in set(at[1])]
        groups = [";".join("|".join(",".join(str(i) for i, e in zip(x, s) if low < e <= high) for x, s in zip(ids, at))
                           for low, high in zip([0, *both], both))]
        links = [(ids[0][at[0].index(e)], ids[1][at[1].index(e)]) for e in both]
        count.update(links)
        rows.append((*ids, groups, links))
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return [(len(x), len(y), len(links), len(links), sum(count[p] == best[p[1]] for p in links),
             sum(count[p] for p in links), hashlib.sha256(g[0].encode()).hexdigest() if x else "")
            for x, y, g, links in rows]


def test_documents_align_as_whole_texts_do(spark, monkeypatch):
    rng = random.Random(5)
    letters = ["ab", "the", "'s", "S", "é", "ß", "İ", "12", "³", " ", " ", "  ", "\n", "\t", "\x85", ",", ".", "😀", "中"]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)] + ["a", "a"]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)],
                                 "doc_id long, text string, links string, n_a string")
    found = alignment.aligned_documents(docs, A, B).collect()
    shown = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found}
    assert [shown[k] for k in range(len(texts))] == plain(texts)
    assert sum(r.n_a > 0 for r in found) > 300


def test_blocks_of_a_long_text_join_without_a_seam(monkeypatch):
    text = "one  two\n three " * 40 + "é end"
    whole = alignment.PairAligner(A, B).align(text)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 7)
    monkeypatch.setattr(alignment, "CACHE_BYTES", 500)
    assert alignment.PairAligner(A, B).align(text) == whole


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.n_links) for r in alignment.aligned_documents(docs, A, B).collect()] == [(None, 2)]
    assert alignment.aligned_documents(docs.limit(0), A, B).count() == 0


def test_plain_characters_are_split_alike():
    aligner = alignment.PairAligner(A, B)
    plain = [chr(c) for c in range(0x10000) if not 0xd800 <= c < 0xe000 and PLAIN.fullmatch(chr(c))]
    rng = random.Random(6)
    texts = [f"a{c}{d} {c}'s{d}  {c}1" for c in plain for d in rng.sample(plain[:700], 3)] + \
            ["".join(rng.choices(plain, k=40)) for _ in range(3000)]
    expected = [e.ids for e in aligner.a.encode_batch(texts, add_special_tokens=False)]
    assert [aligner.plain_a.encode_ordinary(t) for t in texts] == expected
    assert all(unicodedata.normalize("NFC", t) == t for t in texts)
    words = regex.compile(WORDS)
    split = Tokenizer.from_file(A).pre_tokenizer.pre_tokenize_str
    assert all(words.findall(t) == [t[a:b] for _, (a, b) in split(t)] for t in texts)
