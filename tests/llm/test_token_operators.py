"""Token and packing operators against the tokenizers library, on small made-up rows."""

import hashlib
import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkfunnel.llm.bpe import PrefixEncoder, token_digests
from linkfunnel.llm.packing import Solution, WordTokenizer, evolve, pack, packed_documents

ODD = ["", None, " ", "a", "the cat's hat\n\n  x", "<|endoftext|> é́ ÄÖ 12³", "\x85\xa0​ ok\x1c", "word " * 3000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,kind", [("byte_bpe_50k.json", PrefixEncoder), ("word_bpe_49k.json", WordTokenizer)])
def test_ids_equal_the_library(name, kind):
    expected, own = Tokenizer.from_file(vocabulary(name)), kind(vocabulary(name))
    rng = random.Random(4)
    letters = "ab the'sSéßΣİ 12³ \n\t\x1c\x85\xa0,.!😀́\r中"
    texts = [t or "" for t in ODD] + ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(400)]
    anything = [c for c in map(chr, range(1, 0x30000)) if unicodedata.category(c) != "Cs"]
    rare = ["<|ENDOFTEXT|> a<|endoftext|>B", "तरफ़, ok.", *(f"a{c}'s {c}, {c}.B {c}1" for c in rng.sample(anything, 4000)),
            *(" ".join("".join(rng.choices(anything, k=4)) for _ in range(5)) for _ in range(500))]
    for text in texts + rare:
        ids = expected.encode(text, add_special_tokens=False).ids
        found = own.encode(text if kind is PrefixEncoder else text.encode())
        assert np.frombuffer(found, "<u4").tolist() == ids
        if kind is PrefixEncoder:
            assert own.decode(found) == expected.decode(ids, skip_special_tokens=False)


def test_digests_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in token_digests(docs, vocabulary("byte_bpe_50k.json")).collect()}
    for k, text in enumerate(ODD):
        assert found[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert found[0].n_tokens == found[1].n_tokens == 0
    assert token_digests(docs.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


def test_sequences_hold_every_piece_without_gaps(spark):
    rows = [(k % 40, ODD[k % len(ODD)] if k % 3 else "some words here " * k) for k in range(60)] + [(None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = packed_documents(docs, vocabulary("word_bpe_49k.json"), 512).toPandas()
    assert (found.piece == 0).sum() == len(rows)
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
        assert part.length.sum() <= 512
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 512) + 1
    assert packed_documents(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_crossover_reaches_the_least_number_of_sequences():
    sizes = [6, 6, 5, 5, 5, 4, 4, 4, 3, 3, 3, 2] * 3
    found = max((evolve(sizes, 10, island, crossovers=200) for island in range(3)), key=Solution.worth)
    assert len(found.bins) == -(-sum(sizes) // 10)
    assert sorted(i for items in found.bins for i in items) == list(range(len(sizes)))


def test_genetic_packing_beats_best_fit_on_hard_lengths(spark):
    # Sequences cut into three large pieces each, which best fit alone doesn't put together again.
    rng, sizes = random.Random(3), []
    for _ in range(150):
        a, b = rng.randrange(1000, 2096), rng.randrange(1000, 1048)
        sizes += [a, b, 4096 - a - b] if 4096 - a - b > 0 else [a, 4096 - a]
    best_fit = len(Solution(sizes, 4096).best_fit(range(len(sizes))).bins)
    found = pack(spark.createDataFrame(list(enumerate(sizes)), "row_id long, length long")).toPandas()
    assert 150 <= found.sequence_id.nunique() < best_fit
    assert found.groupby("sequence_id").length.sum().max() <= 4096 and len(found) == len(sizes)
