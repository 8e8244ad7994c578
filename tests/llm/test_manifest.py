"""The Merkle manifest against a plain version that sorts and hashes in memory."""

import hashlib
import random
import zlib

import pytest

from linkfunnel.llm.manifest import document_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place string"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The root of ``nodes`` and for each node the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, n in enumerate(at):
            first = n // 8 * 8
            paths[k].append(("".join(nodes[first:n]), "".join(nodes[n + 1:first + 8])))
        nodes = [h("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        at = [n // 8 for n in at]
    return nodes[0], paths


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append(r)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    climbed = {}
    for lang in order:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0]))
        climbed[lang] = climb([leaf(*r[:5]) for r in trees[lang]])
    root, onward = climb([climbed[lang][0] for lang in order])
    found = []
    for k, lang in enumerate(order):
        for r, path in zip(trees[lang], climbed[lang][1]):
            path, text = path + onward[k], r[4]
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and text is not None:
                text = text.encode().lower().decode()
            node = leaf(*r[:4], text)
            for left, right in path:
                node = h(left + node + right)
            found.append((r[0], leaf(*r[:5]), climbed[lang][0], root, h("".join(a + b for a, b in path)), node, node == root))
    return found


def made_up(ids, seed=1):
    rng = random.Random(seed)
    texts = [None, "", "Ein Satz: ÄÖ 12", "all lower", "A" * 5000, "naïve\nTEXT"]
    return [(i, rng.choice([None, "", "web"]), rng.choice([None, "", "en", "en", "en", "de", "é"]),
             rng.choice([None, 3]), rng.choice(texts), "x", "y") for i in ids]


def same(spark, rows, high=4):
    found = [tuple(r) for r in document_manifest(spark.createDataFrame(rows, SCHEMA), high).collect()]
    order = lambda r: tuple(map(repr, r))
    assert sorted(found, key=order) == sorted(expected(rows), key=order)
    return found


def test_manifest_equals_a_sorted_one(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-70_000, 70_000), 300) + [-2**63, 2**63 - 1, 2**40, 2**31, 5 * 10**9]
    found = same(spark, made_up(ids))
    assert {r[-1] for r in found} == {True, False}


def test_small_blocks_reach_over_several_levels(spark):
    same(spark, made_up(range(0, 3000, 5)), high=1)


@pytest.mark.parametrize("n", [1, 8, 9, 64, 65])
def test_full_and_broken_runs(spark, n):
    same(spark, [(k, "s", "en", 1, "Text", "x", "y") for k in range(n)])


def test_every_repeated_or_missing_id_keeps_a_leaf(spark):
    same(spark, [(k // 3, "s", "en", 1, "same text", "x", "y") for k in range(60)] + [(7, "s", "en", 1, "same text", "x", "y")] * 9)
    rows = [(None, "s", "en", k, "Text", "x", "y") for k in range(40)] + [(3, "s", "en", k, "Text", "x", "y") for k in range(40)]
    found = document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.leaf for r in found) == sorted(leaf(*r[:5]) for r in rows)
    assert len({r.root for r in found}) == 1
    assert all(r.verified for r in found if r.doc_id is None)


def test_empty_table(spark):
    assert document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
