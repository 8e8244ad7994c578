"""Near-duplicate and repeated-passage operators against brute force, on small made-up rows."""

import random

import numpy as np

from linkfunnel.llm import chunks
from linkfunnel.llm.chunks import substring_dedup
from linkfunnel.llm.groups import connected_components
from linkfunnel.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups, simhash_near_duplicates
from linkfunnel.llm.vectors import near_duplicate_vectors


def groups_of(items, linked):
    """Lowest place that each item reaches."""
    root = list(range(len(items)))
    for _ in items:
        for i, a in enumerate(items):
            for j, b in enumerate(items):
                if linked(a, b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).toPandas()
    assert found.groupby("root").node.agg(lambda n: (n.min(), n.nunique())).tolist() in (
        [(0, 61), (100, 40)], [(100, 40), (0, 61)])


def test_fingerprint_groups_equal_brute_force(spark):
    rng, bits = random.Random(2), []
    for size in (1, 2, 70):  # the last one fills index entries beyond the limit for pairs
        centre = rng.getrandbits(64)
        bits += [centre] + [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(size)]
    bits += [b ^ (0b111 << 30) for b in bits[:6]] + [0, 3, bits[0]]
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(signed)), "doc_id long, bits long"))
    expected = groups_of(bits, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(expected))


def test_odd_texts_have_defined_fingerprints(spark):
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"One  two\nTHREE") == fingerprint(b"one two three")
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "a b c d", "x"), (5, "a b c d", "y"), (6, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = simhash_near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 5), (1, 1), (2, 1), (2, 1), (5, 5), (6, 6)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 5, 6]
    assert simhash_near_duplicates(docs.limit(0)).count() == 0


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 32))
    x = np.repeat(centres, 12, 0) + 0.05 * rng.normal(size=(240, 32))
    x[7] = x[6]
    rows = [(k, [float(v) for v in row], k % 2) for k, row in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [1.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    found = {r.vec_id: r for r in found.collect()}
    unit = x.astype("f4").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2)
    assert sum(found[k].n_links for k in range(240)) >= 0.9 * (near.sum() - 240)
    assert all(found[k].n_links <= near[k].sum() - 1 for k in range(240))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905))


def test_vectors_just_above_the_threshold_link(spark):
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    a = unit(rng.normal(size=(1500, 64)))
    other = rng.normal(size=a.shape)
    other = unit(other - (other * a).sum(1, keepdims=True) * a)
    cosine = rng.uniform(0.931, 0.95, (1500, 1))
    b = cosine * a + np.sqrt(1 - cosine ** 2) * other
    rows = [(k, [float(v) for v in row], 0) for k, row in enumerate(np.vstack([a, b]))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert found.filter("n_links = 1").count() >= 0.99 * 3000


def made_up_words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randrange(3, 9))) for _ in range(n))


def test_repeated_passages_go_and_first_copies_stay(spark):
    rng = random.Random(9)
    rows = []
    for k in range(0, 80, 2):
        passage = made_up_words(rng, 55)
        rows += [(k, f"{made_up_words(rng, 30)} {passage} {made_up_words(rng, 20)}"),
                 (k + 1, f"{made_up_words(rng, 21)}\n{passage}\n{made_up_words(rng, 33)}")]
    rows += [(200, None), (201, ""), (202, rows[0][1]), (None, "é ü")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in substring_dedup(docs).collect()}
    text = dict(rows)
    assert all(found[k].text == text[k] for k in range(0, 80, 2))
    assert sum(found[k].removed_words >= 16 for k in range(1, 80, 2)) >= 38
    for r in found.values():
        assert len(r.text) + sum(s.length for s in r.removed) == len(text[r.doc_id] or "")
    assert found[202].text == "" and found[200].text == "" and found[None].text == "é ü"


def test_texts_of_common_phrases_and_own_refrains_stay(spark):
    # Made-up phrases, each in many texts, but never two of them in the same order.
    rng = random.Random(4)
    phrases = [made_up_words(rng, 9) for _ in range(60)]
    own = [" ".join(phrases[(k * step) % 59] for k in range(1, 30)) for step in range(1, 30)]
    refrain = made_up_words(rng, 60)
    rows = [*enumerate(own), (90, f"{refrain}\n{made_up_words(rng, 12)}\n{refrain}"), (91, "la " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, substring_dedup(docs).select("doc_id", "text").collect())) == rows


def test_passages_match_a_search_for_equal_word_runs(spark):
    rng = random.Random(12)
    pool = [made_up_words(rng, 70) for _ in range(12)]
    rows = [(k, " ".join([made_up_words(rng, 25), rng.choice(pool), made_up_words(rng, 25)])) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    seen = set()
    for r in substring_dedup(docs).orderBy("doc_id").collect():
        text = rows[r.doc_id][1]
        words = text.split()
        runs = {tuple(words[k:k + 12]) for k in range(len(words) - 11)}
        assert (r.removed_words > 0) == bool(runs & seen)
        for s in r.removed:  # nothing goes that no earlier text has
            gone = text[s.start:s.start + s.length].split()
            assert all(tuple(gone[k:k + 12]) in seen for k in range(len(gone) - 11))
        seen |= runs


def test_hot_passages_go_like_others(spark, monkeypatch):
    # One passage in every text, made up, and texts of their own words.
    passage = " ".join(f"same{k}" for k in range(80))
    rows = [(k, f"{passage} {' '.join(f'own{k}x{i}' for i in range(30))}") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    expected = sorted(map(tuple, substring_dedup(docs).select("doc_id", "text").collect()))
    assert sum("same40" in text for _, text in expected) == 1
    assert all(f"own{k}x20" in text for k, text in expected)
    monkeypatch.setattr(chunks, "LEAST_HOT", 5)
    assert sorted(map(tuple, substring_dedup(docs).select("doc_id", "text").collect())) == expected
