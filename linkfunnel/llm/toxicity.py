"""Toxic documents by a lexicon that also catches misspelled terms, read in context.

The lexicon comes from a bounded sample of labelled documents: words and word stems that almost only
toxic ones hold. Its terms form a trie. A Levenshtein automaton walks the trie beside each word; the
sets of places it can be in become states of one automaton over letters, built as words need them, so
a word costs one step a letter. Each hit is weighed by what is around it: within quotation marks or
near words of reporting it counts for little.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.labels import fold, labelled_sample
from linkfunnel.llm.text import map_rows, stored, word_blocks

SAMPLE_ROWS = 12_000
#: A term is in this many toxic documents of the sample at least, and this share of its documents is toxic.
LEAST_DOCS, LEAST_SHARE, MOST_TERMS = 3, 0.9, 20_000
#: Chance at which a term's toxic documents count as more than luck.
CHANCE = 1e-6
#: Letters of the shortest stem, and of the shortest term that may have a typing error.
STEM, MISSPELLED = 4, 5
#: Words looked at on each side of a hit, and what a hit counts for there if it is quoted.
CONTEXT, QUOTED = 6, 0.15
OPENING, CLOSING = "\"'“„«‘‚»", "\"'”“»’‘«"
#: Words that report what someone else said, in English, German, French and Spanish.
REPORTING = frozenset(
    "quote quoted quotes word term called said wrote insult slur zitat zitiert wort begriff nannte sagte schrieb "
    "cité citation mot terme appelé dit écrit cita palabra término llamó dijo escribió".split())
CACHE_WORDS = 2_000_000
_TERM = re.compile(r"[\w@$]+")


class TermAutomaton:
    """Finds lexicon terms in words: ``terms`` maps a term to True if it is a stem (any ending fits)."""

    def __init__(self, terms: dict[str, bool]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems = {t for t, stem in terms.items() if stem}
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.ends[node] = term
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of (trie node, errors so far), with letters left out in the word added.

        2 errors stand for a whole stem with one error before its last letter: any ending fits.
        """
        for node, errors in list(places):
            if not errors:
                places |= {(child, 1) for child in self.children[node].values()}
        key = frozenset(places)
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.ids[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, errors in self.states[state]:
            if errors == 2 or self.ends.get(node) in self.stems and not errors:
                places.add((node, errors))
            if letter in self.children[node] and errors < 2:
                child = self.children[node][letter]
                places.add((child, errors))
                if errors and self.ends.get(child) in self.stems and len(self.ends[child]) >= MISSPELLED:
                    places.add((child, 2))
            if not errors:
                places |= {(child, 1) for child in self.children[node].values()} | {(node, 1)}
        to = self.steps[state][letter] = self._state(places)
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that a word is, and its typing errors (0 or 1); None if there is no such term."""
        state = self.start
        for c in word:
            to = self.steps[state].get(c)
            state = self._step(state, c) if to is None else to
            if not self.states[state]:
                return None
        found = [(min(errors, 1), self.ends[node]) for node, errors in self.states[state] if node in self.ends]
        found = [(e, t) for e, t in found if not e or len(t) >= MISSPELLED]
        return min(found)[::-1] if found else None


@dataclass
class ToxicityModel:
    """Terms (True: a stem), the weight of each (term, errors), and the log-odds without any hit."""

    terms: dict[str, bool] = field(default_factory=dict)
    weights: dict[tuple[str, int], float] = field(default_factory=dict)
    bias: float = -3.0


class HitFinder:
    """Hits of a text. Words without one are remembered within a task."""

    def __init__(self, terms: dict[str, bool]) -> None:
        self.automaton = TermAutomaton(terms)
        self.clean: set[bytes] = set()
        self.found: dict[bytes, tuple[str, int]] = {}

    def hits(self, text: bytes | None) -> list[tuple[str, int, float]]:
        """(term, errors, what it counts for in its context) of every hit in a text."""
        hits = []
        for words in word_blocks(text):
            distinct = set(words)
            for w in distinct - self.clean:
                if w not in self.found:
                    self._learn(w)
            if here := distinct & self.found.keys():
                hits += [(*self.found[w], self._counts_for(words, i)) for i, w in enumerate(words) if w in here]
        return hits

    def _learn(self, word: bytes) -> None:
        if len(self.clean) > CACHE_WORDS:
            self.clean.clear()
        for part in _TERM.findall(word.decode("utf-8", "replace").lower()):
            if hit := self.automaton.match(part):
                self.found[word] = hit
                return
        self.clean.add(word)

    @staticmethod
    def _counts_for(words: list[bytes], at: int) -> float:
        around = [w.decode("utf-8", "replace") for w in words[max(0, at - CONTEXT):at + CONTEXT + 1]]
        k = min(at, CONTEXT)
        opened = any(w[0] in OPENING for w in around[:k + 1])
        closed = any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in around[k:] if w.rstrip(".,;:!?"))
        reported = any(w.lower().strip(".,;:!?\"'") in REPORTING for w in around)
        return QUOTED if opened and closed or reported else 1.0


def choose_terms(counts: dict[str, tuple[int, int]]) -> dict[str, bool]:
    """Lexicon from (toxic, clean) document counts of word beginnings; a whole word ends in a blank.

    A beginning grows as long as a single longer one has nearly all its toxic documents; the other longer ones
    grow into terms of their own. What then ends in a blank is a whole word, anything else a stem.
    """
    good = {t: a for t, (a, b) in counts.items() if a >= LEAST_DOCS and a >= LEAST_SHARE * (a + b)}
    longer: dict[str, list[str]] = {}
    for t in good:
        if len(t) > STEM:
            longer.setdefault(t[:-1], []).append(t)
    terms: dict[str, bool] = {}
    for t in sorted(good, key=lambda t: (len(t), t)):
        if any(t[:k] in terms and terms[t[:k]] for k in range(STEM, len(t))):
            continue
        if len(t) > STEM and t[:-1] in good:
            continue  # reached from the shorter one
        branches = [t]
        while branches:
            t = branches.pop()
            while t in longer:
                most, *others = sorted(longer[t], key=lambda x: (-good[x], x))
                if good[most] < 0.8 * good[t]:
                    break
                branches += others
                t = most
            terms[t.rstrip(" ")] = not t.endswith(" ")
    return dict(sorted(terms.items(), key=lambda x: -max(good.get(x[0], 0), good.get(x[0] + " ", 0)))[:MOST_TERMS])


def independent_terms(terms: dict[str, bool], docs: list[list[str]], share: float) -> dict[str, bool]:
    """The terms that toxic documents hold for themselves and not as copies of one text.

    ``docs`` has, for each toxic document, its terms with the word before each ("before term"); ``share`` is
    the share of toxic documents in the sample. A term that stands behind so many different words that chance
    would hardly put them all in toxic documents is taken. So is, one by one, the term of most documents
    that still have none, from LEAST_DOCS documents on.
    """
    holds: dict[str, set[int]] = {}
    befores: dict[str, set[str]] = {}
    for k, found in enumerate(docs):
        for pair in found:
            before, t = pair.split(" ")
            holds.setdefault(t, set()).add(k)
            befores.setdefault(t, set()).add(before)
    enough = math.log(CHANCE) / math.log(min(max(share, 1e-6), 0.9))
    chosen = {t: terms[t] for t, b in befores.items() if len(b) >= enough}
    explained = set().union(*(holds[t] for t in chosen))
    queue = [(-len(ks), t) for t, ks in holds.items()]
    heapify(queue)
    while queue:
        _, t = heappop(queue)
        new = len(holds[t] - explained)
        if new < LEAST_DOCS:
            continue
        if queue and -new > queue[0][0]:
            heappush(queue, (-new, t))
            continue
        chosen[t] = terms[t]
        explained |= holds[t]
    return chosen


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Lexicon and weights from labelled texts (text as bytes, label), a bounded number of them."""
    sample = stored(sample.select("text", F.col("label").cast("int")), "toxicity-sample")

    def beginnings(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(_TERM.findall((text or b"").decode("utf-8", "replace").lower()))
                (toxic if label else clean).update({w[:k] for w in words if len(w) >= STEM
                                                    for k in range(STEM, min(len(w), 24) + 1)}
                                                   | {w + " " for w in words if STEM <= len(w) < 24})
        names = [*toxic, *(t for t in clean if t not in toxic)]
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pa.record_batch([pa.array(part), pa.array([toxic[t] for t in part], pa.int64()),
                                   pa.array([clean[t] for t in part], pa.int64())], ["term", "toxic", "clean"])

    counted = (sample.mapInArrow(beginnings, "term string, toxic long, clean long").groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .filter((F.col("toxic") >= LEAST_DOCS)
                       & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean")))))
    counts = {t: (a, b) for t, a, b in counted.collect()}  # bounded: at most the sample's toxic words
    terms = choose_terms(counts)

    def held():
        def each(text):
            words = _TERM.findall((text or b"").decode("utf-8", "replace").lower())
            found = set()
            for before, w in zip(["", *words], words):
                if terms.get(w) is False:
                    found.add(f"{before} {w}")
                found |= {f"{before} {w[:k]}" for k in range(STEM, len(w) + 1) if terms.get(w[:k])}
            return [(sorted(found),)]

        return each

    held_terms = [r[0] for r in map_rows(  # bounded by the sample
        sample.filter("label = 1").select("text"), held, pa.schema([("t", pa.list_(pa.string()))])).collect()]
    terms = independent_terms(terms, held_terms, len(held_terms) / max(sample.count(), 1))

    def seen():
        finder = HitFinder(terms)

        def each(text, label):
            hits = {(t, e) for t, e, _ in finder.hits(text)}
            hits = {h for h in hits if h[1] == min(e for _, e in hits)} or {("", 0)}
            return [(t, e, label) for t, e in hits]

        return each

    hits = map_rows(sample, seen, pa.schema([("term", pa.string()), ("errors", pa.int32()), ("label", pa.int32())]))
    table = {(t, e): (a, b) for t, e, a, b in hits.groupBy("term", "errors").agg(
        F.sum("label"), F.sum(1 - F.col("label"))).collect()}
    quiet = table.pop(("", 0), (0, 0))
    odds = lambda a, b, prior: math.log((a + prior) / (b + 0.05))
    bias = max(-6.0, min(0.0, odds(*quiet, 0.05)))
    # A misspelled term that no labelled text has counts as toxic; one that clean texts have does not.
    weights = {(t, e): max(0.0, odds(*table.get((t, e), (0, 0)), 0.05 if e == 0 else 0.25)) - bias
               for t in terms for e in range(2)}
    weights = {k: w if w > -bias else 0.0 for k, w in weights.items()}
    return ToxicityModel(terms, weights, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every text (doc_id, text), near 1 for toxic ones, with its number of hits."""

    def make():
        finder = HitFinder(model.terms)

        def each(doc_id, text):
            hits = finder.hits(text)
            total = model.bias + sum(c * model.weights.get((t, e), 0.0) for t, e, c in hits)
            return [(doc_id, 1 / (1 + math.exp(-max(-30.0, min(30.0, total)))), len(hits))]

        return each

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_rows(rows, make, pa.schema(
        [("doc_id", pa.int64()), ("score", pa.float64()), ("n_hits", pa.int64())]))


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 3) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, n_hits.

    Fold 1 of ``folds`` is held out: its labels are never learnt from. Repeated rows are scored each; NULL
    and empty texts have no hit.
    """
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", fold(folds) != 1, SAMPLE_ROWS))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold(folds) == 1).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "n_hits")
