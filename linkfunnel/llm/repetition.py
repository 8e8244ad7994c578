"""Quality rules on how much of a text repeats itself, by suffix arrays over words.

The suffixes of a text are sorted by prefix doubling. Neighbours in that order share the longest
common prefixes, whose intervals are the maximal repeated passages; the union of their spans says
how much of the text is repetition. Texts are sorted many at a time; passages never match across.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.text import free_name, of_text, word_blocks

SYMBOLS = b"#*$%&|<>"
#: Words sorted at a time; a longer text is sorted alone.
SORTED_WORDS = 1 << 18
#: Words of the windows counted as repeated, and of the shortest maximal repeat.
WINDOW, SHORTEST = 8, 5
#: Limits: words, percent of words in repeated windows, share of words in maximal repeats, and words of
#: the longest repeat.
MIN_WORDS, MAX_REPEATED, MAX_COVERED, MAX_LONGEST = 20, 30, 0.35, 100


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest passage from there that also starts elsewhere.

    ``words`` are numbers of words, which may differ by text so that texts never match.
    """
    n = len(words)
    _, first, rank = np.unique(words, return_index=True, return_inverse=True)
    counts = np.bincount(rank)
    rank = (np.cumsum(counts) - counts)[rank].astype(np.int64)  # place of the first equal suffix
    levels, step = [rank.astype(np.int32)], 1
    active = np.flatnonzero(counts[np.searchsorted(np.cumsum(counts), rank, "right")] > 1)
    while len(active):
        after = active + step
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        group = rank[active]
        order = np.argsort(group * (n + 1) + follow, kind="stable")
        group, follow, active = group[order], follow[order], active[order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_run = new_group | np.r_[True, follow[1:] != follow[:-1]]
        at = np.arange(len(active))
        run, of_group = np.flatnonzero(new_run), np.maximum.accumulate(np.where(new_group, at, 0))
        start = np.maximum.accumulate(np.where(new_run, at, 0))
        rank[active] = group + start - of_group
        size = np.diff(np.r_[run, len(active)])
        active = active[np.repeat(size, size) > 1]
        levels.append(rank.astype(np.int32))
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b, common = suffixes[:-1], suffixes[1:], np.zeros(max(n - 1, 0), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < n) & (j < n)
        same = inside & (levels[k][np.minimum(i, n - 1)] == levels[k][np.minimum(j, n - 1)])
        common += same << k
    found = np.zeros(n, np.int64)
    found[a] = common
    found[b] = np.maximum(found[b], common)
    return found


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in a passage: ``lengths`` has the length of the one that starts there."""
    starts = np.flatnonzero(lengths)
    marks = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + lengths[starts], -1)
    return np.cumsum(marks[:-1]) > 0


_LINE_WORD = re.compile(rb"[^\x20\x09-\x0D]")


def line_repeats(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if _LINE_WORD.search(line)]
    return len(lines) - len(set(lines))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words",
            "longest_repeat")


def text_measures(texts: list[bytes | None]) -> list[tuple]:
    """MEASURES of every text."""
    rows, held, waiting = [], [], 0
    known: dict[bytes, int] = {}
    for text in texts:
        text = text or b""
        codes = [np.array([known.setdefault(w, len(known)) for w in words], np.int64)
                 for words in word_blocks(text)]
        held.append((text, np.concatenate([*codes, np.zeros(0, np.int64)])))
        waiting += len(held[-1][1])
        if waiting >= SORTED_WORDS:
            rows += _measured(held, len(known))
            held, waiting, known = [], 0, {}
    return rows + _measured(held, len(known))


def _measured(held: list[tuple[bytes, np.ndarray]], distinct: int) -> list[tuple]:
    sizes = [len(codes) for _, codes in held]
    if not sum(sizes):
        lengths = np.zeros(0, np.int64)
    else:
        of_text = np.repeat(np.arange(len(held)), sizes)
        lengths = longest_repeats(of_text * distinct + np.concatenate([codes for _, codes in held]))
    windows, repeats = (np.r_[0, np.cumsum(covered(np.where(lengths >= least, lengths, 0)))]
                        for least in (WINDOW, SHORTEST))
    rows = []
    for (text, _), n, b in zip(held, sizes, np.cumsum(sizes).tolist()):
        # Code points of words: bytes that begin one, less white space.
        begun = int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
        blank = len(text) - len(text.translate(None, b" \t\n\v\f\r"))
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        rows.append((n, begun - blank, symbols, line_repeats(text), int(windows[b] - windows[b - n]),
                     int(repeats[b] - repeats[b - n]), int(lengths[b - n:b].max(initial=0))))
    return rows


def _with_rules(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the measures, base_failed and kept."""
    measures = of_text(lambda: text_measures, ", ".join(f"{name} long" for name in MEASURES))
    m = lambda measure: F.col(f"{name}.{measure}")
    failed = (m("n_words") < MIN_WORDS) | (100 * m("n_repeat_words") > MAX_REPEATED * m("n_words"))
    good = (m("n_covered_words") <= MAX_COVERED * m("n_words")) & (m("longest_repeat") <= MAX_LONGEST)
    rules = F.struct(f"{name}.*", failed.alias("base_failed"), (~failed & good).alias("kept"))
    return docs.withColumn(name, measures).withColumn(name, rules)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measures of every text of ``docs`` (doc_id, text), and whether the rules keep it.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    n_covered_words and longest_repeat. NULL and empty texts have no words and fail.
    """
    return _with_rules(docs.select(F.col("doc_id").cast("long"), "text"), "rules").select("doc_id", *(
        f"rules.{name}" for name in (*MEASURES[:5], "base_failed", "kept", *MEASURES[5:])))


def documents_within_rules(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are."""
    name = free_name(docs, "rules")
    return _with_rules(docs, name).filter(F.col(f"{name}.kept")).drop(name)
