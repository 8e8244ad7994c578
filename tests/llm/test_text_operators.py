"""Page text, classifiers, repetition rules and tool-call transcripts on small made-up rows."""

import json
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkfunnel.llm.html_text import main_text, page_texts
from linkfunnel.llm.quality_model import document_quality, good_documents
from linkfunnel.llm.repetition import documents_within_rules, longest_repeats, quality_rules
from linkfunnel.llm.tool_chats import chat_lines
from linkfunnel.llm.toxicity import TermAutomaton, choose_terms, document_toxicity

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice">We use cookies.</div>
<div class="content"><h1>A &amp; B</h1><div class="text"><p>First,   long paragraph, with commas, and more text than
the others have.<p>Second one<br>with a break, also long enough to count as text.<ul><li>item</ul></div></div>
<div class="comments"><p>I say, this comment, is long, long, long, and has, many, commas.</p></div>
<form><p>Your name, please, and mail</p></form><footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    assert main_text(PAGE) == (
        "A & B\n\nFirst, long paragraph, with commas, and more text than the others have.\n\n"
        "Second one with a break, also long enough to count as text.\n\nitem")
    odd = [None, "", "plain", "<p>cut <b>off</b", "<![x[ <p>a", "<script>only()", "<article><p>x</article>"]
    pages = spark.createDataFrame([(k, None, h) for k, h in enumerate(odd)], "page_id long, url string, html string")
    assert [r.text for r in page_texts(pages).orderBy("page_id").collect()] == [
        "", "", "plain", "cut off", "a", "", "x"]
    assert page_texts(pages.limit(0)).count() == 0


def test_names_of_chapters_are_no_surroundings():
    page = """<body><article class="post category-social"><h2 id="search-methods">Search</h2><p>One.</p>
    <section id="related-work"><h2 class="menu"><span id="related">Related</span></h2><p>Two.</p></section>
    <div class="comment-list"><p>No.</p></div><div id="siteSearch">No.</div><p class="ad">No.</p></article></body>"""
    assert main_text(page) == "Search\n\nOne.\n\nRelated\n\nTwo."


@pytest.mark.parametrize("name", [
    "reader-comments", "entry-comments", "user-comments", "comments-title", "cookie-law-info", "ad-slot", "google-ads",
    "share-tools", "subscribe-now"])
def test_surroundings_within_an_article_go(name):
    page = f"<article class='with-comments'><p>One.</p><div class='{name}'><p>No, no, and no.</p></div><p>Two.</p></article>"
    assert main_text(page) == "One.\n\nTwo."


def test_time_does_not_grow_with_the_square_of_depth():
    start = time.process_time()
    assert main_text("<div>" * 50_000 + "Some text." + "</b></section>" * 50_000) == "Some text."
    assert time.process_time() - start < 2


def test_text_beside_the_best_container_stays():
    long = "A paragraph, with commas, that is long enough to count, and says much. " * 3
    page = (f"<body><p>Intro. {long}</p><div>{f'<p>{long}</p>' * 12}</div><section><p>Short part.</p></section>"
            "<p><a href='/'>More pages</a></p><p>The end.</p></body>")
    found = main_text(page).split("\n\n")
    assert len(found) == 15 and found[0].startswith("Intro.") and found[-2:] == ["Short part.", "The end."]


def test_longest_repeats_equal_brute_force():
    rng = random.Random(3)
    for _ in range(100):
        w = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(1, 30))]
        n = len(w)
        same = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or w[i + k] != w[j + k]), n)
        assert longest_repeats(np.array(w)).tolist() == [
            max([same(i, j) for j in range(n) if i != j], default=0) for i in range(n)]


def test_rules_keep_plain_texts(spark):
    plain = " ".join(f"w{k}" for k in range(60))
    rows = [(1, plain), (2, "again and " * 30), (3, None), (4, ""), (5, f"{plain}\n#é|\n#é|"), (5, plain), (6, "few")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("x"))
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert [found[k].kept for k in (1, 2, 3, 4, 5, 6)] == [True, False, False, False, True, False]
    assert (found[6].n_words, found[6].word_chars, found[2].n_repeat_words) == (1, 3, 60)
    kept = documents_within_rules(docs)
    assert kept.columns == docs.columns and kept.count() == 3


def labelled(rng, marked, n=600):
    """Made-up documents; every fourth one has the marked words and the other label."""
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "ster", "lo", "mi")]
    return [(k, " ".join(rng.choices(words, k=40) + (marked if k % 4 == 0 else []) + rng.choices(words, k=5)), int(k % 4 == 0))
            for k in range(n)]


def test_quality_is_learnt_and_kept_out_of_the_held_out_fold(spark):
    rows = labelled(random.Random(1), ["LOOK!!", "BUY!!", "NOW!!"] * 8)
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(None, None), (9000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1 - y) for k, _, y in rows] + [(3, 0), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in document_quality(docs, labels).collect()}
    held = [k for k, _, _ in rows if found[k].held_out]
    assert 80 < len(held) < 160 and all(found[k].predicted == (k % 4 != 0) for k in held)
    assert 0 <= found[9000].score <= 1 and good_documents(docs, labels).columns == docs.columns
    assert {r.score for r in document_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxic_terms_misspellings_and_quotations(spark):
    rng = random.Random(2)  # the terms below are made up and stand for insults
    rows = [(k, t + (f" {rng.choice(['zorkface', 'quimble'])} so" if y else ""), y) for k, t, y in labelled(rng, [])]
    extra = [(7001, "you are a zorkfacce again"), (7002, 'he wrote "zorkface" in a letter'), (7003, None), (7004, "")]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + extra, "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in document_toxicity(docs, labels).collect()}
    assert all(found[k].predicted == y for k, _, y in rows)
    assert [found[k].predicted for k in (7001, 7002, 7003, 7004)] == [1, 0, 0, 0]


def test_automaton_takes_one_error():
    terms = TermAutomaton({"quimble": False, "zork": True})
    assert [terms.match(w) for w in ("quimble", "quimbl", "qiumble", "quiimble", "quamble", "zorkest", "zrk", "zor")] == [
        ("quimble", 0), ("quimble", 1), None, ("quimble", 1), ("quimble", 1), ("zork", 0), None, None]


def test_stems_take_one_error_before_their_last_letter():
    terms = TermAutomaton({"quimb": True, "zork": True})
    assert [terms.match(w) for w in ("quimbles", "qimbles", "quuimbles", "quombles", "quimp", "quimpest", "zrkest")] == [
        ("quimb", 0), ("quimb", 1), ("quimb", 1), ("quimb", 1), ("quimb", 1), None, None]


def test_rarer_forms_beside_a_common_word_are_terms():
    forms = {"zorkface": 90, "zorkfacing": 5, "zorkfalo": 2}  # made up, stand for insults
    counts = {}
    for word, n in forms.items():
        for t in [word[:k] for k in range(4, len(word) + 1)] + [word + " "]:
            counts[t] = (counts.get(t, (0, 0))[0] + n, 0)
    assert choose_terms(counts) == {"zorkface": False, "zorkfacing": False}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns, calls and results.
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (None, 0, None, None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [(1, 1, "b", "a", "find", '{"q": "x", "n": 1}'), (1, 1, "a", None, "find", '{"n": "1"}'),
         (1, 1, "c", "b", "none", "{}"), (1, 2, "d", "e", "find", "{"), (1, 2, "e", "d", "find", '{"q": "y", "z": 0}'),
         (1, 3, "a", None, "find", '{"q": "later"}')],
        "conv_id long, turn long, call_id string, needs string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "ra"), (1, "a", "rb"), (1, "q", "lost")], "conv_id long, call_id string, content string")
    tools = spark.sql("SELECT 'find' AS tool, array(named_struct('name', 'q', 'type', 'string', 'required', true), "
                      "named_struct('name', 'n', 'type', 'integer', 'required', false)) AS parameters")
    lines = chat_lines(messages, calls, results, tools).collect()
    by = {(r.call_id, r.kind): r for r in lines}
    assert [by[c, "call"].depth for c in "abcde"] == [0, 1, 2, None, None]
    assert by["a", "call"].errors == ["missing q", "type of n"]
    assert by["b", "call"].errors == ["no result"] and by["c", "call"].errors == ["unknown tool", "no result"]
    assert by["d", "call"].errors == ["arguments are no JSON object", "no result", "waits for itself"]
    assert by["e", "call"].errors == ["unknown z", "no result", "waits for itself"]
    assert by["q", "result"].errors == ["result without a call"]
    assert by["b", "call"].json == '{"arguments":{"n":1,"q":"x"},"id":"b","name":"find","role":"tool_call"}'
    assert json.loads(by["a", "result"].json)["content"] == "ra"
    assert sum(r.kind == "message" for r in lines) == 2


def test_calls_and_results_that_link_with_nothing_keep_their_lines(spark):
    # Made-up calls and results.
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [(1, 0, "a", None, "t", "{}"), (1, 0, "a", None, "t", "{}"), (1, 1, None, "a", "t", "{}"), (None, 1, "a", None, "t", "{}"),
         (1, None, "b", None, None, None)],
        "conv_id long, turn long, call_id string, needs string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "r"), (1, "a", "s"), (1, None, "r"), (None, None, None)],
                                    "conv_id long, call_id string, content string")
    tools = spark.sql("SELECT 't' AS tool, CAST(array() AS array<struct<name:string,type:string,required:boolean>>) AS parameters")
    lines = chat_lines(messages, calls, results, tools).collect()
    errors = lambda kind: sorted(e for r in lines if r.kind == kind for e in r.errors if "identifier" in e)
    assert [sum(r.kind == kind for r in lines) for kind in ("call", "result")] == [5, 4]
    assert errors("call") == errors("result") == ["no identifier", "no identifier", "repeated identifier"]
    assert [r.depth for r in lines if r.kind == "call" and r.conv_id and not r.call_id] == [1]
