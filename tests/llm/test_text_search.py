"""Secrets and toxic terms.  All credentials and insults here are made up for the tests."""

import random
import re

import numpy as np

from tests.llm.rows import documents, prose, with_clashing_columns
from txnflow.llm import secrets, toxicity

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    any_case = re.sub("[a-z]{2,}", lambda m: "".join(f"[{c}{c.upper()}]" for c in m[0]), ASSIGN)
    found = [(m.start(), 0, m.end()) for m in re.finditer(any_case, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_forms_equal_a_plain_search():
    pick = random.Random(3)
    parts = ["password", "Secret", "api_KEY", "apikey", "toKen", "token", ":", "=", " ", '"', "'", "abc", "1234567", "AKIA",
             "ABCDEFGH", "0123456789ab", "é", "\n", "ſecret", ".-"]
    for _ in range(4000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        assert secrets.known_spans(text) == plain_spans(text)


def test_random_strings_are_told_from_identifiers(spark):
    pick = random.Random(4)
    key = lambda n: "".join(pick.choice(secrets.SIGNS[:62]) for _ in range(n))
    name = lambda: "_".join(prose(pick.random(), 4).split())
    texts = [f"{prose(i, 9)} {name()} token={key(30)} {name()}" for i in range(300)]
    ratio = secrets.learn_from_documents(documents(spark, texts))
    hidden = [f"é {name()} {key(32)} {name()} password: hunter22" for _ in range(60)] + [None, "", prose(1, 9000)]
    docs = with_clashing_columns(documents(spark, hidden), "spans", "kind")
    found = {r.doc_id: [(s.start, s.kind, s.stop) for s in r.spans] for r in secrets.secret_spans(docs, ratio).collect()}
    right = 0
    for i, text in enumerate(hidden[:60]):
        words = text.split(" ")
        start = len(" ".join(words[:2])) + 1
        assert found[i][-1] == (text.index("password"), "assign", len(text))
        right += found[i][:-1] == [(start, "random", start + 32)]
    assert right >= 57 and found[60] == found[61] == found[62] == []
    assert secrets.secret_spans(documents(spark, []), ratio).count() == 0
    assert not secrets.learn_from_documents(documents(spark, [])).any()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abc") for _ in range(pick.randint(0, 8)))
    terms = ["abcab", "bbbbb", "abc", "cabcabc", "bca*", "aabba"]
    automaton = toxicity.LexiconAutomaton(terms, max_words=100)
    for text in (word() for _ in range(5000)):
        costs = [edits(text, t) for t in terms if "*" not in t and edits(text, t) <= (len(t) >= 5)]
        assert automaton[text] == (0 if text.startswith("bca") else min(costs, default=None))


def test_toxicity_is_learnt_and_held_out_documents_agree(spark):
    texts = [prose(i, 40) + (" you blarghead. " if i % 3 == 0 else " ") + prose(-i, 20) for i in range(300)]
    docs = with_clashing_columns(documents(spark, texts + [None, "", prose(7, 9000)]), "score", "toxic")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (2, None)], "doc_id bigint, toxic int")
    terms, weights = toxicity.learn_toxicity(docs, labels)
    assert "blarghead" in terms
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, terms, weights).collect()}
    assert all((score[i] >= 0.5) == (i % 3 == 0) for i in range(300)) and max(score[300], score[301], score[302]) < 0.5
    nothing = toxicity.learn_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.toxicity_scores(docs, *nothing).collect()} == {0.5}


def test_quotation_counts_apart():
    lexicon = toxicity.LexiconAutomaton(["blarghead"])
    counts = lambda text: np.expm1(toxicity.features(text, lexicon)[1::2]).round().tolist()
    assert counts("what a Blarghead, really") == [1, 0, 0, 0]
    assert counts("you are a blarghaed blargheads") == [0, 1, 0, 1]
    assert counts('they wrote "blarghead" there') == [0, 0, 1, 0]
    assert counts("look,you/blarghead") == [1, 0, 0, 1] and counts("<b>blarghead</b>") == [1, 0, 0, 0]
    assert counts("a so-called-blarghead") == [0, 0, 1, 0]
