"""Toxicity scores from abusive terms, misspelt ones included, and the words around them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnflow.llm.tables import texts_of

#: Most labelled documents to learn from.
SAMPLE_ROWS = 20_000
#: A term is in at least this many toxic documents and this share of them, and few others hold it.
#: The share bounds the lexicon: to a hundred times the terms of one document.
MIN_DOCS, MIN_SHARE, MIN_PRECISION = 8, 0.01, 0.9
#: Terms are whole words, and beginnings of words of these lengths (ended by a "*") for inflected ones.
STEMS = (4, 5)
#: Whole words this long are also found with one letter wrong, missing or too many.
FUZZY_LENGTH = 5

MARGIN = 4  # words on either side of a term that tell how it is used
QUOTES = '"“”„«»'
REPORTING = frozenset("said says wrote writes quoted quotes called calls word words term terms slur insult".split())
ADDRESSING = frozenset("you your yours you're youre u ur".split())
#: Signs that part words, as in "you/term" or "<b>term</b>"; others may stand for a letter.
APART = str.maketrans(dict.fromkeys("/\\<>()[]{}=,;:.|_-+&#", " "))
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”„«»…’‘"


class LexiconAutomaton(dict):
    """Levenshtein automata of all terms at once, walked along their trie.

    A state is a set of trie nodes, each with the fewest errors that lead there.  States and
    moves are made when first needed, so most words end after a letter or two.  As a
    dictionary it remembers the verdict on a word: None, or the errors of the closest term.
    """

    def __init__(self, terms: list[str], max_words: int = 400_000):
        super().__init__()
        self.max_words = max_words
        self.children: list[dict[str, int]] = [{}]
        self.allowed: list[int] = [-1]  # errors with which a whole word may end at the node
        stems = set()
        for term in terms:
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.allowed.append(-1)
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            if term.endswith("*"):
                stems.add((node, 0))
            else:
                self.allowed[node] = int(len(term) >= FUZZY_LENGTH)
        self.stems = frozenset(stems)
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[int | None] = []
        self.ends: list[bool] = []  # whether the verdict stands whatever letters follow
        self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node, errors in list(nodes.items()):
            if not errors:  # a letter of the term may be missing
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            begun = bool(key & self.stems)
            self.accepts.append(0 if begun else min((e for n, e in key if e <= self.allowed[n]), default=None))
            self.ends.append(begun or not key)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, errors in self.sets[state]:
            if letter in self.children[node]:
                child = self.children[node][letter]
                nodes[child] = min(errors, nodes.get(child, 1))
            if not errors:
                for other in (node, *self.children[node].values()):
                    nodes.setdefault(other, 1)
        return self._state(nodes)

    def __missing__(self, word: str) -> int | None:
        state = 0
        for letter in word.strip(EDGES):
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._step(state, letter)
            state = moves[letter]
            if self.ends[state]:
                break
        if len(self) >= self.max_words:
            self.clear()
        self[word] = found = self.accepts[state]
        return found


def features(text: str, lexicon: LexiconAutomaton) -> list[float]:
    """How many terms are used outright, misspelt, in quotation, and towards the reader."""
    words = text.lower().translate(APART).split()
    outright = misspelt = quoted = addressed = 0
    for at, errors in enumerate(map(lexicon.__getitem__, words)):
        if errors is None:
            continue
        before, after = words[max(0, at - MARGIN) : at], words[at + 1 : at + 1 + MARGIN]
        near = {w.strip(EDGES) for w in before + after}
        marks = lambda some: any(q in w for w in some for q in QUOTES)
        if near & REPORTING or marks([*before, words[at]]) and marks([words[at], *after]):
            quoted += 1
        elif errors:
            misspelt += 1
        else:
            outright += 1
        addressed += bool(near & ADDRESSING)
    return [x for n in (outright, misspelt, quoted, addressed) for x in (float(n > 0), np.log1p(n))]


def learn_terms(labelled: DataFrame) -> list[str]:
    """The words and stems of ``labelled(text, toxic)`` that mark toxic documents; copies count once."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2)
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*")))
             for n in STEMS]
    rows = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    n_toxic = rows.where("toxic = 1").count()
    found = (rows.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs"))
             .where((F.col("toxic") >= max(MIN_DOCS, MIN_SHARE * n_toxic)) & (F.col("toxic") >= MIN_PRECISION * F.col("docs"))))
    return sorted(r.term for r in found.collect())


def fit_weights(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression with a constant, by Newton's method; weights of terms are never negative."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    weights, free = np.zeros(rows.shape[1]), np.ones(rows.shape[1], bool)
    pull = np.r_[1e-3, np.full(rows.shape[1] - 1, penalty)]
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (labels - chance) - pull * weights
        curve = (rows.T * (chance * (1 - chance))) @ rows + np.diag(pull)
        step = np.zeros_like(weights)
        step[free] = np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        weights += step
        below = np.r_[False, weights[1:] < 0]
        weights[below], free = 0, free & ~below
        if np.abs(step).max() < 1e-8 and not below.any():
            break
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Terms and weights from up to :data:`SAMPLE_ROWS` rows of ``labels(doc_id, toxic)``.

    The rows are chosen by a hash of their id.  Without any usable label all scores are 0.5.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE_ROWS))
    labelled = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    terms = learn_terms(labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = LexiconAutomaton(terms)
        for batch in batches:
            values = pa.array([features(t, lexicon) for t in texts_of(batch)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").cast(pa.float64()), "found": values})

    rows = labelled.mapInArrow(measure, "toxic double, found array<double>").toPandas()
    if not len(rows):
        return terms, np.zeros(9)
    return terms, fit_weights(np.stack(rows["found"].to_numpy()), rows["toxic"].to_numpy())


def toxicity_scores(docs: DataFrame, terms: list[str], weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores as an empty one.

    The text alone decides the score.  Repeated rows are kept.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = LexiconAutomaton(terms)
        for batch in batches:
            found = np.array([features(t, lexicon) for t in texts_of(batch)]).reshape(-1, len(weights) - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-(weights[0] + found @ weights[1:])))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
