"""Finding and removing benchmark passages that leaked into a corpus.

A suffix automaton of the benchmark items reads each document word by word and knows, at
every word, the longest run of words up to there that some item holds.  A run of
``WINDOW`` words (or a whole shorter item) is a hit.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnflow.llm.tables import stored, texts_of

WINDOW = 13
#: Items are searched for in blocks of this many words, which bounds what is broadcast.
BLOCK_WORDS = 200_000

#: Words are runs of digits, letters and non-ASCII characters, ASCII letters in lower case.
TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = ("struct<n_words:bigint,n_hit:bigint,contaminated:boolean,"
        "spans:array<struct<start:int,stop:int>>,items:array<string>,cut:string>")


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TO_WORDS).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences; no match runs from one item into another."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by the state of each full window, and (length, item) by that of a whole shorter item.
        self.holders: dict[int, set[str]] = defaultdict(set)
        self.shorter: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for name, words in items:
            state = 0
            for count, word in enumerate(words, 1):
                state = self.next[state][word]
                if count >= window:
                    self.holders[self._of_window(state)].add(name)
            if len(words) < window:
                self.shorter[state].append((len(words), name))

    def _add(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the strings of ``target`` that go on from ``state``, made if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _of_window(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Word spans covered by hits, apart and in order, and the items that they come from."""
        edges, link, length, window = self.next, self.link, self.length, self.window
        spans: list[list[int]] = []
        found: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            target = edges[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = edges[state].get(word)
            if target is None:
                continue
            state = target
            matched += 1
            run = 0
            if matched >= window:
                run = window
                found |= self.holders[self._of_window(state)]
            if self.shorter:
                above = state
                while above > 0:
                    for size, name in self.shorter.get(above, ()):
                        if size <= matched:
                            run = max(run, size)
                            found.add(name)
                    above = link[above]
            if run:
                start = at - run
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
        return spans, found


_automata: dict[tuple, ItemAutomaton] = {}


def automaton(items: list[tuple[str, str]], window: int) -> ItemAutomaton:
    """The automaton of a block of items; a worker process keeps the last one that it built."""
    key = window, hashlib.sha256(repr(items).encode("utf-8", "replace")).digest()
    if key not in _automata:
        _automata.clear()
        _automata[key] = ItemAutomaton([(name, words_of(text)) for name, text in items], window)
    return _automata[key]


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").dropna().toLocalIterator():
        n_words = len(words_of(row.text))
        if block and size + n_words > block_words:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += n_words
    yield block


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def cut_words(text: str, spans: list[list[int]]) -> str:
    """The text without the given word spans and what stands between their words."""
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for start, stop in spans:
        out.append(text[at : places[start][0]])
        at = places[stop - 1][1]
    return "".join(out) + text[at:]


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        block_words: int = BLOCK_WORDS, longest: int | None = None) -> DataFrame:
    """The documents with a column ``hits``: ``n_words, n_hit, contaminated, spans, items, cut``.

    ``spans`` are places in words (end exclusive), ``items`` the sorted ids of the items found.
    A document is contaminated when its hits cover at least a twentieth of its words.  Null
    texts have no words; items without an id or text are skipped.  With ``longest``, ``cut`` is
    the text without hits of more words than that, where there are any.  Other columns stay as they
    are, but for one named ``hits``, which is replaced; repeated rows are kept.
    """
    base = docs.drop("hits")
    names = base.columns
    rows = base.withColumn("hits", F.lit(None).cast(HITS))
    schema = rows.schema
    for k, block in enumerate(item_blocks(benchmark, block_words)):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            found_by = automaton(items.value, window)
            for batch in batches:
                out = []
                for text, old in zip(texts_of(batch), batch.column("hits").to_pylist()):
                    words = words_of(text)
                    spans, found = found_by.scan(words)
                    if old:
                        spans = merged(spans + [[s["start"], s["stop"]] for s in old["spans"]])
                        found = found.union(old["items"])
                    n_hit = sum(stop - start for start, stop in spans)
                    long = [] if longest is None else [s for s in spans if s[1] - s[0] > longest]
                    out.append({"n_words": len(words), "n_hit": n_hit,
                                "contaminated": n_hit > 0 and 20 * n_hit >= len(words),
                                "spans": [{"start": a, "stop": b} for a, b in spans], "items": sorted(found),
                                "cut": cut_words(text, long) if long else None})
                hits = pa.array(out, batch.schema.field("hits").type)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), hits], [*names, "hits"])

        rows = (stored(rows, "benchmark-hits") if k else rows).mapInArrow(scan, schema)
    return rows


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return with_benchmark_hits(docs, benchmark).where("not hits.contaminated").drop("hits")


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, longest: int = WINDOW - 1) -> DataFrame:
    """The documents without those that are contaminated, and without long benchmark passages.

    Documents over the coverage limit are left out whole.  In the others, hits of more than
    ``longest`` words are cut from the text; shorter ones, which only items of few words have,
    stay.  Documents without such hits are unchanged.
    """
    rest = with_benchmark_hits(docs, benchmark, longest=longest).where("not hits.contaminated")
    return rest.withColumn("text", F.coalesce("hits.cut", "text")).drop("hits")


def cut_hits(docs_with_hits: DataFrame) -> DataFrame:
    """The documents with the hits of contaminated ones cut from their texts, instead of leaving them out."""
    names = [c for c in docs_with_hits.columns if c != "hits"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(text, [[s["start"], s["stop"]] for s in hits["spans"]]) if hits["contaminated"] else text
                     for text, hits in zip(*(batch.column(c).to_pylist() for c in ("text", "hits")))]
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs_with_hits.mapInArrow(cut, docs_with_hits.drop("hits").schema)
