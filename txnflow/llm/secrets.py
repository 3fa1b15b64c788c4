"""Finding credentials in texts: known forms, and strings too random to be identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnflow.llm.tables import texts_of

#: Known forms; those with a group need six characters in it.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Documents from which the character models are learnt.
SAMPLE_DOCS = 5_000
#: Least log-likelihood ratio (natural logarithm) of a random string to an identifier.
MIN_RATIO = 2.0

SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
CODES = np.zeros(128, np.int64)
CODES[[ord(c) for c in SIGNS]] = range(len(SIGNS))

Span = tuple[int, int, int]  # start, kind, end


def known_spans(text: str) -> list[Span]:
    lowered = text.lower()
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] \
        if any(k in lowered for k in KEYWORDS) else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def codes(string: str) -> np.ndarray:
    return CODES[np.frombuffer(string.encode("ascii"), np.uint8)]


def character_model(strings: Iterable[str]) -> np.ndarray:
    """Log-probability of each sign after another; with no strings, of evenly random ones."""
    counts = np.ones((len(SIGNS), len(SIGNS)))
    for string in strings:
        signs = codes(string)
        np.add.at(counts, (signs[:-1], signs[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def learn_ratio(samples: Iterable[tuple[str, bool]]) -> np.ndarray:
    """Log-likelihood ratios of sign pairs from strings labelled True (secret) or False (identifier)."""
    samples = list(samples)
    return character_model(s for s, secret in samples if secret) - character_model(s for s, secret in samples if not secret)


def random_spans(text: str, known: list[Span], ratio: np.ndarray) -> list[Span]:
    """Long strings outside known spans that are likelier random than identifiers."""
    found = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if all(end <= s or e <= start for s, _, e in known):
            signs = codes(match[0])
            if ratio[signs[:-1], signs[1:]].sum() >= MIN_RATIO:
                found.append((start, 3, end))
    return found


def learn_from_documents(docs: DataFrame) -> np.ndarray:
    """Ratios from :data:`SAMPLE_DOCS` documents, chosen by a hash of their id.

    Long strings within known forms are the secrets, all others the identifiers.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts_of(batch):
                known = known_spans(text)
                rows += {(m[0], any(s < m.end() and m.start() < e for s, _, e in known)) for m in CANDIDATE.finditer(text)}
            strings, secret = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_pydict({"string": pa.array(strings, pa.string()), "secret": pa.array(secret, pa.bool_())})

    chosen = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
    rows = texts.mapInArrow(label, "string string, secret boolean").distinct().toPandas()
    return learn_ratio(zip(rows["string"], rows["secret"]))


def secret_spans(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and the ``spans`` of its secrets: arrays of ``start``, ``kind`` and ``stop``.

    Places are in code points, the end exclusive, in order of start and then of
    :data:`KINDS`.  Null and empty texts have none.  Columns besides ``doc_id`` and ``text``
    are ignored; repeated rows are kept.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts_of(batch):
                known = known_spans(text)
                spans = sorted(known + random_spans(text, known, ratio))
                rows.append([{"start": s, "kind": KINDS[k], "stop": e} for s, k, e in spans])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(rows, kind)})

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, spans array<struct<start:int,kind:string,stop:int>>")
