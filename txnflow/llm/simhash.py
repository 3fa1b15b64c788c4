"""Near-duplicate documents by SimHash fingerprints that differ in at most three bits.

Fingerprints that are close share a key made with the binary Golay code, so only rows with
an equal key are compared.  The code's words lie so that two 23-bit strings differing in at
most two bits always have a code word within four bits of both; listing those words (one or
six per string) gives keys that forgive two errors.

The 64 bits are cut into four parts of 16.  Three errors leave a part intact, and for one
such part the 23 bits after it hold at most two errors: were all three there, another intact
part would have none after it.  So a key is an intact part with a code word near the 23 bits
that follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnflow.llm.components import connected_components
from txnflow.llm.tables import stored, texts_of

MAX_BITS = 3
SHINGLE_WORDS = 3
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial: zero for code words."""
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, np.uint32(GOLAY << (bit - 11)), np.uint32(0))
    return rest


def near_error_patterns() -> np.ndarray:
    """For each syndrome, the patterns of up to four errors that cause it, padded with the first."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.uint32)
    by_syndrome: list[list[int]] = [[] for _ in range(2048)]
    for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist()):
        by_syndrome[syndrome].append(pattern)
    return np.array([(p * 6)[:6] if len(p) == 1 else p for p in by_syndrome], np.uint32)


def golay_keys(fingerprints: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of unsigned 64-bit fingerprints, and the index of the fingerprint of each."""
    keys, owners = [], []
    for part in range(4):
        turned = np.bitwise_or(fingerprints << np.uint64(16 * part), fingerprints >> np.uint64(-16 * part % 64)) \
            if part else fingerprints
        exact = turned >> np.uint64(48)
        after = (turned >> np.uint64(25) & np.uint64(0x7FFFFF)).astype(np.uint32)
        near = after[:, None] ^ patterns[syndromes(after)]
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :1]
        # A code word is known by its top 12 bits.
        found = np.uint64(part << 28) | exact[:, None] << np.uint64(12) | (near >> 11).astype(np.uint64)
        keys.append(found[new])
        owners.append(np.nonzero(new)[0])
    return np.concatenate(keys).astype(np.int64), np.concatenate(owners)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of the XXH64 values (seed 42) of the text's word shingles.

    ASCII letters are lower-cased.  A text with fewer words has one shingle; one without
    words has fingerprint zero.
    """
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=42), map(b" ".join, shingles)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the 64 bits are a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts_of(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the values within ``max_bits`` of each other, one fewer than each cluster has.

    Every value is compared only with those not yet reached, so a dense cluster of near
    copies shrinks at once and its pairs are never listed.
    """
    left = values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            close = np.bitwise_count(left ^ value) <= max_bits
            for other in left[close].tolist():
                yield int(value), other
            reached.extend(left[close])
            left = left[~close]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints at most ``max_bits`` (up to 3) apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("the keys find fingerprints that differ in at most 3 bits")

    def give_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = near_error_patterns()
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            keys, owners = golay_keys(values.view(np.uint64), patterns)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[owners])], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            close = np.bitwise_count((values[pairs] ^ values[pairs + 1]).view(np.uint64)) <= max_bits
            a, b = [values[pairs[close]]], [values[pairs[close] + 1]]
            for begin, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                if found := list(forest(values[begin : begin + size].view(np.uint64), max_bits)):
                    ends = np.array(found, np.uint64).view(np.int64)
                    a.append(ends[:, 0])
                    b.append(ends[:, 1])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy()
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])
            if last or held and held[-1][0][-1] != keys[0]:
                held.append((keys[:last], values[:last]))
                yield joined(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((keys[last:], values[last:]))
        if held:
            yield joined(*(np.concatenate(x) for x in zip(*held)))

    keyed = distinct.select("fingerprint").mapInArrow(give_keys, "key bigint, fingerprint bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint (hex) and the smallest ``doc_id`` linked to it.

    Two documents are linked when their fingerprints differ in at most ``max_bits`` bits,
    directly or over others.  Columns besides ``doc_id`` and ``text`` are ignored; a null text
    counts as empty.  Rows without an id link others, and get the group's id, or null where
    no member has one.  Repeated rows are kept.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    members = linked.join(distinct, "fingerprint")
    groups = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    moved = members.join(groups, "component").select("fingerprint", "group_id")
    firsts = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(firsts, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
