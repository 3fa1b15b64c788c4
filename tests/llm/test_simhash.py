import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.rows import documents, prose, with_clashing_columns
from txnflow.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    values = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups_by_comparing_all(marked):
    """Smallest id reachable from each id, by comparing every pair of fingerprints."""
    group = {i: i for i, _ in marked}
    changed = True
    while changed:
        changed = False
        for i, a in marked:
            for j, b in marked:
                if (a ^ b).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", " \n", "One", "one Two", "É É É é", prose(1, 40), "a\x85b c\xa0d e\x1cf"):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_close_fingerprints_share_a_key():
    pick = random.Random(5)
    patterns = simhash.near_error_patterns()
    for _ in range(1500):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), 3):
            b ^= 1 << bit
        keys, owners = simhash.golay_keys(np.array([a, b], np.uint64), patterns)
        assert set(keys[owners == 0]) & set(keys[owners == 1])


@pytest.mark.parametrize("bits", [0, 2, 3])
def test_links_connect_what_comparing_all_pairs_connects(spark, bits):
    pick = random.Random(bits)
    values = {0, 2**64 - 1}
    for _ in range(6):
        near = pick.getrandbits(64)
        for _ in range(40):  # a chain of near copies, with far ends
            for bit in pick.sample(range(64), pick.randint(1, 4)):
                near ^= 1 << bit
            values.add(near)
    marked = [(v - 2**64 if v >= 2**63 else v, v) for v in values]
    distinct = spark.createDataFrame([(s,) for s, _ in marked], "fingerprint bigint").repartition(5)
    found = {v: v for v, _ in marked}

    def root(v):
        while found[v] != v:
            v = found[v]
        return v

    for a, b in simhash.links(distinct, bits).collect():
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= bits
        found[root(a)] = root(b)
    for s, v in marked:
        for t, w in marked:
            if (v ^ w).bit_count() <= bits:
                assert root(s) == root(t)


def test_groups_of_documents(spark):
    base = prose(3, 300)
    texts = [base, base, base.replace("tarann", "tarans", 1), base.upper(), None, "", "  ", prose(4, 300), "one", "one",
             " ".join(prose(5, 9000).split())]
    texts += [base + f" {prose(i, 1)}" for i in range(20)]
    ids = [30 - i for i in range(len(texts))]
    docs = with_clashing_columns(documents(spark, texts, ids), "fingerprint", "component_id", "component")
    rows = simhash.near_duplicates(docs).collect()
    expected = groups_by_comparing_all([(i, plain_fingerprint(t)) for i, t in zip(ids, texts)])
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == {i: plain_fingerprint(t) for i, t in zip(ids, texts)}


def test_empty_table_repeated_and_missing_ids(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    text = prose(8, 50)
    rows = simhash.near_duplicates(documents(spark, [text, text, text, prose(9, 50)], [None, 7, 7, None])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]
