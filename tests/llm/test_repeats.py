import hashlib
import random

import numpy as np

from tests.llm.rows import documents, prose, with_clashing_columns
from txnflow.llm import repeats


def plainly_cleaned(texts):
    """Removed bytes, spans and what is left, with every window looked up among earlier ones."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return out


def test_first_windows_equal_a_lookup():
    pick = random.Random(2)
    base = bytes(pick.choice(b"ab") for _ in range(260))
    texts = {base[i : i + pick.randint(100, 180)] for i in pick.sample(range(80), 40)} | {b"a" * 150, b"ab" * 70}
    texts = sorted(t for t in texts if len(t) >= 100)
    starts = np.array(pick.sample(range(0, 100_000, 200), len(texts)))
    first = {}
    places = [(t[i : i + 100], s + i) for t, s in zip(texts, starts.tolist()) for i in range(len(t) - 99)]
    for window, place in places:
        first[window] = min(place, first.get(window, place))
    assert repeats.first_windows(texts, starts).tolist() == [first[w] for w, _ in places]


def passages_of_shared_anchors():
    """Passages, starts, anchor places and anchors of made-up texts that differ here and there from a few others."""
    pick, texts = random.Random(6), []
    bases = [bytes(pick.choices(b"abcd", k=400)) for _ in range(5)]
    for _ in range(150):
        text = bytearray(pick.choice(bases)[pick.randint(0, 90) :])
        for at in pick.sample(range(len(text)), pick.randint(0, 4)):
            text[at] = pick.choice(b"abcd")
        texts.append(bytes(text[: pick.randint(0, 400)]))
    data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    anchors, starts, sizes, recurs, places = repeats.passages(np.frombuffer(data, np.uint8), True, True, ends)
    distinct = {}
    for anchor, start, size, place in zip(*(c[~recurs].tolist() for c in (anchors, starts, sizes, places))):
        distinct.setdefault((anchor, data[start : start + size + 99]), (start, place))
    rows = sorted((anchor, start, text, place) for (anchor, text), (start, place) in distinct.items())
    anchors, starts, texts, places = zip(*rows)
    return list(texts), np.array(starts), np.array(places), np.array(anchors)


def test_windows_aligned_at_their_anchor_equal_a_lookup():
    texts, starts, places, anchors = passages_of_shared_anchors()
    assert len(set(anchors.tolist())) < len(anchors) / 2
    first = {}
    windows = [(t[i : i + 100], s + i) for t, s in zip(texts, starts.tolist()) for i in range(len(t) - 99)]
    for window, place in windows:
        first[window] = min(place, first.get(window, place))
    found = repeats.aligned_first_windows(texts, starts, places, anchors)
    assert found.tolist() == [first[w] for w, _ in windows]


def test_texts_hashed_together_give_the_passages_of_each():
    pick = random.Random(8)
    texts = [bytes(pick.choices(b"ab", k=pick.choice([0, 1, 99, 100, 101, 300]))) for _ in range(60)] + [b"x" * 450, b"x" * 450]
    ends = np.cumsum([len(t) for t in texts])
    together = repeats.passages(np.frombuffer(b"".join(texts), np.uint8), True, True, ends)
    apart = [repeats.passages(np.frombuffer(t, np.uint8), True, True) for t in texts]
    for i, column in enumerate(together):
        shift = ends - [len(t) for t in texts] if i == 1 else np.zeros(len(texts), int)
        assert column.tolist() == [v for found, s in zip(apart, shift.tolist()) for v in (found[i] + s if s else found[i]).tolist()]


def test_passages_that_repeat_a_window_are_found():
    pick = random.Random(4)
    n_found = 0
    for _ in range(300):
        unit = bytes(pick.choices(range(97, 123), k=pick.randint(1, 90)))
        around = [bytes(pick.choices(range(97, 123), k=pick.choice([0, 3, 40, 200]))) for _ in range(2)]
        text = around[0] + (unit * 200)[: pick.randint(100, 260)] + around[1]
        _, *found = repeats.passages(np.frombuffer(text, np.uint8), with_recurring=True)
        for start, size, recurs in zip(*(f.tolist() for f in found)):
            repeated = len({text[i : i + 100] for i in range(start, start + size)}) < size
            assert recurs or not repeated
            n_found += repeated
    assert n_found > 100


def test_repeats_equal_a_lookup_of_every_window(spark):
    pick = random.Random(3)
    base = prose(1, 900)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, "é" * 300, base, base, base[:3000] + "?" + base[3000:]]
    for i in range(60):
        at = pick.randint(0, len(base) - 400)
        texts.append(prose(i, pick.randint(0, 60)) + base[at : at + pick.choice([80, 99, 100, 101, 130, 400])] + prose(-i, 20))
    texts += ["q" * 150, prose(7, 40)[:50] * 3, *[prose(8, 40)[:31] * 5] * 3, prose(9, 40) + prose(10, 40)[:40] * 5 + prose(11, 40)]
    pick.shuffle(texts)
    docs = with_clashing_columns(documents(spark, texts), "file", "start", "kept", "anchors").repartition(5)
    rows = repeats.without_repeats(docs, with_text=True, block_bytes=5_000).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == plainly_cleaned(texts)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)


def test_repeated_ids_and_empty_table(spark):
    text = prose(5, 50)
    rows = repeats.without_repeats(documents(spark, [text, text, text], [4, None, 4])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (4, len(text)), (4, len(text))]
    assert repeats.without_repeats(documents(spark, [])).count() == 0


def test_thousands_of_blocks_in_one_task(spark):
    shared = prose(1, 30)
    texts = [prose(i, 3) + (shared if i % 100 == 7 else "") for i in range(2_200)]
    rows = repeats.without_repeats(documents(spark, texts).coalesce(1), block_bytes=1).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans) for r in rows] == [found[:3] for found in plainly_cleaned(texts)]


def test_a_text_longer_than_a_block(spark):
    passage, filling = prose(1, 40), random.Random(1).randbytes(4_500_000).hex()
    texts = [passage, filling + passage, "short", passage[:150]]
    rows = repeats.without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed) for r in rows] == [(len(t), n) for t, n in zip(texts, [0, len(passage), 0, 150])]
