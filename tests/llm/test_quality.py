from collections import Counter
import random
import re

import numpy as np

from tests.llm.rows import documents, prose, with_clashing_columns
from txnflow.llm import quality
from txnflow.llm.boosting import fit


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)]


def test_counts_and_base_rules(spark):
    pick = random.Random(1)
    texts = [None, "", " \n ", "one", "a b c a b c", "a b c\n\na b c\n \na b c ", prose(1, 60), (prose(2, 20) + "\n") * 5,
             "é\x85ü\xa0x\x1cy z", prose(3, 50), prose(3, 49), prose(4, 20_000)]
    texts += ["".join(pick.choice("ab# \n|é") for _ in range(200)) for _ in range(20)]
    docs = with_clashing_columns(documents(spark, texts), "kept", "n_words")
    rows = quality.quality_verdicts(docs, None).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_counts(texts[row.doc_id])
        assert [row[c] for c in quality.COUNTS] == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0]) == (not row.kept)


def test_trees_learn_and_obey_directions():
    draw = np.random.default_rng(3)
    rows = draw.random((4000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + draw.normal(0, 0.1, 4000) > 0.6).astype(float)
    trees = fit(rows[:3000], labels[:3000], np.array([1, 0, -1]))
    assert ((trees.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    for feature, direction in ((0, 1), (2, -1)):
        line = np.repeat(draw.random((50, 3)), 40, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        steps = np.diff(trees.probability(line).reshape(50, 40), axis=1) * direction
        assert steps.min() >= -1e-12


def test_junk_is_told_from_prose(spark):
    texts = [prose(i, 80) if i % 2 else " ".join(w + "$$$" for w in prose(i, 80).split()) for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    trees = quality.learn_quality(docs, labels)
    kept = quality.good_documents(docs, trees)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1, 200, 2))


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.learn_quality(documents(spark, ["a"]), labels) is None
    assert quality.good_documents(documents(spark, []), None).count() == 0
