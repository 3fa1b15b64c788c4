"""Small document tables made up for the tests."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b + c for a in ("ta", "ke", "mo", "sil") for b in ("ran", "vi", "dor", "po") for c in ("n", "sk", "ta", "lm")]


def prose(seed, n_words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n_words))


def documents(spark, texts, ids=None, sources=None):
    ids = ids or range(len(texts))
    sources = sources or ["site"] * len(texts)
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(docs, *names):
    """Further columns that are named as an operator's own results."""
    return docs.select("*", *(F.lit("x").alias(n) for n in names))
