"""Quality rules: boosted trees over document statistics, learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnflow.llm.boosting import Trees, fit
from txnflow.llm.tables import texts_of

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Most labelled documents that the trees are fitted on.
SAMPLE_ROWS = 20_000
#: A document is rejected where the trees give it a lower chance of being good.
MIN_CHANCE = 0.5

#: Statistics that the trees see, and whether the score may only rise (1) or fall (-1) with them.
FEATURES = {
    "words": 0, "mean_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "distinct_share": 0, "upper_share": -1, "digit_share": 0, "shouts_per_word": -1, "bars_per_word": -1,
    "stops_per_word": 0, "words_per_line": 0, "other_signs_per_word": 0,
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words that lie in a three-word window found twice or more, and the number of distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(ids) < 4:
        return 0, len(numbers)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # three word numbers would not fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    often = times[which] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift : shift + len(often)] |= often
    return int(covered.sum()), len(numbers)


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts of :data:`COUNTS` and the values of :data:`FEATURES` for one text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat, n_distinct = repeated_words(words)
    per_word, per_char = 1 / max(n_words, 1), 1 / max(word_chars, 1)
    count = lambda low, high: len(data) - len(data.translate(None, bytes(range(low, high + 1))))
    signs = count(0x21, 0x2F) + count(0x3A, 0x40) + count(0x5B, 0x60) + count(0x7B, 0x7E)
    values = [
        n_words, word_chars * per_word, n_symbols * per_word, n_dup_lines / max(len(lines), 1), n_repeat * per_word,
        n_distinct * per_word, count(0x41, 0x5A) * per_char, count(0x30, 0x39) * per_char, text.count("!") * per_word,
        text.count("|") * per_word, text.count(".") * per_word, n_words / max(len(lines), 1), signs * per_word]
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat], values


def fails_base_rules(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or over half of it within repeated three-word windows."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > 50 * n_words


def learn_quality(docs: DataFrame, labels: DataFrame) -> Trees | None:
    """Fit the trees on up to :data:`SAMPLE_ROWS` labelled documents, chosen by a hash of their id.

    Null texts and labels are left out.  None if either label is missing among them.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_ROWS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(t)[1] for t in texts_of(batch)]
            yield pa.RecordBatch.from_pydict({
                "quality": batch.column("quality").cast(pa.float64()), "stats": pa.array(values, pa.list_(pa.float64()))})

    rows = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(measure, "quality double, stats array<double>").toPandas())
    if rows["quality"].nunique() < 2:
        return None
    values = np.stack(rows["stats"].to_numpy())
    order = np.lexsort(values.T)  # rows arrive in any order
    return fit(values[order], rows["quality"].to_numpy()[order], np.array(list(FEATURES.values())))


def assess(texts: list[str], trees: Trees | None) -> dict[str, np.ndarray]:
    """Counts, chance of being good, and the verdicts for a batch of texts."""
    found = [statistics(t) for t in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    values = np.array([v for _, v in found]).reshape(-1, len(FEATURES))
    chance = trees.probability(values) if trees else np.ones(len(texts))
    failed = np.array([fails_base_rules(c[0], c[4]) for c in counts.tolist()], bool)
    return dict(zip(COUNTS, counts.T)) | {
        "base_failed": failed, "chance_good": chance, "kept": ~failed & (chance >= MIN_CHANCE)}


def quality_verdicts(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``chance_good`` and ``kept``.

    Null and empty texts have no words and fail.  Columns besides ``doc_id`` and ``text`` are
    ignored; repeated rows are kept.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | assess(texts_of(batch), trees))

    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id bigint, {counts}, base_failed boolean, chance_good double, kept boolean")


def good_documents(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """The documents that are kept, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(assess(texts_of(batch), trees)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
