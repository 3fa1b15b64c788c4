import random
import re

import pytest

from tests.llm.rows import documents, prose, with_clashing_columns
from txnflow.llm import benchmarks


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    """Covered words and items found, by looking for every window at every word."""
    own, covered, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(13, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == item[i : i + size]:
                    covered.update(range(at, at + size))
                    found.add(str(name))
    return len(own), len(covered), sorted(found)


def few_words(pick, n):
    return " ".join(pick.choice(["a", "b", "Sun", "9", "é", "x-y"]) for _ in range(n))


@pytest.mark.parametrize("block_words", [200_000, 40])
def test_hits_equal_a_search_for_every_window(spark, block_words):
    pick = random.Random(2)
    items = [(i, few_words(pick, pick.choice([0, 1, 3, 5, 12, 13, 14, 40]))) for i in range(12)]
    items += [(90, items[-1][1]), (91, None), (92, "!?")]
    texts = [few_words(pick, pick.randint(0, 60)) for _ in range(60)] + [None, "", "..."]
    texts += [prose(i, 30) + " " + items[i % 12][1].upper() + ". " + prose(i, 400 * (i % 2)) for i in range(12)]
    docs = with_clashing_columns(documents(spark, texts), "hits", "items", "n_words")
    bench = spark.createDataFrame(items, "item_id int, text string")
    rows = benchmarks.with_benchmark_hits(docs, bench, block_words=block_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.hits.n_words, row.hits.n_hit, row.hits["items"]) == plain_hits(texts[row.doc_id], items)
        assert row.hits.contaminated == (row.hits.n_hit > 0 and 20 * row.hits.n_hit >= row.hits.n_words)


def test_contaminated_texts_lose_their_hits_or_go(spark):
    passage = prose(50, 13)
    texts = [f"Before, {prose(1, 5)}; {passage.title()}!  After", f"{prose(2, 900)} {passage}", prose(3, 20), None]
    docs, bench = documents(spark, texts), spark.createDataFrame([(1, passage)], "item_id int, text string")
    cut = {r.doc_id: r.text for r in benchmarks.cut_hits(benchmarks.with_benchmark_hits(docs, bench)).collect()}
    assert cut == {0: f"Before, {prose(1, 5)}; !  After", 1: texts[1], 2: texts[2], 3: None}
    kept = benchmarks.without_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3}


def test_long_passages_leave_texts_under_the_coverage_limit(spark):
    long, short = prose(50, 13), prose(51, 6)
    texts = [f"{prose(2, 900)} {long.upper()}. Then {short}", f"{long} {prose(3, 20)}", prose(4, 20), None, ""]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(1, long), (2, short)], "item_id int, text string")
    kept = benchmarks.without_benchmark_text(docs, bench)
    assert {r.doc_id: r.text for r in kept.collect()} == {0: f"{prose(2, 900)} . Then {short}", 2: texts[2], 3: None, 4: ""}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert benchmarks.with_benchmark_hits(documents(spark, []), none).count() == 0
    assert not benchmarks.with_benchmark_hits(documents(spark, ["a b"]), none).first().hits.contaminated
