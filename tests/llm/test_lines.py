import time
from collections import defaultdict

from tests.conftest import plan_text
from tests.llm.rows import documents, prose, with_clashing_columns
from txnflow.llm import lines
from txnflow.llm.tables import stored


def plainly_cleaned(rows, min_sites):
    """The texts of ``rows(text, site)``, in order of their ids."""
    sites, first = defaultdict(set), {}
    for n, (text, site) in enumerate(rows):
        for line in (text or "").split("\n"):
            sites[line.strip(" \t\r")].add(site)
            first.setdefault(line.strip(" \t\r"), n)

    def stays(n, line):
        line = line.strip(" \t\r")
        return not line or len(sites[line]) < min_sites or first[line] == n

    return [text if text is None else "\n".join(x for x in text.split("\n") if stays(n, x))
            for n, (text, _) in enumerate(rows)]


def test_lines_on_many_sites_go(spark):
    shared = {k: f"shared by {k} sites of all" for k in (2, 8, 9, 10, 11, 12, 40)}
    rows = [(None, "a"), ("", "a"), ("\n\n", None), (prose(1, 5000), "b")]
    for n in range(40):
        own = [prose(100 + n, 8), "Sign in", "", " \t"]
        rows.append(("\n".join([*own, *(f"{s}{' ' * (n % 3)}" for k, s in shared.items() if n < k)]), f"site{n}"))
    rows += [(shared[2], "site0")] * 30 + [(shared[12], None), (shared[40], "a")]
    texts, sites = zip(*rows)
    docs = documents(spark, list(texts), sources=list(sites))
    docs = stored(with_clashing_columns(docs, "line", "site", "common", "found", "found_id", "doc", "version", "first"), "documents")
    cleaned = lines.without_boilerplate(docs)
    assert cleaned.columns == docs.columns
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == plainly_cleaned(rows, lines.MIN_SITES)
    assert "Python" not in plan_text(cleaned) and "Arrow" not in plan_text(cleaned)


def test_a_text_copied_to_many_sites_stays_whole_once(spark):
    text = "\n".join(prose(n, 8) for n in range(20))
    docs = documents(spark, [text] * 15, list(range(15, 0, -1)), [f"s{i}" for i in range(15)])
    cleaned = {r.doc_id: r.text for r in lines.without_boilerplate(docs).collect()}
    assert cleaned == {1: text} | {n: "" for n in range(2, 16)}


def test_repeated_missing_ids_and_empty_table(spark):
    common = "the same line everywhere"
    for ids in ([None, None, *[5] * 10], [None] * 12):
        docs = documents(spark, [common + "\nshort"] * 12, ids, [f"s{i}" for i in range(12)])
        rows = lines.without_boilerplate(docs).collect()
        assert sorted(r.text for r in rows) == [""] * 11 + [common + "\nshort"]
        assert [r.doc_id for r in rows if r.text] == [ids[-1]]
    assert lines.cleaned_texts(documents(spark, [])).count() == 0


def test_time_grows_with_the_lines_of_a_text(spark):
    def seconds(n_lines):
        text = "\n".join(f"line {n} of a long text" for n in range(n_lines))
        docs = stored(documents(spark, [text] * 12, sources=[f"s{i}" for i in range(12)]), "documents")
        began = time.monotonic()
        assert [r.text for r in lines.without_boilerplate(docs).orderBy("doc_id").collect()] == [text] + [""] * 11
        return time.monotonic() - began

    seconds(100)
    assert seconds(40_000) < 8 * seconds(10_000)
