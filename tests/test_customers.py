"""Customers linked over user ids and accounts, against a plain union of sets."""

from __future__ import annotations

import os
import random

import pytest

from txnflow.operators.customers import consolidated_balances, linked
from txnflow.plans import jobs

from .conftest import assert_same_rows, data_dir


def groups(rows):
    """Rows ``(marks, value)`` gathered by shared marks, directly or over others."""
    found = []
    for marks, value in rows:
        marks, values = set(marks), [value]
        apart = []
        for other, theirs in found:
            if other & marks:
                marks |= other
                values += theirs
            else:
                apart.append((other, theirs))
        found = [*apart, (marks, values)]
    return found


def expected(rows):
    marked = []
    for r in rows:
        user = (r.user_id or "").strip(" ")
        user = "".join(c.lower() if "A" <= c <= "Z" else c for c in user)
        marks = [("user", user)] if user else []
        if r.bank and r.account_number:
            marks.append(("account", r.bank, r.account_number))
        marked.append((marks, r))
    for marks, members in groups(marked):
        users = {m[1] for m in marks if m[0] == "user"}
        money_in = sum(r.amount for r in members if r.type == "deposit")
        money_out = sum(r.amount for r in members if r.type != "deposit")
        times = [r.event_timestamp for r in members if r.event_timestamp]
        yield (min(r.transaction_id for r in members), min(users, default=None), len(users), len(marks) - len(users),
               money_in - money_out, money_in, money_out, len(members), max(times, default=None))


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_stored_tables(spark, root):
    folder = os.path.join(data_dir(), root)
    assert_same_rows(jobs.consolidated_balances(spark, folder).collect(), expected(jobs.clean(spark, folder).collect()))


def test_rows_without_marks_and_long_chains(spark):
    schema = ("transaction_id string, user_id string, bank string, account_number string, type string, "
              "amount double, event_timestamp timestamp")
    rows = [("t1", " ", "b", "", "deposit", 1.0, None), ("t2", "", None, "7", "transfer", 2.0, None),
            ("t3", "ANNA ", "b", "12", "deposit", 3.0, None), ("t4", "anna", "b1", "2", "deposit", 4.0, None),
            ("t5", "", "b", "12", "withdrawal", 1.5, None)]
    links = [(f"c{n:02}{k}", f"u{(n + k) * 7919 % 100:03}", "b", f"n{n}", "deposit", 1.0, None)
             for n in range(40) for k in (0, 1)]
    random.Random(1).shuffle(links)
    clean = spark.createDataFrame(rows + links, schema)
    assert_same_rows(consolidated_balances(clean).collect(), expected(clean.collect()))
    assert consolidated_balances(clean.limit(0)).count() == 0


def test_random_links(spark):
    pick = random.Random(2)
    edges = [(f"n{pick.randrange(150):03}", f"n{pick.randrange(150):03}") for _ in range(90)]
    roots = {r.node: r.root for r in linked(spark.createDataFrame(edges, "a string, b string")).collect()}
    for nodes, _ in groups([(edge, None) for edge in edges]):
        assert {roots.get(n, n) for n in nodes} == {min(nodes)}
