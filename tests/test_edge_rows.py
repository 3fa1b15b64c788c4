"""Hand-built landed rows covering every rule edge, in default and strict mode.

All rows are made up for the test.  Arrival order is the row order.
"""

from __future__ import annotations

import datetime as dt

import pytest

from txnflow.operators import alerts, balances, quality, reports

COLUMNS = ("transaction_id user_id user_name account_number bank type amount currency "
           "event_timestamp channel description ingested_at raw_payload").split()

NAN = float("nan")

# (id, user, type, amount, bank, event time)
EDGE = [
    ("t1", "u1", "deposit", 500.00, "B1", None),
    ("t1", "u1", "deposit", 500.00, "B1", None),
    ("t2", "u1", "withdrawal", 120.25, "B1", None),
    ("t3", "u1", "transfer", 79.75, "B1", None),
    (None, "u1", "deposit", 10.00, "B1", None),
    ("t4", None, "loan", -5.00, "B1", None),
    ("t5", "u1", "deposit", None, "B1", None),
    ("t6", "u1", "deposit", NAN, "B1", None),
    ("t7", "u1", "deposit", 0.00, "B1", None),
    ("t8", "u1", "deposit", -5.00, "B1", None),
    ("t9", "u1", "Deposit", 10.00, "B1", None),
    ("t10", "u1", None, 10.00, "B1", None),
    ("", "u2", "deposit", 10.00, "B1", None),
    ("t8", "u1", "deposit", 5.00, "B1", None),
    ("t9", "u1", "Deposit", 10.00, "B1", None),
    ("t11", "u2", "deposit", 100000.00, "B1", None),
    ("t12", "u2", "deposit", 100000.01, "B1", None),
    ("t13", "u2", "withdrawal", 100000.00, "B1", None),
    ("t14", "u2", "withdrawal", 150000.00, "B1", None),
    ("t15", "u1", "deposit", 40.00, "B1", "zz"),
    ("t16", "u1", "deposit", 1.00, "B2", None),
    ("t2", "u1", "withdrawal", 999.00, "B1", None),
]


def edge_rows():
    base = dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, (tid, uid, typ, amount, bank, ev) in enumerate(EDGE):
        at = base + dt.timedelta(seconds=i)
        rows.append((tid, uid, f"name-{uid}", f"AC-{uid}", bank, typ, amount, "NGN",
                     ev if ev is not None else (base + dt.timedelta(seconds=i)).isoformat(),
                     "web", "test", at.isoformat(), f'{{"row": {i}}}'))
    return rows


@pytest.fixture(scope="module")
def landed(spark):
    schema = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in COLUMNS)
    return spark.createDataFrame(edge_rows(), schema)


def test_dead_letter_reasons(landed):
    got = sorted(((r.transaction_id, r.error_reason)
                  for r in quality.dlq_transactions(landed).collect()), key=repr)
    assert got == sorted([
        (None, "missing_transaction_id"), ("t4", "missing_user_id"), ("t5", "missing_amount"),
        ("t6", "missing_amount"), ("t7", "invalid_amount"), ("t8", "invalid_amount"),
        ("t9", "invalid_type"), ("t9", "invalid_type")], key=repr)


def test_clean_rows_first_copy_wins(landed):
    clean = {r.transaction_id: r for r in quality.transactions_clean(landed).collect()}
    assert sorted(clean) == sorted(["t1", "t2", "t3", "", "t11", "t12", "t13", "t14", "t15", "t16"])
    assert clean["t2"].amount == 120.25          # the later 999.00 copy is a duplicate
    assert clean["t15"].event_timestamp is None  # unreadable time stays clean
    assert "t8" not in clean                     # invalid first copy claims the id


def test_coded_and_documented_alerts(landed):
    clean = quality.transactions_clean(landed)
    coded = {r.transaction_id: r.fraud_reason for r in alerts.fraud_alerts(clean).collect()}
    assert coded == {"t2": "high_value_transaction", "t12": "large_withdrawal",
                     "t13": "high_value_transaction", "t14": "large_withdrawal"}
    documented = {r.transaction_id: r.fraud_reason
                  for r in alerts.large_amount_alerts(clean).collect()}
    assert documented == {"t12": "high_value_transaction", "t14": "large_withdrawal"}


def test_gold_balances(landed):
    gold = {(r.user_id, r.bank): r for r in
            balances.user_balances(quality.transactions_clean(landed)).collect()}
    u1 = gold[("u1", "B1")]
    assert (u1.balance, u1.total_deposits, u1.total_withdrawals, u1.transaction_count) == \
        (340.00, 540.00, 200.00, 4)
    assert gold[("u1", "B2")].balance == 1.00
    u2 = gold[("u2", "B1")]
    assert (round(u2.balance, 2), round(u2.total_deposits, 2), u2.total_withdrawals,
            u2.transaction_count) == (-49989.99, 200010.01, 250000.00, 5)


def test_reconciliation_default(landed):
    got = {r.outcome: r.rows for r in reports.row_reconciliation(landed).collect()}
    assert got == {"clean": 10, "quarantined": 8, "duplicate": 3, "unaccounted": 1}


def test_reconciliation_strict(landed):
    got = {r.outcome: r.rows for r in reports.row_reconciliation(landed, strict=True).collect()}
    assert got["unaccounted"] == 0
    assert sum(got.values()) == len(EDGE)
    strict = {r.transaction_id: r for r in quality.transactions_clean(landed, strict=True).collect()}
    assert strict["t8"].amount == 5.00           # the later valid correction survives
    assert "" not in strict and "t10" not in strict


def test_strict_reasons(landed):
    got = {r.transaction_id: r.error_reason
           for r in quality.dlq_transactions(landed, strict=True).collect()
           if r.transaction_id in ("", "t10")}
    assert got == {"": "missing_transaction_id", "t10": "invalid_type"}


def test_expectation_counts(landed):
    got = {r.rule: (r.checked, r.failed) for r in quality.expectation_counts(landed).collect()}
    # First arrivals: 17 ids plus the null group.
    assert {c for c, _ in got.values()} == {18}
    assert got["valid_transaction_id"][1] == 1
    assert got["valid_user_id"][1] == 1


def test_lost_corrections(landed):
    got = [(r.transaction_id, r.copies, r.valid_copies)
           for r in quality.lost_corrections(landed).collect()]
    assert got == [("t8", 2, 1)]


@pytest.mark.parametrize("column", ["currency", "channel", "description", "user_name"])
def test_copies_that_tie_differ_in_one_column(spark, column):
    """Of copies landed at one instant, however it is written, the smaller value wins and null comes last."""
    row = dict.fromkeys(COLUMNS, "x") | {"type": "deposit", "amount": 1.0, "ingested_at": "2026-03-01T10:00:00+00:00"}
    copies = [row | {column: None, "ingested_at": "2026-03-01T10:00:00Z"}, row | {column: "b", "ingested_at": "2026-03-01T11:00:00+01:00"},
              row | {column: "c"}]
    schema = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in COLUMNS)
    kept = quality.transactions_clean(spark.createDataFrame([tuple(c.values()) for c in copies], schema)).collect()
    assert [r[column] for r in kept] == ["b"]
