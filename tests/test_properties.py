"""Laws that hold on any landed rows, checked on generated odd inputs.

Rows are generated for the test: ids, users, amounts, types and times are drawn
from small pools full of edge values so that repeats, ties and invalid rows are
common.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txnflow.operators import balances, quality, reports

COLUMNS = ("transaction_id user_id user_name account_number bank type amount currency "
           "event_timestamp channel description ingested_at raw_payload").split()
SCHEMA = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in COLUMNS)
BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

ids = st.sampled_from([None, "", "t1", "t2", "t3", "T1", "t1 "])
users = st.sampled_from([None, "", "u1", "u2", "U1"])
types = st.sampled_from([None, "deposit", "withdrawal", "transfer", "Deposit", " deposit", "refund"])
amounts = st.sampled_from([None, float("nan"), 0.0, -5.0, 0.01, 10.0, 100000.0, 100000.01, 250.5])
event_times = st.sampled_from(["2026-03-01T10:00:00+00:00", "2026-03-01T10:00:01.5Z",
                               "2026-03-01T11:00:00+01:00", "zz", "", None, "2026-02-30T10:00:00Z"])
row = st.tuples(ids, users, types, amounts, event_times, st.integers(0, 5), st.integers(0, 3))


def _landed(spark, rows):
    out = []
    for tid, uid, typ, amount, ev, second, payload in rows:
        ingested = (BASE + dt.timedelta(seconds=second)).isoformat()
        out.append((tid, uid, "n", "ac", "B1", typ, amount, "NGN", ev, "web", "d",
                    ingested, f'{{"p": {payload}}}'))
    return spark.createDataFrame(out, SCHEMA), out


def _first_arrivals(out):
    """Brute force: per exact id (None is one group), the smallest (arrival, payload)."""
    best = {}
    for r in out:
        key = (r[11], r[12])
        if r[0] not in best or key < (best[r[0]][11], best[r[0]][12]):
            best[r[0]] = r
    return best


def _valid(r):
    tid, uid, typ, amount = r[0], r[1], r[5], r[6]
    return (tid is not None and uid is not None and amount is not None and not math.isnan(amount)
            and amount > 0 and typ in ("deposit", "withdrawal", "transfer"))


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_clean_matches_brute_force(spark, rows):
    landed, out = _landed(spark, rows)
    got = {r.transaction_id: (r.amount, r.type) for r in quality.transactions_clean(landed).collect()}
    # Ties in (arrival, payload) may keep either copy, so compare only unambiguous ids.
    firsts = _first_arrivals(out)
    for tid, r in firsts.items():
        tied = [x for x in out if x[0] == tid and (x[11], x[12]) == (r[11], r[12])]
        if len({(x[5], x[6] if x[6] is None or not math.isnan(x[6]) else "nan", x[1]) for x in tied}) > 1:
            continue
        if _valid(r):
            assert got.get(tid) == (r[6], r[5])
        else:
            assert tid not in got


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_reconciliation_and_scorecard_laws(spark, rows):
    landed, out = _landed(spark, rows)
    outcomes = {r.outcome: r.rows for r in reports.row_reconciliation(landed).collect()}
    assert set(outcomes) == {"quarantined", "duplicate", "clean", "unaccounted"}
    assert sum(outcomes.values()) == len(out)
    assert outcomes["clean"] == quality.transactions_clean(landed).count()
    strict = {r.outcome: r.rows for r in reports.row_reconciliation(landed, strict=True).collect()}
    assert strict["unaccounted"] == 0 and sum(strict.values()) == len(out)
    for r in reports.dq_daily_scorecard(landed).collect():
        assert r.bronze_rows == sum(r[2:])


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_gold_laws_and_replay(spark, rows):
    landed, out = _landed(spark, rows)
    clean = quality.transactions_clean(landed)
    gold = balances.user_balances(clean).collect()
    for g in gold:
        assert abs(g.balance - (g.total_deposits - g.total_withdrawals)) < 1e-6
    assert sum(g.transaction_count for g in gold) == clean.count()
    series = balances.running_balance_series(clean).collect()
    by_user = {r.user_id: r.balance for r in balances.user_balances_by_user(clean).collect()}
    last = {}
    for r in sorted(series, key=lambda r: (r.event_timestamp is not None,
                                           r.event_timestamp or dt.datetime.min, r.transaction_id)):
        last[r.user_id] = r.running_balance
    for user, bal in by_user.items():
        assert abs(last[user] - bal) < 1e-6
    # Delivering everything again, later, changes no clean row.
    later = [(*r[:11], (dt.datetime.fromisoformat(r[11]) + dt.timedelta(days=1)).isoformat(), r[12])
             for r in out]
    both = landed.unionByName(spark.createDataFrame(later, SCHEMA))
    cols = [c for c in clean.columns if c != "processed_at"]
    before = sorted(map(repr, clean.select(*cols).collect()))
    after = sorted(map(repr, quality.transactions_clean(both).select(*cols).collect()))
    assert before == after
