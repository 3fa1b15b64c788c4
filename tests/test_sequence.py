"""Bucketed window helpers against brute force, with buckets small enough to matter."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnflow.operators import alerts
from txnflow.operators.sequence import ordinal_in_group, prefix_total, trailing_count

from .conftest import plan_text

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = rnd.choice(["hot", "hot", "hot", "a", "b", ""])
        t = None if rnd.random() < 0.05 else BASE + dt.timedelta(
            microseconds=rnd.choice([0, 250_000, 500_000]) + rnd.randrange(0, 40) * 1_000_000)
        rows.append((f"id{i:04d}", user, t, float(rnd.choice([1, 2, 3]))))
    return rows


@pytest.fixture(scope="module", params=[1, 2, 3])
def frame(spark, request):
    rows = _rows(request.param)
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, ts timestamp, amount double")
    return rows, df


@pytest.mark.parametrize("horizon,bucket", [(2.0, 5), (2.0, 2), (6.0, 60)])
def test_trailing_count(frame, horizon, bucket):
    rows, df = frame
    got = {r.transaction_id: r.c for r in
           trailing_count(df, ["user_id"], "ts", horizon, "c", bucket).collect()}
    h = dt.timedelta(seconds=horizon)
    for tid, user, t, _ in rows:
        want = None if t is None else sum(
            1 for _, u2, t2, _ in rows if u2 == user and t2 is not None and t - h <= t2 <= t)
        assert got[tid] == want, tid


def test_trailing_count_rejects_narrow_buckets(frame):
    _, df = frame
    with pytest.raises(ValueError):
        trailing_count(df, ["user_id"], "ts", 10.0, "c", 5)


def test_prefix_total(frame):
    rows, df = frame
    value = F.col("amount").cast("decimal(20,2)")
    got = {r.transaction_id: r.run for r in
           prefix_total(df, ["user_id"], "ts", [F.col("transaction_id")], value, "run", 7).collect()}

    def key(r):
        return (r[2] is not None, r[2] or BASE, r[0])

    for user in {r[1] for r in rows}:
        total = Decimal(0)
        for tid, _, _, amount in sorted((r for r in rows if r[1] == user), key=key):
            total += Decimal(str(amount))
            assert got[tid] == total, tid


def test_ordinal_in_group(spark):
    rnd = random.Random(7)
    rows = [(i % 3, i, BASE + dt.timedelta(seconds=rnd.randrange(0, 50)), rnd.choice(["x", "y"]))
            for i in range(200)]
    df = spark.createDataFrame(rows, "p int, o long, ts timestamp, body string")
    got = {(r.p, r.o): (r.n, r.first.p, r.first.o) for r in
           ordinal_in_group(df, ["body"], "ts", ["p", "o"], "n", "first", 10).collect()}
    for body in ("x", "y"):
        ordered = sorted((r for r in rows if r[3] == body), key=lambda r: (r[2], r[0], r[1]))
        first = ordered[0]
        for k, r in enumerate(ordered, start=1):
            assert got[(r[0], r[1])] == (k, first[0], first[1])


def test_both_burst_rules_share_one_exchange(spark):
    clean = spark.range(1).selectExpr("'t' transaction_id", "'u' user_id", "1.0D amount", "'deposit' type", "now() event_timestamp")
    assert plan_text(alerts.fraud_rule_hits(clean), "simple").count("Exchange hashpartitioning") == 1
