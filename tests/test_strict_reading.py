"""Bodies that only look like JSON objects, times with stray text, and amounts beyond decimals."""

import math

import pytest

from txnflow.functions.times import parse_instant
from txnflow.operators import balances
from txnflow.sources import topic

BAD = ['{"transaction_id":"a"} trailing', '{"transaction_id":"a"}{"transaction_id":"b"}', '{"transaction_id":"a"}}',
       "{'transaction_id':'a'}", "", "null", "[1]", "NaN", "{oops", '{"transaction_id":"a"']


def test_only_whole_objects_are_readable(spark):
    bodies = [*BAD, ' {"transaction_id":"a", "amount": 1.5, "extra": {"x": [1]}} \n', "{}"]
    df = spark.createDataFrame([(0, i, b.encode()) for i, b in enumerate(bodies)],
                               "msg_partition int, msg_offset long, value binary")
    rows = topic.wire_decode(df).orderBy("msg_offset").collect()
    assert [r.corrupt for r in rows] == [True] * len(BAD) + [False, False]
    assert (rows[-2].transaction_id, rows[-2].amount) == ("a", 1.5)
    problems = {r.msg_offset: r.problem for r in topic.malformed_messages(df).collect()}
    assert problems == {i: "not_object" if b in ("null", "[1]", "NaN") else "not_json" for i, b in enumerate(BAD)}


def test_time_with_a_final_newline_is_unreadable(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:00Z",), ("2026-03-01T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_instant(df.t)).collect()] == [False, True]


@pytest.mark.parametrize("amount", [1e19, math.inf])
def test_huge_amounts_stop_no_total(spark, amount):
    rows = [("a", "u", 5.25, "deposit"), ("b", "u", amount, "deposit"), ("c", "v", 1.5, "withdrawal")]
    clean = spark.createDataFrame(rows, "transaction_id string, user_id string, amount double, type string").selectExpr(
        "*", "timestamp'2026-03-01 10:00:00' as event_timestamp")
    totals = {r.user_id: r.balance for r in balances.user_balances(clean, ["user_id"]).collect()}
    assert totals == {"u": amount + 5.25, "v": -1.5}
    last = {r.transaction_id: r.running_balance for r in balances.running_balance_series(clean).collect()}
    assert last == {"a": 5.25, "b": amount + 5.25, "c": -1.5}
