"""The event contract on the topic, against Python's JSON reader."""

from __future__ import annotations

import json
import os

import pytest

from txnflow.plans import jobs
from txnflow.schemas import EVENT_FIELDS
from txnflow.session import configure, new_work_dir
from txnflow.sources.contract import EVENT_CONTRACT, contract_breaches, enforce_contract

from .conftest import assert_same_rows, data_dir


def plain_breaches(body):
    try:
        event = json.loads(bytes(body).decode("utf-8"))
    except (TypeError, ValueError):
        event = None
    if not isinstance(event, dict):
        return [(None, "unreadable")]
    found = []
    for field in EVENT_FIELDS:
        fits = type(event.get(field)) in ((int, float) if field == "amount" else (str,))
        if not fits:
            found.append((field, "wrong_type" if field in event else "missing"))
    return found


def expected(messages):
    return [(m.msg_partition, m.msg_offset, *breach) for m in messages for breach in plain_breaches(m.value)]


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_stored_messages(spark, root):
    folder = os.path.join(data_dir(), root)
    rows = jobs.message_contract_enforcement(spark, folder).collect()
    assert_same_rows(rows, expected(jobs.messages(spark, folder).collect()))


def test_kinds_of_values(spark):
    configure(spark)
    # Made-up events, each with one odd value.
    whole = {f: 5 if f == "amount" else "NaN" for f in EVENT_FIELDS}
    bodies = [json.dumps(whole | change) for change in (
        {}, {"amount": float("nan")}, {"amount": "NaN"}, {"amount": "5"}, {"amount": None}, {"amount": -1.5e300},
        {"amount": True}, {"bank": float("nan")}, {"bank": None}, {"bank": 7}, {"bank": {"bank": "x"}}, {"bank": ""},
        {"more": [1]})]
    bodies += [json.dumps(whole)[:-1] + end for end in (', "bank": 1}', ', "b\\u0061nk": 1, "bank": "x"}', "", '}, "a": 1')]
    bodies += ["{}", "[]", "null", "", '{"Bank": "x"}']
    rows = [(0, n, body.encode()) for n, body in enumerate(bodies)] + [(1, 0, None), (1, 1, b'{"bank": "\xff"}')]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value binary")
    folder = new_work_dir(spark, "contract")
    quarantined = enforce_contract(messages, folder)
    assert_same_rows(contract_breaches(quarantined).collect(), expected(messages.collect()))
    accepted = spark.read.parquet(f"{folder}/accepted")
    assert accepted.count() + quarantined.count() == len(rows)
    assert dict(accepted.dtypes)["amount"] == "double"
    assert accepted.where("isnan(amount)").count() == 1 and accepted.where("bank is null").count() == 0
    sent = {(r.msg_partition, r.msg_offset): r.value for r in messages.collect()}
    assert all(r.value == sent[r.msg_partition, r.msg_offset] for r in quarantined.collect())
    with pytest.raises(ValueError):
        enforce_contract(messages, folder, contract=EVENT_CONTRACT | {"amount": "string"})
