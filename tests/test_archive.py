"""Reading, auditing and writing the reject archive.

Archive objects here are made up for the test, including broken bodies.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from txnflow.operators import ingest
from txnflow.sources import archive

from .conftest import data_dir, plan_text

OBJECTS = [
    ("dlq/2026/03/01/t1_100000.json",
     '{"raw_event": {"transaction_id": "t1", "user_id": "u1", "type": "deposit", "amount": 0}, '
     '"error_reason": "missing_amount", "failed_at": "2026-03-01T10:00:00.5+00:00"}'),
    ("dlq/2026/03/02/t1_100000.json",
     '{"raw_event": {"transaction_id": "t1", "user_id": "u1", "type": "deposit", "amount": 5}, '
     '"error_reason": "missing_amount", "failed_at": "2026-03-02T10:00:00+00:00"}'),
    ("dlq/2026/03/03/unknown_000001.json",
     '{"raw_event": [1], "error_reason": "missing_transaction_id", "failed_at": "zz"}'),
    ("odd-key.json", "{oops"),
]


def _objects(spark):
    return spark.createDataFrame(
        [(k, b, dt.datetime(2026, 3, 4), len(b)) for k, b in OBJECTS],
        "object_key string, body string, last_modified timestamp, size_bytes long")


def test_read_typed_columns(spark):
    rows = {r.object_key: r for r in archive.reject_archive_read(_objects(spark)).collect()}
    a = rows["dlq/2026/03/01/t1_100000.json"]
    assert (a.key_day, a.error_reason, a.transaction_id, a.amount) == \
        (dt.date(2026, 3, 1), "missing_amount", "t1", 0.0)
    assert a.failed_at == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    c = rows["dlq/2026/03/03/unknown_000001.json"]
    assert c.transaction_id is None and c.failed_at is None and c.error_reason == "missing_transaction_id"
    d = rows["odd-key.json"]
    assert d.key_day is None and d.error_reason is None


def test_read_day_range(spark):
    rows = archive.reject_archive_read(_objects(spark), "2026-03-02", "2026-03-03").collect()
    assert sorted(r.object_key for r in rows) == ["dlq/2026/03/02/t1_100000.json",
                                                  "dlq/2026/03/03/unknown_000001.json"]


def test_recheck_and_duplicates(spark):
    read = archive.reject_archive_read(_objects(spark))
    dups = archive.archive_duplicate_rejects(read).collect()
    assert [(r.transaction_id, r.objects, r.reasons) for r in dups] == [("t1", 2, 1)]
    mism = {r.object_key: r.recomputed_reason
            for r in archive.archive_reason_recheck(_objects(spark)).collect()}
    assert mism == {"dlq/2026/03/02/t1_100000.json": "accepted",
                    "odd-key.json": "missing_transaction_id"}


def test_by_day_law_on_odd_archive(spark):
    objs = spark.read.parquet(os.path.join(data_dir(), "odd", "reject_archive.parquet"))
    by_day = archive.archive_rejects_by_day(archive.reject_archive_read(objs))
    assert by_day.agg({"objects": "sum"}).collect()[0][0] == objs.count()


def test_write_keeps_every_record_and_prunes_days(spark):
    msgs = spark.read.parquet(os.path.join(data_dir(), "odd", "wire_messages.parquet"))
    now = dt.datetime(2026, 3, 5, 12, 0, 0)
    records = ingest.reject_records(msgs, now=now)
    root = os.path.join(tempfile.mkdtemp(prefix="archive-"), "dlq")
    archive.write_archive(records, root)
    archive.write_archive(records, root)  # same keys again: nothing is replaced
    back = archive.read_archive_folder(spark, root)
    assert back.count() == 2 * records.count()
    sent = msgs.selectExpr("cast(value as string) as text").collect()
    kept = [r.raw_event for r in back.collect()]
    assert "null" in kept or all(m.text != "null" for m in sent)
    assert sorted(kept, key=str) == sorted([r.raw_event for r in records.collect()] * 2, key=str)
    assert {t for t in kept if t} <= {m.text for m in sent}
    assert back.select("archive_key").distinct().count() <= records.count()
    assert archive.read_archive_folder(spark, root, "2026-03-06").count() == 0
    plan = plan_text(archive.read_archive_folder(spark, root, "2026-03-06"))
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan


def test_read_matches_python_on_odd_archive(spark):
    import json
    import math
    import re

    def norm(x):
        return "NaN" if isinstance(x, float) and math.isnan(x) else x

    objs = spark.read.parquet(os.path.join(data_dir(), "odd", "reject_archive.parquet"))
    want = []
    for r in objs.collect():
        m = re.match(r"^dlq/(\d{4})/(\d{2})/(\d{2})/", r.object_key)
        day = dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
        try:
            body = json.loads(r.body)
        except ValueError:
            body = None
        if not isinstance(body, dict):
            want.append((r.object_key, day, None, None, None, None, None, None))
            continue
        fa = body.get("failed_at")
        failed = (dt.datetime.fromisoformat(fa).astimezone(dt.timezone.utc).replace(tzinfo=None)
                  if isinstance(fa, str) else None)
        ev = body.get("raw_event")
        if not isinstance(ev, dict):
            want.append((r.object_key, day, body.get("error_reason"), failed, None, None, None, None))
            continue
        a = ev.get("amount")
        amount = float(a) if isinstance(a, (int, float)) and not isinstance(a, bool) else None
        want.append((r.object_key, day, body.get("error_reason"), failed, ev.get("transaction_id"),
                     ev.get("user_id"), ev.get("type"), norm(amount)))
    got = [(r.object_key, r.key_day, r.error_reason, r.failed_at, r.transaction_id, r.user_id,
            r.type, norm(r.amount)) for r in archive.reject_archive_read(objs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_strings_are_not_read_as_objects_or_numbers(spark):
    bodies = ['{"raw_event": {"transaction_id": "a", "amount": "NaN"}, "error_reason": "r"}',
              '{"raw_event": "{\\"transaction_id\\": \\"a\\"}", "error_reason": "r"}',
              '{"raw_event": {"transaction_id": "a", "amount": 2.5}, "error_reason": "r"}']
    objects = spark.createDataFrame([(f"dlq/2026/03/0{i + 1}/k.json", b) for i, b in enumerate(bodies)],
                                    "object_key string, body string")
    rows = archive.reject_archive_read(objects).orderBy("object_key").collect()
    assert [(r.transaction_id, r.amount) for r in rows] == [("a", None), (None, None), ("a", 2.5)]


def test_only_the_events_own_amount_counts(spark):
    def objects(*events):
        return spark.createDataFrame([(f"k{i}", '{"raw_event": %s}' % e, dt.datetime(2026, 3, 4), 1) for i, e in enumerate(events)],
                                     "object_key string, body string, last_modified timestamp, size_bytes long")
    read = archive.reject_archive_read(objects(
        '{"meta":{"amount":"x"},"amount":-5}', '{"amount":"NaN","user_id":"NaN"}', '{"note":"NaN","amount":NaN}', '{"amount":"7"}',
        '"{\\"amount\\":1}"', '{"raw_event":{},"amount":2}')).orderBy("object_key").collect()
    assert [str(r.amount) for r in read] == ["-5.0", "None", "nan", "None", "None", "2.0"]
    assert read[1].user_id == "NaN"
