"""Topic message decoding, classification, publishing and the codec round trip.

The message bodies are made up for the test, including deliberately broken ones.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from txnflow.operators import ingest
from txnflow.schemas import BRONZE_COLUMNS
from txnflow.session import configure
from txnflow.sources import topic

from .conftest import data_dir

BODIES = [
    ('{"transaction_id": "a", "user_id": "u", "type": "deposit", "amount": 12.5}', "ok"),
    ('{"transaction_id": "b", "user_id": 7, "type": "deposit", "amount": "NaN"}', "nan"),
    ('{"transaction_id": "c", "user_id": "u", "type": "deposit", "amount": NaN}', "nan"),
    ('{"transaction_id": "d", "user_id": "u", "type": "deposit", "amount": "12.5"}', "bad"),
    ('{"transaction_id": "e", "user_id": "u", "type": "deposit", "amount": true}', "bad"),
    ("{oops", "unreadable"),
    ("[1]", "unreadable"),
    ("null", "unreadable"),
    ("", "unreadable"),
    ("NaN", "unreadable"),
]


def _messages(spark, bodies):
    rows = [(i, 0, "t", None, b if b is None else bytearray(b, "utf-8") if isinstance(b, str) else b,
             None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "msg_offset long, msg_partition int, topic string, msg_key binary, "
              "value binary, broker_ts timestamp")


def test_decode_cases(spark):
    out = {r.msg_offset: r for r in topic.wire_decode(_messages(spark, [b for b, _ in BODIES])).collect()}
    for i, (_, kind) in enumerate(BODIES):
        r = out[i]
        if kind == "ok":
            assert (r.transaction_id, r.amount, r.corrupt) == ("a", 12.5, False)
        elif kind == "nan":
            assert math.isnan(r.amount) and r.corrupt is False
        elif kind == "bad":
            assert r.amount is None and r.corrupt is True and r.transaction_id is not None
        else:
            assert r.corrupt is True and r.transaction_id is None and r.amount is None
    assert out[1].user_id == "7"  # a number where text is expected becomes its JSON text


def test_invalid_utf8_and_null_body(spark):
    msgs = _messages(spark, [bytearray(b'\xff\xfe{"transaction_id": "x"}'), None])
    problems = {r.msg_offset: r.problem for r in topic.malformed_messages(msgs).collect()}
    assert problems == {0: "not_utf8", 1: "null_body"}
    decoded = topic.wire_decode(msgs).collect()
    assert all(r.corrupt and r.transaction_id is None for r in decoded)


def test_malformed_kinds(spark):
    msgs = _messages(spark, [b for b, _ in BODIES])
    problems = {r.msg_offset: r.problem for r in topic.malformed_messages(msgs).collect()}
    assert problems == {5: "not_json", 6: "not_object", 7: "not_object", 8: "not_json",
                        9: "not_object"}


def test_ingest_reasons(spark):
    bodies = [
        '{"transaction_id": "", "user_id": "u", "type": "deposit", "amount": 1}',
        '{"transaction_id": "a", "user_id": "", "type": "deposit", "amount": 1}',
        '{"transaction_id": "a", "user_id": "u", "type": "deposit", "amount": 0}',
        '{"transaction_id": "a", "user_id": "u", "type": "deposit", "amount": -1}',
        '{"transaction_id": "a", "user_id": "u", "type": null, "amount": 1}',
        '{"transaction_id": "a", "user_id": "u", "type": "deposit", "amount": NaN}',
        "{oops",
    ]
    got = [r.reason for r in ingest.ingest_validation(_messages(spark, bodies)).orderBy("msg_offset").collect()]
    assert got == ["missing_transaction_id", "missing_user_id", "missing_amount", "invalid_amount",
                   "invalid_type", None, "missing_transaction_id"]


def test_publish_leaves_out_null_fields(spark):
    df = spark.createDataFrame([("a", None, 1.5, "2026-03-01T00:00:00+00:00")],
                               "transaction_id string, user_id string, amount double, event_timestamp string")
    for c in ("user_name", "account_number", "bank", "type", "currency", "channel", "description"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    value = topic.wire_publish(df).collect()[0].value
    assert '"user_id"' not in value and '"timestamp":"2026-03-01T00:00:00+00:00"' in value


def test_roundtrip_is_lossless_on_odd_rows(spark):
    landed = spark.read.parquet(os.path.join(data_dir(), "odd", "transactions_raw.parquet"))
    cols = [c for c in landed.columns if c not in ("ingested_at", "raw_payload")]
    back = topic.wire_roundtrip(landed)
    # NaN may come back as NaN; compare with NaN-aware multiset difference.
    diff = landed.select(*cols).exceptAll(back.select(*cols))
    assert diff.count() == 0
    assert back.count() == landed.count()


def test_redeliveries_brute_force(spark):
    msgs = spark.read.parquet(os.path.join(data_dir(), "odd", "wire_messages.parquet"))
    got = {(r.msg_partition, r.msg_offset): (r.first_partition, r.first_offset, r.copy_number)
           for r in topic.topic_redeliveries(msgs, bucket_seconds=3600).collect()}
    rows = sorted((r.broker_ts, r.msg_partition, r.msg_offset, bytes(r.value))
                  for r in msgs.filter("value IS NOT NULL").collect())
    seen, want = {}, {}
    for ts, p, o, v in rows:
        if v in seen:
            first, n = seen[v]
            seen[v] = (first, n + 1)
            want[(p, o)] = (first[0], first[1], n + 1)
        else:
            seen[v] = ((p, o), 1)
    assert got == want


def test_publish_to_folder_and_read_back(spark, tmp_path):
    landed = spark.read.parquet(os.path.join(data_dir(), "odd", "transactions_raw.parquet"))
    folder = str(tmp_path / "topic")
    topic.publish(landed, folder)
    messages = (spark.read.text(folder)
                .select(F.lit(0).cast("int").alias("msg_partition"),
                        F.monotonically_increasing_id().alias("msg_offset"),
                        F.encode("value", "UTF-8").alias("value")))
    decoded = topic.wire_decode(messages)
    assert decoded.count() == landed.count()
    assert decoded.filter("corrupt").count() == 0
    cols = ["transaction_id", "user_id", "type", "amount"]
    assert decoded.select(*cols).exceptAll(landed.select(*cols)).count() == 0


def _python_decode(body):
    """Plain-Python reading of one message body by the same rules, for comparison."""
    import json
    fields = ["transaction_id", "user_id", "user_name", "account_number", "bank", "type",
              "amount", "currency", "timestamp", "channel", "description"]
    if body is None:
        return None
    try:
        text = bytes(body).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out, corrupt = {}, False
    for f in fields:
        v = obj.get(f)
        if f == "amount":
            if isinstance(v, bool) or not (v is None or isinstance(v, (int, float)) or v == "NaN"):
                out[f], corrupt = None, True
            else:
                out[f] = float("nan") if v == "NaN" else (None if v is None else float(v))
        else:
            out[f] = v if (v is None or isinstance(v, str)) else "<json>"
    out["corrupt"] = corrupt
    return out


def test_decode_matches_python_on_odd_topic(spark):
    msgs = spark.read.parquet(os.path.join(data_dir(), "odd", "wire_messages.parquet"))
    bodies = {(r.msg_partition, r.msg_offset): r.value for r in msgs.collect()}
    got = {(r.msg_partition, r.msg_offset): r for r in topic.wire_decode(msgs).collect()}
    reasons = {(r.msg_partition, r.msg_offset): r.reason
               for r in ingest.ingest_validation(msgs).collect()}
    for key, body in bodies.items():
        want, row = _python_decode(body), got[key]
        if want is None:
            assert row.corrupt and row.transaction_id is None and row.amount is None, key
            assert reasons[key] == "missing_transaction_id"
            continue
        assert row.corrupt == want["corrupt"], key
        a, b = row.amount, want["amount"]
        assert (a is None and b is None) or (a is not None and b is not None and
                                             (math.isnan(a) and math.isnan(b) or a == b)), key
        for f in ("transaction_id", "user_id", "user_name", "type", "currency", "description"):
            if want[f] != "<json>":
                assert getattr(row, f) == want[f], (key, f)
            else:
                assert getattr(row, f) is not None, (key, f)
        assert row.event_time == (want["timestamp"] if want["timestamp"] != "<json>"
                                  else row.event_time)
        assert reasons[key] == _python_reason(want), key


def _python_reason(event):
    """The consumer's first-match reject rule in plain Python (None accepts)."""
    amount = event["amount"]
    if event["transaction_id"] in (None, ""):
        return "missing_transaction_id"
    if event["user_id"] in (None, ""):
        return "missing_user_id"
    if amount is None or amount == 0:
        return "missing_amount"
    if amount < 0:
        return "invalid_amount"
    if event["type"] not in ("deposit", "withdrawal", "transfer"):
        return "invalid_type"
    return None


def test_malformed_matches_python_on_odd_topic(spark):
    import json
    msgs = spark.read.parquet(os.path.join(data_dir(), "odd", "wire_messages.parquet"))
    want = {}
    for r in msgs.collect():
        key = (r.msg_partition, r.msg_offset)
        if r.value is None:
            want[key] = "null_body"
            continue
        try:
            text = bytes(r.value).decode("utf-8")
        except UnicodeDecodeError:
            want[key] = "not_utf8"
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            want[key] = "not_json"
            continue
        if not isinstance(obj, dict):
            want[key] = "not_object"
    got = {(r.msg_partition, r.msg_offset): r.problem
           for r in topic.malformed_messages(msgs).collect()}
    assert got == want


def test_infinite_amounts_survive_the_round_trip(spark):
    columns = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in BRONZE_COLUMNS)
    row = dict.fromkeys(BRONZE_COLUMNS) | {"description": '"amount":"Infinity"'}
    amounts = [math.inf, -math.inf, 1e300, None]
    landed = spark.createDataFrame([tuple((row | {"amount": a}).values()) for a in amounts], columns)
    back = topic.wire_roundtrip(landed).collect()
    assert [r.amount for r in back] == amounts
    assert {r.description for r in back} == {row["description"]}


def test_schema_profile_counts_keys_by_type(spark):
    configure(spark)
    bodies = ['{"amount": 1, "extra": {"k": 1, "k": 2}}', '{"amount": "1", "ex\\u0074ra": [1]}', '{"amount": null, "user_id": "u"}',
              '{"amount": NaN, "user_id": true}', '{"user_id": 1, "user_id": "u"}', "{}", "[1]", "{oops", None]
    found = topic.topic_schema_profile(_messages(spark, bodies)).collect()
    assert {(r.field, r.json_type): (r.messages, r.expected) for r in found if r.field != "user_id"} == {
        ("amount", "number"): (2, True), ("amount", "string"): (1, False), ("amount", "null"): (1, False),
        ("extra", "object"): (1, False), ("extra", "array"): (1, False)}
    assert sum(r.messages for r in found if r.field == "user_id") == 3
    assert {r.share for r in found if r.json_type == "array"} == {1 / 6}


def test_fidelity_audit_puts_each_row_in_one_class(spark):
    columns = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in BRONZE_COLUMNS)
    rows = [({"user_id": "u", "amount": 1.0}, '{"user_id": "u", "amount": 1}'),
            ({"user_id": "v", "amount": math.nan}, '{"user_id": "u"}'),
            ({"user_id": "", "amount": 2.0}, "{oops"),
            ({"amount": math.nan}, '{"user_id": "", "amount": NaN}')]
    landed = spark.createDataFrame(
        [tuple((dict.fromkeys(BRONZE_COLUMNS) | values | {"raw_payload": body}).values()) for values, body in rows], columns)
    found = {r.field: tuple(r)[1:] for r in topic.landing_fidelity_audit(landed).collect()}
    assert len(found) == 11
    assert found["user_id"] == (1, 0, 1, 1, 1)
    assert found["amount"] == (2, 1, 1, 0, 0)
    assert found["event_timestamp"] == (4, 0, 0, 0, 0)


def test_a_body_must_be_one_whole_object(spark):
    """Bodies that would go on after the event, and numbers that must stay as they were sent."""
    broken = ['{"transaction_id":"a"},"b":2', '{"transaction_id":"a"},"event":{"transaction_id":"z"}',
              '{"transaction_id":"a"},{"b":2}', '{"transaction_id":"a"}],[{}', '{"transaction_id":"a"}],[]],"x":[[{}',
              '{"transaction_id":"a"}]', '{"transaction_id":"a"} x', '{"transaction_id":"a"},']
    out = topic.wire_decode(_messages(spark, broken)).collect()
    assert all(r.corrupt and r.transaction_id is None for r in out)
    assert {r.problem for r in topic.malformed_messages(_messages(spark, broken)).collect()} == {"not_json"}
    sent = ['{"user_id": 1.50, "bank": 1e3, "type": -0, "amount": 2.50}', '{"user_id": {"a": 1.50}, "bank": [1.0, "2.50"], "amount": 1e1}',
            '{"user_id": "1.50", "bank": "x\\": 1.50", "type": "12:30", "amount": -1}', '{"us\\u0065r_id":2.0}']
    out = topic.wire_decode(_messages(spark, sent)).orderBy("msg_offset").collect()
    assert [(r.user_id, r.bank, r.type, r.amount, r.corrupt) for r in out] == [
        ("1.50", "1e3", "-0", 2.5, False), ('{"a":1.50}', '[1.0,"2.50"]', None, 10.0, False),
        ("1.50", 'x": 1.50', "12:30", -1.0, False), ("2.0", None, None, None, False)]


def test_archive_key_tells_a_null_id_from_none(spark):
    bodies = ['{"transaction_id": null}', '{"user_id": "u"}', "{oops", '{"transaction_id": "", "user_id": null}', None]
    rows = ingest.reject_records(_messages(spark, bodies), now="2026-03-01 10:20:30").collect()
    assert sorted(r.archive_key.split("/")[-1] for r in rows) == sorted(
        f"{name}_102030.json" for name in ("None", "unknown", "unknown", "", "unknown"))
