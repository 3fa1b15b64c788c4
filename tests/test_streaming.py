"""Streaming jobs across restarts, on small made-up files delivered step by step."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from txnflow.operators import balances, quality
from txnflow.plans import chain
from txnflow.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, WIRE_SCHEMA
from txnflow.sources.tables import file_stream
from txnflow.streaming.jobs import StreamTables, topic_stream, topic_to_balances, watch_feed

# Steps of (id, event time); every row is a deposit of 10.00 by one user.
STEPS = [
    [("a", "10:00"), ("a", "10:00")],
    [("b", "12:00")],
    [("c", "07:30"), ("a", "10:00")],
]


def _write_step(spark, landing, step, rows, start):
    out = []
    for k, (tid, hhmm) in enumerate(rows):
        ingested = start + dt.timedelta(seconds=k)
        ev = f"2026-03-01T{hhmm}:00+00:00"
        out.append((tid, "u1", "n", "ac", "B1", "deposit", 10.0, "NGN", ev, "web", "d",
                    ingested.isoformat(), f'{{"id": "{tid}", "k": {k}}}'))
    schema = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in BRONZE_COLUMNS)
    staged = os.path.join(landing + "-staged", f"step-{step}")
    spark.createDataFrame(out, schema).coalesce(1).write.parquet(staged)
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staged, f), os.path.join(landing, f"step-{step}-{f}"))


@pytest.fixture()
def base():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_dedup_and_balance_across_restarts(spark, base):
    landing = os.path.join(base, "landing")
    expected_ids = [{"a"}, {"a", "b"}, {"a", "b", "c"}]
    for i, rows in enumerate(STEPS):
        _write_step(spark, landing, i, rows, dt.datetime(2026, 3, 1, 13 + i, tzinfo=dt.timezone.utc))
        tables = StreamTables(spark, os.path.join(base, "tables"))  # a restart each step
        tables.run_silver(landing)
        gold = tables.refresh_gold().collect()
        assert {r.transaction_id for r in tables.clean().collect()} == expected_ids[i]
        assert [r.balance for r in gold] == [10.0 * len(expected_ids[i])]
    assert tables.dlq().count() == 0


def test_watermark_loses_late_new_event(spark, base):
    landing = os.path.join(base, "landing")
    for i, rows in enumerate(STEPS):
        _write_step(spark, landing, i, rows, dt.datetime(2026, 3, 1, 13 + i, tzinfo=dt.timezone.utc))
        tables = StreamTables(spark, os.path.join(base, "tables"))
        got = tables.run_watermarked_clean(landing, "1 hour")
    assert {r.transaction_id for r in got.collect()} == {"a", "b"}


def test_an_event_dated_ahead_makes_no_others_late(spark, base):
    landing = os.path.join(base, "landing")
    for i, rows in enumerate([[("ahead", "23:59")], [("b", "12:40")], [("old", "09:00"), ("c", "13:30")]]):
        _write_step(spark, landing, i, rows, dt.datetime(2026, 3, 1, 13 + i, tzinfo=dt.timezone.utc))
        got = StreamTables(spark, os.path.join(base, "tables")).run_watermarked_clean(landing, "1 hour")
    assert {r.transaction_id for r in got.collect()} == {"ahead", "b", "c"}


def test_a_large_delivery_is_cut_by_size(spark, base):
    landing, sizes = os.path.join(base, "landing"), []
    for i in range(6):
        _write_step(spark, landing, i, [(f"t{i}", "10:00")], dt.datetime(2026, 3, 1, 13, tzinfo=dt.timezone.utc))
    largest = max(f.stat().st_size for f in pathlib.Path(landing).iterdir())
    stream = file_stream(spark, landing, BRONZE_SCHEMA, max_bytes_per_trigger=2 * largest + 10)
    chain.each_increment(stream, os.path.join(base, "progress"), lambda rows, _: sizes.append(rows.count()))
    assert sizes == [2, 2, 2]


def test_redelivery_repeats_dead_letters_only(spark, base):
    landing = os.path.join(base, "landing")
    rows = [("x", "10:00"), ("y", "10:01")]
    _write_step(spark, landing, 0, rows, dt.datetime(2026, 3, 1, 13, tzinfo=dt.timezone.utc))
    tables = StreamTables(spark, os.path.join(base, "tables"))
    tables.run_silver(landing)
    before = sorted(r.transaction_id for r in tables.clean().collect())
    _write_step(spark, landing, 1, rows, dt.datetime(2026, 3, 1, 14, tzinfo=dt.timezone.utc))
    tables.run_silver(landing)
    assert sorted(r.transaction_id for r in tables.clean().collect()) == before


def test_chain_rerun_changes_nothing(spark, base):
    landing = os.path.join(base, "landing")
    for i, rows in enumerate(STEPS):
        _write_step(spark, landing, i, rows, dt.datetime(2026, 3, 1, 13 + i, tzinfo=dt.timezone.utc))
    work = os.path.join(base, "chain")
    first = sorted(map(tuple, chain.balances_refresh(spark, landing, work).collect()))
    clean_files = sorted(os.listdir(os.path.join(work, "transactions_clean")))
    again = sorted(map(tuple, chain.balances_refresh(spark, landing, work).collect()))
    assert first == again
    assert sorted(os.listdir(os.path.join(work, "transactions_clean"))) == clean_files
    assert first[0][4] == 30.0


def _landed_at(i):
    return dt.datetime(2026, 3, 1, 13 + i, tzinfo=dt.timezone.utc)


def test_upsert_follows_new_files_and_survives_a_stop(spark, base, monkeypatch):
    landing, work = os.path.join(base, "landing"), os.path.join(base, "upsert")
    _write_step(spark, landing, 0, STEPS[0], _landed_at(0))
    chain.balance_upsert_incremental(spark, landing, work)
    _write_step(spark, landing, 1, STEPS[1], _landed_at(1))
    merge = chain.TableChain.upsert_gold

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(chain.TableChain, "upsert_gold", stop)
    with pytest.raises(Exception):
        chain.balance_upsert_incremental(spark, landing, work)
    monkeypatch.setattr(chain.TableChain, "upsert_gold", merge)
    for i in range(2, len(STEPS)):
        _write_step(spark, landing, i, STEPS[i], _landed_at(i))
    gold = chain.balance_upsert_incremental(spark, landing, work, gold_parts=7).collect()
    expected = balances.user_balances(quality.transactions_clean(spark.read.parquet(landing))).collect()
    assert sorted(map(tuple, gold)) == sorted(map(tuple, expected))


def test_gold_catches_up_after_a_stop(spark, base, monkeypatch):
    landing, work = os.path.join(base, "landing"), os.path.join(base, "chain")
    _write_step(spark, landing, 0, STEPS[0], _landed_at(0))
    chain.balances_refresh(spark, landing, work)
    _write_step(spark, landing, 1, [("new", "10:00")], _landed_at(1))
    recompute = chain.TableChain.recompute_gold
    monkeypatch.setattr(chain.TableChain, "recompute_gold", lambda self: None)
    chain.balances_refresh(spark, landing, work)
    monkeypatch.setattr(chain.TableChain, "recompute_gold", recompute)
    gold = chain.balances_refresh(spark, landing, work)
    clean = spark.read.parquet(os.path.join(work, "transactions_clean"))
    assert gold.agg({"transaction_count": "sum"}).first()[0] == clean.count()


def test_retried_clean_increment_does_not_double_alerts(spark, base):
    landing = os.path.join(base, "landing")
    _write_step(spark, landing, 0, STEPS[0], _landed_at(0))
    tables = StreamTables(spark, os.path.join(base, "tables"))
    tables.chain.threshold = 0.0
    tables.run_clean(landing)
    tables.run_alerts(threshold=0.0)
    before = sorted(r.transaction_id for r in tables.alerts().collect())
    tables.chain.process(spark.read.parquet(landing), 0, outputs=("transactions_clean",))
    tables.run_alerts(threshold=0.0)
    assert before and sorted(r.transaction_id for r in tables.alerts().collect()) == before


def test_old_files_are_read(spark, base):
    landing, work = os.path.join(base, "landing"), os.path.join(base, "chain")
    tables = StreamTables(spark, os.path.join(base, "tables"))
    _write_step(spark, landing, 0, [("now", "10:00")], _landed_at(0))
    tables.copy_landing(landing)
    chain.balances_refresh(spark, landing, work)
    known = {str(p) for p in pathlib.Path(landing).rglob("*.parquet")}
    _write_step(spark, landing, 1, [("old", "10:00")], _landed_at(1))
    for path in {str(p) for p in pathlib.Path(landing).rglob("*.parquet")} - known:
        then = os.path.getmtime(path) - 30 * 86_400
        os.utime(path, (then, then))
    assert {r.transaction_id for r in tables.copy_landing(landing).collect()} == {"now", "old"}
    assert chain.balances_refresh(spark, landing, work).agg({"transaction_count": "sum"}).first()[0] == 2


def test_chain_registers_tables_with_tier(spark, base):
    landing = os.path.join(base, "landing")
    _write_step(spark, landing, 0, STEPS[0], dt.datetime(2026, 3, 1, 13, tzinfo=dt.timezone.utc))
    chain.balances_refresh(spark, landing, os.path.join(base, "chain"), database="payments_test")
    tiers = {}
    for name in ("dlq_transactions", "transactions_clean", "fraud_alerts", "user_balances"):
        props = {r.key: r.value for r in
                 spark.sql(f"SHOW TBLPROPERTIES payments_test.{name}").collect()}
        tiers[name] = props.get("quality")
    assert tiers == {"dlq_transactions": "silver", "transactions_clean": "silver",
                     "fraud_alerts": "silver", "user_balances": "gold"}
    assert spark.table("payments_test.transactions_clean").count() == 1


def test_state_store_dedup_matches_on_separate_batches(spark, base):
    landing = os.path.join(base, "landing")
    expected_ids = [{"a"}, {"a", "b"}, {"a", "b", "c"}]
    for i, rows in enumerate(STEPS):
        _write_step(spark, landing, i, rows, dt.datetime(2026, 3, 1, 13 + i, tzinfo=dt.timezone.utc))
        tables = StreamTables(spark, os.path.join(base, "tables"))
        tables.run_clean(landing, dedup="state")
        assert {r.transaction_id for r in tables.clean().collect()} == expected_ids[i]


def test_consumer_registers_landing_table(spark, base):
    from txnflow.streaming.jobs import ingest_topic, topic_stream
    topic = os.path.join(base, "topic")
    body = bytearray('{"transaction_id": "t", "user_id": "u", "type": "deposit", "amount": 1}', "utf-8")
    spark.createDataFrame([(0, 0, "t", None, body, dt.datetime(2026, 3, 1))],
                          "msg_offset long, msg_partition int, topic string, msg_key binary, "
                          "value binary, broker_ts timestamp").write.parquet(topic)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS landing_test LOCATION '{os.path.join(base, 'db')}'")
    ingest_topic(spark, topic_stream(spark, topic), os.path.join(base, "landing"),
                 os.path.join(base, "archive"), os.path.join(base, "ck"),
                 landing_table="landing_test.transactions_raw")
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES landing_test.transactions_raw").collect()}
    assert props.get("quality") == "bronze"
    assert spark.table("landing_test.transactions_raw").count() == 1


def _write_timed(spark, landing, step, rows, start):
    """rows: (id, event time text); all deposits of 10.00 by one user."""
    out = []
    for k, (tid, ev) in enumerate(rows):
        ingested = start + dt.timedelta(seconds=k)
        out.append((tid, "u1", "n", "ac", "B1", "deposit", 10.0, "NGN", ev, "web", "d",
                    ingested.isoformat(), f'{{"id": "{tid}"}}'))
    schema = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in BRONZE_COLUMNS)
    staged = os.path.join(landing + "-staged", f"step-{step}")
    spark.createDataFrame(out, schema).coalesce(1).write.parquet(staged)
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staged, f), os.path.join(landing, f"step-{step}-{f}"))


def test_late_event_completes_a_burst(spark, base):
    landing = os.path.join(base, "landing")
    burst = [(f"b{i}", f"2026-03-01T10:00:00.{2 * i}00000Z") for i in range(5)]
    _write_timed(spark, landing, 0, burst, dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc))
    tables = StreamTables(spark, os.path.join(base, "tables"))
    tables.run_clean(landing)
    assert tables.run_high_frequency().count() == 0
    # A late event, 0.1 s before the burst, lands hours later and completes it.
    _write_timed(spark, landing, 1, [("late", "2026-03-01T09:59:59.900000Z")],
                 dt.datetime(2026, 3, 1, 15, tzinfo=dt.timezone.utc))
    tables = StreamTables(spark, os.path.join(base, "tables"))
    tables.run_clean(landing)
    got = {r.transaction_id: r.window_count for r in tables.run_high_frequency().collect()}
    assert got == {"b4": 6}


def test_topic_to_balances_counts_each_event_once(spark, base):
    """Made-up messages: the first copy of an id counts, however the deliveries are cut."""
    body = '{"transaction_id": "%s", "user_id": "u", "type": "deposit", "amount": %s}'
    steps = [[(1, "a", 5), (0, "a", 1), (2, "b", -1)], [(3, "b", 7), (4, "c", 2), (5, "a", 9)]]
    for i, step in enumerate([*steps, []]):
        rows = [(k, 0, "t", None, bytearray(body % (name, amount), "utf-8"), dt.datetime(2026, 3, 1, 0, k))
                for k, name, amount in step]
        if rows:
            spark.createDataFrame(rows, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(base, "topic"))
        gold = topic_to_balances(spark, os.path.join(base, "topic"), os.path.join(base, "tables"))
        assert [(r.balance, r.transaction_count) for r in gold.collect()] == [[(1.0, 1)], [(3.0, 2)], [(3.0, 2)]][i]
    tables = chain.TableChain(spark, os.path.join(base, "tables"))
    assert tables.read("dlq_transactions").count() == 1
    assert spark.read.parquet(os.path.join(base, "tables", "transactions_raw")).count() == 6


def test_replay_adds_each_repaired_id_once(spark, base):
    landed = spark.createDataFrame([
        ("a", "u", "x1", "deposit", 1.0), ("b", None, "x1", " Deposit ", 2.0), ("c", "u", "x1", "gift", 4.0),
        ("d", None, "x2", "deposit", 8.0)], "transaction_id string, user_id string, account_number string, type string, amount double")
    for c in set(BRONZE_COLUMNS) - set(landed.columns):
        landed = landed.withColumn(c, F.lit(None).cast("string"))
    tables = chain.TableChain(spark, os.path.join(base, "tables"))
    tables.process(landed, 0)
    assert [(r.transaction_id, r.user_id, r.type, r.error_reason) for r in tables.replay(landed).collect()] == [
        ("b", "u", "deposit", "missing_user_id")]
    assert tables.replay(landed).count() == 0
    assert [(r.balance, r.transaction_count) for r in tables.gold().collect()] == [(3.0, 2)]
    assert {r.transaction_id for r in tables.read("dlq_transactions").collect()} == {"b", "c", "d"}


def test_replay_ranks_rows_as_landed_and_raises_their_alerts(spark, base):
    row = dict.fromkeys(BRONZE_COLUMNS) | {"transaction_id": "a", "user_id": "u", "amount": 5.0, "ingested_at": "2026-03-01T10:00:00Z"}
    # As landed "WITHDRAWAL" comes before "deposit "; once repaired it would come after.
    copies = [row | {"type": t} for t in ("deposit ", "WITHDRAWAL")]
    landed = spark.createDataFrame([tuple(c.values()) for c in copies], BRONZE_SCHEMA)
    tables = chain.TableChain(spark, os.path.join(base, "tables"))
    tables.process(landed, 0)
    assert [r.type for r in tables.replay(landed).collect()] == ["withdrawal"]
    assert [r.transaction_id for r in tables.read("fraud_alerts").collect()] == ["a"]


def test_feed_health_is_updated_and_survives_restarts(spark, base):
    """Made-up messages: 100 per hour and delivery with delays of 1 to 100 seconds, some broken."""
    topic = os.path.join(base, "topic")
    for part in range(2):
        rows = []
        for hour in (9, 10):
            for i in range(1, 101):
                at = dt.datetime(2026, 3, 1, hour, 0, 0)
                sent = (at - dt.timedelta(seconds=i + 100 * part)).isoformat() + "Z"
                rows.append((200 * part + i, hour, "t", None, bytearray('{"transaction_id":"a","user_id":"u","type":"%s","amount":1,"timestamp":"%s"}'
                                                                        % ("deposit" if i > 10 else "gift", sent), "utf-8"), at))
        rows += [(900 + part, 1, "t", None, None, dt.datetime(2026, 3, 1, 11)), (910 + part, 1, "t", None, bytearray(b"{oops"), dt.datetime(2026, 3, 1, 11))]
        spark.createDataFrame(rows, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        hours = watch_feed(topic_stream(spark, topic), os.path.join(base, "hours"), os.path.join(base, "progress"))
    found = [tuple(r)[1:] for r in hours.orderBy("hour").collect()]
    assert [f[0] for f in found] == [200, 200, 4] and [f[2:4] for f in found] == [(0, 20), (0, 20), (4, 4)]
    assert all(abs(f[4] - 100) <= 2 and abs(f[5] - 198) <= 2 for f in found[:2]) and found[2] == (4, 10, 4, 4, None, None)
