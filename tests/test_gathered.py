"""Clean rows gathered in few files beside running streams, and claims read by part only.

The landed rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnflow.plans import chain
from txnflow.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from txnflow.session import configure
from txnflow.sources.tables import file_stream

from .conftest import plan_text


def landed(spark, ids, at):
    """Valid deposits of 1.25, dated back one day per id, each landed at hour ``at``."""
    rows = []
    for i in ids:
        day = dt.datetime(2026, 3, 10) - dt.timedelta(days=i % 5)
        row = dict.fromkeys(BRONZE_COLUMNS, "x") | {
            "transaction_id": f"t{i}", "type": "deposit", "amount": 1.25, "ingested_at": f"2026-03-11T{at:02d}:00:00Z",
            "event_timestamp": day.isoformat() + "Z" if i % 7 else "zz"}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.fixture()
def tables(spark, tmp_path):
    return chain.TableChain(spark, str(tmp_path / "tables"), clean_partitions=(chain.BATCH, chain.EVENT_DAY))


def ids_of(rows):
    return sorted(r.transaction_id for r in rows.select("transaction_id").collect())


def test_gathering_keeps_rows_and_streams_whole(spark, tables, tmp_path):
    seen = []

    def follow():
        stream = file_stream(spark, tables.path("transactions_clean"), tables.schema_of("transactions_clean"))
        chain.each_increment(stream, str(tmp_path / "follower"), lambda rows, _: seen.extend(ids_of(rows)))

    for n in range(3):
        tables.process(landed(spark, range(20 * n, 20 * n + 25), n), n)  # five ids come again each time
    follow()
    every = ids_of(tables.read("transactions_clean"))
    days = tables.compact_clean(last=1).collect()  # the newest increment may still be running
    assert sum(d.transactions for d in days) == len(every) == 65 and sum(d.amount for d in days) == 65 * 1.25
    assert all(3 <= d.files_before > d.files_after for d in days) and None in {d.event_day for d in days}
    assert ids_of(tables.read("transactions_clean")) == every

    assert all(d.files_after == 1 for d in tables.compact_clean(last=2).collect())
    tables.remove_replaced()
    assert ids_of(tables.read("transactions_clean")) == every
    tables.compact_clean(last=2)
    assert tables.replaced == []  # nothing is written again

    tables.process(landed(spark, range(0, 70), 5), 3)  # ids claimed before are known, though their files are gone
    follow()
    assert sorted(seen) == sorted({f"t{i}" for i in range(70)})


def test_an_increment_writes_few_files_a_day(spark, tables):
    """However many tasks hold rows of a day, so that streams over the table take an increment at once."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.process(landed(spark, range(200), 0), 0, outputs=("transactions_clean",))
    finally:
        configure(spark)
    files = tables.gathered("transactions_clean").files().collect()
    assert len(files) == 6 and all(f.files == 1 for f in files)
    assert tables.read("transactions_clean").count() == 200


def test_claimed_ids_are_looked_up_once(spark, tables, monkeypatch):
    tables.process(landed(spark, range(30), 0), 0, outputs=("transactions_clean",))
    found, lookup = spark.sparkContext.accumulator(0), tables._claimed_before

    def counted(*args):
        def tell(batches):
            for batch in batches:
                found.add(batch.num_rows)
                yield batch
        return lookup(*args).mapInArrow(tell, "seen_id string")

    monkeypatch.setattr(tables, "_claimed_before", counted)
    tables.process(landed(spark, range(20, 50), 1), 1, outputs=("transactions_clean",))
    assert found.value == 10
    assert tables.read("transactions_clean").count() == 50


def test_a_stop_before_the_new_layout_changes_nothing(spark, tables, monkeypatch):
    for n in range(2):
        tables.process(landed(spark, range(10 * n, 10 * n + 10), n), n)
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.gathered("transactions_clean").gather(1)
    assert len(ids_of(tables.read("transactions_clean"))) == 20
    tables.compact_clean(1)
    assert len(ids_of(tables.read("transactions_clean"))) == 20


def test_large_days_take_several_files(spark, tables):
    for n in range(2):
        tables.process(landed(spark, range(100 * n, 100 * n + 100), n), n)
    days = tables.compact_clean(1, target_bytes=3000).collect()
    assert all(1 <= d.files_after <= max(d.files_before, 2) for d in days) and sum(d.transactions for d in days) == 200


def test_only_the_parts_needed_are_looked_up(spark, tables):
    tables.process(landed(spark, range(60), 0), 0)
    one = landed(spark, [7], 1).withColumn(chain.CLAIM_PART, F.pmod(F.xxhash64("transaction_id"), F.lit(64)))
    claimed = tables._claimed_before(one.select("transaction_id", chain.CLAIM_PART), 1)
    assert [r.seen_id for r in claimed.collect()] == ["t7"]
    filters = [line for line in plan_text(claimed).splitlines() if line.startswith("PartitionFilters")]
    assert any(chain.CLAIM_PART in line for line in filters)
