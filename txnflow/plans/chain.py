"""The table chain, kept current incrementally: dead-letter, clean, alerts, Gold.

Landed rows arrive in increments (new files in the landing folder, or time
slices of it).  Each increment is processed once by ``TableChain.process``:

* its dead-letter rows are appended to ``dlq_transactions``;
* its first arrivals per transaction id are taken, and ids already *claimed*
  by an earlier increment are removed: an id counts once, for all time, even
  when its first copy was invalid and dropped;
* the remaining first arrivals claim their ids (``seen_ids``), the valid ones
  are appended to ``transactions_clean`` and their alerts to ``fraud_alerts``;
* Gold is either recomputed from the clean table and replaced, or upserted by
  merging only the customers the increment touched.

Every write of increment ``N`` goes to its own ``batch_id=N`` partition and
replaces it, so a retried increment (a lost executor, a restarted job) rewrites
its own output instead of appending it twice.  Ids claimed by increment ``N``
are looked up only in partitions ``< N`` for the same reason.

Adaptive execution measures the increment's ids when it looks up claimed ones, and
shuffles the claim table only when they are too many to broadcast.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import rules
from ..functions.money import exact_sum
from ..functions.times import utc_day
from ..operators import alerts as alert_ops
from ..operators import balances as balance_ops
from ..operators import quality
from ..schemas import (ALERT_COLUMNS, ALERT_SCHEMA, BRONZE_SCHEMA, CLEAN_COLUMNS, CLEAN_SCHEMA,
                       DLQ_SCHEMA, GOLD_COLUMNS, GOLD_KEY, GOLD_SCHEMA)
from ..session import configure
from ..sources.gathered import BATCH, TARGET_BYTES, GatheredTable
from ..sources.tables import file_stream, path_exists, register_table

CLAIM_PART = "id_part"
EVENT_DAY = "event_day"
GOLD_PART = "gold_part"
PARTIAL_COLUMNS = ("_b", "_bi", "_d", "_di", "_w", "_wi", "transaction_count", "last_updated")

TABLE_DOCS = {
    "dlq_transactions": ("One row per landed event that broke a rule, with the rule's name; appended per increment",
                         "silver"),
    "transactions_clean": ("One row per transaction id: its first arrival, where that is valid; appended per increment",
                           "silver"),
    "fraud_alerts": ("One row per clean transaction that meets an alert rule; written with its clean rows", "silver"),
    "user_balances": ("One row per customer profile: money in, out and left; rewritten after new clean rows", "gold"),
}


@dataclass
class TableChain:
    """Stored Silver and Gold tables under ``work_dir``, kept current incrementally."""

    spark: SparkSession
    work_dir: str
    threshold: float = alert_ops.THRESHOLD
    gold_parts: int = 64
    claim_parts: int = 64
    now: object = None
    database: str | None = None
    clean_partitions: tuple = (BATCH,)

    def __post_init__(self):
        self._schemas = {}
        self._made = set()
        configure(self.spark)
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    # Paths -------------------------------------------------------------------
    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def schema_of(self, name: str):
        """Declared schema of a chain table (so an empty table still reads)."""
        if name not in self._schemas:
            self._schemas[name] = self._derive_schema(name)
        return self._schemas[name]

    def _derive_schema(self, name: str):
        fields = {
            "dlq_transactions": list(DLQ_SCHEMA.fields),
            "transactions_clean": list(CLEAN_SCHEMA.fields),
            "fraud_alerts": list(ALERT_SCHEMA.fields),
            "seen_ids": [T.StructField("transaction_id", T.StringType(), True), T.StructField(CLAIM_PART, T.LongType(), True)],
            "replayed": [*CLEAN_SCHEMA.fields, T.StructField("error_reason", T.StringType(), True)],
        }.get(name)
        if fields is None:
            return None
        if name == "transactions_clean" and EVENT_DAY in self.clean_partitions:
            fields.append(T.StructField(EVENT_DAY, T.DateType(), True))
        return T.StructType(fields + [T.StructField(BATCH, T.LongType(), True)])

    def gathered(self, name: str) -> GatheredTable | None:
        """The clean table by event day, or the claimed ids by part; other tables aren't gathered."""
        by = {"seen_ids": CLAIM_PART, "transactions_clean": EVENT_DAY if EVENT_DAY in self.clean_partitions else None}.get(name)
        return by and GatheredTable(self.spark, self.path(name), self.schema_of(name), by, self._made)

    def read(self, name: str) -> DataFrame:
        table = self.gathered(name)
        if table:
            return table.read()
        schema = self.schema_of(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def register(self) -> None:
        """Record the four tables in the catalog with a comment and a quality tier."""
        if not self.database:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.path('_catalog')}'")
        for name, (comment, tier) in TABLE_DOCS.items():
            if not self.exists(name):
                continue
            schema = self.read(name).schema
            parts = tuple(c for c in self.clean_partitions if name == "transactions_clean") \
                or ((BATCH,) if BATCH in schema.fieldNames() else ())
            register_table(self.spark, f"{self.database}.{name}", self.path(name), schema,
                           comment, tier, partitioned_by=parts)
            if parts:
                self.spark.sql(f"ALTER TABLE `{self.database}`.`{name}` RECOVER PARTITIONS")

    # Increment processing ----------------------------------------------------
    def _write_batch(self, df: DataFrame, name: str, batch_id: int,
                     partitions: tuple = (BATCH,)) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
           .write.mode("overwrite").partitionBy(*partitions).parquet(self.path(name)))
        self._made.add(f"{self.path(name)}/{BATCH}={batch_id}")

    def _claimed_before(self, ids: DataFrame, batch_id: int) -> DataFrame:
        """Ids of ``ids`` already claimed by an increment before ``batch_id``.

        Claims are stored by a hash of the id; only the parts that the increment's ids fall in are read.
        """
        if not self.exists("seen_ids"):
            return ids.select(F.col("transaction_id").alias("seen_id")).limit(0)
        parts = {str(r[0]) for r in ids.select(CLAIM_PART).distinct().collect()}
        seen = self.gathered("seen_ids").read(parts).filter(F.col(BATCH) < batch_id).select("transaction_id")
        seen = seen.withColumnRenamed("transaction_id", "seen_id")
        return seen.join(ids, F.col("seen_id").eqNullSafe(F.col("transaction_id")), "left_semi")

    def _write_clean(self, rows: DataFrame, batch_id: int) -> None:
        if EVENT_DAY in self.clean_partitions:
            # Rows of a day are brought together first, or every task would write a file for every
            # day; adaptive execution divides the days that are too large for one task.
            rows = rows.withColumn(EVENT_DAY, utc_day(F.col("event_timestamp"))).hint("rebalance", EVENT_DAY)
        self._write_batch(rows, "transactions_clean", batch_id, self.clean_partitions)

    def _write_alerts(self, clean: DataFrame, batch_id: int) -> None:
        self._write_batch(alert_ops.fraud_alerts(clean, self.threshold, self.now).select(*ALERT_COLUMNS),
                          "fraud_alerts", batch_id)

    def process(self, landed: DataFrame, batch_id: int,
                outputs=("dlq_transactions", "transactions_clean", "fraud_alerts"),
                order: tuple = ()) -> DataFrame:
        """Process one increment of landed rows; returns its new clean rows.

        ``order`` names the columns that tell which row came first, where landing times don't.
        """
        landed = landed.select(*BRONZE_SCHEMA.fieldNames(), *order)
        if "dlq_transactions" in outputs:
            landed.persist()
            self._write_batch(quality.dlq_transactions(landed, self.now), "dlq_transactions",
                              batch_id)
        # Rows without an id count as one id together, so that the metrics show them.
        part = F.pmod(F.xxhash64("transaction_id"), F.lit(self._recorded("claim_parts", self.claim_parts)))
        # What only settles which copy came first, such as the long payloads, isn't kept any further.
        copied = [c for c in CLEAN_COLUMNS if c != "processed_at"]
        firsts = quality.first_arrivals(landed, order=order).select(*copied, part.alias(CLAIM_PART)).persist()
        claimed = self._claimed_before(firsts.select("transaction_id", CLAIM_PART), batch_id)
        fresh = firsts.join(claimed, F.col("transaction_id").eqNullSafe(F.col("seen_id")), "left_anti").persist()
        # The clean rows go first: writing claims discards what is kept of rows that were found by reading claims.
        kept = fresh.filter(rules.passes_expectations())
        self._write_clean(kept.select(*quality.clean_columns(self.now)), batch_id)
        # Expectation metrics are observed while the claims are written: no extra pass.
        observation = Observation(f"expectations_{batch_id}")
        failed = [(~rules.expectation(n)).alias(n) for n in rules.EXPECTATIONS]
        claims = fresh.select("transaction_id", CLAIM_PART, *failed).repartition(CLAIM_PART).observe(
            observation, F.count(F.lit(1)).alias("checked"), *[F.count_if(n).alias(n) for n in rules.EXPECTATIONS])
        self._write_batch(claims.select("transaction_id", CLAIM_PART), "seen_ids", batch_id, (BATCH, CLAIM_PART))
        self._write_metrics(observation.get, batch_id)
        new_clean = self.read("transactions_clean").filter(F.col(BATCH) == batch_id)
        if "fraud_alerts" in outputs:
            self._write_alerts(new_clean, batch_id)
        for rows in (fresh, firsts, landed):
            rows.unpersist()
        return new_clean

    def replay(self, landed: DataFrame) -> DataFrame:
        """Add dead letters that can be repaired, and later valid copies, to the clean table, alerts and Gold.

        ``landed`` holds the rows processed so far.  Returns the rows added, with what was
        wrong with them.  Ids of the clean table are left alone, so another run adds nothing
        twice, and one after a stop adds what was missing.  The dead-letter table keeps all its rows.
        Replays are stored under negative batch numbers.
        """
        clean = self.read("transactions_clean")
        number = min(clean.agg(F.min(BATCH)).first()[0] or 0, 0) - 1
        rows = quality.replayable(landed, clean).select(*quality.clean_columns(self.now), "error_reason")
        self._write_batch(rows, "replayed", number)
        replayed = self.read("replayed").where(F.col(BATCH) == number).drop(BATCH)
        self._write_clean(replayed.drop("error_reason"), number)
        self._write_alerts(replayed, number)
        self.recompute_gold()
        return replayed

    def compact_clean(self, last: int, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Gather each event day's clean rows, of increments up to ``last``, into few files.

        Returns per day the rows and their exact amount, read afterwards, and the number of
        files before and after.  Claimed ids are gathered too.  Streams that follow the clean
        table may run meanwhile; the folders that were replaced are kept for them, until
        ``remove_replaced``.
        """
        table, claims = self.gathered("transactions_clean"), self.gathered("seen_ids")
        before = {r[EVENT_DAY]: r.files for r in table.files().collect()}
        self.replaced = table.gather(last, target_bytes) + claims.gather(last, target_bytes)
        counts = self.spark.createDataFrame(list(before.items()), "day date, files_before long")
        rows = table.read().groupBy(EVENT_DAY).agg(
            F.count("*").alias("transactions"), exact_sum(F.col("amount")).alias("amount"))
        after = table.files().select(F.col(EVENT_DAY).alias("at"), F.col("files").alias("files_after"))
        return (rows.join(counts, F.col(EVENT_DAY).eqNullSafe(F.col("day"))).join(after, F.col(EVENT_DAY).eqNullSafe(F.col("at")))
                .select(EVENT_DAY, "transactions", "amount", "files_before", "files_after"))

    def remove_replaced(self) -> list[str]:
        """Delete what ``compact_clean`` replaced, once nobody reads it, as far as this run made it.

        Returns the other replaced folders, which their owner may delete.
        """
        return self.gathered("transactions_clean").remove_replaced(self.replaced)

    def _write_metrics(self, metrics: dict, batch_id: int) -> None:
        rows = [(name, int(metrics.get("checked", 0)), int(metrics.get(name, 0)))
                for name in rules.EXPECTATIONS]
        self._write_batch(self.spark.createDataFrame(rows, "rule string, checked long, failed long"),
                          "expectation_metrics", batch_id)

    def expectation_metrics(self) -> DataFrame:
        """Rows checked and dropped by each named expectation, per processed increment."""
        return self.spark.read.schema(
            "rule string, checked long, failed long, batch_id long").parquet(
                self.path("expectation_metrics")).select(BATCH, "rule", "checked", "failed")

    # Gold ----------------------------------------------------------------------
    def gold(self) -> DataFrame:
        """The stored Gold table as the user-facing columns."""
        g = self.read("user_balances")
        if "_b" in g.columns:
            g = balance_ops.finish_partials(g, GOLD_KEY)
        return g.select(*GOLD_COLUMNS)

    def recompute_gold(self) -> None:
        """Replace Gold with balances recomputed from the whole clean table."""
        clean = self.read("transactions_clean").select(*CLEAN_COLUMNS)
        gold = balance_ops.user_balances(clean)
        staged = self.path("user_balances_next")
        gold.write.mode("overwrite").parquet(staged)
        self.spark.read.parquet(staged).write.mode("overwrite").parquet(self.path("user_balances"))
        self._clean_batches().write.mode("overwrite").parquet(self.path("gold_covers"))

    def _clean_batches(self) -> DataFrame:
        """The latest increment and the latest replay in the clean table."""
        return self.read("transactions_clean").agg(F.max(BATCH).alias(BATCH), F.min(BATCH).alias("replay"))

    def gold_is_behind(self) -> bool:
        """Whether clean rows were written after the last recomputed Gold table."""
        if not self.exists("transactions_clean"):
            return False
        if not self.exists("gold_covers/_SUCCESS"):
            return True
        covered = self.spark.read.schema(f"{BATCH} long, replay long").parquet(self.path("gold_covers"))
        return covered.first() != self._clean_batches().first()

    def _recorded(self, name: str, value: int) -> int:
        """A number of hash parts: the one recorded at the table's first use.

        With another number a key's new rows would go to another part than its stored ones,
        so the recorded one always wins.
        """
        if not self.exists(f"{name}/_SUCCESS"):
            (self.spark.createDataFrame([(value,)], "parts int").write.mode("overwrite").parquet(self.path(name)))
        return self.spark.read.schema("parts int").parquet(self.path(name)).first().parts

    def _gold_part(self):
        return F.pmod(F.xxhash64(*[F.col(c) for c in GOLD_KEY]), F.lit(self._recorded("gold_layout", self.gold_parts)))

    def upsert_gold(self, new_clean: DataFrame, batch_id: int) -> None:
        """Merge the increment's balances into Gold, rewriting only touched partitions.

        Gold is stored with exact decimal partial totals, hash-partitioned by
        customer key.  The merged partitions are first written to a staging
        folder named for the increment, then copied over the live partitions,
        so a restart in between re-applies the same rows.
        """
        delta = (balance_ops.balance_partials(new_clean.select(*CLEAN_COLUMNS))
                 .withColumn(GOLD_PART, self._gold_part())).persist()
        staged = self.path(f"user_balances_staged/{BATCH}={batch_id}")
        if not path_exists(self.spark, f"{staged}/_SUCCESS"):
            touched = [r[0] for r in delta.select(GOLD_PART).distinct().collect()]
            if touched:
                merged = delta
                if self.exists("user_balances"):
                    old = (self.read("user_balances")
                           .filter(F.col(GOLD_PART).isin(touched))
                           .select(*GOLD_KEY, *PARTIAL_COLUMNS, GOLD_PART))
                    merged = old.unionByName(delta)
                merged = merged.groupBy(*GOLD_KEY, GOLD_PART).agg(
                    *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS if c != "last_updated"],
                    F.max("last_updated").alias("last_updated"))
                merged.write.mode("overwrite").parquet(staged)
        if path_exists(self.spark, staged):
            (self.spark.read.parquet(staged)
             .write.mode("overwrite").partitionBy(GOLD_PART).parquet(self.path("user_balances")))
        delta.unpersist()


def each_increment(stream: DataFrame, checkpoint: str, process) -> None:
    """Call ``process(rows, batch_id)`` for what the stream has not given yet.

    The checkpoint records what each increment holds.  One that was stopped midway is
    given again, with the same rows and number.
    """
    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def balances_refresh(spark: SparkSession, landing_dir: str, work_dir: str,
                     max_files_per_trigger: int = 100, database: str | None = None,
                     source_format: str = "parquet", **source_options) -> DataFrame:
    """Bring the four stored tables up to date from the landing folder; return Gold.

    New landing files are picked up by a Structured Streaming file source under
    ``trigger(availableNow=True)``; its checkpoint records which files were
    processed, so a second run with no new files does nothing, and a run after
    new files landed processes only those.  Gold is then recomputed from the
    clean table and replaced, as a full refresh of the Gold layer.
    """
    landing = file_stream(spark, landing_dir, BRONZE_SCHEMA, source_format, max_files_per_trigger, **source_options)
    return refresh_tables(TableChain(spark, work_dir, database=database), landing)


def refresh_tables(chain: TableChain, stream: DataFrame, landed=lambda rows: rows, order: tuple = ()) -> DataFrame:
    """Process what is new in ``stream``, replace Gold if anything changed, and return it.

    ``landed`` turns an increment into landed rows; ``order`` is as in ``TableChain.process``.
    """
    ran = []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        chain.process(landed(batch), batch_id, order=order)
        ran.append(batch_id)

    each_increment(stream, chain.path("_progress/landing"), each_batch)
    # A run may have stopped after its clean rows were stored and before Gold was.
    if ran or chain.gold_is_behind():
        chain.recompute_gold()
    chain.register()
    if not chain.exists("user_balances"):
        return chain.spark.createDataFrame([], GOLD_SCHEMA)
    return chain.gold()


def balance_upsert_incremental(spark: SparkSession, landing_dir: str, work_dir: str, gold_parts: int = 64,
                               max_files_per_trigger: int = 100, **source_options) -> DataFrame:
    """Keep Gold current by merging only customers touched by newly landed files.

    A checkpointed stream takes the new files in increments.  An increment that was
    stopped midway runs again under its number and counts nothing twice.  ``gold_parts``
    is the number of Gold hash partitions, fixed at the first run.
    """
    chain = TableChain(spark, work_dir, gold_parts=gold_parts)

    def merge(batch: DataFrame, batch_id: int) -> None:
        chain.upsert_gold(chain.process(batch, batch_id, outputs=("transactions_clean",)), batch_id)

    landing = file_stream(spark, landing_dir, BRONZE_SCHEMA, "parquet", max_files_per_trigger, **source_options)
    each_increment(landing, chain.path("_progress/landing"), merge)
    if not chain.exists("user_balances"):
        return spark.createDataFrame([], GOLD_SCHEMA)
    return chain.gold()
