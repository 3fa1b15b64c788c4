"""Streaming jobs over the landing folder and the event topic.

Every job is a Structured Streaming query with its own checkpoint, run with
``trigger(availableNow=True)`` so that each run consumes what has arrived and
stops; running it again continues from the stored progress.  File sinks commit
each micro-batch atomically through their metadata log, so a restart never
writes a row twice.  ``foreachBatch`` sinks write each micro-batch into its own
``batch_id=N`` partition with overwrite, so a retried micro-batch replaces its
own output.

Deduplication keeps every claimed transaction id for all time (no watermark),
so a copy arriving days later, or after a restart, is still recognised.  Only
the watermarked variant bounds its state, in Spark's state store (RocksDB,
which keeps that state off the JVM heap).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.times import parse_instant, utc_day
from ..operators import alerts as alert_ops
from ..operators import balances as balance_ops
from ..operators import ingest as ingest_ops
from ..operators import quality
from ..operators.sequence import default_bucket_seconds, trailing_count
from ..plans.chain import TableChain, refresh_tables
from ..schemas import (ALERT_SCHEMA, BRONZE_SCHEMA, CLEAN_COLUMNS, CLEAN_SCHEMA, DLQ_COLUMNS,
                       DLQ_SCHEMA, GOLD_SCHEMA, WIRE_SCHEMA)
from ..session import configure
from ..sources.archive import ARCHIVE_PARTITIONS, archive_documents
from ..sources.tables import file_stream, path_exists, register_table

EVENT_DAY = "event_day"
BATCH = "batch_id"


# Sources ---------------------------------------------------------------------

def landing_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                   max_files_per_trigger: int = 100, **options) -> DataFrame:
    """The landing table as an append-only stream, rows unchanged.

    A rewritten upstream file appears under a new name and is read as new rows;
    nothing fails (the dead-letter table then repeats those rows, the clean
    table absorbs them).  ``max_files_per_trigger`` caps each micro-batch, or
    ``max_bytes_per_trigger`` among the options, as in ``file_stream``.
    """
    configure(spark)
    return file_stream(spark, landing_dir, BRONZE_SCHEMA, fmt, max_files_per_trigger, **options)


def kafka_as_wire(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the topic-message columns used here."""
    return df.select(F.col("offset").alias("msg_offset"),
                     F.col("partition").cast("int").alias("msg_partition"),
                     "topic", F.col("key").alias("msg_key"), "value",
                     F.col("timestamp").alias("broker_ts"))


def topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                 max_per_trigger: int | None = None, starting: str = "latest",
                 **options) -> DataFrame:
    """Topic messages as a stream with a declared schema and a per-batch cap.

    With ``fmt='kafka'`` ``source`` is the topic name; ``starting`` is where a
    query with no stored progress begins (the newest offset by default) and
    ``max_per_trigger`` caps offsets per micro-batch (default 1,000,000).  With
    a file format ``source`` is a folder of message files and the cap counts
    files (default 100).
    """
    configure(spark)
    if fmt == "kafka":
        max_per_trigger = max_per_trigger or 1_000_000
        raw = (spark.readStream.format("kafka").option("subscribe", source)
               .option("startingOffsets", starting)
               .option("maxOffsetsPerTrigger", max_per_trigger).options(**options).load())
        return kafka_as_wire(raw)
    return file_stream(spark, source, WIRE_SCHEMA, fmt, max_per_trigger or 100, **options)


# Transformations ---------------------------------------------------------------

def clean_stream(landed: DataFrame, now=None) -> DataFrame:
    """Clean rows of a landing stream, deduplicated in the state store.

    ``dropDuplicates`` without a watermark remembers every id for all time;
    the expectations apply after deduplication, so an invalid first copy claims
    its id.  ``event_day`` (UTC) is added as the partition column.
    """
    kept = landed.dropDuplicates(["transaction_id"]).filter(rules.passes_expectations())
    return (kept.select(*quality.clean_columns(now))
            .withColumn(EVENT_DAY, utc_day(F.col("event_timestamp"))))


def watermarked_clean_stream(landed: DataFrame, delay: str = "1 hour", now=None) -> DataFrame:
    """Clean rows deduplicated with bounded state.

    Ids are remembered only while their event time is within ``delay`` of the
    watermark; state older than that is dropped.  The price: an event whose
    time is already older than the watermark when it arrives is discarded, even
    if it is new.  Rows with unreadable event time cannot be placed against the
    watermark and are left out.  An event can't be later than its landing, so one that is
    dated ahead moves the watermark only that far and makes no others late.
    """
    event_time = parse_instant(F.col("event_timestamp"))
    timed = (landed.withColumn("_event_time", event_time)
             .filter(F.col("_event_time").isNotNull())
             .withColumn("_known_by", F.least("_event_time", quality.arrival_instant()))
             .withWatermark("_known_by", delay))
    deduped = timed.dropDuplicatesWithinWatermark(["transaction_id"])
    kept = deduped.filter(rules.passes_expectations())
    return kept.select(*quality.clean_columns(now, event_time=F.col("_event_time")))


# Running queries ----------------------------------------------------------------

def run_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  partition_by=()) -> None:
    """Run a streaming query into a file sink until everything available is consumed."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(path).awaitTermination()


def run_each_batch(df: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    """Run a streaming query through ``foreachBatch(fn)`` until caught up."""
    (df.writeStream.foreachBatch(fn).outputMode(output_mode)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


class StreamTables:
    """The streaming Silver and Gold tables stored under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, now=None):
        self.spark, self.work_dir, self.now = spark, work_dir, now
        self.chain = TableChain(spark, work_dir, now=now, clean_partitions=(BATCH, EVENT_DAY))
        configure(spark)
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.work_dir, "_checkpoints", name)

    # Stored schemas of the tables written by plain streaming sinks, so that a
    # table with no rows yet still reads as an empty table.
    SINK_SCHEMAS = {
        "transactions_stream": BRONZE_SCHEMA,
        "dlq_transactions": DLQ_SCHEMA,
        "fraud_alerts": ALERT_SCHEMA,
        "transactions_clean_watermarked": CLEAN_SCHEMA,
        "user_balances": GOLD_SCHEMA,
        "dlq_by_reason": "error_reason string, rows long",
        "duplicate_rate": ("bronze_rows long, id_rows long, approx_distinct_ids long, "
                           "approx_duplicate_rate double"),
    }

    def read(self, name: str) -> DataFrame:
        if name in ("transactions_clean", "seen_ids"):
            schema = self.chain.schema_of(name)
        else:
            schema = self.SINK_SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    # Silver ---------------------------------------------------------------------
    def copy_landing(self, landing_dir: str, **source) -> DataFrame:
        """Stream the landing table unchanged into ``transactions_stream``."""
        run_file_sink(landing_stream(self.spark, landing_dir, **source),
                      self.path("transactions_stream"), self.checkpoint("transactions_stream"))
        return self.read("transactions_stream").select(*BRONZE_SCHEMA.fieldNames())

    def run_dlq(self, landing_dir: str, **source) -> None:
        dlq = quality.dlq_transactions(landing_stream(self.spark, landing_dir, **source), self.now)
        run_file_sink(dlq, self.path("dlq_transactions"), self.checkpoint("dlq_transactions"))

    def run_clean(self, landing_dir: str, dedup: str = "claims", **source) -> None:
        """Keep the clean table current: each id counted once, for all time.

        ``dedup="claims"`` (default): each micro-batch keeps its first arrival
        per id (earliest landing time, then payload), drops ids claimed by an
        earlier micro-batch, claims the rest and appends the valid ones.  The
        survivor is the same as in the batch table.  Looking up claims scans the
        claim table once per micro-batch, which suits batch-sized increments.

        ``dedup="state"``: Spark's streaming deduplication keeps every seen id in
        the state store (RocksDB), looked up per key, so each micro-batch costs
        only its own rows however long the history.  When differing copies of an
        id share a micro-batch, which one survives is arbitrary.

        Either way ids are never expired, so no event is dropped for lateness.
        The clean table is partitioned by UTC event day (and by micro-batch for
        claims).
        """
        if dedup == "state":
            clean = clean_stream(landing_stream(self.spark, landing_dir, **source), self.now)
            run_file_sink(clean, self.path("transactions_clean"),
                          self.checkpoint("transactions_clean"), partition_by=(EVENT_DAY,))
            return
        chain = self.chain

        def each(batch: DataFrame, batch_id: int) -> None:
            chain.process(batch, batch_id, outputs=("transactions_clean",))

        run_each_batch(landing_stream(self.spark, landing_dir, **source), each,
                       self.checkpoint("transactions_clean"))

    def clean_table_stream(self) -> DataFrame:
        schema = self.chain.schema_of("transactions_clean")
        return file_stream(self.spark, self.path("transactions_clean"), schema, max_files_per_trigger=1000)

    def run_alerts(self, threshold: float = alert_ops.THRESHOLD) -> None:
        if not path_exists(self.spark, self.path("transactions_clean")):
            return

        def each(batch: DataFrame, stream_batch: int) -> None:
            """Write the alerts of every clean increment in new files, replacing earlier ones.

            A clean increment that ran again has new file names; its alerts are not doubled.
            """
            stored = self.read("transactions_clean")
            for (increment,) in batch.select(BATCH).distinct().collect():
                if increment is None:  # a clean table kept by the state store has no increments
                    rows, increment = batch, -1 - stream_batch
                else:
                    rows = stored.filter(F.col(BATCH) == increment)
                self.chain._write_batch(alert_ops.fraud_alerts(rows, threshold, self.now)
                                        .select(*ALERT_SCHEMA.fieldNames()), "fraud_alerts", increment)

        run_each_batch(self.clean_table_stream(), each, self.checkpoint("fraud_alerts"))

    def run_silver(self, landing_dir: str, **source) -> None:
        self.run_dlq(landing_dir, **source)
        self.run_clean(landing_dir, **source)
        self.run_alerts()

    def clean(self) -> DataFrame:
        return self.read("transactions_clean").select(*CLEAN_COLUMNS)

    def alerts(self) -> DataFrame:
        if not path_exists(self.spark, self.path("fraud_alerts")):
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return self.read("fraud_alerts").select(*ALERT_SCHEMA.fieldNames())

    def dlq(self) -> DataFrame:
        return self.read("dlq_transactions").select(*DLQ_COLUMNS)

    # Gold ---------------------------------------------------------------------
    def refresh_gold(self) -> DataFrame:
        """Recompute Gold from the clean table as it stands and replace it."""
        staged = self.path("user_balances_next")
        balance_ops.user_balances(self.clean()).write.mode("overwrite").parquet(staged)
        self.spark.read.parquet(staged).write.mode("overwrite").parquet(self.path("user_balances"))
        return self.read("user_balances")

    # Live counters --------------------------------------------------------------
    def run_dlq_counts(self, landing_dir: str, **source) -> DataFrame:
        """Dead-letter counts by reason, kept in streaming state and republished per batch."""
        counts = (landing_stream(self.spark, landing_dir, **source)
                  .select(rules.dlq_reason().alias("error_reason"))
                  .filter(F.col("error_reason").isNotNull())
                  .groupBy("error_reason").agg(F.count(F.lit(1)).alias("rows")))
        target = self.path("dlq_by_reason")

        def publish(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(target)

        run_each_batch(counts, publish, self.checkpoint("dlq_by_reason"), "complete")
        return self.read("dlq_by_reason")

    def run_duplicate_rate(self, landing_dir: str, rsd: float = 0.01, **source) -> DataFrame:
        """Live duplicate rate with an incremental HyperLogLog++ distinct count."""
        figures = (landing_stream(self.spark, landing_dir, **source)
                   .agg(F.count(F.lit(1)).alias("bronze_rows"),
                        F.count("transaction_id").alias("id_rows"),
                        F.approx_count_distinct("transaction_id", rsd).alias("approx_distinct_ids")))
        target = self.path("duplicate_rate")

        def publish(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("approx_duplicate_rate",
                              F.try_divide(F.col("id_rows") - F.col("approx_distinct_ids"),
                                           F.col("bronze_rows")).cast("double"))
             .write.mode("overwrite").parquet(target))

        run_each_batch(figures, publish, self.checkpoint("duplicate_rate"), "complete")
        return self.read("duplicate_rate")

    # Burst detectors ---------------------------------------------------------------
    def run_burst_alerts(self, name: str, keys, limit: int, horizon_s: float,
                         bucket_seconds: int | None = None) -> DataFrame:
        """Keep burst alerts current as clean rows stream in, late rows included.

        For each micro-batch of new clean rows only the affected
        ``(keys, time bucket)`` regions are re-counted: the buckets of the new
        rows, the next bucket where a new row lies within ``horizon`` of it, and
        the bucket before each for look-back.  Stored clean rows are read with a
        partition filter on exactly the event days involved, so a very late
        event reads its own day, not every day since.  Counts only grow, so the
        latest count per transaction is its final one.
        """
        bucket_seconds = bucket_seconds or default_bucket_seconds(horizon_s)
        width = int(bucket_seconds * 1_000_000)
        horizon = int(horizon_s * 1_000_000)
        log = self.path(f"{name}_log")
        clean_path = self.path("transactions_clean")
        spark = self.spark

        def bucket_of(us):
            return F.floor(us / F.lit(width))

        def each(batch: DataFrame, batch_id: int) -> None:
            new = (batch.select(*keys, F.unix_micros("event_timestamp").alias("_us"))
                   .filter(F.col("_us").isNotNull()))
            own = new.select(*keys, bucket_of(F.col("_us")).alias("_bucket"))
            nxt = new.filter(F.col("_us") + F.lit(horizon) >= (bucket_of(F.col("_us")) + 1) * F.lit(width)) \
                .select(*keys, (bucket_of(F.col("_us")) + 1).alias("_bucket"))
            affected = own.unionByName(nxt).distinct().persist()
            region = affected.unionByName(affected.select(*keys, (F.col("_bucket") - 1).alias("_bucket"))) \
                .distinct()
            # Event days the region covers (first and last instant of each bucket):
            # a short list, bounded by calendar days, used to prune the clean table.
            day_of = (lambda us: F.date_from_unix_date(
                F.floor(us / F.lit(86_400_000_000)).cast("int")))
            days = (region.select(F.explode(F.array(
                        day_of(F.col("_bucket") * F.lit(width)),
                        day_of((F.col("_bucket") + 1) * F.lit(width) - 1))).alias("d"))
                    .distinct().collect())
            if not days:
                affected.unpersist()
                return
            stored = (self.read("transactions_clean")
                      .filter(F.col(EVENT_DAY).isin([r.d for r in days]))
                      .select("transaction_id", "user_id", "amount", "event_timestamp")
                      .withColumn("_bucket", bucket_of(F.unix_micros("event_timestamp"))))
            rows = stored.join(region, [*keys, "_bucket"], "left_semi").drop("_bucket")
            counted = trailing_count(rows, keys, "event_timestamp", horizon_s, "window_count",
                                     bucket_seconds)
            hits = (counted.filter(F.col("window_count") >= limit)
                    .withColumn("_bucket", bucket_of(F.unix_micros("event_timestamp")))
                    .join(affected, [*keys, "_bucket"], "left_semi").drop("_bucket"))
            (hits.withColumn(BATCH, F.lit(batch_id).cast("long"))
             .write.mode("overwrite").partitionBy(BATCH).parquet(log))
            affected.unpersist()

        if path_exists(spark, clean_path):
            run_each_batch(self.clean_table_stream(), each, self.checkpoint(name))
        if not path_exists(spark, log):
            return spark.createDataFrame([], "transaction_id string, user_id string, "
                                         "event_timestamp timestamp, amount double, window_count long")
        log_schema = ("transaction_id string, user_id string, amount double, "
                      "event_timestamp timestamp, window_count long, batch_id long")
        latest = (spark.read.schema(log_schema).parquet(log).groupBy("transaction_id")
                  .agg(F.max(F.struct("window_count", "user_id", "event_timestamp", "amount")).alias("r")))
        return latest.select("transaction_id", F.col("r.user_id").alias("user_id"),
                             F.col("r.event_timestamp").alias("event_timestamp"),
                             F.col("r.amount").alias("amount"),
                             F.col("r.window_count").cast("long").alias("window_count"))

    def run_high_frequency(self) -> DataFrame:
        return self.run_burst_alerts("high_frequency_alerts", ["user_id"],
                                     alert_ops.HIGH_FREQUENCY_LIMIT,
                                     alert_ops.HIGH_FREQUENCY_HORIZON_S)

    def run_repeated_amount(self) -> DataFrame:
        out = self.run_burst_alerts("repeated_amount_alerts", ["user_id", "amount"],
                                    alert_ops.REPEATED_AMOUNT_LIMIT,
                                    alert_ops.REPEATED_AMOUNT_HORIZON_S)
        return out.select("transaction_id", "user_id", "amount", "event_timestamp", "window_count")

    # Watermarked variant --------------------------------------------------------------
    def run_watermarked_clean(self, landing_dir: str, delay: str = "1 hour", **source) -> DataFrame:
        clean = watermarked_clean_stream(landing_stream(self.spark, landing_dir, **source),
                                         delay, self.now)
        run_file_sink(clean, self.path("transactions_clean_watermarked"),
                      self.checkpoint("transactions_clean_watermarked"))
        return self.read("transactions_clean_watermarked").select(*CLEAN_COLUMNS)


# Topic consumer --------------------------------------------------------------------

def watch_feed(messages: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep ``table`` at the hourly health of a topic stream; returns it.

    The figures are kept in streaming state, so a restart counts no message again, and the
    table is replaced after each micro-batch for monitoring to read.
    """
    run_each_batch(ingest_ops.feed_health(messages), lambda hours, _: hours.write.mode("overwrite").parquet(table), checkpoint, "complete")
    return messages.sparkSession.read.parquet(table)


def ingest_topic(spark: SparkSession, messages: DataFrame, landing_dir: str,
                 archive_dir: str, checkpoint_dir: str, now=None,
                 landing_table: str | None = None) -> None:
    """Land every topic message and archive the rejects, as two exactly-once queries.

    The landing query appends one row per message to the landing folder; the
    archive query writes one JSON record per rejected message into
    ``year=/month=/day=`` folders of the UTC failure date.  Each has its own
    checkpoint, so after a stop both resume where they left off.  With
    ``landing_table`` the landing folder is also registered in the catalog (if
    absent) as a Bronze table.
    """
    if landing_table:
        register_table(spark, landing_table, landing_dir, BRONZE_SCHEMA,
                       "One row per message of the topic, valid or not, in the fields that it came with", "bronze")
    run_file_sink(ingest_ops.landed_rows(messages, now), landing_dir,
                  os.path.join(checkpoint_dir, "landing"))
    out = archive_documents(ingest_ops.reject_records(messages, now))
    run_file_sink(out, archive_dir, os.path.join(checkpoint_dir, "archive"), fmt="json",
                  partition_by=ARCHIVE_PARTITIONS)


#: What orders the messages of a topic.
MESSAGE_ORDER = ("broker_ts", "msg_partition", "msg_offset")


def topic_to_balances(spark: SparkSession, source: str, work_dir: str, fmt: str = "parquet",
                      database: str | None = None, **options) -> DataFrame:
    """Take new topic messages through all tables under ``work_dir``; return Gold.

    Every message is landed and rejects are archived; then dead letters, clean rows and
    alerts are appended and Gold is replaced.  An id counts once, by its first message in
    the order of the topic.  Each step resumes after a stop, and a run without new messages
    changes no table.
    """
    folder = lambda name: os.path.join(work_dir, name)
    messages = topic_stream(spark, source, fmt, **options)
    ingest_topic(spark, messages, folder("transactions_raw"), folder("reject_archive"), folder("_progress/ingest"))
    return refresh_tables(TableChain(spark, work_dir, database=database), messages,
                          lambda batch: ingest_ops.landed_rows(batch, keep=MESSAGE_ORDER), MESSAGE_ORDER)
