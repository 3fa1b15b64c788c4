"""Data-quality audits and dashboard figures over the landed and Silver rows.

Row-level outcomes (quarantined, duplicate, clean, unaccounted) are counted
without tagging every landed row by a join or a full sort: every
non-quarantined row starts as a duplicate, and each non-quarantined first
arrival moves one count from duplicate to clean or unaccounted.  Two scans with
map-side combined aggregates replace a shuffle of all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, parse_instant, utc_day
from . import alerts as alert_ops
from .quality import ARRIVAL, arrival_instant, clean_with_arrival, first_arrivals, transactions_clean

OUTCOMES = ("quarantined", "duplicate", "clean", "unaccounted")


def _union_sum(frames: list[DataFrame], keys: list[str], value: str) -> DataFrame:
    both = reduce(lambda a, b: a.unionByName(b), frames)
    return both.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Transaction ids with more than one row (all null ids form one group)."""
    return (df.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1))


def duplicate_rate(landed: DataFrame) -> DataFrame:
    """Share of landed rows that repeat an id already seen (exact)."""
    return (landed.agg(F.count(F.lit(1)).alias("bronze_rows"),
                       F.count("transaction_id").alias("id_rows"),
                       F.count_distinct("transaction_id").alias("distinct_ids"))
            .withColumn("duplicate_rate",
                        F.try_divide(F.col("id_rows") - F.col("distinct_ids"),
                                     F.col("bronze_rows")).cast("double")))


def approx_duplicate_rate(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Duplicate rate with a HyperLogLog++ distinct count (``rsd`` relative error).

    The sketch is merged map-side, so no shuffle of ids is needed at all.
    """
    return (landed.agg(F.count(F.lit(1)).alias("bronze_rows"),
                       F.count("transaction_id").alias("id_rows"),
                       F.approx_count_distinct("transaction_id", rsd).alias("approx_distinct_ids"))
            .withColumn("approx_duplicate_rate",
                        F.try_divide(F.col("id_rows") - F.col("approx_distinct_ids"),
                                     F.col("bronze_rows")).cast("double")))


def processing_totals(landed: DataFrame, threshold: float = alert_ops.THRESHOLD,
                      clean: DataFrame | None = None) -> DataFrame:
    """Landed, dead-letter, clean (processed) and alert row counts, in one row.

    ``clean`` may be passed when the clean table is already computed.
    """
    names = ["bronze_rows", "dlq_rows", "clean_rows", "alert_rows"]
    raw_side = landed.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(rules.dlq_reason().isNotNull()).alias("dlq_rows"),
        F.lit(0).cast("long").alias("clean_rows"), F.lit(0).cast("long").alias("alert_rows"))
    clean = transactions_clean(landed) if clean is None else clean
    clean_side = clean.agg(
        F.lit(0).cast("long").alias("bronze_rows"), F.lit(0).cast("long").alias("dlq_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(alert_ops.coded_reason(threshold).isNotNull()).alias("alert_rows"))
    both = raw_side.unionByName(clean_side)
    return both.agg(*[F.sum(n).cast("long").alias(n) for n in names])


def dlq_by_reason(dlq: DataFrame) -> DataFrame:
    """Dead-letter rows per error reason."""
    return dlq.groupBy("error_reason").agg(F.count(F.lit(1)).alias("rows"))


def _outcome_parts(landed: DataFrame, strict: bool):
    """Contributions (outcome, n) whose sums per outcome give the outcome counts."""
    reason = rules.dlq_reason(strict)
    raw_part = landed.select(
        F.when(reason.isNotNull(), F.lit("quarantined"))
         .otherwise(F.lit("duplicate")).alias("outcome"),
        F.lit(1).cast("long").alias("n"))
    if strict:
        firsts = first_arrivals(landed.filter(reason.isNull()))
        kept_outcome = F.lit("clean")
    else:
        firsts = first_arrivals(landed).filter(reason.isNull())
        kept_outcome = F.when(rules.passes_expectations(), F.lit("clean")) \
            .otherwise(F.lit("unaccounted"))
    moves = F.array(F.struct(kept_outcome.alias("outcome"), F.lit(1).cast("long").alias("n")),
                    F.struct(F.lit("duplicate").alias("outcome"), F.lit(-1).cast("long").alias("n")))
    first_part = firsts.select(F.explode(moves).alias("m")) \
        .select(F.col("m.outcome").alias("outcome"), F.col("m.n").alias("n"))
    return raw_part, first_part


def row_reconciliation(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Landed rows by outcome; exactly four rows, and they sum to the row count."""
    spark = landed.sparkSession
    raw_part, first_part = _outcome_parts(landed, strict)
    zeros = spark.createDataFrame([(o, 0) for o in OUTCOMES], "outcome string, n long")
    return (_union_sum([raw_part, first_part, zeros], ["outcome"], "n")
            .withColumnRenamed("n", "rows"))


def dq_daily_scorecard(landed: DataFrame) -> DataFrame:
    """Per UTC landing day: rows clean, duplicate, unaccounted and per dead-letter reason."""
    day = utc_day(arrival_instant()).alias("day")
    reason = rules.dlq_reason()
    label = F.coalesce(reason, F.lit("duplicate")).alias("outcome")
    raw_part = landed.select(day, label, F.lit(1).cast("long").alias("n"))
    firsts = first_arrivals(landed).filter(reason.isNull())
    kept = F.when(rules.passes_expectations(), F.lit("clean")).otherwise(F.lit("unaccounted"))
    moves = F.array(F.struct(kept.alias("outcome"), F.lit(1).cast("long").alias("n")),
                    F.struct(F.lit("duplicate").alias("outcome"), F.lit(-1).cast("long").alias("n")))
    first_part = (firsts.select(utc_day(F.col(ARRIVAL)).alias("day"), F.explode(moves).alias("m"))
                  .select("day", F.col("m.outcome").alias("outcome"), F.col("m.n").alias("n")))
    parts = raw_part.unionByName(first_part)
    cols = ["clean", "duplicate", "unaccounted", *rules.REASONS]
    per_day = parts.groupBy("day").agg(
        *[F.coalesce(F.sum(F.when(F.col("outcome") == c, F.col("n"))), F.lit(0)).cast("long").alias(c)
          for c in cols])
    bronze = reduce(lambda a, b: a + b, [F.col(c) for c in cols])
    return per_day.select("day", bronze.cast("long").alias("bronze_rows"), *cols)


def validator_disagreement(landed: DataFrame) -> DataFrame:
    """Where the ingest reject rule and the dead-letter rule disagree, with counts."""
    ing = F.coalesce(rules.ingest_reason(), F.lit("ok"))
    dlq = F.coalesce(rules.dlq_reason(), F.lit("ok"))
    return (landed.select(ing.alias("ingest_reason"), dlq.alias("dlq_reason"))
            .filter(F.col("ingest_reason") != F.col("dlq_reason"))
            .groupBy("ingest_reason", "dlq_reason").agg(F.count(F.lit(1)).alias("rows")))


def timestamp_parse_failures(landed: DataFrame) -> DataFrame:
    """Distinct unreadable event-time texts, how many rows carry each, and how many are clean."""
    unreadable = parse_instant(F.col("event_timestamp")).isNull()
    raw_part = landed.filter(unreadable).select(
        "event_timestamp", F.lit(1).cast("long").alias("rows"), F.lit(0).cast("long").alias("clean_rows"))
    kept = first_arrivals(landed).filter(rules.passes_expectations() & unreadable)
    clean_part = kept.select("event_timestamp", F.lit(0).cast("long").alias("rows"),
                             F.lit(1).cast("long").alias("clean_rows"))
    return (raw_part.unionByName(clean_part).groupBy("event_timestamp")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("clean_rows").cast("long").alias("clean_rows")))


VERSION_COLUMNS = ("user_id", "user_name", "account_number", "bank", "type", "amount",
                   "currency", "event_timestamp", "channel", "description")


def conflicting_duplicates(landed: DataFrame) -> DataFrame:
    """Ids delivered more than once whose copies disagree in content.

    Versions are compared by content (null equals null, NaN equals NaN).  Each
    version travels through the shuffle as a SHA-256 digest of its JSON text
    rather than as its ten columns, since descriptions can be long.  Counting is
    two map-side combined aggregations: rows per (id, version), then versions
    per id, so a hot id is reduced before it is shuffled.
    """
    version = F.sha2(F.to_json(F.struct(*[F.col(c) for c in VERSION_COLUMNS])), 256).alias("_v")
    per_version = (landed.filter(F.col("transaction_id").isNotNull())
                   .groupBy("transaction_id", version)
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy("transaction_id")
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") >= 2))


def late_arrivals(landed: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Clean rows landed ``limit_seconds`` or more after their event time."""
    c = clean_with_arrival(landed).filter(F.col("event_timestamp").isNotNull())
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    return (c.withColumn("_delay", delay)
            .filter(F.col("_delay") >= F.lit(int(limit_seconds * MICROS_PER_SECOND)))
            .select("transaction_id", "user_id", "event_timestamp", "ingested_at",
                    (F.col("_delay") / F.lit(MICROS_PER_SECOND)).alias("lateness_seconds")))


def late_arrival_histogram(landed: DataFrame) -> DataFrame:
    """Clean rows by landing delay in whole hours (negative delays included)."""
    c = clean_with_arrival(landed).filter(F.col("event_timestamp").isNotNull())
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    hours = F.floor(delay / F.lit(MICROS_PER_HOUR)).cast("long")
    return c.groupBy(hours.alias("lateness_hours")).agg(F.count(F.lit(1)).alias("rows"))
