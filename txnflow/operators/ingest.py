"""The consumer's work, as Spark jobs: topic messages to landed rows and rejects.

Every message is landed, bad and repeated ones included; the consumer's reject
rule only decides which messages are *also* archived as rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.times import MICROS_PER_SECOND, parse_instant, run_time, utc_text
from ..schemas import BRONZE_COLUMNS, EVENT_FIELDS
from ..sources.topic import body_text, with_decoded, with_null_named


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with their decoded event fields as top-level columns."""
    return with_decoded(messages, F.col("value"), "_e") \
        .select(*messages.columns, *[F.col(f"_e.{f}").alias(f) for f in EVENT_FIELDS],
                F.col("_e.corrupt").alias("corrupt"))


def ingest_validation(messages: DataFrame) -> DataFrame:
    """The consumer's first-match reject reason per message (null to accept)."""
    return decoded(messages).select("msg_partition", "msg_offset",
                                    rules.ingest_reason().alias("reason"))


def ingest_rejects_by_reason(messages: DataFrame) -> DataFrame:
    """Messages per reject reason, ``accepted`` standing for no reason."""
    return (ingest_validation(messages)
            .groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def feed_health(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: volume, unreadable and rejected messages, and delays in seconds.

    A message's delay is its arrival minus its event time; those without a readable one have
    none.  The median and the 99th percentile are approximate, to a ten-thousandth in rank.
    """
    event = lambda field: F.col(f"_e.{field}")
    delay = (F.unix_micros("broker_ts") - F.unix_micros(parse_instant(event("timestamp")))) / MICROS_PER_SECOND
    rows = with_decoded(messages.select("broker_ts", "value"), F.col("value"), "_e").select(
        F.date_trunc("hour", "broker_ts").alias("hour"), F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"),
        event("readable").alias("readable"), delay.alias("delay"), *[event(f).alias(f) for f in ("transaction_id", "user_id", "amount", "type")])
    return (rows.withColumn("reason", rules.ingest_reason()).groupBy("hour").agg(
                F.count("*").alias("messages"), F.sum("size").cast("bigint").alias("bytes"), F.count_if(~F.col("readable")).alias("unreadable"),
                F.count("reason").alias("rejected"), F.percentile_approx("delay", [0.5, 0.99], 10_000).alias("delays"))
            .select("hour", "messages", "bytes", "unreadable", "rejected",
                    F.get("delays", F.lit(0)).alias("median_delay"), F.get("delays", F.lit(1)).alias("p99_delay")))


def landed_rows(messages: DataFrame, now=None, keep: Sequence[str] = ()) -> DataFrame:
    """One landing-table row per message, nothing dropped or merged.

    ``raw_payload`` is the original body text, so the landing table is an exact
    copy of what was received; ``ingested_at`` is the landing time as ISO 8601
    UTC text.  ``keep`` names message columns to add.
    """
    d = decoded(messages)
    cols = list(keep)
    for c in BRONZE_COLUMNS:
        if c == "event_timestamp":
            cols.append(F.col("timestamp").alias(c))
        elif c == "ingested_at":
            cols.append(utc_text(run_time(now)).alias(c))
        elif c == "raw_payload":
            cols.append(body_text(F.col("value")).alias(c))
        else:
            cols.append(F.col(c))
    return d.select(*cols)


def archive_key(failed_at: Column, transaction_id: Column, id_is_null: Column) -> Column:
    """``dlq/YYYY/MM/DD/<id>_<HHMMSS>.json`` from the UTC failure time.

    Without an id its part is ``None`` where the event holds a null (``id_is_null``), and
    ``unknown`` where it doesn't name one.
    """
    return F.concat(F.lit("dlq/"), F.date_format(failed_at, "yyyy/MM/dd"), F.lit("/"),
                    F.coalesce(transaction_id, F.when(id_is_null, "None").otherwise("unknown")), F.lit("_"),
                    F.date_format(failed_at, "HHmmss"), F.lit(".json"))


def reject_records(messages: DataFrame, now=None) -> DataFrame:
    """One archive record per rejected message, every delivery counted.

    ``raw_event`` is the original body text; ``year``/``month``/``day`` are the
    UTC date parts of ``failed_at`` and serve as the archive's folders.
    """
    d = decoded(messages).withColumn("error_reason", rules.ingest_reason()) \
        .filter(F.col("error_reason").isNotNull())
    failed_at = run_time(now)
    return with_null_named(d, "value", "transaction_id", "_id_is_null").select(
        body_text(F.col("value")).alias("raw_event"),
        "error_reason",
        failed_at.alias("failed_at"),
        F.year(failed_at).alias("year"), F.month(failed_at).alias("month"),
        F.dayofmonth(failed_at).alias("day"),
        archive_key(failed_at, F.col("transaction_id"), F.col("_id_is_null")).alias("archive_key"))
