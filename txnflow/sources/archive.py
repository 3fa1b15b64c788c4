"""The reject archive: one JSON record per rejected event, in UTC date folders.

A record is ``{"raw_event": ..., "error_reason": "...", "failed_at": "..."}``.
The writer keeps the event as the text that was sent, and stores records as JSON lines partitioned by ``year``, ``month`` and
``day``; many records share a file and no record ever replaces another, even
when two records would get the same object key.  The readers turn stored
records back into typed columns and read only the date folders in range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.times import parse_instant, utc_text
from ..sources.topic import MARKED_NAN, with_decoded, with_marked_nan

ARCHIVE_PARTITIONS = ("year", "month", "day")
_BODY_SCHEMA = "raw_event STRING, error_reason STRING, failed_at STRING, _corrupt STRING"
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def archive_documents(records: DataFrame) -> DataFrame:
    """Archive records in their stored form, one JSON document each.

    ``raw_event`` is the text of the event exactly as it was sent, readable or not.
    ``failed_at`` is ISO 8601 UTC text.
    """
    return records.select(
        "raw_event", "error_reason",
        utc_text(F.col("failed_at")).alias("failed_at"),
        "archive_key", *ARCHIVE_PARTITIONS)


def write_archive(records: DataFrame, root: str) -> None:
    """Append archive records as JSON under ``root/year=/month=/day=``."""
    archive_documents(records).write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).json(root)


def _day_bounds(from_day, to_day):
    def as_date(d):
        if d is None or isinstance(d, dt.date):
            return d
        return dt.date.fromisoformat(str(d))
    return as_date(from_day), as_date(to_day)


def read_archive_folder(spark: SparkSession, root: str, from_day=None, to_day=None) -> DataFrame:
    """Read records written by ``write_archive``, pruning date folders out of range."""
    df = spark.read.schema(
        "raw_event STRING, error_reason STRING, failed_at STRING, "
        "archive_key STRING, year INT, month INT, day INT").json(root)
    lo, hi = _day_bounds(from_day, to_day)
    key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    if lo is not None:
        df = df.filter(key >= lo.year * 10000 + lo.month * 100 + lo.day)
    if hi is not None:
        df = df.filter(key <= hi.year * 10000 + hi.month * 100 + hi.day)
    return df.select("raw_event", "error_reason", parse_instant(F.col("failed_at")).alias("failed_at"),
                     "archive_key", *ARCHIVE_PARTITIONS)


def key_day(object_key: Column) -> Column:
    """The date named by the ``YYYY/MM/DD`` part of an archive key, or null."""
    parts = F.regexp_extract(object_key, r"^dlq/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.when(parts != F.lit(""), F.try_to_date(parts, "yyyy/MM/dd"))


def _with_event(df: DataFrame) -> DataFrame:
    """Parse ``body`` once into ``_b`` and its ``raw_event`` once into ``_ev``."""
    b = (df.withColumn("_marked_body", with_marked_nan(F.col("body")))
         .withColumn("_b", F.from_json(F.col("_marked_body"), _BODY_SCHEMA, _OPTS))
         .withColumn("_body_ok", F.col("_b").isNotNull() & F.col("_b._corrupt").isNull())
         # The parsed text no longer shows whether the event was an object or a string holding one.
         .withColumn("_kind", F.schema_of_variant(F.from_json(F.col("_marked_body"), "raw_event VARIANT")["raw_event"])))
    event = F.when(F.col("_body_ok") & F.col("_kind").startswith("OBJECT"), F.col("_b.raw_event"))
    # Unlike on the topic, an amount sent as the text "NaN" is no number here.
    return (with_decoded(b, F.encode(event, "UTF-8"), "_ev", nan=MARKED_NAN)
            .withColumn("_ev_ok", F.col("_body_ok") & F.col("_ev.readable")))


def reject_archive_read(objects: DataFrame, from_day=None, to_day=None) -> DataFrame:
    """Stored reject objects as typed columns, optionally for a range of failure dates.

    The day range is also applied as a range on ``object_key`` itself, which the
    Parquet scan can use to skip row groups and files outside the range.
    """
    lo, hi = _day_bounds(from_day, to_day)
    df = objects
    if lo is not None:
        df = df.filter(F.col("object_key") >= F.lit(f"dlq/{lo:%Y/%m/%d}/"))
    if hi is not None:
        df = df.filter(F.col("object_key") < F.lit(f"dlq/{hi + dt.timedelta(days=1):%Y/%m/%d}/"))
    df = df.withColumn("key_day", key_day(F.col("object_key")))
    if lo is not None:
        df = df.filter(F.col("key_day") >= F.lit(lo))
    if hi is not None:
        df = df.filter(F.col("key_day") <= F.lit(hi))
    parsed = _with_event(df.select("object_key", "key_day", "body"))
    ev, ok = F.col("_ev"), F.col("_ev_ok")
    return parsed.select(
        "object_key", "key_day",
        F.when(F.col("_body_ok"), F.col("_b.error_reason")).alias("error_reason"),
        F.when(F.col("_body_ok"), parse_instant(F.col("_b.failed_at"))).alias("failed_at"),
        F.when(ok, ev["transaction_id"]).alias("transaction_id"),
        F.when(ok, ev["user_id"]).alias("user_id"),
        F.when(ok, ev["type"]).alias("type"),
        F.when(ok, ev["amount"]).alias("amount"))


def archive_rejects_by_day(read: DataFrame) -> DataFrame:
    """Archive objects per failure date and reason."""
    return read.groupBy("key_day", "error_reason").agg(F.count(F.lit(1)).alias("objects"))


def archive_rejects_by_user(read: DataFrame) -> DataFrame:
    """Per customer: archived objects, distinct reasons and the failure period."""
    return read.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct("error_reason").alias("reasons"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"))


def archive_duplicate_rejects(read: DataFrame) -> DataFrame:
    """Transaction ids archived in two or more objects."""
    ids = read.filter(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
    return (ids.groupBy("transaction_id").agg(
                F.count(F.lit(1)).alias("objects"),
                F.count_distinct("error_reason").alias("reasons"),
                F.min("failed_at").alias("first_failed_at"))
            .filter(F.col("objects") >= 2))


def archive_reason_recheck(objects: DataFrame) -> DataFrame:
    """Objects whose stored reason differs from the reject rule re-applied to the event."""
    parsed = _with_event(objects.select("object_key", "body"))
    fields = parsed.select(
        "object_key",
        F.when(F.col("_body_ok"), F.col("_b.error_reason")).alias("stored_reason"),
        *[F.col(f"_ev.{f}").alias(f) for f in ("transaction_id", "user_id", "amount", "type")])
    recomputed = F.coalesce(rules.ingest_reason(), F.lit("accepted"))
    return (fields.select("object_key", "stored_reason", recomputed.alias("recomputed_reason"))
            .filter(~F.col("stored_reason").eqNullSafe(F.col("recomputed_reason"))))
