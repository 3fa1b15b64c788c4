"""Silver tables: the dead-letter table and the clean, deduplicated table.

First arrival
    Landed rows are grouped by exact ``transaction_id`` (all null ids form one
    group).  The first arrival is the row with the earliest ``ingested_at``
    read as an instant; ties go to the smaller ``raw_payload`` in binary order, then
    to the smaller values of the other columns.
    It is computed with ``row_number() == 1`` over that order, which Spark plans
    as a *window group limit*: every map task keeps only its own first row per
    id before the shuffle, so a hot id costs one row per task, not all its rows.

Default mode (what the project has always computed)
    Deduplicate first, then drop the kept row unless it passes the four
    expectations.  An id whose first copy is invalid yields no clean row even if
    a later copy is valid, and a row with a null type reaches neither Silver
    table.

Strict mode (``strict=True``)
    Quarantine with the strict rules first, then keep the first valid arrival,
    so later corrections survive and nothing is unaccounted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.times import parse_instant, run_time
from ..schemas import CLEAN_COLUMNS, DLQ_COLUMNS

ARRIVAL = "_arrival"


def arrival_instant() -> Column:
    """``ingested_at`` read as an instant (the order of arrival)."""
    return parse_instant(F.col("ingested_at"))


# What settles ties between copies that landed at the same instant with the same payload.
_TIE_COLUMNS = ("user_id", "user_name", "account_number", "bank", "type", "amount", "currency",
                "event_timestamp", "channel", "description")


def arrival_order() -> list[Column]:
    """Order of arrival within one transaction id; nulls come last."""
    return ([F.col(ARRIVAL).asc_nulls_last(), F.col("raw_payload").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in _TIE_COLUMNS])


def first_arrivals(landed: DataFrame, key: str = "transaction_id",
                   order: Sequence[str] = ()) -> DataFrame:
    """The first arrival of each ``key`` group, with ``_arrival`` added.

    ``order`` names the columns that tell which row came first, where landing times don't.

    The window is partitioned by a 64-bit hash of the key and the key itself:
    the same groups, but the sort that groups them starts with a well spread
    number instead of ids that share their leading characters.
    """
    w = Window.partitionBy(F.xxhash64(F.col(key)), key).orderBy(
        *(F.col(c).asc_nulls_last() for c in order) if order else arrival_order())
    return (landed.withColumn(ARRIVAL, arrival_instant())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def dlq_transactions(landed: DataFrame, now=None, strict: bool = False) -> DataFrame:
    """Every quarantined landed row, repeats included, with one error reason."""
    return (landed.withColumn("error_reason", rules.dlq_reason(strict))
            .filter(F.col("error_reason").isNotNull())
            .withColumn("failed_at", run_time(now))
            .select(*DLQ_COLUMNS))


def clean_columns(now=None, event_time: Column | None = None) -> list[Column]:
    """The clean table's columns over kept landed rows.

    Columns are copied unchanged except ``event_timestamp``, read as a UTC
    instant (``event_time`` when already parsed), and ``processed_at``, the run
    time.
    """
    ev = parse_instant(F.col("event_timestamp")) if event_time is None else event_time
    return [ev.alias(c) if c == "event_timestamp"
            else run_time(now).alias(c) if c == "processed_at" else F.col(c)
            for c in CLEAN_COLUMNS]


def _clean_projection(df: DataFrame, now, keep_arrival: bool) -> DataFrame:
    cols = clean_columns(now)
    if keep_arrival:
        cols.append(F.col(ARRIVAL).alias("ingested_at"))
    return df.select(*cols)


def clean_with_arrival(landed: DataFrame, now=None, strict: bool = False) -> DataFrame:
    """Clean rows plus ``ingested_at`` (instant) of the landed row each one keeps."""
    if strict:
        kept = first_arrivals(landed.filter(rules.dlq_reason(strict=True).isNull()))
    else:
        # Deduplicate first, validate after: the expectations apply to the
        # deduplicated output, so an invalid first copy claims its id.
        kept = first_arrivals(landed).filter(rules.passes_expectations())
    return _clean_projection(kept, now, keep_arrival=True)


def transactions_clean(landed: DataFrame, now=None, strict: bool = False) -> DataFrame:
    """The clean Silver table: one typed row per transaction id."""
    return clean_with_arrival(landed, now, strict).drop("ingested_at")


def counted_rows(landed: DataFrame, strict: bool = False) -> DataFrame:
    """The clean rows for jobs that need neither channel nor description, which are null.

    These two come last in the order of arrival, so copies that they would tell apart agree in
    every other column.  Without them, the long descriptions are neither read nor shuffled.
    """
    unread = {c: F.lit(None).cast("string") for c in ("channel", "description")}
    return transactions_clean(landed.withColumns(unread), strict=strict)


def replayable(landed: DataFrame, clean: DataFrame) -> DataFrame:
    """Landed rows that can join the clean table now: one per id that it lacks.

    Types lose their surrounding spaces and capitals.  A missing customer is taken from the
    clean rows of the same account, where these name exactly one.  Of an id's rows that are
    valid then, the first arrival is taken, in the order of the rows as they landed;
    ``error_reason`` tells what was wrong with it.
    """
    waiting = (landed.where(F.col("transaction_id").isNotNull())
               .join(clean.select("transaction_id"), "transaction_id", "left_anti")
               .withColumn("error_reason", rules.dlq_reason())
               .withColumns({"landed_user_id": F.col("user_id"), "landed_type": F.col("type")}))
    as_landed = [ARRIVAL, "raw_payload", *(f"landed_{c}" if c in ("user_id", "type") else c for c in _TIE_COLUMNS)]
    owners = (clean.where("account_number is not null and user_id <> ''").groupBy("account_number")
              .agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("other"))
              .where("user_id = other").drop("other"))
    owned = waiting.where("user_id is null").drop("user_id").join(owners, "account_number")
    repaired = waiting.where("user_id is not null").unionByName(owned)
    fixed = repaired.withColumn("type", F.lower(F.trim("type"))).where(rules.passes_expectations())
    return first_arrivals(fixed, order=as_landed).drop("landed_user_id", "landed_type")


def expectation_counts(landed: DataFrame) -> DataFrame:
    """Per named expectation, how many first-arrival rows it drops."""
    firsts = first_arrivals(landed)
    aggs = [F.count(F.lit(1)).alias("checked")]
    names = list(rules.EXPECTATIONS)
    for i, name in enumerate(names):
        aggs.append(F.count_if(~rules.expectation(name)).alias(f"f{i}"))
    totals = firsts.agg(*aggs)
    pairs = ", ".join(f"'{n}', f{i}" for i, n in enumerate(names))
    return totals.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, failed)", "checked") \
        .select("rule", F.col("checked").cast("long"), F.col("failed").cast("long"))


def lost_corrections(landed: DataFrame) -> DataFrame:
    """Ids whose first copy was invalid although a later copy was valid.

    One aggregation per id: the first arrival's validity is the minimum of the
    arrival-ordered struct, so no row-level join or full sort is needed.
    """
    valid = (F.col("user_id").isNotNull() & rules.expectation("valid_amount")
             & rules.expectation("valid_type"))
    t = arrival_instant()
    # Struct order = arrival order (each nullable field preceded by its null
    # flag, so nulls sort last); the last field puts an invalid copy first among
    # copies identical in every column compared.
    ties = []
    for c in _TIE_COLUMNS:
        ties += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    order = F.struct(t.isNull().alias("late"), t.alias("t"),
                     F.col("raw_payload").isNull().alias("pn"), F.col("raw_payload").alias("p"),
                     *ties, (~valid).alias("v"))
    keyed = (landed.filter(F.col("transaction_id").isNotNull())
             .select("transaction_id", valid.alias("_valid"), order.alias("_order")))
    per_id = keyed.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if("_valid").alias("valid_copies"),
        F.min("_order").alias("_first"))
    return (per_id.filter(F.col("_first.v") & (F.col("valid_copies") > 0))
            .select("transaction_id", "copies", "valid_copies",
                    F.col("_first.t").alias("first_ingested_at")))
