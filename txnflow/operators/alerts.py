"""Fraud alerts over clean transactions.

Two alert rules exist and disagree:

* the *coded* rule flags every withdrawal and any amount above the threshold,
  labelling ``large_withdrawal`` by amount alone (so a large deposit is
  labelled so) and ``high_value_transaction`` otherwise;
* the *documented* rule flags only amounts above the threshold and labels them
  by type: ``large_withdrawal`` for withdrawals, ``high_value_transaction`` for
  the rest.

Two burst detectors look for the patterns the event simulator plants: many
transactions by one customer within seconds, and the same amount repeated
within a short horizon.  Both are trailing-window counts computed per customer
and time bucket (see ``sequence``), so one very busy customer does not end up
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import amount_parts, combine_parts, exact_sum
from ..functions.times import MICROS_PER_SECOND, run_time
from ..schemas import ALERT_COLUMNS
from .sequence import joined_runs, trailing_count, trailing_counts

THRESHOLD = 100_000.0
LARGE = "large_withdrawal"
HIGH = "high_value_transaction"

HIGH_FREQUENCY_LIMIT = 6
HIGH_FREQUENCY_HORIZON_S = 2.0
REPEATED_AMOUNT_LIMIT = 3
REPEATED_AMOUNT_HORIZON_S = 60.0
INCIDENT_GAP_S = 60.0


def coded_reason(threshold: float = THRESHOLD) -> Column:
    """Label the coded rule gives a clean row, or null when it does not flag it."""
    amount, typ = F.col("amount"), F.col("type")
    return (F.when(amount > F.lit(threshold), F.lit(LARGE))
            .when(typ == F.lit("withdrawal"), F.lit(HIGH)))


def documented_reason(threshold: float = THRESHOLD) -> Column:
    """Label the documented rule gives a clean row, or null when it does not flag it."""
    return F.when(F.col("amount") > F.lit(threshold),
                  F.when(F.col("type") == F.lit("withdrawal"), F.lit(LARGE))
                  .otherwise(F.lit(HIGH)))


def _alerts(clean: DataFrame, reason: Column, now) -> DataFrame:
    return (clean.withColumn("fraud_reason", reason)
            .filter(F.col("fraud_reason").isNotNull())
            .withColumn("flagged_at", run_time(now))
            .select(*ALERT_COLUMNS))


def fraud_alerts(clean: DataFrame, threshold: float = THRESHOLD, now=None) -> DataFrame:
    """Alerts by the coded rule: every withdrawal and any amount above ``threshold``."""
    return _alerts(clean, coded_reason(threshold), now)


def large_amount_alerts(clean: DataFrame, threshold: float = THRESHOLD, now=None) -> DataFrame:
    """Alerts by the documented rule: amounts above ``threshold``, labelled by type."""
    return _alerts(clean, documented_reason(threshold), now)


def alert_rule_mismatch(clean: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Clean rows where the coded and documented rules disagree (flag or label)."""
    return (clean.select("transaction_id", "type", "amount",
                         coded_reason(threshold).alias("coded_reason"),
                         documented_reason(threshold).alias("documented_reason"))
            .filter(~F.col("coded_reason").eqNullSafe(F.col("documented_reason"))))


def with_high_frequency_count(clean: DataFrame, horizon_s: float = HIGH_FREQUENCY_HORIZON_S,
                              out: str = "window_count", bucket_seconds=None) -> DataFrame:
    """Add the number of the user's rows in ``[t - horizon, t]`` to each row."""
    return trailing_count(clean, ["user_id"], "event_timestamp", horizon_s, out,
                          bucket_seconds)


def with_repeated_amount_count(clean: DataFrame, horizon_s: float = REPEATED_AMOUNT_HORIZON_S,
                               out: str = "window_count", bucket_seconds=None) -> DataFrame:
    """Add the number of the user's rows of equal amount in ``[t - horizon, t]``."""
    return trailing_count(clean, ["user_id", "amount"], "event_timestamp", horizon_s, out,
                          bucket_seconds)


def high_frequency_alerts(clean: DataFrame, limit: int = HIGH_FREQUENCY_LIMIT,
                          horizon_s: float = HIGH_FREQUENCY_HORIZON_S,
                          bucket_seconds=None) -> DataFrame:
    """Rows where the customer made ``limit`` or more transactions within ``horizon_s``."""
    slim = clean.select("transaction_id", "user_id", "event_timestamp", "amount")
    return (with_high_frequency_count(slim, horizon_s, bucket_seconds=bucket_seconds)
            .filter(F.col("window_count") >= limit)
            .select("transaction_id", "user_id", "event_timestamp", "amount",
                    F.col("window_count").cast("long")))


def repeated_amount_alerts(clean: DataFrame, limit: int = REPEATED_AMOUNT_LIMIT,
                           horizon_s: float = REPEATED_AMOUNT_HORIZON_S,
                           bucket_seconds=None) -> DataFrame:
    """Rows where the customer sent the same amount ``limit`` or more times within ``horizon_s``."""
    slim = clean.select("transaction_id", "user_id", "amount", "event_timestamp")
    return (with_repeated_amount_count(slim, horizon_s, bucket_seconds=bucket_seconds)
            .filter(F.col("window_count") >= limit)
            .select("transaction_id", "user_id", "amount", "event_timestamp",
                    F.col("window_count").cast("long")))


def with_burst_counts(clean: DataFrame) -> DataFrame:
    """The columns that the rules read, with both burst counts as ``_hf`` and ``_ra``."""
    slim = clean.select("transaction_id", "user_id", "amount", "type", "event_timestamp")
    return trailing_counts(slim, ["user_id"], "event_timestamp", {
        "_hf": ((), HIGH_FREQUENCY_HORIZON_S), "_ra": (("amount",), REPEATED_AMOUNT_HORIZON_S)})


def fraud_rule_hits(clean: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every rule each clean transaction meets, one row per (transaction, rule).

    The four rules are evaluated in one pass over the clean rows: the two
    threshold rules as columns, then the two burst counts as windows over one exchange,
    and the hits are unpivoted with ``explode`` (no joins).
    """
    flagged = with_burst_counts(clean)
    hits = F.array(
        F.struct(F.lit("coded").alias("rule"), coded_reason(threshold).alias("label")),
        F.struct(F.lit("documented").alias("rule"), documented_reason(threshold).alias("label")),
        F.struct(F.lit("high_frequency").alias("rule"),
                 F.when(F.col("_hf") >= HIGH_FREQUENCY_LIMIT, F.lit("high_frequency")).alias("label")),
        F.struct(F.lit("repeated_amount").alias("rule"),
                 F.when(F.col("_ra") >= REPEATED_AMOUNT_LIMIT, F.lit("repeated_amount")).alias("label")),
    )
    return (flagged.select("transaction_id", "user_id", "amount", F.explode(hits).alias("h"))
            .filter(F.col("h.label").isNotNull())
            .select("transaction_id", F.col("h.rule").alias("rule"),
                    F.col("h.label").alias("label"), "user_id", "amount"))


def suspicious_users(clean: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Customers ranked for review by how many clean transactions each rule flags."""
    flagged = with_burst_counts(clean)
    c = coded_reason(threshold).isNotNull()
    d = documented_reason(threshold).isNotNull()
    h = F.coalesce(F.col("_hf") >= HIGH_FREQUENCY_LIMIT, F.lit(False))
    r = F.coalesce(F.col("_ra") >= REPEATED_AMOUNT_LIMIT, F.lit(False))
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(c).alias("coded"),
        F.count_if(d).alias("documented"),
        F.count_if(h).alias("high_frequency"),
        F.count_if(r).alias("repeated_amount"),
        F.count_if(c | d | h | r).alias("flagged"))
    return per_user.filter(F.col("flagged") > 0)


def alerts_per_user(alerts: DataFrame) -> DataFrame:
    """Per customer and alert category: alerts raised, total and largest amount."""
    return alerts.groupBy("user_id", "fraud_reason").agg(
        F.count(F.lit(1)).alias("alerts"),
        exact_sum(F.col("amount")).alias("amount"),
        F.max("amount").alias("largest"))


def alerts_by_reason(alerts: DataFrame) -> DataFrame:
    """Dashboard breakdown of alerts by category, with their total amount."""
    return alerts.groupBy("fraud_reason").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum(F.col("amount")).alias("amount"))


def fraud_incidents(clean: DataFrame, gap_seconds: float = INCIDENT_GAP_S,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Bursts of a customer's transactions that a reviewer can open as one case.

    Transactions at most ``gap_seconds`` apart belong together.  A burst is an incident
    when one of its transactions is over the threshold or meets a burst rule; the coded rule
    doesn't count, as it flags every withdrawal.  Rows without an event time take no part.
    """
    found = {"documented": documented_reason(threshold).isNotNull(),
             "high_frequency": F.col("_hf") >= HIGH_FREQUENCY_LIMIT,
             "repeated_amount": F.col("_ra") >= REPEATED_AMOUNT_LIMIT}
    exact, huge = amount_parts(F.col("amount"))
    one = F.lit(1).cast("long")
    rows = (with_burst_counts(clean.where(F.col("event_timestamp").isNotNull()))
            .select("user_id", F.struct("event_timestamp", "transaction_id").alias("first"),
                    F.col("event_timestamp").alias("ended_at"), one.alias("transactions"),
                    exact.alias("exact"), huge.alias("huge"), *[c.alias(rule) for rule, c in found.items()])
            .withColumn("flagged", F.greatest(*found).cast("long")))
    gap = int(round(gap_seconds * MICROS_PER_SECOND))
    bursts = joined_runs(
        rows, ["user_id"], "ended_at", "first",
        lambda above: F.unix_micros("first.event_timestamp") - F.unix_micros(above("ended_at")) > gap,
        {"first": F.min("first"), "ended_at": F.max("ended_at")}
        | {c: F.sum(c) for c in ("transactions", "flagged", "exact", "huge")} | {rule: F.max(rule) for rule in found},
        "burst")
    return bursts.where("flagged > 0").select(
        F.col("first.transaction_id").alias("first_transaction_id"), "user_id",
        F.col("first.event_timestamp").alias("started_at"), "ended_at", "transactions", "flagged",
        combine_parts(F.col("exact"), F.col("huge")).alias("amount"),
        F.concat_ws(",", *[F.when(F.col(rule), rule) for rule in sorted(found)]).alias("rules"))
