"""Batch jobs over the stored tables under one root folder.

Each job takes ``(spark, root)``, reads what it needs from ``root`` (the
landing table ``transactions_raw``, the topic ``wire_messages`` or the archive
``reject_archive``) and returns a DataFrame; nothing is collected.  Jobs are
thin: all logic lives in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import alerts as A
from ..operators import balances as B
from ..operators import customers as C
from ..operators import features as FE
from ..operators import ingest as I
from ..operators import quality as Q
from ..operators import reports as R
from ..session import configure, new_work_dir
from ..sources import archive as AR
from ..sources import contract as CT
from ..sources import topic as T
from ..sources import tables
from ..sources.tables import read_table
from .chain import TableChain

LANDING = "transactions_raw"
TOPIC = "wire_messages"
ARCHIVE = "reject_archive"


def landed(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, LANDING)


def messages(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, TOPIC)


def archive_objects(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, ARCHIVE)


def clean(spark: SparkSession, root: str) -> DataFrame:
    return Q.transactions_clean(landed(spark, root))


def counted(spark: SparkSession, root: str) -> DataFrame:
    return Q.counted_rows(landed(spark, root))


# Silver tables -------------------------------------------------------------

def dlq_transactions(spark, root):
    return tables.saved(Q.dlq_transactions(landed(spark, root)), "dlq_transactions")


def dlq_transactions_strict(spark, root):
    return Q.dlq_transactions(landed(spark, root), strict=True)


def transactions_clean(spark, root):
    return tables.saved(Q.transactions_clean(landed(spark, root)), "transactions_clean")


def transactions_clean_strict(spark, root):
    return Q.transactions_clean(landed(spark, root), strict=True)


def expectation_counts(spark, root):
    return Q.expectation_counts(landed(spark, root))


def lost_corrections(spark, root):
    return Q.lost_corrections(landed(spark, root))


def dlq_replay(spark, root):
    """Build the tables from all landed rows, then replay what was kept out of the clean one."""
    rows = landed(spark, root)
    chain = TableChain(spark, new_work_dir(spark, "replay"))
    chain.process(rows, 0)
    return chain.replay(rows).drop("processed_at")


# Alerts ----------------------------------------------------------------------

def fraud_alerts(spark, root):
    return tables.saved(A.fraud_alerts(clean(spark, root)), "fraud_alerts")


def large_amount_alerts(spark, root):
    return A.large_amount_alerts(clean(spark, root))


def alert_rule_mismatch(spark, root):
    return A.alert_rule_mismatch(clean(spark, root))


def high_frequency_alerts(spark, root):
    return A.high_frequency_alerts(clean(spark, root))


def repeated_amount_alerts(spark, root):
    return A.repeated_amount_alerts(clean(spark, root))


def fraud_rule_hits(spark, root):
    return A.fraud_rule_hits(clean(spark, root))


def fraud_incidents(spark, root):
    return A.fraud_incidents(clean(spark, root))


def suspicious_users(spark, root):
    return A.suspicious_users(clean(spark, root))


def alerts_per_user(spark, root):
    return A.alerts_per_user(A.fraud_alerts(clean(spark, root)))


def alerts_by_reason(spark, root):
    return A.alerts_by_reason(A.fraud_alerts(clean(spark, root)))


# Gold ------------------------------------------------------------------------

def user_balances(spark, root):
    return tables.saved(B.user_balances(counted(spark, root)), "user_balances")


def user_balances_by_user(spark, root):
    return B.user_balances_by_user(counted(spark, root))


def user_balances_strict(spark, root):
    return B.user_balances(Q.counted_rows(landed(spark, root), strict=True))


def currency_mix(spark, root):
    return B.currency_mix(counted(spark, root))


def top_balances(spark, root):
    return B.top_balances(B.user_balances(counted(spark, root)))


def split_customer_profiles(spark, root):
    return B.split_customer_profiles(counted(spark, root))


def running_balance_series(spark, root):
    return B.running_balance_series(counted(spark, root))


def daily_user_movements(spark, root):
    return B.daily_user_movements(counted(spark, root))


def daily_close_restatements(spark, root):
    return B.daily_close_restatements(Q.clean_with_arrival(landed(spark, root)))


def customer_profile_history(spark, root):
    return B.customer_profile_history(Q.clean_with_arrival(landed(spark, root)))


def consolidated_balances(spark, root):
    return C.consolidated_balances(counted(spark, root))


def fraud_model_features(spark, root):
    return FE.fraud_model_features(tables.saved(clean(spark, root), "transactions_clean"))


# Reports ---------------------------------------------------------------------

def duplicate_audit_clean(spark, root):
    return R.duplicate_audit(clean(spark, root))


def duplicate_audit_bronze(spark, root):
    return R.duplicate_audit(landed(spark, root))


def duplicate_rate(spark, root):
    return R.duplicate_rate(landed(spark, root))


def approx_duplicate_rate(spark, root):
    return R.approx_duplicate_rate(landed(spark, root))


def processing_totals(spark, root):
    return R.processing_totals(landed(spark, root))


def dlq_by_reason(spark, root):
    return R.dlq_by_reason(Q.dlq_transactions(landed(spark, root)))


def row_reconciliation(spark, root):
    return R.row_reconciliation(landed(spark, root))


def row_reconciliation_strict(spark, root):
    return R.row_reconciliation(landed(spark, root), strict=True)


def dq_daily_scorecard(spark, root):
    return R.dq_daily_scorecard(landed(spark, root))


def validator_disagreement(spark, root):
    return R.validator_disagreement(landed(spark, root))


def timestamp_parse_failures(spark, root):
    return R.timestamp_parse_failures(landed(spark, root))


def conflicting_duplicates(spark, root):
    return R.conflicting_duplicates(landed(spark, root))


def late_arrivals(spark, root):
    return R.late_arrivals(landed(spark, root))


def late_arrival_histogram(spark, root):
    return R.late_arrival_histogram(landed(spark, root))


# Topic and ingest -------------------------------------------------------------

def wire_decode(spark, root):
    return T.wire_decode(messages(spark, root))


def wire_publish(spark, root):
    """Publish every landed row as a message of a text topic and list the messages."""
    topic = new_work_dir(spark, "published")
    T.publish(landed(spark, root), topic)
    return spark.read.text(topic)


def wire_roundtrip(spark, root):
    return T.wire_roundtrip(landed(spark, root))


def malformed_messages(spark, root):
    return T.malformed_messages(messages(spark, root))


def topic_schema_profile(spark, root):
    return T.topic_schema_profile(messages(spark, root))


def message_contract_enforcement(spark, root):
    """Sort all messages by the event contract and list what the quarantined ones break."""
    quarantined = CT.enforce_contract(messages(spark, root), new_work_dir(spark, "contract"))
    return CT.contract_breaches(quarantined)


def landing_fidelity_audit(spark, root):
    return T.landing_fidelity_audit(landed(spark, root))


def topic_redeliveries(spark, root):
    return T.topic_redeliveries(messages(spark, root))


def ingest_validation(spark, root):
    return I.ingest_validation(messages(spark, root))


def ingest_rejects_by_reason(spark, root):
    return I.ingest_rejects_by_reason(messages(spark, root))


def reject_records(spark, root):
    return I.reject_records(messages(spark, root))


def landed_rows(spark, root):
    return I.landed_rows(messages(spark, root))


# Reject archive ----------------------------------------------------------------

def reject_archive_read(spark, root, from_day=None, to_day=None):
    return AR.reject_archive_read(archive_objects(spark, root), from_day, to_day)


def archive_rejects_by_day(spark, root):
    return AR.archive_rejects_by_day(reject_archive_read(spark, root))


def archive_rejects_by_user(spark, root):
    return AR.archive_rejects_by_user(reject_archive_read(spark, root))


def archive_duplicate_rejects(spark, root):
    return AR.archive_duplicate_rejects(reject_archive_read(spark, root))


def archive_reason_recheck(spark, root):
    return AR.archive_reason_recheck(archive_objects(spark, root))
