"""Refresh the five dashboard widgets together.

The widgets are: processing totals, the duplicate rate, dead-letter rows by
reason, alerts by category and the ten highest balances.  Three of them need
the clean table; it is computed once, written under the output folder (which
also cuts the lineage), and read back by all three, so the deduplication
shuffle runs once per refresh instead of once per widget.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as alert_ops
from ..operators import balances as balance_ops
from ..operators import quality
from ..operators import reports
from ..session import configure

WIDGETS = ("processing_totals", "duplicate_rate", "dlq_by_reason", "alerts_by_reason",
           "top_balances")


def _long(df: DataFrame, widget: str, item, rows=None, value=None, position=None) -> DataFrame:
    return df.select(F.lit(widget).alias("widget"),
                     (position if position is not None else F.lit(None)).cast("int").alias("position"),
                     item.cast("string").alias("item"),
                     (rows if rows is not None else F.lit(None)).cast("long").alias("rows"),
                     (value if value is not None else F.lit(None)).cast("double").alias("value"))


def dashboard_refresh(spark: SparkSession, landed: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Recompute and store every widget under ``out_dir``; return them in long form.

    Columns: ``widget``, ``position`` (rank for the top balances), ``item``
    (figure name, reason, category or customer id), ``rows`` (a count) and
    ``value`` (a rate, an amount or a balance).
    """
    configure(spark)
    clean_path = os.path.join(out_dir, "_shared_clean")
    quality.transactions_clean(landed).write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)

    figures = {
        "processing_totals": reports.processing_totals(landed, clean=clean),
        "duplicate_rate": reports.duplicate_rate(landed),
        "dlq_by_reason": reports.dlq_by_reason(quality.dlq_transactions(landed)),
        "alerts_by_reason": alert_ops.alerts_by_reason(alert_ops.fraud_alerts(clean)),
        "top_balances": balance_ops.top_balances(balance_ops.user_balances(clean), k),
    }
    for name, df in figures.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    w = {name: spark.read.parquet(os.path.join(out_dir, name)) for name in WIDGETS}

    totals = w["processing_totals"].select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).alias("v"))
        for c in ("bronze_rows", "dlq_rows", "clean_rows", "alert_rows")])).alias("t"))
    parts = [
        _long(totals, "processing_totals", F.col("t.k"), rows=F.col("t.v")),
        _long(w["duplicate_rate"], "duplicate_rate", F.lit("duplicate_rate"),
              rows=F.col("id_rows") - F.col("distinct_ids"), value=F.col("duplicate_rate")),
        _long(w["dlq_by_reason"], "dlq_by_reason", F.col("error_reason"), rows=F.col("rows")),
        _long(w["alerts_by_reason"], "alerts_by_reason", F.col("fraud_reason"),
              rows=F.col("rows"), value=F.col("amount")),
        _long(w["top_balances"], "top_balances", F.col("user_id"),
              rows=F.col("transaction_count"), value=F.col("balance"), position=F.col("rank")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
