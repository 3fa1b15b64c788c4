"""The dashboard refresh and the daily movements agree with the reports they summarise."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from txnflow.operators import balances, quality, reports
from txnflow.plans.dashboard import dashboard_refresh

from .conftest import data_dir


def _landed(spark):
    return spark.read.parquet(os.path.join(data_dir(), "odd", "transactions_raw.parquet"))


def test_widgets_match_reports(spark, tmp_path):
    landed = _landed(spark)
    rows = dashboard_refresh(spark, landed, str(tmp_path / "dashboard")).collect()
    widgets = {}
    for r in rows:
        widgets.setdefault(r.widget, []).append(r)
    totals = reports.processing_totals(landed).collect()[0].asDict()
    assert {r.item: r.rows for r in widgets["processing_totals"]} == totals
    dlq = {r.error_reason: r.rows for r in reports.dlq_by_reason(quality.dlq_transactions(landed)).collect()}
    assert {r.item: r.rows for r in widgets["dlq_by_reason"]} == dlq
    top = balances.top_balances(balances.user_balances(quality.transactions_clean(landed))).collect()
    assert [(r.position, r.item) for r in sorted(widgets["top_balances"], key=lambda r: r.position)] \
        == [(r.rank, r.user_id) for r in top]
    rate = reports.duplicate_rate(landed).collect()[0]
    assert abs(widgets["duplicate_rate"][0].value - rate.duplicate_rate) < 1e-12


def test_daily_movements_add_up_to_balances(spark):
    clean = quality.transactions_clean(_landed(spark))
    by_user = {r.user_id: r.balance for r in balances.user_balances_by_user(clean).collect()}
    daily = (balances.daily_user_movements(clean).groupBy("user_id")
             .agg(F.sum("net").alias("net")).collect())
    undated = (clean.filter(F.col("event_timestamp").isNull()).groupBy("user_id")
               .agg(F.sum(F.when(F.col("type") == "deposit", F.col("amount"))
                          .otherwise(-F.col("amount"))).alias("net")).collect())
    total = {}
    for r in daily + undated:
        total[r.user_id] = total.get(r.user_id, 0.0) + r.net
    assert set(total) == set(by_user)
    for user, bal in by_user.items():
        assert abs(total[user] - bal) < 1e-6
