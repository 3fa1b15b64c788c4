"""Physical plans: map-side reduction, pushdown, pruning, and no Python in any job."""

from __future__ import annotations

import inspect
import os

import pytest

from txnflow.operators import balances
from txnflow.plans import jobs

from .conftest import data_dir, plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _root():
    return os.path.join(data_dir(), "sf0.001")


def _jobs():
    skip = {"landed", "messages", "archive_objects", "clean", "counted"}
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and n not in skip)


@pytest.mark.parametrize("name", _jobs())
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, _root()), "extended")
    assert not any(node in plan for node in PYTHON_NODES), name


def test_first_arrival_reduced_before_shuffle(spark):
    plan = plan_text(jobs.clean(spark, _root()))
    assert any(line.startswith("Arguments") and "row_number(), 1, Partial" in line
               for line in plan.splitlines())
    # The partial limit sits below (before) the exchange in the tree.
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_gold_scan_is_pruned(spark):
    plan = plan_text(balances.user_balances(jobs.counted(spark, _root())))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    # The currency decides between copies that differ in event time, so it is read.
    for unused in ("description", "channel"):
        assert unused not in schema
    assert "IsNotNull(transaction_id)" in plan


def test_top_k_keeps_k_rows_per_task(spark):
    plan = plan_text(jobs.top_balances(spark, _root()))
    assert plan.count("WindowGroupLimit") >= 2


def test_approx_distinct_needs_no_key_shuffle(spark):
    plan = plan_text(jobs.approx_duplicate_rate(spark, _root()))
    assert "hashpartitioning(transaction_id" not in plan


def test_archive_day_range_pushed_to_scan(spark):
    plan = plan_text(jobs.reject_archive_read(spark, os.path.join(data_dir(), "sf0.001"),
                                              "2026-03-02", "2026-03-03"))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(object_key" in pushed and "LessThan(object_key" in pushed
