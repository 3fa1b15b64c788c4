"""Every batch job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from txnflow.plans import duckdb_sql, jobs

from .conftest import assert_same_rows, data_dir, duckdb_rows

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_JOB))
def test_job_matches_duckdb(spark, name, root):
    folder = os.path.join(data_dir(), root)
    actual = getattr(jobs, name)(spark, folder).collect()
    expected = duckdb_rows(folder, duckdb_sql.BY_JOB[name])
    assert_same_rows(actual, expected)


def _open_ties(folder):
    """Ids whose earliest copies agree on every ordered column but not on the rest.

    The rules leave the kept copy open among those (currency, channel and
    description are not ordered), so the tables may differ there.
    """
    import datetime as dt
    rows = duckdb_rows(folder, "SELECT * FROM transactions_raw")
    by_id = {}
    for r in rows:
        try:
            t = dt.datetime.fromisoformat(r[11])
        except (TypeError, ValueError):
            t = None
        ordered = (t is None, t or dt.datetime.min.replace(tzinfo=dt.timezone.utc), r[12] or "",
                   repr((r[11], r[1], r[2], r[3], r[4], r[5], r[6], r[8])))
        by_id.setdefault(r[0], []).append((ordered, repr(r[:11])))
    tied = set()
    for tid, copies in by_id.items():
        first = min(k for k, _ in copies)
        if len({content for k, content in copies if k == first}) > 1:
            tied.add(tid)
    return tied


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(duckdb_sql.WITHOUT_RUN_TIME))
def test_silver_table_matches_duckdb(spark, name, root):
    folder = os.path.join(data_dir(), root)
    sql, run_time_column = duckdb_sql.WITHOUT_RUN_TIME[name]
    tied = set() if name.startswith("dlq") else _open_ties(folder)
    df = getattr(jobs, name)(spark, folder)
    actual = [r for r in df.drop(run_time_column).collect() if r[0] not in tied]
    expected = [r for r in duckdb_rows(folder, sql) if r[0] not in tied]
    assert_same_rows(actual, expected)
