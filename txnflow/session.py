"""Session settings the jobs rely on.

All times are handled as UTC instants; ISO text and calendar days are produced
in UTC, so the session time zone is pinned to UTC.  Adaptive query execution is
left on so that shuffle partitions are coalesced, skewed joins are split and
small join sides are broadcast only after their size is measured at run time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An object that repeats a key inside a message doesn't make the message unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Dedup state grows with the number of distinct ids; keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings that may change at run time on an existing session."""
    for key, value in JOB_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            # Only settable before the first stateful query of the session.
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
            continue
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and the
    driver can reach.  Where it is unset, a folder of the SQL warehouse, which is
    shared too, takes its place.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
