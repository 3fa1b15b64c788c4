"""Reading corpus tables, storing intermediate ones, and helpers for Arrow batches."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from txnflow.session import new_work_dir


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read again.

    This cuts the lineage: later steps survive lost executors without recomputing it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, a null one as an empty string."""
    return [t or "" for t in batch.column(column).to_pylist()]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and inner path of a URI or absolute path (local, HDFS, S3, GCS).

    Spark's names for S3, ``s3a`` and ``s3n``, are taken as well.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
