"""Named tables stored as Parquet folders, with a comment and a quality tier.

A table is a Parquet dataset at a path.  ``register_table`` also records it in
the session catalog as an external table with ``COMMENT`` and
``TBLPROPERTIES ('quality' = ...)``, which is how the Bronze/Silver/Gold tiers
are declared.  The format is a parameter so that a lakehouse format can be used
where its connector is installed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import new_work_dir


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.format(fmt).load(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows stored as a new table under the shared work folder, as read back from it."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: Oldest files, before the newest one seen, that streams still read: a century, so
#: that backfills and copies that keep their file times are never skipped.
MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int = 100, max_file_age: str = MAX_FILE_AGE,
                max_bytes_per_trigger: int | str | None = None, **options) -> DataFrame:
    """New files of a folder as a stream with a declared schema and a cap per micro-batch.

    The cap is a number of files or, with ``max_bytes_per_trigger``, their size (such as
    ``"10g"``), which keeps batches alike where file sizes differ.  A micro-batch takes at least
    one file.
    """
    cap = {"maxFilesPerTrigger": max_files_per_trigger} if max_bytes_per_trigger is None \
        else {"maxBytesPerTrigger": max_bytes_per_trigger}
    return (spark.readStream.format(fmt).schema(schema).options(**cap)
            .option("maxFileAge", max_file_age).options(**options).load(path))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str,
                   schema: T.StructType, comment: str, quality: str,
                   fmt: str = "parquet", partitioned_by=()) -> None:
    """Create the catalog entry for a stored table if it does not exist yet.

    ``name`` may be qualified with a database, as ``database.table``.
    """
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    safe_comment = comment.replace("'", "\\'")
    quoted = ".".join(f"`{p}`" for p in name.split("."))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted} ({_ddl(schema)}) USING {fmt}"
        f"{parts} LOCATION '{path}' COMMENT '{safe_comment}' "
        f"TBLPROPERTIES ('quality' = '{quality}')")
