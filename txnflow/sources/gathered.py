"""Tables that grow by small increments, with their rows also gathered in few files.

Increments are appended as ``batch_id=N/<by>=...`` folders, which streams follow and which
are never rewritten.  ``gather`` copies the rows of all finished increments into few files per
value of ``by``.  Which copies count is written last, as one file; until then readers use what
was there before, so a job that stops midway leaves the table whole.  Readers take the
gathered rows and the increments after them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import path_exists, remove_folder

BATCH = "batch_id"
#: Folder name of a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
TARGET_BYTES = 256 << 20


@dataclass
class Layout:
    """The increments that were gathered, and the run that wrote each value's files last."""

    version: int = 0
    first: int = 0
    last: int = -1
    runs: dict[str, int] = field(default_factory=dict)

    def covers(self) -> Column:
        return F.col(BATCH).between(self.first, self.last)


@dataclass
class GatheredTable:
    """The table stored at ``path``, partitioned by increment and by the column ``by``.

    ``schema`` has both columns.  ``made`` names increment folders written in this run, which
    alone ``remove_replaced`` may delete.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    by: str
    made: set[str] = field(default_factory=set)

    def _place(self, name: str) -> str:
        return f"{self.path}_gathered/{name}"

    def _value(self) -> Column:
        return F.coalesce(F.col(self.by).cast("string"), F.lit(NULL_FOLDER))

    def layout(self) -> Layout:
        if not path_exists(self.spark, self._place("layouts")):
            return Layout()
        rows = self.spark.read.schema("first long, last long, value string, run int, version int").parquet(self._place("layouts"))
        newest = rows.where(F.col("version") == rows.agg(F.max("version")).scalar()).collect()
        if not newest:
            return Layout()
        return Layout(newest[0].version, newest[0].first, newest[0].last, {r.value: r.run for r in newest})

    def _sources(self, layout: Layout, values: set[str] | None = None) -> list[DataFrame]:
        """The gathered files and the increments after them; only those of the ``values`` given."""
        folders = [self._place(f"rows/run={run}/{self.by}={value}") for value, run in layout.runs.items()
                   if values is None or value in values]
        gathered = [self.spark.read.schema(self.schema).option("basePath", self._place("rows")).parquet(*folders)] if folders else []
        increments = []
        if path_exists(self.spark, self.path):
            increments = [self.spark.read.schema(self.schema).parquet(self.path).where(~layout.covers())]
        found = gathered + increments
        return found if values is None else [rows.where(self._value().isin(sorted(values))) for rows in found]

    def read(self, values: set[str] | None = None) -> DataFrame:
        """The rows of the table, each once; with ``values``, only the folders of these are read."""
        parts = [rows.select(*self.schema.fieldNames()) for rows in self._sources(self.layout(), values)]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def files(self) -> DataFrame:
        """Per value of ``by``, how many files hold its rows and their size."""
        listed = [rows.select(self.by, "_metadata.file_path", "_metadata.file_size").distinct() for rows in self._sources(self.layout())]
        return reduce(DataFrame.unionByName, listed).groupBy(self.by).agg(F.count("*").alias("files"), F.sum("file_size").alias("size"))

    def gather(self, last: int, target_bytes: int = TARGET_BYTES) -> list[str]:
        """Gather the increments up to ``last``, which must be finished; returns folders no longer needed.

        Only values that gained rows are rewritten, each into as few files as the target size
        allows.  Streams that follow the increments see nothing of it.
        """
        old = self.layout()
        due = ~old.covers() & (F.col(BATCH) <= last)
        increments = self.spark.read.schema(self.schema).parquet(self.path).where(due)
        found = increments.agg(F.min(BATCH).alias("first"), F.collect_set(BATCH).alias("numbers"), F.collect_set(self._value()).alias("values")).first()
        if not found["values"]:
            return []
        changed, run = set(found["values"]), old.version + 1
        rows = self.read(changed).where(F.col(BATCH) <= last)
        sizes = self.files().select(self._value().alias("value"), F.ceil(F.col("size") / target_bytes).alias("parts"))
        spread = F.pmod(F.xxhash64(*(F.col(c) for c in self.schema.fieldNames())), F.col("parts"))
        (rows.withColumn("value", self._value()).join(sizes, "value").withColumn("run", F.lit(run))
         .repartition("value", spread).drop("value", "parts")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", self.by).parquet(self._place("rows")))
        runs = old.runs | dict.fromkeys(changed, run)
        first = min(found.first, old.first)
        table = [(first, last, value, at, run) for value, at in runs.items()]
        (self.spark.createDataFrame(table, "first long, last long, value string, run int, version int").coalesce(1)
         .write.mode("append").partitionBy("version").parquet(self._place("layouts")))
        self.made |= {self._place(f"rows/run={run}/{self.by}={value}") for value in changed}
        return ([f"{self.path}/{BATCH}={n}" for n in sorted(found["numbers"])]
                + [self._place(f"rows/run={old.runs[value]}/{self.by}={value}") for value in sorted(changed & old.runs.keys())])

    def remove_replaced(self, folders: list[str]) -> list[str]:
        """Delete replaced folders that this run made, once nobody reads them; returns the others."""
        for folder in (f for f in folders if f in self.made):
            remove_folder(self.spark, folder)
        return [f for f in folders if f not in self.made]
