"""Order-dependent computations that stay balanced when one key is very hot.

A plain window ``partitionBy(user).orderBy(time)`` sends all of one user's rows
to a single task.  When one customer holds a large share of all events, that
task becomes the whole job.  The helpers here split each key's timeline into
fixed time buckets, so that the work of one key spreads over many tasks:

* ``trailing_count`` counts, for each row, the rows of the same key in the
  closed interval ``[t - horizon, t]``.  Each row is also copied, as a
  look-back-only *ghost*, into the next bucket when it lies within ``horizon``
  of that bucket's start; a window over ``(key, bucket)`` then sees everything
  it needs.  Ghosts are a small fraction (``horizon / bucket``) of the rows.
* ``prefix_total`` computes running totals in time order.  Per-bucket totals are
  aggregated first (map-side combined), turned into per-bucket offsets with a
  window over the small bucket table, and added to a running sum inside each
  bucket.
* ``joined_runs`` joins neighbouring rows into runs, first inside each bucket and
  then across buckets, so that only a key's runs come together in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import MICROS_PER_SECOND

# Bucket used for rows whose time is null; they sort before every real bucket.
NULL_BUCKET = -(2 ** 62)


def _micros(time_col: str) -> Column:
    return F.unix_micros(F.col(time_col))


def default_bucket_seconds(horizon_seconds: float) -> int:
    """Bucket width: wide enough that ghosts stay few, narrow enough to spread a hot key."""
    return int(max(60, 30 * horizon_seconds))


def trailing_count(df: DataFrame, keys: Sequence[str], time_col: str,
                   horizon_seconds: float, out: str,
                   bucket_seconds: int | None = None) -> DataFrame:
    """Add ``out``: rows with the same ``keys`` and time in ``[t - horizon, t]``.

    Rows with a null time take no part and get a null count.  Rows with equal
    time count each other.  Bounds are inclusive.
    """
    return trailing_counts(df, keys, time_col, {out: ((), horizon_seconds)}, bucket_seconds)


def trailing_counts(df: DataFrame, keys: Sequence[str], time_col: str,
                    counts: Mapping[str, tuple[Sequence[str], float]],
                    bucket_seconds: int | None = None) -> DataFrame:
    """Add several trailing counts that share one exchange.

    ``counts`` gives, for each new column, the further keys that rows must share and the horizon
    in seconds; each is as in ``trailing_count``.
    """
    longest = max(horizon for _, horizon in counts.values())
    bucket_seconds = bucket_seconds or default_bucket_seconds(longest)
    if longest > bucket_seconds:
        raise ValueError("horizon must not exceed the bucket width")
    reach = int(round(longest * MICROS_PER_SECOND))
    width = int(bucket_seconds * MICROS_PER_SECOND)
    us = _micros(time_col)
    # Null-time rows are spread over many dummy buckets so that they never
    # gather in one task; their count is discarded.
    spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(4096))
    bucket = F.coalesce(F.floor(F.col("_us") / F.lit(width)), spread)
    # One pass: a row near the end of its bucket is emitted twice, the second
    # time as a look-back-only ghost in the next bucket.
    near_end = F.col("_us").isNotNull() & (
        F.col("_us") + F.lit(reach) >= (F.floor(F.col("_us") / F.lit(width)) + 1) * F.lit(width))
    copies = F.when(near_end, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = (df.withColumn("_us", us)
              .withColumn("_ghost", F.explode(copies))
              .withColumn("_bucket", bucket + F.col("_ghost").cast("long")))
    # Rows dealt by the common keys and the bucket lie right for every further key as well.
    for out, (more, horizon) in sorted(counts.items(), key=lambda c: len(c[1][0])):
        w = (Window.partitionBy(*keys, "_bucket", *more).orderBy("_us")
             .rangeBetween(-int(round(horizon * MICROS_PER_SECOND)), 0))
        rows = rows.withColumn(out, F.when(F.col("_us").isNotNull(), F.count(F.lit(1)).over(w)))
    return rows.filter(~F.col("_ghost")).drop("_us", "_bucket", "_ghost")


def prefix_total(df: DataFrame, keys: Sequence[str], time_col: str,
                 tiebreak: Sequence[Column], value: Column, out: str,
                 bucket_seconds: int = 3600, null_split_chars: int = 16,
                 also: Column | None = None, also_out: str = "_also_total") -> DataFrame:
    """Add ``out``: running sum of ``value`` per ``keys`` up to and including each row.

    Rows are ordered by ``time_col`` ascending with nulls first, then by
    ``tiebreak`` ascending.  ``value`` should be exact (integer or decimal) so
    that totals do not depend on how the work is split.  ``also`` is a second value, summed
    in the same pass into ``also_out``, which is null until a row has one.

    Rows with a null time are ordered by the tiebreak alone; when the first
    tiebreak is text they are split further by its first ``null_split_chars``
    characters, which keeps their order, so that many untimed rows of one key
    do not gather in one task either.
    """
    width = int(bucket_seconds * MICROS_PER_SECOND)
    timed = F.floor(_micros(time_col) / F.lit(width))
    first = tiebreak[0] if tiebreak else None
    split = first is not None and isinstance(df.select(first).schema[0].dataType, T.StringType)
    sub = (F.when(F.col(time_col).isNull(), F.substring(first, 1, null_split_chars))
           if split else F.lit(None).cast("string"))
    bucket = F.struct(F.coalesce(timed, F.lit(NULL_BUCKET)).alias("b"), sub.alias("s"))
    second = F.lit(None).cast("double") if also is None else also
    base = df.withColumn("_v", value).withColumn("_w", second).withColumn("_bucket", bucket)
    per_bucket = base.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_bucket_sum"), F.sum("_w").alias("_also_sum"))
    before = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (per_bucket
               .withColumn("_offset", F.sum("_bucket_sum").over(before))
               .withColumn("_also", F.sum("_also_sum").over(before))
               .select(*keys, "_bucket", "_offset", "_also"))
    inside = (Window.partitionBy(*keys, "_bucket")
              .orderBy(F.col(time_col).asc_nulls_first(), *tiebreak)
              .rowsBetween(Window.unboundedPreceding, 0))
    joined = base.join(offsets, on=[*keys, "_bucket"], how="inner")
    zero = F.lit(0).cast(per_bucket.schema["_bucket_sum"].dataType)
    return (joined
            .withColumn(out, F.coalesce(F.col("_offset"), zero) + F.coalesce(F.sum("_v").over(inside), zero))
            .withColumn(also_out, F.coalesce(F.col("_also") + F.sum("_w").over(inside), "_also", F.sum("_w").over(inside)))
            .drop("_v", "_w", "_bucket", "_offset", "_also", *([] if also is not None else [also_out])))


def ordinal_in_group(df: DataFrame, keys: Sequence[str], time_col: str,
                     tiebreak: Sequence[str], out: str, first_out: str,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out`` (1 for the earliest row of its group, 2 for the next, ...)
    and ``first_out`` (struct of ``time_col`` and ``tiebreak`` of the earliest row).

    ``time_col`` must not be null.  Work is split per time bucket as in
    ``prefix_total``, so one very large group still spreads over many tasks.
    """
    width = int(bucket_seconds * MICROS_PER_SECOND)
    order_struct = F.struct(F.col(time_col), *[F.col(c) for c in tiebreak])
    base = df.withColumn("_bucket", F.floor(_micros(time_col) / F.lit(width)))
    per_bucket = base.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order_struct).alias("_first"))
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = per_bucket.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.first("_first").over(by_key.rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)).alias(first_out))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col(time_col), *tiebreak)
    return (base.join(offsets, on=[*keys, "_bucket"], how="inner")
            .withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
            .drop("_bucket", "_offset"))


def joined_runs(df: DataFrame, keys: Sequence[str], time_col: str, order: str,
                apart: Callable[[Callable[[str], Column]], Column], merged: Mapping[str, Column],
                out: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Neighbouring rows of the same ``keys`` joined into runs, numbered from 1 in ``out``.

    ``order`` names the column that rows are ordered by; it must not contradict ``time_col``.
    ``apart`` gets a function that returns a column's value in the row above, and says
    whether a row begins a new run.  ``merged`` gives the columns of a run from those of its
    rows; it must fit rows and runs alike, and keep ``order``.
    """
    width = int(bucket_seconds * MICROS_PER_SECOND)
    runs = df.withColumn("_bucket", F.floor(_micros(time_col) / F.lit(width)))
    for by in ([*keys, "_bucket"], list(keys)):
        w = Window.partitionBy(*by).orderBy(order)
        begins = (F.row_number().over(w) == 1) | apart(lambda name, w=w: F.lag(name).over(w))
        runs = (runs.withColumn("_begins", begins.cast("long"))
                .withColumn(out, F.sum("_begins").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*by, out).agg(*[column.alias(name) for name, column in merged.items()]))
    return runs


def sums_before(df: DataFrame, keys: Sequence[str], row_id: str, time_col: str,
                reaches: Mapping[str, int], values: Mapping[str, Column],
                bucket_seconds: int = 3600) -> DataFrame:
    """Per row of ``df``, sums over the rows of the same ``keys`` that came before it.

    Returns ``row_id``, ``previous`` (the latest earlier time) and, for each value and reach,
    ``<value>_<reach>``: the sum over times in ``[t - reach, t)``, null if there are none.  Ids
    are unique; ids, keys and times aren't null.  Reaches are whole numbers of buckets.

    However long the reach, no task sees more than a bucket of one key's rows: a row's sum is
    made of the rows before it in its own bucket, the totals of the whole buckets between, and
    the end of the bucket in which its reach begins.  A marker placed there collects that end.
    """
    if any(reach % bucket_seconds for reach in reaches.values()):
        raise ValueError("reaches must be whole numbers of buckets")
    width = bucket_seconds * MICROS_PER_SECOND
    own = F.col("_back") == 0
    rows = df.select(F.col(row_id).alias("_id"), *keys, _micros(time_col).alias("_us"),
                     *[value.alias(f"_{name}") for name, value in values.items()])
    by_bucket = rows.groupBy(*keys, F.floor(F.col("_us") / width).alias("_bucket")).agg(
        F.max("_us").alias("_latest"), *[F.sum(f"_{name}").alias(f"_{name}") for name in values])
    buckets = Window.partitionBy(*keys).orderBy("_bucket")
    between = by_bucket.select(
        *keys, "_bucket", F.max("_latest").over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_latest"),
        *[F.sum(f"_{name}").over(buckets.rangeBetween(1 - reach // bucket_seconds, -1)).alias(f"_{name}_{out}")
          for name in values for out, reach in reaches.items() if reach > bucket_seconds])
    backs = F.array(*[F.lit(back).cast("long") for back in (0, *reaches.values())])
    placed = (rows.withColumn("_back", F.explode(backs))
              .withColumn("_at", F.col("_us") - F.col("_back") * MICROS_PER_SECOND)
              .withColumn("_bucket", F.floor(F.col("_at") / width)))
    inside = Window.partitionBy(*keys, "_bucket")
    before = inside.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    after = inside.orderBy(F.negative("_at")).rangeBetween(Window.unboundedPreceding, 0)
    part = {name: F.when(own, F.sum(F.when(own, F.col(f"_{name}"))).over(before))
            .otherwise(F.sum(F.when(own, F.col(f"_{name}"))).over(after)).alias(f"_part_{name}") for name in values}
    parts = placed.select("_id", *keys, "_bucket", "_back", *part.values(),
                          F.max(F.when(own, F.col("_us"))).over(before).alias("_before"))
    joined = parts.join(between, [*keys, "_bucket"], "left")
    sums = []
    for out, reach in reaches.items():
        for name in values:
            total = F.sum(F.when(F.col("_back").isin(0, reach), F.col(f"_part_{name}")))
            if reach > bucket_seconds:
                whole = F.sum(F.when(own, F.col(f"_{name}_{out}")))
                total = F.coalesce(total + whole, total, whole)
            sums.append(total.alias(f"{name}_{out}"))
    previous = F.max(F.when(own, F.coalesce("_before", "_latest")))
    return (joined.groupBy("_id").agg(F.timestamp_micros(previous).alias("previous"), *sums)
            .withColumnRenamed("_id", row_id))
