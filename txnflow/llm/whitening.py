"""Whitening embeddings: uncorrelated coordinates of variance one along the leading components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnflow.llm.spectrum import leading_components
from txnflow.llm.vectors import whole_vectors

N_COMPONENTS = 32


def added_up(vectors: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray | None], kind: str) -> dict[int, object]:
    """The sums over all batches of what ``measure`` gives for each, entry by entry.

    Every task adds up its own batches; Spark adds up the tasks, entry by entry as well.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = measure(batch)
            if values is not None:
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_pydict({"entry": np.arange(total.size), "value": total.ravel()})

    plain = "double" if kind == "double" else "bigint"
    rows = vectors.mapInArrow(add, f"entry bigint, value {plain}")
    return {r.entry: r.value for r in rows.groupBy("entry").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()}


def matrix_of(sums: dict[int, float], width: int) -> np.ndarray:
    return np.array([sums[i] for i in range(width * width)]).reshape(width, width)


def whitened(vectors: DataFrame, n_components: int = N_COMPONENTS, scale: int = 64) -> tuple[DataFrame, dict]:
    """``vec_id, deviation, whitened`` of every usable row of ``vectors(vec_id, embedding)``, and the fit.

    Entries count as ``floor(scale * x)``; a constant added to all of them would change no
    result.  The covariance is that of all usable rows
    around their mean, and ``whitened`` holds a row's coordinates along up to ``n_components``
    of its eigenvectors, by falling eigenvalue, each divided by the eigenvalue's root.
    ``deviation`` is the sum of ``(n * x - sum)**2`` over the dimensions, exact.

    The fit tells ``n``, the ``explained`` share of the variance by component, and
    ``identity_error``: how far the covariance of the whitened rows is from the identity, at most.

    Vectors that are null, hold a null, not finite or huge entry, or have another length than
    most (of equally common lengths the greatest counts) are left out.  Directions in which
    nothing varies give no component, so rows that are all equal have none.  Rows without an
    id count, and repeated rows are kept.
    """
    rows = vectors.select("vec_id", "embedding")
    common = (rows.where("embedding is not null").groupBy(F.size("embedding").alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    width = common.width if common else 0

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        at, lengths, found = whole_vectors(batch.column("embedding"), scale)
        same = lengths == width
        return at[same], found[same][:, :width]

    def sums_of(batch: pa.RecordBatch) -> np.ndarray:
        found = read(batch)[1]
        return np.append(found.sum(axis=0), len(found))

    sums = added_up(rows, sums_of, "decimal(38,0)") if width else {}
    n = int(sums.get(width, 0))
    totals = [int(sums[i]) for i in range(width)] if n else []
    # What is left after taking the nearest whole number to the mean away is small, so nothing is lost to rounding.
    near = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    rest = [t - n * int(m) for t, m in zip(totals, near)]
    beyond = np.array([r / n for r in rest])

    def centred(found: np.ndarray) -> np.ndarray:
        return (found - near) - beyond

    def products(batch: pa.RecordBatch) -> np.ndarray | None:
        found = centred(read(batch)[1])
        return found.T @ found if len(found) else None

    values, axes, variance = np.zeros(0), np.zeros((width, 0)), 0.0
    if n:
        covariance = matrix_of(added_up(rows, products, "double"), width) / n
        variance = float(np.trace(covariance))
        values, axes = leading_components((covariance + covariance.T) / 2, n_components)
    to_white = axes / np.sqrt(values)

    def white_products(batch: pa.RecordBatch) -> np.ndarray | None:
        found = centred(read(batch)[1]) @ to_white
        return found.T @ found if len(found) else None

    identity_error = 0.0
    if len(values):
        after = matrix_of(added_up(rows, white_products, "double"), len(values)) / n
        identity_error = float(np.abs(after - np.eye(len(values))).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole_rest = sum(r * r for r in rest)
        for batch in batches:
            at, found = read(batch)
            if not len(at):
                continue
            small = found - near
            squares = (small * small).sum(axis=1).tolist()
            whole = np.int64 if int(np.abs(small).max()) * sum(map(abs, rest)) < 1 << 63 else object
            along = (small.astype(whole) @ np.array(rest, whole)).tolist()
            deviation = [Decimal(n * n * s - 2 * n * a + whole_rest) for s, a in zip(squares, along)]
            white = centred(found) @ to_white
            coordinates = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(values), white.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(at)).cast(pa.int64()), pa.array(deviation, pa.decimal128(38, 0)), coordinates],
                ["vec_id", "deviation", "whitened"])

    out = rows.mapInArrow(whiten, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
    return out, {"n": n, "explained": (values / variance).tolist() if variance else [], "identity_error": identity_error}


def whitened_components(vectors: DataFrame, **options) -> DataFrame:
    """A row for each vector and component, with the figures of the fit beside it.

    ``deviation`` is null where it passes a long.
    """
    rows, fit = whitened(vectors, **options)
    explained = F.array(*map(F.lit, fit["explained"])).cast("array<double>")
    return (rows.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit["n"]).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fit["identity_error"]).alias("identity_error")))
