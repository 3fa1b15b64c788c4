"""Exact search for the vectors with the greatest inner products.

Vectors lie in blocks, column by column.  A query goes through a block a few dimensions at a
time, those where it is longest first, and adds up the products of all candidates at once.
What the dimensions left can still add is at most the product of both vectors' lengths in
them, so candidates that can't reach the query's best finds any more are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnflow.llm.tables import stored
from txnflow.llm.vectors import whole_vectors

#: Dimensions added up between two looks at the candidates.
PART = 16
#: Queries that one task takes through its blocks, about.
LANE_QUERIES = 4096
BLOCKS = "block bigint, ids binary, columns binary, query_places binary, n_queries int"
FOUND = "query_block bigint, query_place int, query_id bigint, vec_id bigint, score bigint"


def column_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """The usable vectors of ``vectors(vec_id, embedding, asks)`` in blocks, one per Arrow batch."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.filter(batch.column("vec_id").is_valid())
            at, _, rows = whole_vectors(batch.column("embedding"), scale)
            if not len(at):
                continue
            rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % PART)))
            asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False)[at])
            yield pa.RecordBatch.from_pydict({
                "block": [number], "ids": [batch.column("vec_id").to_numpy()[at].astype(np.int64).tobytes()],
                "columns": [np.ascontiguousarray(rows.T, np.int32).tobytes()],
                "query_places": [asks.astype(np.int32).tobytes()], "n_queries": pa.array([len(asks)], pa.int32())})
            number += 1

    return vectors.mapInArrow(lay_out, BLOCKS)


def in_parts(columns: np.ndarray, n_parts: int) -> np.ndarray:
    """Columns as ``parts x dimensions x vectors``, cut or filled up with zeros to ``n_parts``."""
    parts = columns.reshape(-1, PART, columns.shape[-1])[:n_parts]
    return np.pad(parts, ((0, n_parts - len(parts)), (0, 0), (0, 0)))


def reaching(query: np.ndarray, parts: np.ndarray, mass: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the candidates that reach ``least``.

    ``query`` is ``parts x dimensions``; ``mass`` holds the candidates' squared lengths by part.
    """
    own = (query * query).sum(axis=1)
    order = np.argsort(-own)
    own_left = np.sqrt(np.append(np.cumsum(own[order][::-1])[::-1], 0)).tolist()
    at, total, left = None, 0, mass.sum(axis=0)
    for step, part in enumerate(order.tolist(), 1):
        total = total + query[part] @ (parts[part] if at is None else parts[part].take(at, axis=1))
        left = left - (mass[part] if at is None else mass[part][at])
        if least == -np.inf or step == len(order):
            continue
        alive = np.flatnonzero(total + np.sqrt(left) * own_left[step] >= least)
        if 4 * len(alive) < 3 * len(total):
            at, total, left = alive if at is None else at[alive], total[alive], left[alive]
    found = np.flatnonzero(total >= least)
    return found if at is None else at[found], total[found]


class Query:
    """One query and its best finds so far."""

    def __init__(self, block: int, place: int, vec_id: int, entries: np.ndarray, k: int):
        self.block, self.place, self.vec_id, self.entries, self.k = block, place, vec_id, entries, k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_through(self, block: int, ids: np.ndarray, parts: np.ndarray, mass: np.ndarray, slack: float) -> None:
        least = float(self.scores[-1]) - slack if len(self.scores) == self.k else -np.inf
        at, scores = reaching(self.entries.astype(parts.dtype), parts, mass, least)
        if self.block == block:
            others = at != self.place
            at, scores = at[others], scores[others]
        if len(scores) > self.k:
            some = scores >= np.partition(scores, -self.k)[-self.k]
            at, scores = at[some], scores[some]
        ids, scores = np.concatenate([self.ids, ids[at]]), np.concatenate([self.scores, scores.astype(np.int64)])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]


def asked(row: dict, k: int) -> list[Query]:
    """The queries of a block."""
    ids, places = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_places"], np.int32)
    entries = np.frombuffer(row["columns"], np.int32).reshape(-1, len(ids)).T.astype(np.int64)
    return [Query(row["block"], at, int(vec_id), rows.reshape(-1, PART), k)
            for at, vec_id, rows in zip(places.tolist(), ids, entries)]


def search(queries: list[Query], row: dict) -> None:
    """Take the queries through a block of candidates."""
    ids = np.frombuffer(row["ids"], np.int64)
    columns = np.frombuffer(row["columns"], np.int32).reshape(-1, len(ids)).astype(np.int64)
    if not queries:
        return
    n_parts = max(len(q.entries) for q in queries)
    parts = in_parts(columns, n_parts)
    mass = (parts * parts).sum(axis=1)
    longest = max(int(mass.sum(axis=0).max()), max(int((q.entries**2).sum()) for q in queries))
    # The smallest type that holds all sums of products exactly.
    kind = np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64
    parts, mass = parts.astype(kind), mass.astype(kind)
    for query in queries:
        short = len(query.entries)
        query.look_through(row["block"], ids, parts[:short], mass[:short], slack=1 + longest * 2.0**-20)


def best_matches(vectors: DataFrame, asks: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the greatest inner products, for each row of ``vectors`` that ``asks``.

    Takes ``vec_id, embedding`` and returns ``query_id, rank, vec_id, score``.  Entries count as
    ``floor(scale * x)`` and scores are exact.  A row never finds itself, but finds others that
    repeat it; equal scores go by the smaller ``vec_id``.  Rows without an id, and vectors that
    are null or hold a null, not finite or huge entry (2**28 or more once scaled), take no part.
    Shorter vectors count as ending in zeros.

    Queries are dealt to lanes and blocks of candidates to stripes; a task takes the queries
    of one lane through the blocks of one stripe, which it reads one after the other.
    """
    blocks = stored(column_blocks(vectors.select("vec_id", "embedding", F.coalesce(asks, F.lit(False)).alias("asks")), scale),
                    "vector-blocks")
    n_queries = blocks.agg(F.sum("n_queries")).first()[0] or 0
    lanes = -(-n_queries // LANE_QUERIES) or 1
    stripes = max(1, 4 * vectors.sparkSession.sparkContext.defaultParallelism // lanes)

    def only_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, places = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_places"], np.int32)
                columns = np.frombuffer(row["columns"], np.int32).reshape(-1, len(ids))[:, places]
                row |= {"ids": ids[places].tobytes(), "columns": np.ascontiguousarray(columns).tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finds(queries: list[Query]) -> pa.RecordBatch:
            counts = [len(q.ids) for q in queries]
            repeated = lambda values, kind: pa.array(np.repeat(np.array(values, kind), counts))
            return pa.RecordBatch.from_pydict({
                "query_block": repeated([q.block for q in queries], np.int64),
                "query_place": repeated([q.place for q in queries], np.int32),
                "query_id": repeated([q.vec_id for q in queries], np.int64),
                "vec_id": np.concatenate([q.ids for q in queries]), "score": np.concatenate([q.scores for q in queries])})

        cell, queries = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["cell"] != cell:
                    if queries:
                        yield finds(queries)
                    cell, queries = row["cell"], []
                if row["searched"]:
                    search(queries, row)
                else:
                    queries += asked(row, k)
        if queries:
            yield finds(queries)

    dealt = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = (blocks.where("n_queries > 0").mapInArrow(only_queries, BLOCKS)
              .select("*", F.lit(False).alias("searched"), dealt(lanes).alias("lane"), every(stripes).alias("stripe")))
    searched = blocks.select("*", F.lit(True).alias("searched"), every(lanes).alias("lane"), dealt(stripes).alias("stripe"))
    cells = asking.unionByName(searched).withColumn("cell", F.col("lane") * stripes + F.col("stripe"))
    found = (cells.repartitionById(lanes * stripes, "cell").sortWithinPartitions("cell", "searched")
             .mapInArrow(find, FOUND))
    own = Window.partitionBy("query_block", "query_place").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
