"""The prefix trie of many conversations: which beginnings they share, and what sharing saves.

A conversation becomes one row per eight turns, with a column for each turn's id.  ROLLUP over
these columns counts all beginnings at once.  Rows of later turns are also grouped by the
node that the turns before them lead to, so conversations may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnflow.llm.tables import stored

#: Turns side by side in one row.
WIDTH = 8
#: Turn numbers per part of a conversation that is put in order by itself.
SPAN = 4096
#: Conversation ids per piece of the lists that are hashed.
IDS = 1 << 16
TURNS = [f"turn_{i}" for i in range(WIDTH)]
#: A node is known by two hashes of the turns that lead to it; the root has zeros.
NODE, PARENT, BEFORE = ["node_1", "node_2"], ["parent_1", "parent_2"], ["before_1", "before_2"]

BEGINNINGS = f"""
SELECT block, {", ".join(BEFORE)}, bytes_before, {", ".join(TURNS)},
       {WIDTH} - bit_count(grouping_id()) AS level, {{measures}}
FROM {{rows}}
GROUP BY block, {", ".join(BEFORE)}, bytes_before, ROLLUP ({", ".join(TURNS)})
"""


def turn_id(role: Column, text: Column) -> Column:
    """The length of the turn's text in bytes, and a digest of role and text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat_ws(":", F.octet_length(text), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


def bytes_of(turn: Column) -> Column:
    return F.coalesce(F.split_part(turn, F.lit(":"), F.lit(1)).cast("bigint"), F.lit(0))


def path_hashes(turns: list[Column]) -> list[Column]:
    """Two hashes of a row's turns up to the first null one."""
    return [F.xxhash64(F.lit(seed), "block", *turns) for seed in (1, 2)]


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, place, id``: the turns numbered from 0 within their conversation.

    A conversation is put in order in parts by turn number, so one of very many turns spreads
    over tasks.
    """
    keyed = turns.select("conv_id", "turn", turn_id(F.col("role"), F.col("text")).alias("id"),
                         F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))).alias("part"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (keyed.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
              .select("conv_id", "part", F.sum("n").over(earlier).alias("ahead")).where("ahead is not null"))
    own = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "id")
    return (keyed.withColumn("place", F.row_number().over(own) - 1).join(counts, ["conv_id", "part"], "left")
            .select("conv_id", (F.col("place") + F.coalesce("ahead", F.lit(0))).alias("place"), "id"))


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every :data:`WIDTH` turns of a conversation, and one for a conversation without any.

    ``before_*`` is the node that the turns before the block lead to, ``bytes_before`` and
    ``all_bytes`` are the text bytes up to there and in all; ``ends`` marks the last block.
    """
    none = conversations.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("string").alias("id"))
    turn = F.when(F.col("id").isNotNull(), F.struct("place", "id"))
    rows = (in_order(turns).unionByName(none).where("conv_id is not null")
            .groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "block", *(F.get("turns", F.lit(i))["id"].alias(t) for i, t in enumerate(TURNS))))
    every = Window.partitionBy("conv_id")
    ahead = every.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = reduce(Column.__add__, (bytes_of(F.col(t)) for t in TURNS))
    hashes = path_hashes([F.col(t) for t in TURNS])
    return stored(rows.select(
        "*", *(F.coalesce(F.bit_xor(h).over(ahead), F.lit(0)).alias(b) for h, b in zip(hashes, BEFORE)),
        F.coalesce(F.sum(size).over(ahead), F.lit(0)).alias("bytes_before"), F.sum(size).over(every).alias("all_bytes"),
        (F.col("block") == F.max("block").over(every)).alias("ends")), "turn-blocks")


def beginnings(blocks: DataFrame, measures: str) -> DataFrame:
    """All nodes with their ``measures`` over the conversations that begin so.

    ``above`` counts the text bytes on the way to the node, without its own turn.
    """
    found = blocks.sparkSession.sql(BEGINNINGS.replace("{measures}", measures), rows=blocks)
    # Conversations that end early are grouped again at each level below; the root is the only node without a turn.
    own = F.get(F.array(*TURNS), F.col("level") - 1)
    found = found.where(own.isNotNull() | ((F.col("level") == 0) & (F.col("block") == 0)))
    up_to_parent = [F.when(F.col("level") > i + 1, F.col(t)) for i, t in enumerate(TURNS)]
    here, there = path_hashes([F.col(t) for t in TURNS]), path_hashes(up_to_parent)
    led = lambda level, hashes, names: [F.when(F.col("level") > level, F.col(b).bitwiseXOR(h)).otherwise(F.col(b)).alias(n)
                                        for b, h, n in zip(BEFORE, hashes, names)]
    above = reduce(Column.__add__, map(bytes_of, up_to_parent), F.col("bytes_before"))
    return found.select("*", *led(0, here, NODE), *led(1, there, PARENT), above.alias("above"),
                        (F.col("block") * WIDTH + F.col("level")).alias("depth")).drop("level", "block", "bytes_before", *BEFORE, *TURNS)


def ending_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    The ids are joined in pieces, which are then hashed one after the other.
    """
    turns = [F.col(t) for t in TURNS]
    node = [F.when(turns[0].isNull(), F.col(b)).otherwise(F.col(b).bitwiseXOR(h)).alias(n)
            for b, h, n in zip(BEFORE, path_hashes(turns), NODE)]
    pieces = (blocks.where("ends").groupBy(*node, F.floor(F.col("conv_id") / IDS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for first, second, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (first, second) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (first, second), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], row)) for row in out], schema=schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*node, state.hexdigest())))], schema=schema)

    schema = pa.schema([(NODE[0], pa.int64()), (NODE[1], pa.int64()), ("ends_sha256", pa.string())])
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
            .mapInArrow(digest, "node_1 bigint, node_2 bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A node of depth d is a sequence of d turns, the root the empty one; its members are the
    conversations that begin with it.  Returns, per node: ``conv_id``, the smallest member;
    ``depth``; ``parent_conv_id``, the parent's ``conv_id``; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the childless nodes at or below it; ``saved_bytes``, the text
    bytes that members below it need not store again, its own turn included;
    ``ends_sha256``, a digest of the ids of the members that end there.

    Turns go by ``turn``, nulls first; a digest decides between equal ones.  A null role or text
    counts as empty.  ``conversations`` may name ids without turns, which end at the root.  Rows
    without ``conv_id`` take no part; repeated rows are turns of their own.  Without any
    conversation there are no nodes.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    blocks = turn_blocks(turns, ids.distinct())
    nodes = stored(beginnings(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(*(F.col(p).alias(n) for p, n in zip(PARENT, NODE))).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")
    # Each node belongs to its smallest member, and each conversation owns the end of its own path
    # from some turn on.  What lies above that turn is what the conversation shares.
    owned = nodes.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    measured = (blocks.join(owned, "conv_id", "left")
                .withColumns({"shared": F.coalesce("shared", "all_bytes"), "leaf": F.coalesce("leaf", F.lit(0))}))
    sums = beginnings(measured, "sum(leaf) AS n_leaves, sum(shared) - min(shared) AS shared_below").select(*NODE, "n_leaves", "shared_below")
    parents = nodes.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT)), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, NODE).join(ending_digests(blocks), NODE, "left").join(parents, PARENT, "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", (F.col("shared_below") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_bytes"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
