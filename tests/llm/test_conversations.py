"""The prefix trie against a plain one, over made-up chat turns."""

import hashlib
from collections import Counter, defaultdict
from random import Random

from txnflow.llm.conversations import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path],
                   hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path)).encode()).hexdigest())
                  for path, ids in members.items())


def rows_of(conversations):
    return [(c, 10 * at, role, text) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]


def check(spark, conversations, rows=None):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    turns = spark.createDataFrame(rows or rows_of(conversations), SCHEMA)
    assert sorted(map(tuple, prefix_trie(turns, ids).select(*COLUMNS).collect())) == plain_trie(conversations)


def test_shared_beginnings_of_any_length(spark):
    pick = Random(4)
    said = [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("user", "more")]
    conversations = {c: [pick.choice(said) for _ in range(pick.choice([0, 1, 2, 3, 8, 9, 17]))] for c in range(60)}
    long = [pick.choice(said) for _ in range(40)]
    conversations |= {100 + c: long[: 5 * c] for c in range(9)}  # beginnings of one another
    conversations |= {70_000 * c: long for c in range(1, 4)}  # copies whose ids lie far apart
    check(spark, conversations)


def test_nulls_repeated_rows_and_turn_order(spark):
    # Role and text must not run together, and null turns come first.
    rows = [(1, 5, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "userb", None), (3, 0, "u", "x"), (3, 0, "u", "x"),
            (None, 0, "user", "nobody's"), (4, 9000, "u", "z"), (4, -7, "u", "x")]
    check(spark, {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("userb", "")], 3: [("u", "x")] * 2, 4: [("u", "x"), ("u", "z")]}, rows)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
