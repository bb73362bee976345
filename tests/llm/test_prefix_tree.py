"""The tree of shared beginnings against grouping every prefix. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from barlake.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def every_prefix(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes by grouping every conversation's prefixes."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        children = sum(len(m) == len(node) + 1 for m in below)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table_of(spark, conversations):
    return spark.createDataFrame([(c, i, role, text, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)], SCHEMA)


def found(nodes):
    rows = [tuple(r) for r in nodes.select(*COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_nodes_equal_grouped_prefixes(spark):
    rng = random.Random(5)
    conversations = {}
    for c in range(400):
        length = rng.randint(0, 6)
        conversations[c] = [(rng.choice(["user", "assistant"]), rng.choice(["a", "é", "", "long text"])) for _ in range(length)]
    for c in range(400, 700):
        conversations[c] = [("user", "Hello."), ("assistant", "Hi.")] + [("user", str(c))] * (c % 3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for batch in ("10000", "7"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
            assert found(prefix_tree(table_of(spark, conversations).repartition(5), ids)) == every_prefix(conversations)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_conversations(spark):
    rows = [(1, None, None, None, "x"), (1, 2, "user", "b", "x"), (2, 1, "", "", "y"), (2, 2, "user", "b", "y"), (None, 1, "user", "lost", ""), (3, 1, "user", "twice", ""), (3, 1, "user", "twice", "")]
    same = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "twice")] * 2}
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_tree(table)) == every_prefix(same)
    assert found(prefix_tree(table.limit(0))) == set()
    ids = spark.createDataFrame([(4,), (5,)], "conv_id bigint")
    assert found(prefix_tree(table.limit(0), ids)) == every_prefix({4: [], 5: []})


def test_one_long_conversation_and_text(spark):
    turns = [("user", str(i)) for i in range(2000)] + [("assistant", "word " * 200_000)]
    nodes = prefix_tree(table_of(spark, {1: turns, 2: turns[:-1], 3: turns}))
    assert nodes.count() == 2002
    deepest = nodes.orderBy(F.col("depth").desc()).first()
    assert (deepest.n_convs, deepest.saved_bytes, deepest.n_leaves) == (2, 1_000_000, 1)
