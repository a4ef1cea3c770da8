"""The tree of openings against one built from every prefix of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import prefix_tree as module
from tallyframe.llm.prefix_tree import list_digests, prefix_tree, turn_digests

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain(rows):
    """Nodes and, for nodes where several conversations end, those conversations."""
    conversations = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        turns = tuple(t[2:] for t in sorted(turns))
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    nodes = set()
    for opening, convs in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        parent = min(members[opening[:-1]]) if opening else None
        nodes.add((min(convs), len(opening), parent, len(convs), sum(len(o) == len(opening) + 1 for o in below), len(leaves), saved,
                   len(ends[opening]), min(ends[opening], default=None)))
    return nodes, {(min(members[o]), len(o), conv) for o, convs in ends.items() if len(convs) > 1 for conv in convs}


def made_up():
    """Made-up chats from few phrases, so that openings repeat; one is long, some are copies, some turns share a number or have none."""
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", None]), "x") for c in range(40) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", f"step {t}", "x") for c in (50, 51, 52) for t in range(60)]
    rows += [(53, t, "user", f"step {t}", "x") for t in range(30)]
    return [*rows, (60, None, "user", "b", "x"), (60, None, "user", "a", "x"), (60, 1, "user", "c", "x"), (60, 1, "a", "c", "x")]


@pytest.mark.parametrize(("hot_rows", "parts", "cells"), [(20_000, 8, 1 << 24), (1, 13, 1 << 16)])
def test_tree_is_that_of_all_prefixes(spark, monkeypatch, hot_rows, parts, cells):
    monkeypatch.setattr(module, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(module, "MAX_CELLS", cells)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)  # so that conversations span several tasks
    try:
        tree = prefix_tree(turn_digests(spark.createDataFrame(made_up(), SCHEMA)))
        nodes, ends = plain(made_up())
        assert sorted(map(str, (tuple(r) for r in tree.nodes.collect()))) == sorted(map(str, nodes))
        assert {tuple(r) for r in tree.ends.collect()} == ends
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_places_of_turns(spark):
    rows = [(1, 5, "a", "later", None), (1, None, None, None, None), (1, 2, "b", "x" * 100_000, None), (None, 1, "a", "lost", None), (2, 1, "a", "é", None)]
    found = turn_digests(spark.createDataFrame(rows, SCHEMA)).select("conv_id", "place", "n_bytes").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0), (1, 2, 100_000), (1, 3, 5), (2, 1, 2)]


def test_conversations_without_turns_and_empty_tables(spark):
    turns = turn_digests(spark.createDataFrame([(2, 1, "user", "hi", None)], SCHEMA))
    bare = turns.select(F.lit(1).cast("long").alias("conv_id"), *[F.lit(None).cast("long").alias(c) for c in turns.columns[1:]])
    found = prefix_tree(turns.unionByName(bare)).nodes.collect()
    assert sorted(map(str, (tuple(r) for r in found))) == [str((1, 0, None, 2, 1, 1, 0, 1, 1)), str((2, 1, 1, 1, 0, 1, 0, 1, 2))]
    assert prefix_tree(turns.limit(0)).nodes.count() == 0


def test_digests_of_lists(spark):
    rows = spark.createDataFrame([(1, "a", 10), (1, "a", 9), (2, "a", 5)], "x int, y string, item long")
    wanted = {(1, "a", hashlib.sha256(b"9,10").hexdigest()), (2, "a", hashlib.sha256(b"5").hexdigest())}
    assert {tuple(r) for r in list_digests(rows.withColumn("x", F.col("x").cast("long")), ["x", "y"], "item").collect()} == wanted
