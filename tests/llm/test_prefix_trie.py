from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from deskflow.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, sums, rows = defaultdict(list), {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves = sum(sums[c][0] for c in below) or 1
        saved = (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(sums[c][1] for c in below)
        sums[node] = leaves, saved
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved,
                  sha256(ends.encode()).hexdigest()))
    return rows


def branching(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats that often go the same way: few answers to choose from, and one chat that a third of all repeat."""
    rng = random.Random(seed)
    common = [("user", "hello there"), ("assistant", "good day"), ("user", "bye")]
    return {rng.randrange(10**6) * 3 + i % 3 - 50: list(common) if i % 3 == 0 else
            [(rng.choice(["user", ""]), rng.choice(["yes", "no", "größer", "", f"own {i}"])) for _ in range(rng.randrange(7))] for i in range(n)}


def tables(spark, conversations):
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")


def test_nodes_match_a_plain_trie(spark):
    conversations = branching(700, 3)
    conversations[5_000_001] = [("user", f"turn {i % 50}") for i in range(3000)] + [("assistant", "long " * 200_000)]
    found = [tuple(r) for r in trie.prefix_trie(*tables(spark, conversations)).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(trie, "SKETCH_ROWS", 1)
    monkeypatch.setattr(trie, "LEAST_WIDTH", trie.BITMAP)
    monkeypatch.setattr(trie, "MOST_WIDTH", trie.BITMAP)
    conversations = {i: [("user", f"{i}"), *[("assistant", f"{t}") for t in range(60)]] for i in range(1000)} | branching(50, 9)
    found = {tuple(r) for r in trie.prefix_trie(*tables(spark, conversations)).collect()}
    assert found == plain_trie(conversations)


def test_null_turns_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (2, 6, "user", "b"), (2, 6, "user", "b"), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, SCHEMA)
    expected = plain_trie({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b"), ("user", "b")]})
    assert {tuple(r) for r in trie.prefix_trie(turns.withColumnRenamed("role", "role").withColumn("depth", turns.turn)).collect()} == expected
    nothing = turns.filter("false")
    assert trie.prefix_trie(nothing).count() == 0
    only_ids = trie.prefix_trie(nothing, spark.createDataFrame([(4,), (4,), (3,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in only_ids] == list(plain_trie({3: [], 4: []}))
