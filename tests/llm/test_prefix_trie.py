from __future__ import annotations

import hashlib
import random

import pytest

from airmart.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for node, inside in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        children = {m for m in below if len(m) == len(node) + 1}
        found.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
            sum(not any(len(x) == len(m) + 1 and x[:len(m)] == m for x in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("shard", [1, 7, 60, prefix_trie.SHARD_TURNS])
def test_every_node_against_plain_sets(spark, monkeypatch, shard):
    """Conversations made up of few different turns, a third of them equal, with any number of cuts."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "CELL_IDS", 3)
    rng = random.Random(shard)
    said = [("user", "hi"), ("user", "héllo €"), ("", ""), ("bot", "hi"), ("b", "othi")]
    conversations = {i * 3 - 20: [rng.choice(said) for _ in range(rng.randrange(6))] for i in range(120)}
    conversations |= {i * 3 - 19: [said[1]] * 4 for i in range(60)} | {999: [said[0]] * 40}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x")
            for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie.prefix_trie(turns, ids)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(conversations)


def test_no_conversations_and_repeated_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    # The turns are made up; equal numbers have a fixed order, and a repeated row is said again.
    rows = [(1, 1, "a", "x", ""), (1, 1, "b", "y", ""), (1, 1, "b", "y", ""), (2, 1, "b", "y", ""), (2, 1, "b", "y", ""),
            (2, 1, "a", "x", "")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]
