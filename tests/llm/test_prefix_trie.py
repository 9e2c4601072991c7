"""The prefix trie against plain dictionaries."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from kiln.llm import prefix_trie


def plain(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    rows = []
    for node, found in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = [n for n in below[node] if len(below[n]) == 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n)
        rows.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children),
                     len(leaves), saved, hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(random, count, turns, kinds):
    texts = [("user", f"ä{i}" * (i % 4)) for i in range(kinds)]
    return {i: [texts[t] for t in random.integers(0, kinds, random.integers(0, turns))] for i in range(count)}


@pytest.mark.parametrize(("count", "turns", "kinds"), [(700, 7, 2), (900, 4, 300), (60, 9, 70), (1, 1, 1)])
def test_equals_plain_sets(spark, count, turns, kinds):
    conversations = made_up(np.random.default_rng(count), count, turns, kinds)
    rows = [(i, n, *turn, "x") for i, found in conversations.items() for n, turn in enumerate(found)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = sorted((tuple(row) for row in prefix_trie.prefix_nodes(table, ids).collect()), key=str)
    assert got == plain(conversations)


@pytest.mark.parametrize("keys_in_tree", [1, 2, 7, 10**6])
def test_neighbouring_trees_add_up(keys_in_tree):
    random = np.random.default_rng(keys_in_tree)
    width = prefix_trie.WIDTH
    turns = [bytes([b]) * (width - 1) + bytes([s]) for b in range(60) for s in (0, 3)]
    keys = sorted((b"".join(turns[t] for t in random.integers(0, kinds, random.integers(0, 5))), i)
                  for i, kinds in enumerate([3] * 300 + [120] * 300))

    def added(parts):
        total = {}
        for node, parent, depth, first, *sums, ends in parts:
            old = total.get(node, (parent, depth, first, [0] * 4, None))
            total[node] = (parent, depth, min(first, old[2]), [a + b for a, b in zip(sums, old[3], strict=True)], ends or old[4])
        return total

    assert added(prefix_trie.trees(iter(keys), None, None, keys_in_tree)) == added(prefix_trie.trees(iter(keys), None, None))
    cut = next(i for i in range(250, 600) if keys[i][0] != keys[i - 1][0])
    halves = [*prefix_trie.trees(iter(keys[:cut]), None, keys[cut][0], keys_in_tree),
              *prefix_trie.trees(iter(keys[cut:]), keys[cut - 1][0], None, keys_in_tree)]
    assert added(halves) == added(prefix_trie.trees(iter(keys), None, None))


def test_odd_rows(spark):
    # Made-up turns: null turn, role, text and conv_id, and a repeated row.
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, None, "", "a"), (2, 0, "user", ""), (2, 0, "user", ""), (None, 0, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = sorted((tuple(row) for row in prefix_trie.prefix_nodes(table).collect()), key=str)
    assert got == plain({1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", ""), ("user", "")]})
    assert prefix_trie.prefix_nodes(table.limit(0)).count() == 0
