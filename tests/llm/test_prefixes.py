"""The tree of conversation beginnings against plain sets of beginnings."""

import hashlib
import random

import pytest

from airseries.llm import prefixes


def plain_tree(conversations):
    """Rows of the tree from a dictionary of conversation ids and turns, by listing all beginnings."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), sum(map(leaf, below)),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("held", [1 << 19, 10])
def test_tree_equals_listing_all_beginnings(spark, monkeypatch, held):
    monkeypatch.setattr(prefixes, "HELD", held)
    monkeypatch.setattr(prefixes, "JOINED", 3)
    choose = random.Random(held)
    # Made-up turns from few words, so that beginnings are shared; one long conversation, many equal ones, one without turns.
    turn = lambda: (choose.choice(["user", "assistant"]), choose.choice(["", "a", "bb", "é" * 5]))
    stem = [turn() for _ in range(40)]
    talks = {c: stem[: choose.randrange(20)] + [turn() for _ in range(choose.randrange(4))] for c in range(1, 60)}
    talks |= {c: stem[:7] for c in range(100, 130)} | {200: stem + stem, 201: []}
    rows = [(c, i - 1 if i else None, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    choose.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string")
    got = [tuple(r)[:8] for r in prefixes.prefix_tree(table, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(talks)


def test_exit_nodes_of_a_trie():
    choose = random.Random(1)
    trie, seen = prefixes.Trie(), []
    for c in range(400):
        path = [b"%d" % choose.randrange(3) for _ in range(choose.randrange(12))]
        path = [b"/".join(path[: i + 1]) for i in range(len(path))]
        trie.insert(path, list(range(len(path) + 1)), [1, 0, 0, 0], (c, 0, 0))
        seen.append(path)
    assert all(trie.exit_node(path).path[: len(path)] == path and trie.exit_node(path).depth == len(path) for path in seen)


def test_no_conversations(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
