"""The trie of conversation openings against a brute-force trie, on turns made up for the tests."""

import hashlib
import random

import pytest

from boletim.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, h1 string"


def brute_force(paths):
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = {}
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = {n for n in under if len(n) == len(node) + 1}
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(paths[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        rows[min(convs), len(node)] = (
            parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()
        )
    return rows


def result(frame):
    return {(r[0], r[1]): tuple(r)[2:] for r in frame.collect()}


@pytest.mark.parametrize("shard_turns", [4, 100_000])
def test_nodes_equal_a_brute_force_trie(spark, shard_turns):
    pick = random.Random(shard_turns)
    paths = {c: tuple((pick.choice("ua"), pick.choice(["", "é", "xyz"])) for _ in range(pick.randrange(7))) for c in range(-3, 60)}
    paths[90] = paths[91] = tuple(("u", str(k)) for k in range(150))
    turns = [(c, k, r or None, t or None, "", "") for c, path in paths.items() for k, (r, t) in enumerate(path)]
    turns = [(c, None if k == 0 else k, *rest) for c, k, *rest in turns] + [(None, 1, "u", "x", "", "")]
    pick.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), ids, shard_turns)
    assert result(found) == brute_force(paths)


def test_repeated_rows_are_turns_and_ties_follow_by_role_and_text(spark):
    turns = [(1, 0, "b", "x", "", "")] * 2 + [(1, 0, "a", "y", "", ""), (2, 5, "a", "y", "", "")]
    expected = brute_force({1: (("a", "y"), ("b", "x"), ("b", "x")), 2: (("a", "y"),)})
    assert result(prefix_trie(spark.createDataFrame(turns, SCHEMA))) == expected


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_gives_items_in_order_after_spilling():
    pick = random.Random(1)
    items = [(pick.randrange(50), k) for k in range(5000)]
    queue = SpillingQueue(limit=300)
    for item in items:
        queue.push(item)
    for key in range(50):
        assert sorted(queue.pop_at((key,))) == sorted(i for i in items if i[0] == key)
