import hashlib
import random
from collections import defaultdict

import pytest

from threadsieve.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(conversations):
    """Every prefix in a dictionary."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below(c) for c in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        leaves, saved = below(node)
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, conversations, partitions=3):
    # Made-up turns; the row order and an extra column must not matter.
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted(map(tuple, pt.prefix_trie(turns, ids).collect()), key=str)
    assert got == plain_trie(conversations)


def conversations(seed, count, depth=6, choices=2):
    rng = random.Random(seed)
    return {c: [(rng.choice("ua"), "é" * rng.randrange(choices)) for _ in range(rng.randint(0, depth))] for c in rng.sample(range(10 ** 6), count)}


@pytest.mark.parametrize("cells", [pt.BLOCK_CELLS, 12])
def test_equals_plain_trie(spark, monkeypatch, cells):
    """Small blocks make nearly every node span several blocks and shards."""
    monkeypatch.setattr(pt, "BLOCK_CELLS", cells)
    check(spark, conversations(1, 150))
    copies = {c: [("user", "hello"), ("assistant", "hi")] for c in range(100)}
    check(spark, {**copies, 200: [], 201: [("user", "hello")] + [("assistant", str(i)) for i in range(60)], 202: [("user", "")]})


def test_blocks_give_the_same_nodes_however_they_are_cut():
    """Sums over parts of nodes equal the sums over whole nodes, without Spark."""
    rows = sorted((b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns), c, [len(t[1].encode()) for t in turns])
                  for c, turns in conversations(2, 80).items())

    def totals(size):
        found = defaultdict(int)
        for i in range(0, len(rows), size):
            paths, ids, sizes = zip(*rows[i:i + size], strict=True)
            before = pt.shared_turns(rows[i - 1][0] if i else None, paths[0])
            after = pt.shared_turns(paths[-1], rows[i + size][0] if i + size < len(rows) else None)
            part = pt.block_nodes(pt.np.array(ids), list(paths), [pt.np.array(s, pt.np.int64) for s in sizes], before, after, i)
            for row in part.to_pylist():
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    found[row["depth"], name] += row[name]
        return found

    assert totals(7) == totals(1000) == totals(1)


def test_odd_rows(spark):
    """Null turns come first, null texts are empty, rows without a conversation are left out."""
    turns = spark.createDataFrame([(1, 2, "b", "z", None), (1, None, None, None, None), (None, 1, "a", "a", None), (2, 0, "", "", None)], SCHEMA)
    got = sorted(map(tuple, pt.prefix_trie(turns).collect()), key=str)
    assert got == plain_trie({1: [("", ""), ("b", "z")], 2: [("", "")]})
    assert pt.prefix_trie(turns.limit(0)).collect() == []
