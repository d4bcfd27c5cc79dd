"""The radix tree against a dictionary, and the trie against plain prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from fieldspark.llm.conversation_trie import prefix_trie
from fieldspark.llm.radix_tree import RadixTree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, n_convs string"


def plain_trie(rows: list[tuple], more: list[int] = ()) -> list[tuple]:
    """All openings by their turns, straight from the definition."""
    said = {c: [] for c in more}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    nodes = {turns[:d] for turns in chats.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in chats.items() if turns[:len(n)] == n) for n in nodes}

    def row(node):
        below = [n for n in nodes if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in members[node] if chats[c] == node)
        return (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(map(row, nodes), key=str)


def made_up_chats(n: int = 160) -> list[tuple]:
    """Chats made up for the test: shared openings, copies, one that continues others,
    nulls, empty texts, and a long one."""
    rng = random.Random(6)
    rows = []
    for c in range(n):
        opening = [("user", "hello there"), ("assistant", "hi"), ("user", "tell me a story")][:rng.randrange(4)]
        rest = [(rng.choice(["user", "assistant", None]), rng.choice(["a b c", "a", "", None, "what now", "ünï cödé x"]))
                for _ in range(rng.randrange(4))]
        rows += [(c, t, role, text, "x", "y") for t, (role, text) in enumerate(opening + rest)]
    rows += [(1000 + i, t, "user", f"same {t}", "x", "y") for i in range(40) for t in range(3)]
    rows += [(900, t, "user", "again and again", "x", "y") for t in range(300)]
    rows += [(901, None, "user", "first", "x", "y"), (901, 0, "user", "second", "x", "y"), (None, 1, "user", "lost", "x", "y")]
    rng.shuffle(rows)
    return rows


def test_tree_keeps_all_keys_in_order():
    rng = random.Random(2)
    keys = {bytes(rng.choice(b"abc" if rng.random() < 0.5 else range(256)) for _ in range(rng.randrange(6))) for _ in range(4000)}
    tree = RadixTree()
    for key in sorted(keys, key=lambda k: rng.random()):
        tree.insert(key, key)
    sizes, found = set(), []
    for node, start, below in tree.bottom_up():
        sizes.add(node.size)
        if node.value is not None:
            assert node.value.endswith(node.path) and len(node.value) == start + len(node.path)
            found.append(node.value)
        assert len(below) == node.count <= node.size
    assert sorted(found) == sorted(keys) and sizes == {4, 16, 48, 256}


@pytest.mark.parametrize("run_keys", [20_000, 3])
def test_trie_matches_plain_version(spark, run_keys):
    rows, turnless = made_up_chats(), [5000, 5001, 1]
    turns = spark.createDataFrame(rows, SCHEMA)
    for part in (1, 9):
        got = prefix_trie(turns.repartition(part), spark.createDataFrame([(c,) for c in turnless], "conv_id long"), run_keys)
        assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows, turnless)


def test_many_partitions_cut_equal_conversations(spark):
    """Copies of one chat, made up for the test, fill most partitions."""
    rows = [(c, t, "user", f"turn {t}", "", "") for c in range(5000) for t in range(2 + (c % 900 == 0))]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted(map(tuple, got), key=str) == plain_trie(rows)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
