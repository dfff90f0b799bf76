"""The prefix tree against one built from all prefixes in memory, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.conversation_trie import conversation_tree


def brute_force(rows, turnless=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in turnless}
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)

    def ends(path):
        return hashlib.sha256(",".join(str(c) for c in sorted(members[path]) if paths[c] == path).encode()).hexdigest()

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], ends(p)) for p, m in members.items())


def tree(frame):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:8]) for r in frame.collect())


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(2), []
    for conv in range(-300, 300):
        shared = rng.choice([0, 2, 5, 12])
        for turn in range(rng.choice([1, 3, 6, 14])):
            rows.append((conv, turn or None, "user" if turn % 2 else None, f"same {turn}" if turn < shared else rng.choice(["yes", "no", "", None, "é😀"])))
    long = [(c, t, "user", f"line {t}") for c in (1000, 1001) for t in range(60 + c % 2 * 20)]
    return rows + long + [(2000, t, "user", str(t)) for t in range(50)] + [(None, 1, "user", "lost"), rows[0], rows[1]]


@pytest.mark.parametrize(("levels", "task_turns"), [(8, 200_000), (1, 200_000), (2, 40)])
def test_tree_equals_brute_force(spark, rows, levels, task_turns):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, node string")
    ids = spark.createDataFrame([(-5000,), (5000,), (1,), (None,)], "conv_id long")
    assert tree(conversation_tree(turns, ids, levels, task_turns)) == brute_force(rows, (-5000, 5000))


def test_copies_and_empty_tables(spark):
    rows = [(c, t, "user", "hello") for c in range(1500) for t in range(3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert tree(conversation_tree(turns)) == brute_force(rows)
    assert conversation_tree(turns.limit(0)).count() == 0
