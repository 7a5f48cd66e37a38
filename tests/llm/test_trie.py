"""The trie against a plain one built of dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from stormkeep.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def plainly(turns, ids):
    """Nodes by their sequence of turns, each conversation walked from the root."""
    paths = {c: [] for c in ids}
    for c, _, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    rows = []
    for node, passing in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        ending = ",".join(map(str, sorted(c for c in passing if len(paths[c]) == len(node))))
        rows.append((min(passing), len(node), min(members[node[:-1]]) if node else None, len(passing),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     hashlib.sha256(ending.encode()).hexdigest() if ending else None))
    return sorted(rows, key=str)


def found(spark, turns, ids=(), **options):
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    more = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    nodes, ends = trie.prefix_trie(frame, more, **options)
    rows = nodes.join(trie.digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sha256").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("adaptive, options", [("true", {}), ("false", {"shard": 2, "queued": 2})])
def test_equals_the_plain_version(spark, adaptive, options):
    """Without adaptive execution, small inputs are cut into many ranges and long chats with them."""
    rng = random.Random(1)
    turns = []
    for c in range(60):  # made-up chats of few distinct turns, so that many begin alike
        for t in range(rng.randrange(7)):
            turns.append((c, t or None, rng.choice(["user", "user", None]), rng.choice(["go on", "go on", "why so?", None, ""])))
    turns += [(c, t, "user", f"turn {t}") for c in range(100, 130) for t in range(5)]  # copies
    turns += [(c, t, "user", f"long {t}") for c in (200, 201) for t in range(300)]
    turns += [(None, 1, "user", "nobody's")]
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        assert found(spark, turns, [3, 500, 501, None], **options) == plainly(turns, [3, 500, 501])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_nothing_and_turnless(spark):
    assert found(spark, []) == []
    assert found(spark, [], [7, 5]) == plainly([], [7, 5])


def test_repeated_turns_are_turns_of_their_own(spark):
    turns = [(1, 1, "user", "again"), (1, 1, "user", "again"), (2, 1, "user", "again")]
    assert found(spark, turns) == plainly(turns, [])


def test_spilled_messages_keep_their_order():
    rng, queue = random.Random(2), trie.Messages(limit=5)
    sent = sorted((rng.randrange(20), i) for i in range(200))
    for key, value in rng.sample(sent, len(sent)):
        queue.put((key,), (value,))
    taken = [(key, value) for key in range(20) for value, in sorted(queue.take((key,)))]
    assert taken == sent and not queue.heap and not queue.runs
