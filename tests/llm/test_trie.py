"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidemill.llm import trie


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    out = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in below if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        out.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), sum(len(p) == len(prefix) + 1 for p in below),
                 sum(p not in inner for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_nodes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "BAND_HEIGHT", 3)  # deep tries need several levels of bands
    monkeypatch.setattr(trie, "TURNS_PER_RUN", 4)
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 5)
    rnd = random.Random(2)
    turn = lambda: (rnd.choice(["user", "assistant", ""]), rnd.choice(["", "a", "é é", "日本"]))  # made-up turns
    conversations = {i: [turn() for _ in range(rnd.randint(1, 5))] for i in range(0, 30)}
    trunk = [("user", str(i)) for i in range(40)]
    conversations |= {i: trunk[: rnd.randint(1, 40)] + [turn()] * rnd.randint(0, 2) for i in range(30, 60)}
    conversations |= {i: conversations[3] for i in range(60, 80)} | {-7: [], 90: []}
    rows = [(i, t, role or None, text or None, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows + [(None, 1, "user", "no id", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in (-7, 90, 90, 3, None)], "conv_id long")
    found = trie.describe_trie(trie.number_turns(df), ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    ).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_nodes(conversations)


def test_turns_without_a_number_and_repeats(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, 2, "user", "b"), (1, None, "user", "z"), (1, 2, "user", "a"), (1, 2, "user", "a")], schema)
    numbered = trie.number_turns(df)
    assert [r.text for r in numbered.orderBy("depth").collect()] == ["z", "a", "a", "b"]
    assert trie.prefix_trie(trie.number_turns(df.limit(0)))[0].isEmpty()
