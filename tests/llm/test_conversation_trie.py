"""The prefix trie against one built by hand-like loops over whole texts.

All conversations are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from cranklog.llm import conversation_trie, jobs

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {}
    for conv, turns in own.items():
        shared = zlib.crc32(str(conv).encode()) % 6
        built[conv] = own.get(conv - conv % 100, [])[:shared] + turns[shared:]
    members = defaultdict(list)
    for conv, turns in built.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(built[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), children.get(node, 0), leaves[node], saved[node], digest))
    return sorted(out)


def made_up_conversations():
    rng = random.Random(5)
    texts = ["", "a", "b", "ab", "é" * 70, "x" * 200_000, None]
    rows = []
    for conv in [*range(0, 12), *range(100, 130), 203, 204, 7_000_000_001]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant", None]), rng.choice(texts[:5]), "x"))
    rows += [(300 + i, t, "user", "copy", None) for i in range(80) for t in range(3)]
    rows += [(101, None, "system", "before all", "x"), (5, 2, "user", texts[5], "x"), (None, 0, "user", "nobody's", "x")]
    rows += [(400, t, "user", str(t % 7), "x") for t in range(700)]
    return rows + rows[:3]


@pytest.mark.parametrize("short", [16, 1 << 14])
def test_trie_equals_plain_one(spark, tmp_path, monkeypatch, short):
    monkeypatch.setattr(conversation_trie, "SHORT_LIST", short)
    rows = made_up_conversations()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "conversations.parquet"))
    found = jobs.conversation_prefixes(spark, str(tmp_path))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_trie(rows)


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    assert jobs.conversation_prefixes(spark, str(tmp_path)).collect() == []
