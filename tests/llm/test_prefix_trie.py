"""The tree of shared beginnings, against one built from all prefixes of small conversations made up for each test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from caseflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, part long, depth long"  # the last two clash with columns in use inside


def _all_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * words
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("block_turns", [1, 7, 1 << 19])
def test_tree_equals_all_prefixes(spark, block_turns):
    rng = random.Random(block_turns)
    texts = ["yes", "no  way", "", "a b\tc", "Ärger ist ein Wort", "x " * 500]
    conversations = {c: [(rng.choice(["user", "bot", ""]), rng.choice(texts[: rng.choice([1, 2, 6])])) for _ in range(rng.choice([0, 1, 2, 5, 40]))] for c in range(-20, 150)}
    conversations |= {c: conversations[3] + [("user", "common")] * 3 for c in range(1000, 1090)}  # many equal ones
    conversations |= {c: conversations[1000][: c % 5] for c in range(2000, 2030)}
    rows = []
    for c, turns in conversations.items():
        for k, (role, text) in enumerate(turns):
            turn = None if k == 0 and c % 2 else k  # a turn without number comes first
            rows.append((c, turn, None if role == "" and c % 3 else role, None if text == "" and c % 3 else text, 1, 1))
    rows += [(None, 0, "user", "belongs to no conversation", 1, 1)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_trie(spark, spark.createDataFrame(rows, SCHEMA), ids, block_turns).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _all_prefixes(conversations)


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "hi", 0, 0)] * 2 + [(2, 0, "user", "hi", 0, 0)]
    got = prefix_trie(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got} == {(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)}


def test_no_conversations(spark):
    assert prefix_trie(spark, spark.createDataFrame([], SCHEMA)).collect() == []
