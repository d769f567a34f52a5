"""The conversation tree against one built from rebuilt texts.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

from resultlake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int, head string"


def plain_tree(rows: list[tuple], plan: dict[int, tuple[int, int]]) -> set[tuple]:
    """Every node from whole rebuilt conversations held in memory."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {c: own.get(base, [])[:head] + own[c][head:] for c, (base, head) in plan.items()}
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node: tuple) -> tuple[int, int]:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(c) for c in children[node]]
        return sum(p[0] for p in parts) or 1, (len(members[node]) - 1) * words + sum(p[1] for p in parts)

    result = set()
    for node, convs in list(members.items()):
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        result.add((convs[0], len(node), parent, len(convs), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return result


def made_up_turns(seed: int) -> list[tuple]:
    r = random.Random(seed)
    texts = ["hello there", "yes", "no", "tell me more", "", None, "ü é\n\tz"]
    rows = []
    for conv in r.sample(range(0, 90), 60) + [5000, 5020, 9001]:
        for turn in range(r.choice([1, 1, 2, 3, 5, 9])):
            rows.append((conv, r.choice([turn] * 9 + [None, 0]), r.choice(["user", "user", None]), r.choice(texts), "x", 1, "y"))
    return rows + rows[:7] + [(None, 1, "user", "nobody's turn", "x", 1, "y")]


def test_tree_equals_one_of_rebuilt_texts(spark):
    for seed in range(3):
        rows = made_up_turns(seed)
        turns = spark.createDataFrame(rows, SCHEMA)
        plan = {c: (c - c % 20, crc32(str(c).encode()) % 4) for c in {r[0] for r in rows} - {None}}
        found = trie.prefix_tree(turns, trie.shared_head_plan(turns)).collect()
        assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == plain_tree(rows, plan)


def test_colliding_fingerprints_are_taken_again(spark):
    rows = made_up_turns(7)[:60]
    turns = spark.createDataFrame(rows, SCHEMA)
    plan = trie.shared_head_plan(turns)
    assert set(map(tuple, trie.prefix_tree(turns, plan, prime=11).collect())) == set(map(tuple, trie.prefix_tree(turns, plan).collect()))


def test_many_conversations_may_end_at_one_node(spark):
    turns = spark.range(0, 20_000, 1, 4).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'same question' AS text")
    plan = turns.selectExpr("conv_id", "conv_id AS base", "0 AS head")
    root, node = trie.prefix_tree(turns, plan).orderBy("depth").collect()
    assert root[3:7] == (20_000, 1, 1, 2 * 19_999)
    assert node.ends_sha256 == hashlib.sha256(",".join(map(str, range(20_000))).encode()).hexdigest()


def test_no_turns_no_tree(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_tree(turns, trie.shared_head_plan(turns)).isEmpty()
