"""The prefix trie of conversations against one built with plain dictionaries."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tessera.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, path string"
IDS = "conv_id long"


def plain_trie(conversations):
    """All nodes of the trie of ``conversations``, lists of (role, text) by id."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_plain_one(spark, seed):
    # Made-up turns: few different ones, so that many conversations begin alike or are equal.
    draw = random.Random(seed)
    turns = [("user", "a b"), ("assistant", "a b"), ("user", "c\td  e"), ("", "")]
    conversations = {k: [draw.choice(turns[:seed + 1]) for _ in range(draw.randrange(6))] for k in range(300)}
    conversations |= {k: [("user", "the same")] * 2 for k in range(1000, 1400)}
    conversations |= {2000: [("user", "long")] * 500, 2001: [("user", "long")] * 499}
    rows = [(c, n, role or None, text or None, "x") for c, all_turns in conversations.items() for n, (role, text) in enumerate(all_turns)]
    draw.shuffle(rows)
    rows.append((None, 0, "user", "of no conversation", "x"))
    found = conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], IDS))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(conversations)


def test_turns_without_number_come_first_and_repeated_rows_count(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "b", "x"), (1, None, "user", "a", "x"), (2, 0, "user", "a", "x"), (2, 0, "user", "a", "x")]
    found = conversation_trie(spark.createDataFrame(rows, TURNS))
    a, b = ("user", "a"), ("user", "b")
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie({1: [a, b], 2: [a, a]})


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    lone = conversation_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(5,), (4,)], IDS)).collect()
    assert [tuple(r) for r in lone] == plain_trie({4: [], 5: []})
