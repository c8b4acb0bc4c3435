"""The prefix trie against one that holds every beginning in a dictionary."""

import hashlib
import random
from collections import defaultdict

import pytest

from hirelake.llm.prefix_trie import ordered_turns, prefix_trie


def plain_trie(conversations):
    """``conversations`` maps ids to lists of turns."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def totals(node):
        below = [totals(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals(node), hashlib.sha256(ends(node).encode()).hexdigest())
            for node, ids in list(members.items())}


# Made-up turns; long conversations reach beyond several cuts.
@pytest.mark.parametrize("longest", [1, 4, 21])
def test_equals_a_plain_trie(spark, longest):
    rng = random.Random(longest)
    turns = [(role, text) for role in ("user", "") for text in ("", "yes", "no thanks", "tell me more")][:5]
    conversations = {i * 3: [rng.choice(turns[: 1 + (d > longest // 3) * 4]) for d in range(rng.randint(0, longest))] for i in range(60)}
    conversations[200] = conversations[0] = [turns[0]] * longest
    rows = [(i, d, *turn, None) for i, talk in conversations.items() for d, turn in enumerate(talk)]
    rng.shuffle(rows)
    stored = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(ordered_turns(stored), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_nulls_ties_and_no_turns(spark):
    # Made up: a null turn number comes first, null texts are empty, equal turn numbers go by role and text.
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 2, "a", "z"), (2, 5, "a", ""), (2, 6, "a", "z"), (None, 1, "a", "b")]
    stored = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns = ordered_turns(stored)
    assert sorted(tuple(r) for r in turns.collect()) == [(1, 1, "a", ""), (1, 2, "a", "z"), (1, 3, "b", "x"), (2, 1, "a", ""), (2, 2, "a", "z")]
    ids = turns.select("conv_id").distinct()
    assert {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie(turns, ids).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)}
    (root,) = prefix_trie(turns.limit(0), ids).collect()
    assert root.n_convs == 2 and root.n_leaves == 1 and root.ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert prefix_trie(turns.limit(0), ids.limit(0)).count() == 0
