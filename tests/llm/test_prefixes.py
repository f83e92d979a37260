"""The prefix trie against a trie built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from riskloom.llm import prefixes

TURNS = "turn int, conv_id long, role string, text string, cell string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in below if n),
                  sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(trie) -> set[tuple]:
    rows = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in trie.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("walked, block", [(100_000, 100_000), (7, 5)])
def test_trie_equals_plain_trie(spark, walked, block):
    rng = random.Random(2)  # turns made up for the test
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "bb", "", "é" * 70])) for _ in range(rng.randint(0, 5))] for c in range(-3, 60)}
    conversations |= {c: [("user", "the same"), ("assistant", "again")] for c in range(9000, 9100, 7)}
    rows = [(t if t else None, c, r or None, x or None, "a column of the caller") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefixes.prefix_trie(spark.createDataFrame(rows + [(0, None, "user", "no id", None)], TURNS), everyone, walked, block)
    assert found(trie) == plain_trie(conversations)


def test_repeated_rows_are_repeated_turns_and_long_conversations_stay_whole(spark):
    rows = [(1, 5, "user", "x", None)] * 3 + [(t, 6, "user", f"{t} " * 2000, None) for t in range(50)]
    trie = prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), block=8)
    assert found(trie) == plain_trie({5: [("user", "x")] * 3, 6: [("user", f"{t} " * 2000) for t in range(50)]})


def test_no_turns_give_no_nodes(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefixes.prefix_trie(empty).count() == 0
    only_root = prefixes.prefix_trie(empty, spark.createDataFrame([(4,), (4,), (None,)], "conv_id long"))
    assert found(only_root) == plain_trie({4: []})


def test_list_ranks_of_a_long_list(spark):
    cells = [(str(i), str(i - 1) if i else None, str(i + 1) if i < 999 else None) for i in range(1000)]
    ranks = prefixes.list_ranks(spark.createDataFrame(cells, "cell string, before string, after string"), walked=50)
    assert {(int(r.cell), r["rank"]) for r in ranks.collect()} == {(i, i) for i in range(1000)}
