"""The trie of conversation prefixes against a plain dictionary of prefixes. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from logsieve.llm.conversation_trie import prefix_trie, roll_up

TURNS = "conv_id long, turn long, role string, text string"


def by_hand(turns: list[tuple], ids: set[int]) -> set[tuple]:
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    through, ends = defaultdict(set), defaultdict(list)
    for conv in sorted(ids | set(said)):
        path = tuple((r, t) for _, _, r, t in sorted(said[conv], key=lambda s: s[:2]))
        for depth in range(len(path) + 1):
            through[path[:depth]].add(conv)
        ends[path].append(conv)
    rows = set()
    for node, members in through.items():
        below = [n for n in through if n[:len(node)] == node]
        inner = {n[:-1] for n in through if n}
        children = [n for n in below if len(n) == len(node) + 1]
        saved = sum((len(through[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        rows.add((
            min(members), len(node), min(through[node[:-1]]) if node else None, len(members), len(children),
            sum(n not in inner for n in below), saved, hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        ))
    return rows


def invented(draw: random.Random, convs: int) -> list[tuple]:
    turns = []
    for conv in range(convs):
        for k in range(draw.randrange(9)):
            turns.append((conv * 7, k if k or conv % 3 else None, draw.choice(("user", None)), draw.choice(("hé", "", None, "yes"))))
    long = [(5000 + c, k, "user", f"{k % 5}" if k < 30 + c else f"end {c}") for c in range(4) for k in range(40)]
    copies = [(9000 + c, k, "bot", "again") for c in range(60) for k in range(3)]
    return [*turns, *long, *copies, (None, 1, "user", "nobody")]


@pytest.mark.parametrize("local_weight", [40, 10**9])
def test_nodes_match_a_dictionary_of_prefixes(spark, local_weight):
    turns = invented(random.Random(4), 40)
    table = spark.createDataFrame([(*t, "clash") for t in turns], f"{TURNS}, depth string").repartition(7)
    silent = {3, 1_000_000}
    found = prefix_trie(table, spark.createDataFrame([(s,) for s in silent], "conv_id long"), local_weight)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == by_hand(turns, silent)


def test_empty_and_silent_tables(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).collect() == []
    one = prefix_trie(empty, spark.createDataFrame([(8,), (None,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(8, 0, None, 1, 0, 1, 0, hashlib.sha256(b"8").hexdigest())]


def test_long_conversations_are_numbered_in_stretches(spark):
    turns = [(c, k, "user", "x") for c in (1, 2) for k in range(9000 + c)]
    found = {r.depth: r for r in prefix_trie(spark.createDataFrame(turns, TURNS), local_weight=2000).collect()}
    assert len(found) == 9003
    assert (found[9002].n_convs, found[9001].n_convs, found[1].saved_tokens, found[0].n_leaves) == (1, 2, 9001, 1)


def test_totals_of_random_trees():
    draw = random.Random(2)
    for size in range(1, 40):
        parents = [-1] + [draw.randrange(max(0, k - 3), k) for k in range(1, size)]
        values = [(draw.randrange(5), draw.randrange(5)) for _ in parents]
        weights, totals = [1] * size, [list(v) for v in values]
        for k in range(size - 1, 0, -1):
            weights[parents[k]] += weights[k]
            for j in (0, 1):
                totals[parents[k]][j] += totals[k][j]
        assert roll_up(parents, weights, values) == totals
