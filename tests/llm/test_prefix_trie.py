"""The prefix trie against a plain one.  All turns are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetveil.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> dict:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = {m[:len(node) + 1] for m in below if m != node}
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not any(n != m and n[:len(m)] == m for n in members) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out[min(convs), len(node)] = (parent, len(convs), len(children), leaves, saved,
                                      sha256(ends.encode()).hexdigest())
    return out


def rows_of(talks):
    return [(c, i, role, text, "clash") for c, turns in talks.items()
            for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block, piece", [(2 ** 16, 256), (4, 2)])
def test_trie_equals_plain_trie(spark, monkeypatch, block, piece):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    rng = np.random.default_rng(block)
    talks = {int(c): [("user" if i % 2 == 0 else "bot", "é" * int(rng.integers(0, 2)))
                      for i in range(rng.integers(0, 7))] for c in rng.permutation(80) - 10}
    talks[500] = [("user", "é")] * 40  # one long conversation
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows_of(talks), TURNS).repartition(3), ids)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got.collect()} == plain_trie(talks)


def test_odd_rows(spark):
    rows = [(1, None, None, "a", ""), (1, 2, "u", None, ""), (1, 2, "u", None, ""), (None, 1, "u", "x", ""),
            (2, 5, "", "a", ""), (2, 6, "u", "", "")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_trie(
        {1: [("", "a"), ("u", ""), ("u", "")], 2: [("", "a"), ("u", "")]})


def test_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    only_ids = prefix_trie.prefix_trie(none, spark.createDataFrame([(3,), (4,)], "conv_id long"))
    assert [tuple(r)[:6] for r in only_ids.collect()] == [(3, 0, None, 2, 0, 1)]


def test_list_rank(spark):
    order = np.random.default_rng(0).permutation(200).tolist()
    arcs = spark.createDataFrame([(a, 1 + a % 3, n) for a, n in zip(order, [*order[1:], None])],
                                 "arc long, arcs long, next long")
    left = {r.arc: r.left for r in prefix_trie.list_rank(arcs).collect()}
    assert all(left[a] == sum(1 + x % 3 for x in order[i:]) for i, a in enumerate(order))


def test_turns_are_numbered_across_ranges(spark):
    turns = spark.range(1000).select((F.col("id") % 7).alias("conv_id"), (-F.col("id")).alias("turn"))
    rows = prefix_trie.numbered_turns(turns, "turn").collect()
    assert sorted((r.conv_id, r.at, r.turn) for r in rows) == [
        (c, at, turn) for c in range(7) for at, turn in enumerate(range(-999 + (999 - c) % 7, 1 - c, 7), 1)]
    assert {r.length for r in rows} == {142, 143}
