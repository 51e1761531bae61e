"""The tree of shared conversation beginnings, against a plain one built from whole sequences."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.llm.list_ranking import rank_lists
from loglens.llm.prefix_tree import build_prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, block string"


def plain_tree(turns, more=()):
    """Per node: the columns of the tree, and the conversations that end there."""
    said = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said |= {c: [] for c in more if c not in said}
    below = defaultdict(list)
    for conv, seq in said.items():
        seq = [x[2:] for x in sorted(seq)]
        for d in range(len(seq) + 1):
            below[tuple(seq[:d])].append(conv)
    out, names = {}, {p: min(c) for p, c in below.items()}
    for p, convs in below.items():
        tree = [q for q in below if q[: len(p)] == p]
        parents = {q[:-1] for q in below if q}
        saved = sum((len(below[q]) - 1) * len(q[-1][1]) for q in tree if q)
        children = sum(len(q) == len(p) + 1 for q in tree)
        parent = names[p[:-1]] if p else None
        ends = sorted(c for c in convs if len(said[c]) == len(p))
        out[names[p], len(p)] = (parent, len(convs), children, sum(q not in parents for q in tree), saved, ends)
    return out


def built_tree(spark, turns, more=None, walked=8):
    listed = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    tree = build_prefix_tree(spark.createDataFrame(turns, SCHEMA).repartition(3), listed, walked=walked)
    ends = defaultdict(list)
    for row in tree.ends.collect():
        ends[row.conv_id, row.depth].append(row.ended_conv_id)
    rows = tree.nodes.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, sorted(ends[r.conv_id, r.depth])) for r in rows}
    assert len(out) == len(rows)
    return out


def test_tree_equals_a_plain_one(spark):
    """Few distinct invented turns, so that beginnings are shared; one long conversation; nulls and ties."""
    draw = random.Random(4)
    turns = []
    for conv in range(0, 3000, 50):
        for turn in range(draw.choice([1, 2, 4, 7])):
            turns.append((conv, turn, "user" if turn % 2 else "assistant", draw.choice(["yes", "no", "é漢", None]), "x", "y"))
    turns += [(7, turn, "user", "yes", "x", "y") for turn in range(300)]
    turns += [(8, turn, "user", "yes", "x", "y") for turn in range(290)]
    turns += [(9, None, "user", "late", "x", "y"), (9, None, "user", "late", "x", "y"), (9, 3, None, None, "x", "y"), (None, 1, "user", "lost", "x", "y")]
    assert built_tree(spark, turns, [7, 5000, 5001, 5000, None]) == plain_tree(turns, [5000, 5001])


def test_equal_conversations_share_one_path(spark):
    turns = [(conv, turn, "user", f"line {turn}", "", "") for conv in range(40) for turn in range(3)]
    found = built_tree(spark, turns)
    assert found == plain_tree(turns)
    assert found[0, 3][5] == list(range(40))


def test_no_conversations_give_empty_tables(spark):
    assert built_tree(spark, []) == {}
    assert built_tree(spark, [], [3, 4]) == {(3, 0): (None, 2, 0, 1, 0, [3, 4])}


@pytest.mark.parametrize("walked", [1, 50, 1000])
def test_lists_are_ranked_whatever_part_is_walked(spark, walked):
    """A long list and a short one, in random order."""
    names = random.Random(1).sample(range(10_000), 300)
    rows = [(a, b, k % 3) for k, (a, b) in enumerate(zip(names[:290], [*names[1:290], None], strict=True))]
    rows += [(a, b, 1) for a, b in zip(names[290:], [*names[291:], None], strict=True)]
    expected, total = {}, 0
    for a, b, n in reversed(rows):
        total = n if b is None else total + n
        expected[a] = total
    links = spark.createDataFrame(rows, "id long, next long, length long").orderBy(F.xxhash64("id"))
    assert {r.id: r.reach for r in rank_lists(links, max(walked, 3)).collect()} == expected
