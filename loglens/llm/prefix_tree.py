"""The tree of shared beginnings of a set of conversations, measured along its Euler tour.

Conversations that start with the same turns share the nodes of those turns.  An assistant that keeps what it has
read of a conversation can reuse it for every other one below the same node; the tree shows where and how much.

The tour enters and leaves every node once, children between the two, so a subtree is a stretch of the tour and
any sum over it is the difference of two prefix sums.  The tour is built as a linked list from each node's
children alone, ranked as a list, and summed by position: no task ever holds a subtree or walks a path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.list_ranking import WALKED_ELEMENTS, rank_lists
from loglens.llm.storage import stored
from loglens.operators.ordering import with_next, with_running

#: Rows, siblings and tour positions are put in order in blocks of this many order values.
TURN_BITS, SIBLING_BITS, TOUR_BITS = 8, 12, 16
#: In a conversation's part of the tour, leaving a node comes after entering any.
LEAVING = 1 << 40


class PrefixTree(NamedTuple):
    """``nodes``: a row per node, named by ``conv_id`` (the smallest conversation below it) and ``depth``.

    ``ends``: for each conversation ``ended_conv_id``, the node (``conv_id``, ``depth``) of its last turn.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    walked: int = WALKED_ELEMENTS,
) -> PrefixTree:
    """Merge the common beginnings of conversations, given a row per turn.

    A node stands for the first ``depth`` turns (role and text) of at least one conversation; the root, of depth
    0, for none.  Columns of ``nodes``: ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that start so), ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself
    included), ``n_chars`` (code points of the last text) and ``saved_chars``: over the subtree, the characters
    that need not be read again because an earlier conversation had them.

    Turns are ordered by the integer ``order_column``, null first; turns of equal order by their content.  A null
    role or text counts as empty.  Rows without a conversation id are ignored.  ``conversations`` may list further
    ids (same column name), such as those without any turn; these end at the root.  Repeated rows are repeated turns.
    Without conversations, both tables are empty.

    Sequences are compared by 128 bits of hash.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    at = F.col(order_column).cast("long")
    said = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        at.alias("turn"),
        F.coalesce(F.shiftright(at, TURN_BITS), F.lit(-(1 << 63))).alias("block"),
        F.xxhash64(role, text).alias("said_1"),
        F.xxhash64(F.lit(1), text, role).alias("said_2"),
        F.length(text).cast("long").alias("n_chars"),
    )
    said = stored(said, "tree-turns")
    order = [F.asc_nulls_first("turn"), "said_1", "said_2"]
    numbered = with_running(said, ["conv_id"], "block", order, {"depth": ("sum", F.lit(1).cast("long"))})
    codes = {"code_1": F.xxhash64("depth", "said_1", "said_2"), "code_2": F.xxhash64("said_2", "said_1", "depth")}
    numbered = stored(numbered.withColumns(codes).select("conv_id", "block", "depth", "n_chars", *codes), "tree-numbered")
    # A sequence is hashed as the parity of the codes of its numbered turns, so a block's part of it can be summed up on its own.
    prefixes = with_running(numbered, ["conv_id"], "block", ["depth"], {f"key_{k}": ("bit_xor", F.col(f"code_{k}")) for k in (1, 2)})
    above = [F.col(f"key_{k}").bitwiseXOR(F.col(f"code_{k}")).alias(f"above_{k}") for k in (1, 2)]
    prefixes = stored(prefixes.select("conv_id", "depth", "key_1", "key_2", *above, "n_chars"), "tree-prefixes")

    silent = _without_turns(prefixes, conversations, id_column)
    started = prefixes.where("depth = 1").select("conv_id").union(silent)
    least, n_convs = started.agg(F.min("conv_id"), F.count("*")).first()
    nodes = _nodes(prefixes, least, n_convs)
    nodes = _with_subtree_sums(nodes, walked)

    last = prefixes.groupBy(F.col("conv_id").alias("ended_conv_id")).agg(F.max(F.struct("depth", "key_1", "key_2")).alias("last"))
    last = last.select("ended_conv_id", "last.*").join(nodes.select("conv_id", "depth", "key_1", "key_2"), ["depth", "key_1", "key_2"])
    root = silent.select(F.col("conv_id").alias("ended_conv_id"), F.lit(least).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "n_chars", "saved_chars"]
    return PrefixTree(nodes.select(columns), root.unionByName(last.select("ended_conv_id", "conv_id", "depth")))


def _without_turns(prefixes: DataFrame, conversations: DataFrame | None, id_column: str) -> DataFrame:
    """The ids in ``conversations`` that have no turns."""
    if conversations is None:
        return prefixes.where("false").select("conv_id")
    ids = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv_id")).distinct()
    return ids.join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti")


def _nodes(prefixes: DataFrame, least: int | None, n_convs: int) -> DataFrame:
    """One row per distinct prefix, and the root, each with its parent and its children's number and smallest id."""
    nodes = prefixes.groupBy("depth", "key_1", "key_2").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in ("above_1", "above_2", "n_chars")),
    )
    root = {"depth": 0, "key_1": 0, "key_2": 0, "conv_id": least, "n_convs": n_convs, "above_1": None, "above_2": None, "n_chars": 0}
    one = prefixes.sparkSession.range(1 if n_convs else 0)
    nodes = nodes.unionByName(one.select(*(F.lit(value).cast("long").alias(name) for name, value in root.items())))
    nodes = stored(nodes, "tree-nodes")

    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_1").alias("above_1"), F.col("key_2").alias("above_2"), F.col("conv_id").alias("parent_conv_id")
    )
    deep = nodes.where("depth > 1").join(parents.where("depth > 1"), ["depth", "above_1", "above_2"])
    # The root has by far the most children, and they need no join to find it.
    shallow = nodes.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(least)).cast("long"))
    nodes = stored(deep.unionByName(shallow).drop("above_1", "above_2"), "tree-parents")

    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    children = children.agg(F.count("*").alias("n_children"), F.min("conv_id").alias("first_child"))
    return nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))


def _with_subtree_sums(nodes: DataFrame, walked: int) -> DataFrame:
    """Add ``n_leaves`` and ``saved_chars`` of each node's subtree."""
    nodes = nodes.withColumn("block", F.shiftright("conv_id", SIBLING_BITS))
    nodes = stored(nodes, "tree-children")
    siblings = with_next(nodes.where("depth > 0"), ["parent_conv_id", "depth"], "block", ["conv_id"], ["conv_id"])
    nodes = siblings.withColumn("next", F.col("next.conv_id")).unionByName(nodes.where("depth = 0"), allowMissingColumns=True).drop("block")
    nodes = stored(nodes, "tree-siblings")

    def arc(conv_id: str, step: Column) -> Column:
        return F.struct(F.col(conv_id).alias("conv_id"), step.alias("step"))

    depth, leaf = F.col("depth"), F.col("n_children") == 0
    entered, left = depth, F.lit(LEAVING) - depth
    inner = F.when(leaf, arc("conv_id", left)).otherwise(arc("first_child", depth + 1))
    outer = F.when(F.col("next").isNotNull(), arc("next", entered)).when(depth > 0, arc("parent_conv_id", left + 1))
    # The nodes with the same smallest conversation are one path.  Where the tour just follows it, its arcs are one element of the list.
    only_child = leaf | ((F.col("n_children") == 1) & (F.col("first_child") == F.col("conv_id")))
    saved = (F.col("n_convs") - 1) * F.col("n_chars")
    zero = F.lit(0).cast("long")
    enter = F.struct(entered.alias("step"), inner.alias("next"), (~F.col("parent_conv_id").eqNullSafe(F.col("conv_id"))).alias("head"),
                     leaf.cast("long").alias("leaves"), saved.alias("saved"))
    leave = F.struct(left.alias("step"), outer.alias("next"), (~only_child).alias("head"), zero.alias("leaves"), zero.alias("saved"))
    arcs = nodes.select("conv_id", "depth", F.explode(F.array(enter, leave)).alias("arc")).select("conv_id", "depth", "arc.*")
    arcs = arcs.withColumn("block", F.shiftright("step", TURN_BITS))
    running = {"start": ("max", F.when(F.col("head"), F.col("step"))), "seen": ("sum", F.lit(1).cast("long"))}
    arcs = stored(with_running(arcs, ["conv_id"], "block", ["step"], running).drop("block", "head"), "tour-arcs")

    paths = arcs.groupBy("conv_id", "start").agg(
        F.count("*").alias("length"), F.min("seen").alias("first"), F.max(F.struct("step", "next")).getField("next").alias("next")
    )
    paths = stored(paths.withColumn("id", F.struct("conv_id", F.col("start").alias("step"))), "tour-paths")
    reach = rank_lists(paths, walked).select("id.conv_id", F.col("id.step").alias("start"), "reach")
    placed = arcs.join(paths.select("conv_id", "start", "first"), ["conv_id", "start"]).join(reach, ["conv_id", "start"])
    # Positions count up to the end of the tour, at 0.
    placed = placed.withColumn("position", F.col("seen") - F.col("first") - F.col("reach"))
    placed = placed.select("conv_id", "depth", "position", F.shiftright("position", TOUR_BITS).alias("block"), "leaves", "saved")
    sums = {"leaves_upto": ("sum", F.col("leaves")), "saved_upto": ("sum", F.col("saved"))}
    summed = with_running(stored(placed, "tour-positions"), [], "block", ["position"], sums)
    subtree = lambda kind: F.max(f"{kind}_upto") - F.min(f"{kind}_upto") + F.max(kind)
    subtrees = summed.groupBy("conv_id", "depth").agg(subtree("leaves").alias("n_leaves"), subtree("saved").alias("saved_chars"))
    return stored(nodes.join(subtrees, ["conv_id", "depth"]), "tree")
