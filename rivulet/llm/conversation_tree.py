"""The tree of all beginnings of logged conversations, with what sharing them would save.

Conversations that begin alike share work: a turn that many of them have in common needs
to be processed once.  Every distinct sequence of first turns is a node.  Totals over
subtrees come from the tour that walks around the tree and passes each node twice, on
entering and on leaving: once every step of the tour has its position, a subtree is a
stretch of the tour, and its total is the difference of two running sums.

No step needs a group of rows in one task that grows with the data: conversations,
families of children and the tour itself are handled in blocks of consecutive rows, and
blocks are put together by tables with one row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.staging import staged
from rivulet.operators.ranking import dense_index

#: log2 of the rows in a block.
BLOCK_BITS = 16
#: Conversation ids that are joined into one text before hashing.
IDS_PER_TEXT = 1024
_LANES = ["s0", "s1", "s2", "s3"]
_UP_TO_HERE = (Window.unboundedPreceding, 0)
_BEFORE = (Window.unboundedPreceding, -1)


def _block(position: str) -> Column:
    return F.shiftright(position, BLOCK_BITS)


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, number, role, text)``: the turns of each conversation counted from 1.

    They go by ``turn``, null first, and by role and text where turn numbers are equal.
    A null role or text is empty.  Turns without a conv_id are left out.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    placed = dense_index(turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", *said),
                         [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "at").withColumn("block", _block("at"))
    starts = placed.groupBy("conv_id", "block").agg(F.min("at").alias("start")).select(
        "conv_id", "block", F.min("start").over(Window.partitionBy("conv_id")).alias("start"))
    return placed.join(starts, ["conv_id", "block"]).select("conv_id", (F.col("at") - F.col("start") + 1).alias("number"), "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, chars, p1, p2, q1, q2)``: hashes of each numbered turn's beginning with (p) and without (q) the turn."""
    low = F.lit(0xFFFFFFFF)
    a, b = F.xxhash64("number", "role", "text"), F.xxhash64(F.lit(1), "number", "role", "text")
    lanes = [a.bitwiseAND(low), F.shiftrightunsigned(a, 32), b.bitwiseAND(low), F.shiftrightunsigned(b, 32)]
    each = staged(turns.select("conv_id", F.col("number").alias("depth"), _block("number").alias("block"), F.length("text").cast("bigint").alias("chars"),
                               *[x.alias(s) for x, s in zip(lanes, _LANES)]), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_BEFORE)
    blocks = each.groupBy("conv_id", "block").agg(*[F.sum(s).alias(s) for s in _LANES]).select(
        "conv_id", "block", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in _LANES])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(*_UP_TO_HERE)
    summed = each.withColumns({f"{s}_sum": F.sum(s).over(so_far) for s in _LANES}).join(blocks, ["conv_id", "block"])
    whole = [F.col(f"{s}_sum") + F.col(f"{s}_before") for s in _LANES]
    parent = [x - F.col(s) for x, s in zip(whole, _LANES)]
    return summed.select("conv_id", "depth", "chars", *_hashes("p", whole), *_hashes("q", parent))


def _hashes(name: str, sums: list[Column]) -> list[Column]:
    return [F.xxhash64(*sums).alias(f"{name}1"), F.xxhash64(F.lit(1), *sums).alias(f"{name}2")]


def _shortcuts(rows: pd.DataFrame) -> pd.DataFrame:
    """For both arcs of every node in a block: the first arc beyond the block that the tour comes to, and the steps until then."""
    rows = rows.sort_values("id", ignore_index=True)
    ids = rows["id"].to_numpy()
    arcs = rows[["after_enter", "after_exit"]].to_numpy().ravel()
    at = np.minimum(np.searchsorted(ids, arcs >> 1), len(ids) - 1)
    inside = (arcs >= 0) & (ids[at] == arcs >> 1)
    to = np.where(inside, 2 * at + (arcs & 1), np.arange(len(arcs)))
    steps = inside.astype(np.int64)
    while (more := steps[to]).any():
        steps, to = steps + more, to[to]
    beyond, steps = arcs[to].reshape(-1, 2), steps.reshape(-1, 2) + 1
    return pd.DataFrame({"id": ids, "leaf": rows["leaf"], "saved": rows["saved"],
                         "enter_to": beyond[:, 0], "enter_steps": steps[:, 0], "exit_to": beyond[:, 1], "exit_steps": steps[:, 1]})


def _rank_tour(nodes: DataFrame) -> DataFrame:
    """``(arc, rank, leaf, saved)``: how many arcs of the tour are left from each on; node ``id`` has arcs 2 id (enter) and 2 id + 1 (exit).

    Most of the tour runs within blocks of neighbouring nodes and is followed there.
    The arcs at which it enters a block are few; each repeatedly takes over the
    shortcut of the arc that its own one leads to, so all reach the end in as many
    rounds as their number has binary digits.
    """
    followed = staged(nodes.groupBy(_block("id").alias("block")).applyInPandas(
        _shortcuts, "id bigint, leaf bigint, saved bigint, enter_to bigint, enter_steps bigint, exit_to bigint, exit_steps bigint"), "shortcuts")
    nothing = F.lit(0).cast("bigint")
    arcs = followed.select(F.inline(F.array(
        F.struct((F.col("id") * 2).alias("arc"), F.col("enter_to").alias("to"), F.col("enter_steps").alias("steps"), "leaf", "saved"),
        F.struct((F.col("id") * 2 + 1).alias("arc"), F.col("exit_to").alias("to"), F.col("exit_steps").alias("steps"), nothing.alias("leaf"), nothing.alias("saved")))))
    entries = arcs.where("to >= 0").select(F.col("to").alias("arc")).distinct()
    ahead = staged(arcs.select("arc", "to", "steps").join(entries, "arc"), "ahead")
    while not ahead.where("to >= 0").isEmpty():
        further = ahead.select(F.col("arc").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        ahead = staged(ahead.join(further, "to", "left").select(
            "arc", F.coalesce("next", F.lit(-1)).alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "ahead")
    rest = ahead.select(F.col("arc").alias("to"), F.col("steps").alias("more"))
    return arcs.join(rest, "to", "left").select("arc", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("rank"), "leaf", "saved")


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``(id, n_leaves, saved_tokens)`` over every node's subtree."""
    sums = ["leaf", "saved"]
    tour = staged(_rank_tour(nodes).withColumn("block", _block("rank")), "tour")
    # the tour is read backwards: a subtree lies from its exit, at a low rank, to its entry
    blocks = tour.groupBy("block").agg(*[F.sum(s).alias(s) for s in sums]).select(
        "block", *[F.coalesce(F.sum(s).over(Window.orderBy("block").rowsBetween(*_BEFORE)), F.lit(0)).alias(f"{s}_before") for s in sums])
    so_far = Window.partitionBy("block").orderBy("rank").rowsBetween(*_UP_TO_HERE)
    running = tour.withColumns({f"{s}_sum": F.sum(s).over(so_far) for s in sums}).join(blocks, "block")
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    return running.groupBy(F.shiftright("arc", 1).alias("id")).agg(
        *[F.sum(sign * (F.col(f"{s}_sum") + F.col(f"{s}_before"))).alias(name) for s, name in zip(sums, ["n_leaves", "saved_tokens"])])


def _end_digests(ends: DataFrame) -> DataFrame:
    """``(p1, p2, ends_sha256)`` from ``(p1, p2, conv_id)``: SHA-256 of each node's ids in order, joined by commas.

    The ids are joined in pieces of bounded size, and one pass over the pieces in order hashes them.
    """
    placed = dense_index(ends, [F.col(c) for c in ("p1", "p2", "conv_id")], "at")
    pieces = placed.groupBy("p1", "p2", F.floor(F.col("at") / IDS_PER_TEXT).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"p1": node[0], "p2": node[1], "ends_sha256": state.hexdigest()}])

        for batch in batches:
            finished = []
            for p1, p2, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if (p1, p2) == node:
                    state.update(b",")
                else:
                    if node:
                        finished.append(done())
                    node, state = (p1, p2), hashlib.sha256()
                state.update(ids.encode())
            yield from finished
        if node:
            yield done()

    return pieces.repartition("p1", "p2").sortWithinPartitions("p1", "p2", "piece").select("p1", "p2", "ids").mapInArrow(
        digest, "p1 bigint, p2 bigint, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conversations (conv_id)`` may name further ones that have no turns: they belong to
    the root only, the beginning without any turn.  A node is told by ``conv_id``, its
    smallest conversation, and ``depth``, its number of turns.  ``parent_conv_id`` (null
    for the root) and depth - 1 tell its parent.  ``n_convs`` conversations begin so,
    ``n_children`` and ``n_leaves`` count nodes right below it and childless ones in its
    subtree.  ``saved_tokens`` is what sharing would save in its subtree, in characters:
    each node's last text once for every conversation but one.  ``ends_sha256`` is the
    SHA-256 of the ids of conversations that end here, ascending and joined by commas.

    Order, nulls and repeated turns: see ``number_turns``.  Repeated turns are turns of
    their own.  Without conversations there are no nodes.  Other columns are ignored.
    """
    turns = staged(number_turns(turns), "numbered")
    ids = turns.select("conv_id")
    ids = staged((ids if conversations is None else ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))).distinct(), "ids")
    begun = staged(_beginnings(turns), "beginnings")
    root = _hashes("p", [F.lit(0).cast("bigint")] * 4)
    nowhere = F.lit(None).cast("bigint")
    found = begun.groupBy("depth", "p1", "p2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.first("q1").alias("q1"), F.first("q2").alias("q2")
    ).unionByName(ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        "conv_id", "n_convs", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("chars"), *root, nowhere.alias("q1"), nowhere.alias("q2")))
    nodes = dense_index(found, [F.col("conv_id"), F.col("depth")], "id").withColumn("block", _block("id"))

    # children go by id: the next one is in the same block, or first in a later block that has any
    family = nodes.where("depth > 0").groupBy("q1", "q2", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    children = family.groupBy("q1", "q2").agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    parents = nodes.select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    family = family.withColumn("later", F.lead("first").over(Window.partitionBy("q1", "q2").orderBy("block"))).drop("first", "n").join(parents, ["q1", "q2"])
    nodes = nodes.withColumn("sibling", F.lead("id").over(Window.partitionBy("q1", "q2", "block").orderBy("id")))
    nodes = staged(nodes.join(family, ["q1", "q2", "block"], "left").drop("q1", "q2", "block").join(
        children.select(F.col("q1").alias("p1"), F.col("q2").alias("p2"), "child", "n_children"), ["p1", "p2"], "left").withColumns({
            "n_children": F.coalesce("n_children", F.lit(0)),
            "after_enter": F.coalesce(F.col("child") * 2, F.col("id") * 2 + 1),
            "after_exit": F.coalesce(F.col("sibling") * 2, F.col("later") * 2, F.col("parent") * 2 + 1, F.lit(-1)),
        }), "nodes")
    totals = _subtree_totals(nodes.select(
        "id", "after_enter", "after_exit", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))

    lengths = turns.groupBy("conv_id").agg(F.max("number").alias("depth"))
    ends = begun.join(lengths, ["conv_id", "depth"]).select("p1", "p2", "conv_id").unionByName(
        ids.join(lengths, "conv_id", "left_anti").select(*root, "conv_id"))
    return nodes.join(totals, "id").join(_end_digests(ends), ["p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
