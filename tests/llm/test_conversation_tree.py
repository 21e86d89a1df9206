import hashlib
import random

import pytest

from rivulet.llm import conversation_tree as tree

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def _by_walking(logged):
    """``{(depth, smallest conversation): row}`` from ``{conv_id: [(role, text), ...]}``."""
    nodes = {}
    for c, said in logged.items():
        for d in range(len(said) + 1):
            nodes.setdefault(tuple(said[:d]), []).append(c)
    below = {k: [x for x in nodes if x[: len(k)] == k] for k in nodes}
    rows = {}
    for k, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(logged[c]) == len(k))
        saved = sum((len(nodes[x]) - 1) * len(x[-1][1]) for x in below[k] if x)
        leaves = sum(not any(len(y) == len(x) + 1 for y in below[x]) for x in below[k])
        rows[min(members), len(k)] = (min(nodes[k[:-1]]) if k else None, len(members), sum(len(x) == len(k) + 1 for x in below[k]),
                                      leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return rows


@pytest.mark.parametrize("block_bits, ids_per_text", [(16, 1024), (2, 2)])
def test_nodes_equal_those_found_by_walking(spark, monkeypatch, block_bits, ids_per_text):
    monkeypatch.setattr(tree, "BLOCK_BITS", block_bits)  # so that few rows fill many blocks
    monkeypatch.setattr(tree, "IDS_PER_TEXT", ids_per_text)
    r = random.Random(block_bits)
    # made-up chat turns
    logged = {c: [(r.choice(["user", ""]), r.choice(["a", "é😀", ""])) for _ in range(r.randint(1, 5))] for c in range(-3, 40)}
    logged |= {100 + c: [("user", "the same")] for c in range(12)} | {200: [("user", "on and on")] * 30}
    rows = [(c, None if t == 0 and c % 2 else t, role or None, text or None, "x") for c, said in logged.items() for t, (role, text) in enumerate(said)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "x")], TURNS)
    silent = spark.createDataFrame([(500,), (3,), (None,), (500,)], "conv_id bigint")
    got = {(x.conv_id, x.depth): tuple(x)[2:] for x in tree.conversation_tree(turns, silent).collect()}
    assert got == _by_walking(logged | {500: []})


def test_no_conversations_make_no_tree(spark):
    none = spark.createDataFrame([], TURNS)
    assert tree.conversation_tree(none).count() == 0
    assert [tuple(x)[:7] for x in tree.conversation_tree(none, spark.createDataFrame([(7,)], "conv_id bigint")).collect()] == [(7, 0, None, 1, 0, 1, 0)]


def test_equal_turn_numbers_go_by_role_and_text(spark):
    turns = spark.createDataFrame([(1, 5, "user", "b", ""), (1, 5, "user", "a", ""), (1, 5, None, "z", ""), (1, None, "user", "c", ""), (1, 5, "user", "a", "")], TURNS)
    assert sorted(tuple(x) for x in tree.number_turns(turns).collect()) == [(1, 1, "user", "c"), (1, 2, "", "z"), (1, 3, "user", "a"), (1, 4, "user", "a"), (1, 5, "user", "b")]
