"""The trie of conversations against a plain one, on short turns made up for the tests."""

from __future__ import annotations

import random

import pytest

from encore.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for number, said in sorted(conversations.items()):
        for depth in range(len(said) + 1):
            nodes.setdefault(tuple(said[:depth]), []).append(number)
    found = set()
    for beginning, members in nodes.items():
        below = [other for other in nodes if other[: len(beginning)] == beginning]
        parents = {other[:-1] for other in nodes if other}
        found.add((
            members[0], len(beginning), nodes[beginning[:-1]][0] if beginning else None, len(members),
            sum(len(other) == len(beginning) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(nodes[other]) - 1) * len(other[-1][1].split()) for other in below if other),
            tuple(number for number in members if len(conversations[number]) == len(beginning)),
        ))
    return found


def tree(turns) -> set[tuple]:
    rows = prefixes.prefix_tree(turns).collect()
    assert len({(row.conv_id, row.depth) for row in rows}) == len(rows)
    return {(*row[:-1], tuple(row.ended)) for row in rows}


@pytest.mark.parametrize("block", [1, 2, 4])
def test_nodes_equal_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    chosen = random.Random(block)
    conversations = {}
    for number in range(120):
        old = conversations[chosen.choice(list(conversations))] if conversations else []
        said = old[: chosen.randint(0, 9)]
        said = said + [(chosen.choice(["user", ""]), chosen.choice(["", "a", "a b", "b  c d"])) for _ in range(chosen.randint(0, 5))]
        conversations[chosen.randint(-500, 500)] = said
    conversations[1000] = conversations[1001] = [("user", "x y")] * 11
    rows = [(number, at, *turn) for number, said in conversations.items() for at, turn in enumerate(said, 1)]
    rows += [(number, None, None, None) for number, said in conversations.items() if not said]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string").repartition(5)
    assert tree(turns) == plain_tree(conversations)


def test_turns_are_ordered_with_nulls_first_and_empty(spark):
    rows = [(1, 2, "user", "late"), (1, None, None, "first"), (1, 1, "user", None), (1, 1, "user", None), (2, 5, "", "first")]
    found = prefixes.numbered_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    assert [tuple(row) for row in found] == [(1, 1, "", "first"), (1, 2, "user", ""), (1, 3, "user", ""), (1, 4, "user", "late"), (2, 1, "", "first")]


def test_no_conversations_have_no_nodes(spark):
    assert prefixes.prefix_tree(prefixes.numbered_turns(spark.createDataFrame([], SCHEMA))).count() == 0
