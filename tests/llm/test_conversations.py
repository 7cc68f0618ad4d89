"""The trie of conversation beginnings against a walk over all of them."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from pagetrail.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, n_convs string, key1 int"


def _made_up(seed=3):
    """Invented turns: a few beginnings that many share, a long conversation, and odd rows."""
    r = random.Random(seed)
    turns = {c: [(r.choice("ua"), r.choice("xyz") * r.randint(1, 2)) for _ in range(r.randint(1, 6))]
             for c in range(150)}
    turns |= {c: turns[3] for c in range(200, 260)}
    turns |= {-c: turns[3][:2] for c in range(1, 20)}
    turns[500] = [("u", "x")] * 70
    turns[501] = [("u", "x")] * 69 + [("u", "")]
    turns[502] = [(None, None), ("u", "é文")]
    return turns


def _walk(turns):
    members, children = defaultdict(list), Counter()
    for c in sorted(turns):
        path = tuple((role or "", text or "") for role, text in turns[c])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((c, len(path)))
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1]) if path else 0
    return sorted((found[0][0], len(path), members[path[:-1]][0][0] if path else None, len(found),
                   children[path], leaves[path], saved[path], hashlib.sha256(",".join(
                       str(c) for c, n in found if n == len(path)).encode()).hexdigest())
                  for path, found in members.items())


@pytest.mark.parametrize("shard_turns, list_part", [(200_000, 1000), (25, 3)])
def test_nodes_match_a_walk_over_all_beginnings(spark, monkeypatch, shard_turns, list_part):
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversations, "LIST_PART", list_part)
    turns = _made_up()
    rows = [(c, i or None, role, text, "extra", 7)
            for c, path in turns.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*turns, 900, 901, None]], "conv_id bigint")
    got = conversations.prefix_trie(
        spark.createDataFrame([*rows, (None, 1, "u", "x", "", 0)], SCHEMA), ids)
    assert sorted(map(tuple, got.collect())) == _walk(turns | {900: [], 901: []})


def test_no_conversations_have_no_nodes(spark):
    assert conversations.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_without_turns_are_the_root(spark):
    ids = spark.createDataFrame([(7,), (5,)], "conv_id bigint")
    got = conversations.prefix_trie(spark.createDataFrame([], SCHEMA), ids).collect()
    assert [tuple(r)[:7] for r in got] == [(5, 0, None, 2, 0, 1, 0)]
    assert got[0]["ends_sha256"] == hashlib.sha256(b"5,7").hexdigest()


def test_turns_of_equal_number_have_one_order(spark):
    rows = [(c, 1, "u", t, "", 0) for c, texts in ((1, "ab"), (2, "ba")) for t in texts]
    got = conversations.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert {r["n_convs"] for r in got.collect()} == {2}
