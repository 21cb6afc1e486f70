"""The prefix trie against a count of every beginning."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from fleetpulse.llm import conversation_trie as trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def every_beginning(conversations):
    """Nodes worked out by listing all beginnings of all conversations."""
    members = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    children = Counter(start[:-1] for start in members if start)
    leaves, saved = Counter(), Counter()
    for start, own in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not children[start]
            saved[start[:depth]] += (len(own) - 1) * len(start[-1][1].split()) if start else 0
    return sorted(
        (
            min(own)[0], len(start), min(members[start[:-1]])[0] if start else -1, len(own), children[start], leaves[start], saved[start],
            sha256(",".join(str(c) for c, size in sorted(own) if size == len(start)).encode()).hexdigest(),
        )
        for start, own in members.items()
    )


def nodes(df):
    return sorted(tuple(-1 if value is None else value for value in row) for row in df.collect())


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_equals_a_count_of_every_beginning(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(4)
    # Made-up conversations of few different turns, many of them equal, over more than one block of ids.
    turns = [("user", "hello there"), ("user", ""), ("assistant", "hello there"), ("assistant", "one two three")]
    data = [(k * 97, draw.choices(turns, k=draw.randrange(6))) for k in range(150)]
    data += [(k + 20_000, turns[:2]) for k in range(60)]
    found = trie.conversation_trie(spark.createDataFrame([(*row, "x") for row in data], SCHEMA))
    assert found.columns == [*trie.NODE]
    assert nodes(found) == every_beginning(data)


def test_nulls_and_repeated_ids(spark):
    data = [(1, None), (2, [(None, "a b")]), (2, [("", "a b")]), (3, [("", None)]), (None, [("user", "gone")])]
    found = nodes(trie.conversation_trie(spark.createDataFrame([(*row, None) for row in data], SCHEMA)))
    assert found == every_beginning([(1, []), (2, [("", "a b")]), (2, [("", "a b")]), (3, [("", "")])])


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
