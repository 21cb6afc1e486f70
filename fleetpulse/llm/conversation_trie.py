"""Prefix trie of conversations: which beginnings conversations share, and what training on them once would save.

Turns are replaced by the numbers of a dictionary, and equal conversations are counted together. Sorted by their turns,
the conversations are cut into range shards, and each shard builds its part of the trie as ternary search trees. Only
the nodes on a shard's first and last conversation can continue in another shard; these few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import written

WORD = r"[^\x20\x09-\x0D]+"
# Turns of the distinct conversations in one range shard; a longer conversation is a shard of its own.
SHARD_TURNS = 100_000
# Consecutive conversation ids that are listed together.
ID_BLOCK = 4096

NODE = {
    "conv_id": "long",
    "depth": "long",
    "parent_conv_id": "long",
    "n_convs": "long",
    "n_children": "long",
    "n_leaves": "long",
    "saved_tokens": "long",
    "ends_sha256": "string",
}
# Nodes that may continue in other shards have a ``step`` (their order within the shard) and a ``path`` (a digest of
# their turns); the children of such nodes name it in ``parent_path``.
PART = NODE | {"words": "long", "shard": "long", "step": "long", "path": "binary", "parent_path": "binary"}
NO_MEMBERS = hashlib.sha256().hexdigest()


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


class TurnTrie:
    """Trie over turn numbers in which the children of a node form a ternary search tree.

    Node 0 is the root, and parents come before their children. ``same`` leads from a node to its children's search
    tree; ``low`` and ``high`` lead to siblings with smaller and larger turns.
    """

    def __init__(self) -> None:
        self.turn, self.words, self.parent, self.depth = [-1], [0], [-1], [0]
        self.low, self.high, self.same = [0], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def _add(self, turn: tuple[int, int], parent: int) -> int:
        for values, value in (
            (self.turn, turn[0]), (self.words, turn[1]), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.low, 0), (self.high, 0), (self.same, 0), (self.members, 0), (self.first, None), (self.ends, None),
        ):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[tuple[int, int]], members: int, first: int, ends: str) -> None:
        node = 0
        for turn in turns:
            side, at = self.same, node
            while (found := side[at]) and self.turn[found] != turn[0]:
                side, at = (self.low if turn[0] < self.turn[found] else self.high), found
            if not found:
                found = side[at] = self._add(turn, node)
            node = found
        self.members[node], self.first[node], self.ends[node] = members, first, ends

    def path(self, turns: list[tuple[int, int]]) -> list[int]:
        """Nodes from the root to the end of an inserted conversation."""
        nodes = [0]
        for turn, _ in turns:
            at = self.same[nodes[-1]]
            while self.turn[at] != turn:
                at = self.low[at] if turn < self.turn[at] else self.high[at]
            nodes.append(at)
        return nodes

    def parts(self, shard: int, first: list[tuple[int, int]], last: list[tuple[int, int]]) -> Iterator[tuple]:
        """Every node with its totals; those on the paths ``first`` and ``last`` count what lies beside these paths."""
        begin, end = self.path(first), self.path(last)
        shared = sum(a == b for a, b in zip(begin, end, strict=False))
        paths: dict[int, tuple[int, bytes]] = {}
        for step, node in enumerate([*begin, *end[shared:]]):
            above = paths[self.parent[node]][1] if node else b""
            paths[node] = step, hashlib.blake2b(above + self.turn[node].to_bytes(8, "little", signed=True), digest_size=16).digest()
        size = len(self.turn)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for node in range(size - 1, 0, -1):
            parent = self.parent[node]
            self.members[parent] += self.members[node]
            if self.first[parent] is None or self.first[node] < self.first[parent]:
                self.first[parent] = self.first[node]
            if node not in paths:
                leaves[node] = leaves[node] or 1
                saved[node] += (self.members[node] - 1) * self.words[node]
                children[parent] += 1
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]
        for node in range(size):
            parent = self.parent[node]
            step, path = paths.get(node, (None, None))
            above = paths[parent][1] if parent in paths else None
            parent_id = self.first[parent] if node and above is None else None
            yield (
                self.first[node], self.depth[node], parent_id, self.members[node], children[node], leaves[node], saved[node],
                self.ends[node], self.words[node], shard, step, path, above,
            )


def _middle_first(size: int) -> Iterator[int]:
    """0 to size - 1, the middle of every range before the rest of it."""
    ranges = [(0, size)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(middle + 1, stop), (start, middle)]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[int, int]], int, int, str]]:
    """Distinct conversations with their members: number, smallest id, and digest of all ids in ascending order."""
    turns, members, first, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        for row in zip(*(batch.column(name) for name in ("turns", "members", "first", "ids")), strict=True):
            own = [*zip(*(row[0].values.field(name).to_pylist() for name in ("turn_id", "words")), strict=True)]
            if own != turns:
                if turns is not None:
                    yield turns, members, first, digest.hexdigest()
                turns, members, first, digest = own, 0, row[2].as_py(), hashlib.sha256()
            digest.update(("," if members else "").encode() + row[3].as_py().encode())
            members += row[1].as_py()
    if turns is not None:
        yield turns, members, first, digest.hexdigest()


def _table(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    data = zip(*rows, strict=True) if rows else ([] for _ in columns)
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[kind]) for x, kind in zip(data, columns.values(), strict=True)], [*columns])


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, shard, size = TaskContext.get().partitionId() << 32, [], 0

    def built() -> pa.RecordBatch:
        trie = TurnTrie()
        for k in _middle_first(len(shard)):
            trie.insert(*shard[k])
        return _table([*trie.parts(number, shard[0][0], shard[-1][0])], PART)

    for conversation in _conversations(batches):
        shard.append(conversation)
        size += len(conversation[0])
        if size >= SHARD_TURNS:
            yield built()
            number, shard, size = number + 1, [], 0
    if shard:
        yield built()


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of equal nodes and add up their subtrees; rows come in the order of shards and steps."""
    columns = PART | {"parent_conv_id": "long"}
    opened: list[dict] = []
    done: list[tuple] = []

    def close(depth: int) -> None:
        while len(opened) > depth:
            node = opened.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            if opened:
                node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
                above = opened[-1]
                above["n_children"] += 1
                for name in ("n_leaves", "saved_tokens"):
                    above[name] += node[name]
            done.append(tuple(node[name] for name in columns))

    for batch in batches:
        for part in batch.to_pylist():
            depth = part["depth"]
            if depth < len(opened) and opened[depth]["path"] == part["path"]:
                node = opened[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                node["ends_sha256"] = node["ends_sha256"] or part["ends_sha256"]
            else:
                close(depth)
                opened.append(part)
        yield _table(done, columns)
        done.clear()
    close(0)
    yield _table(done, columns)


def _numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (number and words of each turn), in which equal turns have equal numbers."""

    def digest(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        key = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256))
        return F.struct(key.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))

    turns = F.transform(F.coalesce("turns", F.expr("cast(array() as array<struct<role:string,text:string>>)")), digest)
    known = conversations.where("conv_id is not null").select(F.monotonically_increasing_id().alias("row"), F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
    known = written(known, "turn_keys")
    each = known.select("row", "conv_id", F.posexplode("turns").alias("at", "turn")).select("row", "conv_id", "at", "turn.*")
    dictionary = written(each.select("key").distinct().select("key", F.monotonically_increasing_id().alias("turn_id")), "turn_dictionary")
    numbered = each.join(dictionary, "key").groupBy("row", "conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "turn_id", "words"))).alias("turns"))
    plain = F.transform("turns", lambda turn: F.struct(turn["turn_id"].alias("turn_id"), turn["words"].alias("words")))
    none = F.expr("cast(array() as array<struct<turn_id:long,words:long>>)")
    return numbered.select("conv_id", plain.alias("turns")).union(known.where("size(turns) = 0").select("conv_id", none))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of a conversation, as a node of their prefix trie.

    ``conversations`` holds ``conv_id`` and ``turns`` (an array of role and text). A node stands for the first
    ``depth`` turns of its members, the conversations that begin with them; the root (depth 0) has all as members. Per
    node: ``conv_id`` (the smallest member) and ``depth``, which identify it, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (words
    that need not be repeated if every node of the subtree were used once) and ``ends_sha256`` (SHA-256 of the ids of the
    members that end here, ascending and joined by commas).

    Null roles and texts count as empty, and null turns as none. Rows without conv_id are left out; rows that share one
    are members each. Without conversations there are no nodes. Other columns are ignored. A task
    needs memory in proportion to the longest conversation.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    listed = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    counted = _numbered_turns(conversations).groupBy("turns", block.alias("block")).agg(F.count("*").alias("members"), F.min("conv_id").alias("first"), listed.alias("ids"))
    ranges = written(counted, "conversations").repartitionByRange("turns").sortWithinPartitions("turns", "block")
    parts = written(ranges.mapInArrow(_build_shards, _schema(PART)), "trie_parts")

    shared = parts.where("step is not null").repartition(1).sortWithinPartitions("shard", "step")
    merged = written(shared.mapInArrow(_merge_shared, _schema(PART)), "trie_paths")
    nodes = parts.where("step is null").unionByName(merged)
    above = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    below = nodes.where("parent_path is not null").join(above, "parent_path").withColumn("parent_conv_id", F.col("above"))
    nodes = nodes.where("parent_path is null").select(*NODE).union(below.select(*NODE))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)))
