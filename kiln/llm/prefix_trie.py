"""The tree of shared beginnings of conversations.

Every turn has an id of fixed width: a digest of its role and text, then the size
of its text. The ids of a conversation in a row are its key. Keys are sorted, and
each stretch of neighbouring keys goes into an adaptive radix tree: nodes grow
from 4 over 16 and 48 to 256 places, and bytes without a branch are kept as one
path. Only depths at which a turn ends give nodes.

Neighbouring trees share the nodes on their border. A tree knows the keys around
it, so it counts every node, child and leaf that an earlier tree has counted only
once, and the parts of a node add up.

Turns come in order of turn (null first), role and text; a null role or text counts
as empty; repeated rows are turns of their own. Rows without conv_id belong to no
conversation and take no part. Without conversations there is no root either.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import shared_root

DIGEST_BYTES, SIZE_BYTES = 16, 5
WIDTH = DIGEST_BYTES + SIZE_BYTES

#: Different keys in one tree, which bounds a task's memory.
KEYS_IN_TREE = 50_000

SUMMED = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
NAMES = ["node", "parent", "depth", "conv_id", *SUMMED, "ends_sha256"]
KINDS = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]
PARTS = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_bytes bigint, ends_sha256 string")


class End:
    """The conversations that end at one key, in order of id."""

    __slots__ = ("count", "digest", "first", "goes_on")

    def __init__(self, conv_id: int):
        self.count, self.first = 1, conv_id
        self.goes_on = False  # whether a longer key that starts with this one lies in the next tree
        self.digest = hashlib.sha256(b"%d" % conv_id)

    def add(self, conv_id: int) -> None:
        self.count += 1
        self.digest.update(b",%d" % conv_id)


class Node:
    """A node with the path that leads to it from its parent's branch.

    Up to 16 children are found by a search in their branch bytes; up to 48
    through a table of 256 places; beyond that each byte has a place of its own.
    """

    __slots__ = ("branches", "children", "end", "path", "room")

    def __init__(self, path: bytes, end: End | None = None):
        self.path, self.end = path, end
        self.room = 4
        self.branches = bytearray()
        self.children: list[Node | None] = []

    def child(self, branch: int) -> Node | None:
        if self.room == 256:
            return self.children[branch]
        if self.room == 48:
            place = self.branches[branch]
            return self.children[place - 1] if place else None
        place = self.branches.find(branch)
        return self.children[place] if place >= 0 else None

    def put(self, branch: int, node: Node) -> None:
        """Set the child at a branch byte, moving to a larger layout where this one is full."""
        if self.room <= 16:
            place = self.branches.find(branch)
            if place >= 0:
                self.children[place] = node
                return
            if len(self.children) < self.room:
                self.branches.append(branch)
                self.children.append(node)
                return
            if self.room == 4:
                self.room = 16
            else:
                places = bytearray(256)
                for place, taken in enumerate(self.branches, 1):
                    places[taken] = place
                self.room, self.branches = 48, places
            self.put(branch, node)
        elif self.room == 48:
            if self.branches[branch]:
                self.children[self.branches[branch] - 1] = node
            elif len(self.children) < 48:
                self.children.append(node)
                self.branches[branch] = len(self.children)
            else:
                self.children = [self.children[place - 1] if place else None for place in self.branches]
                self.room, self.branches = 256, bytearray()
                self.put(branch, node)
        else:
            self.children[branch] = node

    def below(self) -> list[Node]:
        """All children, in no particular order."""
        return [node for node in self.children if node is not None]


def insert(root: Node, key: bytes, end: End) -> None:
    """Add a key that the tree does not hold yet. The root's path is empty."""
    node, at = root, 0
    while at < len(key):
        branch = key[at]
        child = node.child(branch)
        if child is None:
            node.put(branch, Node(key[at:], end))
            return
        rest = key[at:at + len(child.path)]
        if rest != child.path:
            same = shared(rest, child.path)
            fork = Node(child.path[:same])
            child.path = child.path[same:]
            fork.put(child.path[0], child)
            node.put(branch, fork)
            child = fork
        node, at = child, at + len(child.path)
    node.end = end


def shared(one: bytes, other: bytes) -> int:
    """How many bytes two keys have in common from their start."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle] == other[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def node_id(parent: bytes, turn: bytes) -> bytes:
    return hashlib.md5(parent + turn, usedforsecurity=False).digest()


def tree_nodes(root: Node, known: bytes | None) -> Iterator[tuple]:
    """The tree's part of every node, children before parents.

    ``known`` is the beginning that the tree's first key shares with the key
    before the tree, None if there is no such key.
    """
    # An open node: its children to visit, the bytes down to its end and how many of them are known,
    # the last turn node down to there and the begun turn after it, the turn nodes on its own path,
    # and the sums of its visited children.
    top = (node_id(b"", b""), None, 0, 0, known is None)
    stack = [(root, root.below(), 0, -1 if known is None else 0, top, b"", [top], [0, None, 0, 0, 0])]
    while stack:
        node, waiting, length, matched, last, begun, turns, sums = stack[-1]
        if waiting:
            child = waiting.pop()
            if matched == length:
                matched += shared(child.path, known[length:length + len(child.path)])
            begun += child.path
            inside = []
            for at in range(0, len(begun) - WIDTH + 1, WIDTH):
                turn, depth = begun[at:at + WIDTH], last[2] + 1
                last = (node_id(last[0], turn), last[0], depth, int.from_bytes(turn[DIGEST_BYTES:]), depth * WIDTH > matched)
                inside.append(last)
            stack.append((child, child.below(), length + len(child.path), matched, last, begun[len(inside) * WIDTH:],
                          inside, [0, None, 0, 0, 0]))
            continue
        stack.pop()
        count, first, children, leaves, saved = sums
        end = node.end
        if end:
            count += end.count
            first = end.first if first is None else min(first, end.first)
        for this, parent, depth, size, is_new in reversed(turns):
            leaves += end is not None and end.count == count and not end.goes_on
            saved += (count - is_new) * size
            yield (this, parent, depth, first, count, children, leaves, saved, end and end.digest.hexdigest())
            children, end = int(is_new), None
        if stack:
            total = stack[-1][-1]
            total[0] += count
            total[1] = first if total[1] is None else min(first, total[1])
            total[2:] = total[2] + children, total[3] + leaves, total[4] + saved


def trees(rows: Iterator[tuple[bytes, int]], before: bytes | None, follows: bytes | None,
          keys_in_tree: int = KEYS_IN_TREE) -> Iterator[tuple]:
    """The parts of all nodes of sorted (key, conv_id) rows; ``before`` and ``follows`` are the keys around them."""
    root, size, last, end, known = Node(b""), 0, before, None, None
    for key, conv_id in rows:
        if end and key == last:
            end.add(conv_id)
            continue
        if size == keys_in_tree:
            end.goes_on = key.startswith(last)
            yield from tree_nodes(root, known)
            root, size = Node(b""), 0
        if not size:
            known = None if last is None else key[:shared(last, key)]
        end = End(conv_id)
        insert(root, key, end)
        last, size = key, size + 1
    if end:
        end.goes_on = follows is not None and follows.startswith(last)
        yield from tree_nodes(root, known)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and key of every conversation."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_id = F.concat(F.md5(F.concat_ws(" ", F.length(role), role, text).cast("binary")),
                       F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name more
    conversations by conv_id, such as those without turns. A node is known by the
    smallest conv_id that starts with it and its depth. n_convs counts these
    conversations, n_children the nodes one turn longer, and n_leaves the nodes
    below it (itself included) that nothing follows. saved_bytes is the text that
    its subtree shares: each node's last text once for every conversation but one.
    ends_sha256 is a digest of the ids of the conversations that end there.
    """
    shared_root(turns.sparkSession)
    keys = (conversation_keys(turns, conversations).repartitionByRange("key")
            .sortWithinPartitions("key", "conv_id").select("key", "conv_id").checkpoint())
    borders = sorted(keys.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key"), F.max("key")).collect())
    parts = [part for part, _, _ in borders]
    before = dict(zip(parts[1:], [bytes(last) for _, _, last in borders], strict=False))
    follows = dict(zip(parts, [bytes(first) for _, first, _ in borders[1:]], strict=False))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found = trees(rows, before.get(part), follows.get(part))
        while chunk := list(itertools.islice(found, 10_000)):
            columns = map(pa.array, zip(*chunk, strict=True), KINDS)
            yield pa.RecordBatch.from_arrays(list(columns), names=NAMES)

    nodes = (keys.mapInArrow(grow, PARTS).groupBy("node", "parent", "depth")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in SUMMED],
                  F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint())
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("conv_id", "depth", "parent_conv_id", *SUMMED, "ends_sha256")
