"""A trie over the turns that conversations share from their start, built from vertical bitmaps.

1. Each conversation becomes one short row: the digests of its turns, in order.
   Ranges of these rows, sorted by digests, are slices of the trie.
2. A task cuts its range into blocks.  A block's index maps each (position, turn)
   to a bitset of the conversations that have it there.  Going down depth first,
   a node's bitset is intersected with the postings of the next position: what is
   left are its children, their counts, and the conversations that end there.
3. Only nodes on the way to a block's first or last conversation can lie in other
   blocks as well.  Their counts are added up; what two neighbouring blocks both
   counted is taken off again, once for each seam.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from quarry.llm.shared import joined, joined_digests, staged

#: Bytes of a turn's digest, and of a node's name.
WIDTH = 16
#: Conversations and turns of a block; a longer conversation is a block of its own.
BLOCK_CONVERSATIONS, BLOCK_TURNS = 4_096, 32_768
ROOT = bytes(WIDTH)

Conversation = tuple[int, bytes, list[int]]  # id, digests of its turns, bytes of their texts

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64())]
_NODE += [("parent_conv_id", pa.int64())] + [(c, pa.int64()) for c in COUNTS]
_CONVERSATION = pa.struct([("path", pa.binary()), ("sizes", pa.list_(pa.int64()))])
_PIECE = pa.schema(
    [*_NODE, ("closed", pa.bool_()), ("part", pa.int64()), ("ends", pa.list_(pa.int64())), ("first", _CONVERSATION), ("last", _CONVERSATION)]
)
_NODE_SQL = "node binary, parent binary, depth long, conv_id long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)
_CONVERSATION_SQL = "struct<path: binary, sizes: array<long>>"
_PIECE_SQL = f"{_NODE_SQL}, closed boolean, part long, ends array<long>, first {_CONVERSATION_SQL}, last {_CONVERSATION_SQL}"


def below(node: bytes, turn: bytes) -> bytes:
    """The name of a node's child."""
    return hashlib.blake2b(node + turn, digest_size=WIDTH).digest()


def block_nodes(block: list[Conversation], part: int) -> list[dict]:
    """The nodes of a block of sorted conversations, with their counts within the block."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    turns = [[path[k : k + WIDTH] for k in range(0, len(path), WIDTH)] for _, path, _ in block]
    for k, own in enumerate(turns):
        for position, turn in enumerate(own):
            postings[position, turn] |= 1 << k
        ended[len(own)] |= 1 << k
    edges = 1 | 1 << (len(block) - 1)

    nodes: list[dict] = []
    above: list[int] = []
    todo = [((1 << len(block)) - 1, 0, -1)]
    while todo:
        members, depth, up = todo.pop()
        some = (members & -members).bit_length() - 1
        ending = members & ended.get(depth, 0)
        ends, rest, left = [], members ^ ending, ending
        while left:
            k = (left & -left).bit_length() - 1
            ends.append(block[k][0])
            left &= left - 1
        count = members.bit_count()
        parent = nodes[up]["node"] if depth else None
        nodes.append(
            {
                "node": below(parent, turns[some][depth - 1]) if depth else ROOT,
                "parent": parent,
                "depth": depth,
                "conv_id": min(ends, default=None),
                "n_convs": count,
                "n_children": 0,
                "n_leaves": 0 if rest else 1,
                "saved_tokens": (count - 1) * block[some][2][depth - 1] if depth else 0,
                "closed": not members & edges,
                "part": part,
                "ends": ends or None,
            }
        )
        above.append(up)
        at = len(nodes) - 1
        while rest:
            k = (rest & -rest).bit_length() - 1
            child = rest & postings[depth, turns[k][depth]]
            todo.append((child, depth + 1, at))
            rest ^= child
    for k in range(len(nodes) - 1, 0, -1):  # a parent stands before its children
        own, up = nodes[k], nodes[above[k]]
        up["n_children"] += 1
        up["n_leaves"] += own["n_leaves"]
        up["saved_tokens"] += own["saved_tokens"]
        up["conv_id"] = own["conv_id"] if up["conv_id"] is None else min(up["conv_id"], own["conv_id"])
    for k in range(1, len(nodes)):
        if nodes[above[k]]["closed"]:
            nodes[k]["parent_conv_id"] = nodes[above[k]]["conv_id"]
    return nodes


def seam(last: tuple[bytes, list[int]], first: tuple[bytes, list[int]]) -> list[dict]:
    """What to add to the nodes that two neighbouring blocks share, given the conversations on either side.

    Each shared child was counted twice, and its text was taken off twice.  If
    the earlier conversation ends at the last shared node, that node was taken
    for a leaf, though the later block goes on with it.
    """
    (a, sizes), (b, _) = last, first
    shared = 0
    while shared < min(len(a), len(b)) and a[shared : shared + WIDTH] == b[shared : shared + WIDTH]:
        shared += WIDTH
    shared //= WIDTH
    out, node, parent, text = [], ROOT, None, sum(sizes[:shared])
    for depth in range(shared + 1):
        if depth:
            parent, node = node, below(node, a[(depth - 1) * WIDTH : depth * WIDTH])
        out.append(
            {
                "node": node,
                "parent": parent,
                "depth": depth,
                "n_convs": 0,
                "n_children": -int(depth < shared),
                "n_leaves": -int(shared * WIDTH == len(a)),
                "saved_tokens": text,
                "closed": False,
            }
        )
        text -= sizes[depth - 1] if depth else 0
    return out


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of sorted conversations, block by block, and the range's first and last conversation."""
    part = TaskContext.get().partitionId() << 32
    block: list[Conversation] = []
    first = last = None
    held = 0

    def finished() -> pa.RecordBatch:
        nonlocal last, part
        rows = seam(last, block[0][1:]) if last else []
        rows += block_nodes(block, part)
        last, part = block[-1][1:], part + 1
        return pa.RecordBatch.from_pylist(rows, _PIECE)

    for batch in batches:
        for own in zip(*(c.to_pylist() for c in batch.columns)):
            first = first or own[1:]
            if block and (len(block) >= BLOCK_CONVERSATIONS or held + len(own[2]) > BLOCK_TURNS):
                yield finished()
                block, held = [], 0
            block.append(own)
            held += len(own[2])
    if block:
        yield finished()
        names = ("path", "sizes")
        yield pa.RecordBatch.from_pylist([{"part": part, "first": dict(zip(names, first)), "last": dict(zip(names, last))}], _PIECE)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_NODE)
    for batch in batches:
        for last, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_pylist(seam(tuple(last.values()), tuple(first.values())), schema)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The trie of the turns (role and text) that conversations have in common from their start.

    Returns two tables.  The nodes: ``node`` and ``parent`` (their names),
    ``conv_id`` (smallest id below), ``parent_conv_id``, ``depth``, ``n_convs``
    (conversations that start this way), ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (bytes of text that needn't be read again when what is shared
    is read once, over the whole subtree).  The ends: ``node``, ``part`` and
    ``ends``, ascending ids of the conversations that end at the node; a long list
    comes in several parts.

    Turns are taken in order of ``turn``, nulls first, ties by role and a digest
    of the text; repeated rows are turns of their own.  A null role or text is an
    empty one.  Rows without an id are left out.  ``conversations`` may name ids
    that count even without turns: they end at the root.  No conversations give no
    nodes.  A conversation's digests, 16 bytes a turn, must fit in a task.
    """
    own_role, own_text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    rows = turns.select(
        F.col(id).cast("long").alias("id"),
        F.struct(
            F.col(turn).alias("turn"),
            own_role.alias("role"),
            F.md5(F.concat(F.length(own_role).cast("string"), F.lit(":"), own_role, own_text)).alias("digest"),
            F.octet_length(own_text).cast("long").alias("size"),
        ).alias("turn"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id).cast("long").alias("id")), allowMissingColumns=True)
    whole = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = staged(
        whole.select(
            "id",
            F.unhex(F.array_join(F.col("turns.digest"), "")).alias("path"),
            F.col("turns.size").alias("sizes"),
        ),
        "conversation-paths",
    )
    in_order = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    found = staged(in_order.mapInArrow(_pieces, _PIECE_SQL), "trie-pieces")

    # one row for each range of conversations
    ranges = found.where("first is not null").select("last", F.lead("first").over(Window.orderBy("part")).alias("next"))
    seams = ranges.where("next is not null").mapInArrow(_seams, _NODE_SQL)
    parts = found.where("not closed").select(*seams.columns).unionByName(seams)
    shared = staged(
        parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS)),
        "shared-nodes",
    )
    columns = ["node", "parent", "depth", "conv_id", *COUNTS]
    inner = found.where("closed")
    below_shared = inner.where("parent_conv_id is null").select(*columns).unionByName(shared.select(*columns))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = joined(below_shared, parents, "parent", "left").unionByName(
        inner.where("parent_conv_id is not null").select(*columns, "parent_conv_id")
    )
    ends = found.where("ends is not null").select("node", "part", "ends")
    return nodes.select("node", "parent", "conv_id", "depth", "parent_conv_id", *COUNTS), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``digest``: the SHA-256 of the ids that end at each node, in decimal, joined by commas."""
    lists = ends.repartition("node").sortWithinPartitions("node", "part")
    return joined_digests(lists.select("node", F.concat_ws(",", F.col("ends").cast("array<string>")).alias("ids")), "node", "ids", ",")
