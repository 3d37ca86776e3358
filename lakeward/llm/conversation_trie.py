"""Shared beginnings of conversations as the nodes of a trie, built with containers that burst.

Conversations start in one container under the trie's root. A container that
holds too many different ones bursts: its beginning becomes a trie head, and
its members move into containers by their next turn. What is left are
containers of a bounded size, spread over the tasks, whose sorted members are
swept once to find all nodes. Heads then add up what stands below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.frames import stored

#: Different conversations that a container may hold before it bursts. The first one always does.
CONTAINER = 2_000
#: Bytes of a turn in a path: 16 that tell turns apart, and 4 with the length of the text.
TURN = 20

_NODE = {
    "conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
    "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string",
}
_NOBODY = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, the ids of its turns in order.

    ``turns`` has conv_id, turn, role and text. A null turn number comes first;
    turns with equal numbers stand in a fixed order. Null roles and texts are
    empty ones. Rows without conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).substr(1, 2 * (TURN - 4))
    size = F.lpad(F.hex(F.length(text)), 8, "0")
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", F.concat(name, size).alias("id")).alias("said")
    )
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.col("said.id").alias("turns"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Each different sequence of turns once: path, n (conversations), least (smallest conv_id) and ends.

    ``ends`` is a digest of all conv_ids in order. The ids pass by sorted and
    are never held together.
    """
    arrow = pa.schema([("path", pa.binary()), ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        for batch in batches:
            yield from zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for path, same in groupby(rows(batches), key=lambda row: row[0]):
            least = next(same)[1]
            n, digest = 1, hashlib.sha256(str(least).encode())
            for _, conv_id in same:
                digest.update(b",%d" % conv_id)
                n += 1
            out.append((path, n, least, digest.hexdigest()))
            if len(out) == 10_000:
                yield _batch(out, arrow)
                out = []
        yield _batch(out, arrow)

    paths = conversations.select(F.unhex(F.array_join("turns", "")).alias("path"), "conv_id")
    ordered = paths.repartition("path").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(counted, "path binary, n long, least long, ends string")


def _start(path: str, depth: Column | int) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring(F.col(path), F.lit(1), F.lit(TURN) * depth)


class _Open:
    """A node whose subtree is still being read."""

    __slots__ = ("children", "ends", "leaves", "least", "n", "saved", "size")

    def __init__(self, size: int) -> None:
        self.size = size
        self.n, self.least, self.ends, self.leaves, self.saved = 0, None, _NOBODY, 0, 0
        self.children: list[tuple] = []

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)


def sweep(members: DataFrame) -> DataFrame:
    """All nodes of the containers, with ``top``: the container's beginning at its first node, null at others.

    ``members`` has path, n, least, ends, depth (turns that the container's
    members share) and parent_id (conv_id of the head above).
    """
    arrow = pa.schema([(c, pa.int64() if t == "long" else pa.string()) for c, t in _NODE.items()] + [("top", pa.binary())])

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        nodes: list[_Open] = []  # the open nodes, from the container's first one down
        path, top, parent = b"", 0, None

        def close(depth: int) -> None:
            while nodes and top + len(nodes) - 1 > depth:
                node = nodes.pop()
                saved = node.saved + (node.n - 1) * node.size
                leaves = node.leaves or 1
                out.extend((*row[:2], node.least, *row[2:], None) for row in node.children)
                row = (node.least, top + len(nodes), node.n, len(node.children), leaves, saved, node.ends)
                if nodes:
                    above = nodes[-1]
                    above.add(node.n, node.least)
                    above.leaves += leaves
                    above.saved += saved
                    above.children.append(row)
                else:
                    out.append((*row[:2], parent, *row[2:], path[: TURN * top]))

        for batch in batches:
            for row in batch.to_pylist():
                new, first = row["path"], TURN * row["depth"]
                same = 0
                if row["depth"] == top and new[:first] == path[:first]:
                    same = top
                    while same * TURN < min(len(new), len(path)) and new[same * TURN :][:TURN] == path[same * TURN :][:TURN]:
                        same += 1
                close(same)
                path, top, parent = new, row["depth"], row["parent_id"]
                for depth in range(top + len(nodes), len(new) // TURN + 1):
                    nodes.append(_Open(int.from_bytes(new[depth * TURN - 4 : depth * TURN], "big")))
                nodes[-1].add(row["n"], row["least"])
                nodes[-1].ends = row["ends"]
            if len(out) >= 10_000:
                yield _batch(out, arrow)
                out.clear()
        close(0)
        yield _batch(out, arrow)

    schema = ", ".join(f"{c} {t}" for c, t in _NODE.items()) + ", top binary"
    placed = members.withColumn("container", _start("path", F.col("depth")))
    ordered = placed.repartition("container").sortWithinPartitions("path").drop("container")
    return ordered.mapInArrow(swept, schema)


def burst(sequences: DataFrame, limit: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """Put sequences into containers of at most ``limit`` members: returns (members, heads).

    Heads have start (the turns that lead to them), depth, conv_id, n_convs,
    parent_id and ends. Only the members of containers that are too large move
    in each round, one turn further down.
    """
    depth, moving = 0, sequences.withColumn("parent_id", F.lit(None).cast("long"))
    settled, heads = [], []
    while True:
        here = moving.withColumn("start", _start("path", depth))
        at_end = F.length("path") == TURN * depth
        full = stored(
            here.groupBy("start").agg(
                F.count("*").alias("held"), F.min("least").alias("conv_id"), F.sum("n").alias("n_convs"),
                F.min("parent_id").alias("parent_id"), F.max(F.when(at_end, F.col("ends"))).alias("ends"),
            ).filter(F.col("held") > (limit if depth else 0))
        )
        if depth and full.isEmpty():
            settled.append(moving.withColumn("depth", F.lit(depth)))
            break
        heads.append(full.drop("held").withColumn("depth", F.lit(depth)))
        if depth:
            settled.append(here.join(full, "start", "left_anti").select(moving.columns).withColumn("depth", F.lit(depth)))
        above = full.select("start", F.col("conv_id").alias("above"))
        further = here.filter(~at_end).join(above, "start").withColumn("parent_id", F.col("above"))
        moving = further.select(moving.columns)
        if depth:
            moving = stored(moving)
        depth += 1
    members, all_heads = settled[0], heads[0]
    for more in settled[1:]:
        members = members.unionByName(more)
    for more in heads[1:]:
        all_heads = all_heads.unionByName(more)
    return members, all_heads


def shared_beginnings(conversations: DataFrame, limit: int = CONTAINER) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``conversations`` has conv_id (unique) and turns, as ``turn_sequences``
    gives them; a conversation may have no turns. A node is a sequence of first
    turns, and its members are all conversations that start with it. Columns:
    conv_id (smallest member), depth (turns), parent_conv_id (conv_id of the
    node one turn shorter), n_convs (members), n_children, n_leaves (nodes
    without children below it, itself included), saved_tokens (characters of
    last texts that are stored once instead of once per member, in the whole
    subtree) and ends_sha256 (digest of the ids of members that end there).
    Without conversations there are no nodes.
    """
    sequences = stored(distinct_sequences(conversations))
    members, heads = burst(sequences, limit)
    nodes = stored(sweep(members))
    size = F.coalesce(F.conv(F.hex(F.substring("start", -4, 4)), 16, 10).cast("long"), F.lit(0))
    heads = heads.withColumn("own", (F.col("n_convs") - 1) * F.when(F.col("depth") > 0, size).otherwise(0))
    tops = nodes.filter("top is not null").select(
        F.explode(F.sequence(F.lit(0), F.col("depth").cast("int") - 1)).alias("at"), "top", "depth", "n_leaves", "saved_tokens"
    )
    below = heads.select(
        F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("at"), F.col("start").alias("top"), "depth",
        F.lit(0).cast("long").alias("n_leaves"), F.col("own").alias("saved_tokens"),
    )
    sums = (
        tops.unionByName(below)
        .groupBy(_start("top", F.col("at")).alias("start"))
        .agg(
            F.count_if(F.col("at") == F.col("depth") - 1).alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        )
    )
    found = heads.withColumnRenamed("parent_id", "parent_conv_id").join(sums, "start")
    found = found.withColumn("ends_sha256", F.coalesce("ends", F.lit(_NOBODY)))
    columns = [F.col(c).cast(t).alias(c) for c, t in _NODE.items()]
    return nodes.select(columns).unionByName(found.select(columns))
