"""Prefix trie of conversations: which openings they share, and how much text that saves.

A conversation is a path of turns. Spark deals the paths to shards by ranges, so a shard holds
neighbouring paths in order, and almost every node of the trie lies in one shard, which finishes
it alone. The others are on the paths at which the ranges were split: this skeleton has at most
one path per shard, so it is small enough to be sent to every worker. Shards report what they have
of a skeleton node, and Spark adds these parts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import checkpointed

#: Bytes that stand for a turn in a path: the first half of its SHA-256.
TURN_BYTES = 16
#: Ids in one piece of the list of conversations that end at a skeleton node.
PIECE_IDS = 50_000
#: Finished nodes that go back to Spark together.
BATCH_NODES = 10_000
NOBODY = hashlib.sha256().hexdigest()
WORDS = r"[^\x20\x09-\x0D]+"

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: A finished node, a shard's part of a skeleton node, or a piece of the ids that end at one. ``skeleton``
#: is the number of the skeleton node, or that of a finished node's parent if the parent is one.
FOUND = f"kind string, skeleton int, words bigint, piece bigint, ids string, {NODE}"
ROOT = b""


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (its turns' digests) and the ``words`` of each turn.

    ``conversations`` adds those without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)), 1, TURN_BYTES)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct(F.col("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).alias("words")).alias("t")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return found.select("conv_id", F.expr("unhex(array_join(transform(t, x -> hex(x.digest)), ''))").alias("path"), F.col("t.words").alias("words"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start on."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES] else (low, middle - 1)
    return low


class Node:
    """An open node: what is known of it from the conversations read so far."""

    __slots__ = ("children", "convs", "digest", "first", "leaves", "n_children", "saved", "skeleton", "words")

    def __init__(self, first: int, words: int, skeleton: int | None):
        self.first, self.words, self.skeleton = first, words, skeleton
        self.convs = self.n_children = self.leaves = self.saved = 0
        self.digest = None
        self.children: list[tuple] = []  # finished, but for the id of this node


def finish_shard(batches: Iterator[pa.RecordBatch], skeleton: dict[bytes, int]) -> Iterator[list[tuple]]:
    """Rows of :data:`FOUND` for one shard of paths in order, conversations with equal paths by id."""
    open_: list[Node] = []
    path, ids, piece, out = None, [], 0, []

    def end_piece() -> None:
        """Hand over the ids gathered for a skeleton node that conversations end at."""
        nonlocal ids
        if ids:
            out.append(("ids", open_[-1].skeleton, None, ids[0], ",".join(map(str, ids)), *[None] * 8))
            ids = []

    def close(depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        if len(open_) > depth + 1:
            end_piece()
        while len(open_) > depth + 1:
            node = open_.pop()
            parent = open_[-1] if open_ else None
            if node.skeleton is not None:
                out.append(("part", node.skeleton, node.words, None, None, node.first, len(open_), None, node.convs, node.n_children, node.leaves, node.saved, None))
                if parent:
                    parent.convs += node.convs
                    parent.first = min(parent.first, node.first)
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
            out.extend(("node", None, None, None, None, *row[:2], node.first, *row[2:]) for row in node.children)
            row = (node.first, len(open_), node.convs, node.n_children, node.leaves, node.saved, node.digest.hexdigest() if node.digest else NOBODY)
            if parent.skeleton is None:
                parent.children.append(row)
            else:
                out.append(("node", parent.skeleton, None, None, None, *row[:2], None, *row[2:]))
            parent.convs += node.convs
            parent.first = min(parent.first, node.first)
            parent.n_children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved

    for batch in batches:
        for conv, new, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words")), strict=True):
            if new != path:
                shared = -1 if path is None else shared_turns(path, new)
                close(shared)
                end_piece()
                for depth in range(shared + 1, len(new) // TURN_BYTES + 1):
                    # Whatever is above a skeleton node is one too.
                    known = None if open_ and open_[-1].skeleton is None else skeleton.get(new[: depth * TURN_BYTES])
                    open_.append(Node(conv, words[depth - 1] if depth else 0, known))
                path = new
            node = open_[-1]
            node.convs += 1
            node.first = min(node.first, conv)
            if node.skeleton is not None:
                ids.append(conv)
                if len(ids) == PIECE_IDS:
                    end_piece()
            elif node.digest:
                node.digest.update(b",%d" % conv)
            else:
                node.digest = hashlib.sha256(b"%d" % conv)
            if len(out) >= BATCH_NODES:
                yield out
                out = []
    close(-1)
    yield out


def skeleton_of(shards: DataFrame) -> dict[bytes, int]:
    """Numbers of the nodes that more than one shard has a part of, and of the root."""
    ends = shards.groupBy(F.spark_partition_id()).agg(F.min("path").alias("first"), F.max("path").alias("last")).select("first", "last")
    ends = sorted((bytes(r["first"]), bytes(r["last"])) for r in ends.collect())
    found = {ROOT: 0}
    for (_, last), (first, _) in zip(ends, ends[1:], strict=False):
        for depth in range(1, shared_turns(last, first) + 1):
            found.setdefault(first[: depth * TURN_BYTES], len(found))
    return found


def digests_of_pieces(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each skeleton node, read piece by piece in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "ends": [digest.hexdigest()]})
        for batch in batches:
            for number, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if number == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    yield row()
                node, digest = number, hashlib.sha256(ids.encode())
        if digest:
            yield row()

    rows = pieces.select("skeleton", "piece", "ids").repartition("skeleton").sortWithinPartitions("skeleton", "piece")
    return rows.select("skeleton", "ids").mapInArrow(run, "skeleton int, ends string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of some conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null
    first, and equal numbers by content; a null role or text counts as empty, repeated rows are
    repeated turns, and rows without a ``conv_id`` belong to no conversation. ``conversations`` may
    list the ids of all conversations, to include those without turns.

    A node stands for the first ``depth`` turns (role and text) of all its members, the
    conversations that begin with them; the root has depth 0. Returns per node ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (words that needn't be stored or computed again if each node in its subtree is
    kept once) and ``ends_sha256`` (of the comma-joined ids of the members that end here, in
    order). Without conversations there is no node.

    Texts aren't gathered: a turn takes 20 bytes in its conversation's path, and a path must fit
    into one row. Many conversations with equal paths are split among shards by their ids.
    """
    spark = turns.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = checkpointed(paths(turns, conversations).repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    skeleton = skeleton_of(shards)
    sent = spark.sparkContext.broadcast(skeleton)
    fields = pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[t]) for n, t in (x.split() for x in FOUND.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in finish_shard(batches, sent.value):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

    found = checkpointed(shards.mapInArrow(run, FOUND))
    parts = found.where("kind = 'part'").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    rows = parts.join(digests_of_pieces(found.where("kind = 'ids'")), "skeleton", "left")
    parts = {r["skeleton"]: r.asDict() for r in rows.collect()}
    top = []
    # Children come after their parents in the skeleton, so from the end on each is complete.
    for path, number in reversed(skeleton.items()):
        if number not in parts:
            continue
        node = parts[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        parent = parts[skeleton[path[:-TURN_BYTES]]] if path else None
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
        top.append((number, node["conv_id"], len(path) // TURN_BYTES, parent and parent["conv_id"], node["n_convs"], node["n_children"], node["n_leaves"], node["saved_tokens"], node["ends"] or NOBODY))
    top = spark.createDataFrame(top, f"skeleton int, {NODE}")
    columns = [x.split()[0] for x in NODE.split(", ")]
    parents = F.broadcast(top.select("skeleton", F.col("conv_id").alias("above")))
    nodes = found.where("kind = 'node'").join(parents, "skeleton", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return nodes.select(columns).union(top.select(columns))
