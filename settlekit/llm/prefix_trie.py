"""Prefix trie of conversations: which ones begin alike, and what sharing those beginnings saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.groups import by_cell, whole_cells
from settlekit.llm.storage import settled

# Turns whose bitmaps are held together; bounds the memory of a task.
TURNS_AT_ONCE = 50_000
LOCAL_NODES = (
    "cell long, place long, size long, above long, node binary, depth long, members long, conv_id long, turn_bytes long, "
    "inner boolean, ends string")


def bits_of(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of the trie of one shard, depth first: size, above, node, depth, members, conv_id, turn_bytes, inner and ends.

    ``ids`` rise, and ``turns`` has each conversation's turns as (digest, bytes of the text). Bitmaps of
    conversations are posted under (position, turn). The members of a node that go on with a turn are
    the node's bitmap intersected with that turn's posting, so each child takes one intersection.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, told in enumerate(turns):
        mark = 1 << i
        ended[len(told)] = ended.get(len(told), 0) | mark
        for position, (turn, _) in enumerate(told):
            postings[position, turn] = postings.get((position, turn), 0) | mark
    nodes = []
    waiting = [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    while waiting:
        bitmap, depth, above, turn, size = waiting.pop()
        path = hashlib.blake2b(nodes[above][2] + turn if nodes else b"", digest_size=16).digest()
        ends = bitmap & ended.get(depth, 0)
        rest, place = bitmap ^ ends, len(nodes)
        nodes.append([1, above, path, depth, bitmap.bit_count(), ids[(bitmap & -bitmap).bit_length() - 1], size, bool(rest),
                      ",".join(str(ids[i]) for i in bits_of(ends)) if ends else None])
        while rest:
            turn, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = bitmap & postings[depth, turn]
            waiting.append((child, depth + 1, place, turn, size))
            rest ^= child
    for node in reversed(nodes[1:]):
        nodes[node[1]][0] += node[0]
    return map(tuple, nodes)


def local_tries(turns: DataFrame) -> DataFrame:
    """Tries of shards of neighbouring conv_ids, as rows of LOCAL_NODES; ``turns`` has conv_id, place, turn and turn_bytes."""
    fields = [f.split()[0] for f in LOCAL_NODES.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    types = [types[f.split()[1]] for f in LOCAL_NODES.split(", ")]

    def shard(cell: int, ids: list, told: list) -> pa.RecordBatch:
        rows = [(cell, place, *node) for place, node in enumerate(shard_nodes(ids, told))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], fields)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, told, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in found:
            for conv_id, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "turn_bytes"))):
                if not ids or ids[-1] != conv_id:
                    if held >= TURNS_AT_ONCE:
                        yield shard(cell, ids, told)
                        cell, ids, told, held = cell + 1, [], [], 0
                    ids.append(conv_id)
                    told.append([])
                held += 1
                if turn is not None:
                    told[-1].append((turn, size))
        if ids:
            yield shard(cell, ids, told)

    ordered = turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "place", "role", "turn")
    return ordered.select("conv_id", "turn", "turn_bytes").mapInArrow(batches, LOCAL_NODES)


def subtree_sums(local: DataFrame) -> DataFrame:
    """What each shard adds to the nodes it holds, from those nodes that it counts.

    A node is counted by the first shard that has it. All nodes above it are in that shard too, so
    sums over subtrees are sums over the shards, and no node is counted twice.
    """
    whole = local.groupBy("node").agg(
        F.sum("members").alias("n_convs"), F.min("conv_id").alias("first_id"), F.min("cell").alias("owner"), F.max("inner").alias("inner"))
    placed = local.select("cell", "place", "size", "above", "node", "depth", "turn_bytes").join(whole, "node")

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(found):
            table = table.combine_chunks()
            cell, place, size, above, depth, turn_bytes, n_convs, first_id, owner, inner = (table.column(c).to_numpy() for c in (
                "cell", "place", "size", "above", "depth", "turn_bytes", "n_convs", "first_id", "owner", "inner"))
            at = np.arange(len(cell))
            parent, counted = at - place + above, owner == cell
            below = depth > 0

            def in_subtree(values: np.ndarray) -> np.ndarray:
                running = np.concatenate([[0], np.cumsum(values)])
                return running[at + size] - running[at]

            children = np.bincount(parent[below & counted], minlength=len(at))
            leaves = in_subtree((counted & ~inner).astype(np.int64))
            saved = in_subtree(np.where(counted, (n_convs - 1) * turn_bytes, 0))
            yield pa.RecordBatch.from_arrays([
                table.column("node").chunk(0), pa.array(first_id), pa.array(depth),
                pa.array(first_id[np.where(below, parent, 0)], mask=~below), pa.array(n_convs), pa.array(children), pa.array(leaves), pa.array(saved)],
                ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])

    parts = by_cell(placed, "place").mapInArrow(
        batches, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    same, summed = ("conv_id", "depth", "parent_conv_id", "n_convs"), ("n_children", "n_leaves", "saved_tokens")
    return parts.groupBy("node").agg(*(F.max(c).alias(c) for c in same), *(F.sum(c).alias(c) for c in summed))


def end_checksums(local: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their rising ids, joined by commas.

    A node's lists are hashed one after the other as they are read, so none is ever put together.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in found:
            done = []
            for node, ids in zip(batch.column("node"), batch.column("ends")):
                if node != last:
                    if last is not None:
                        done.append((last.as_py(), state.hexdigest()))
                    last, state = node, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.as_buffer())
            yield rows(done)
        if last is not None:
            yield rows([(last.as_py(), state.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["node", "ends_sha256"])

    lists = local.where("ends is not null").select("node", "cell", "ends")
    return lists.repartition("node").sortWithinPartitions("node", "cell").select("node", "ends").mapInArrow(
        batches, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node, that is per distinct beginning.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name conversations (conv_id) that
    have no turns; they end at the root. Returns conv_id (smallest member), depth (turns), parent_conv_id
    (the parent's conv_id; null at the root), n_convs (members: conversations that begin so), n_children,
    n_leaves (nodes without children in the subtree), saved_tokens (over the subtree, the bytes of each
    node's last text for every member but one) and ends_sha256 (of the ids of members that end here).

    Turns are ordered by turn, null first, then by role and a checksum of the text; repeated rows are turns
    of their own. A null role or text counts as empty. Rows without conv_id belong to no conversation
    and are left out; an empty table has no nodes. Other columns are ignored. A single conversation's
    turns, at about a hundred bytes each, must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.select(
        "conv_id", F.struct(F.lit(1).alias("told"), F.col("turn").cast("double").alias("turn")).alias("place"), role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        F.octet_length(text).cast("long").alias("turn_bytes"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct().select(
            "conv_id", F.struct(F.lit(0).alias("told"), F.lit(None).cast("double").alias("turn")).alias("place"), F.lit("").alias("role"),
            F.lit(None).cast("binary").alias("turn"), F.lit(0).cast("long").alias("turn_bytes"))
        told = named.unionByName(told)
    local = settled(local_tries(told.where("conv_id is not null")))
    return subtree_sums(local).join(end_checksums(local), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
