"""The trie of all conversations, found by peeling off last turns.

Conversations are sorted by their turns, so those that begin alike are neighbours. Pieces of the sorted rows
are peeled on their own: from the greatest depth on, conversations that end there join the nodes that are left
from below, equal beginnings become one node, and the last turn is stripped. A piece knows how much it shares
with the rows around it, so all it reports of a node cut by its edges can simply be added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stored
from segmint.session import checkpoint_root

#: Bytes of a turn's digest.
TURN = 16
_PARTS = """node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ended array<long>"""
_KINDS = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.list_(pa.int64())]


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; a null role or text is
    empty): ``turns``, in order, as digest of role and text and number of characters. A null turn comes first,
    equal turn numbers are ordered by digest. Texts themselves are not shuffled."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("length"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["digest"], t["length"])))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN
    return next(i for i in range(0, most, TURN) if a[i : i + TURN] != b[i : i + TURN]) // TURN


def _node_keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, from none of its turns to all."""
    digest = hashlib.blake2b(digest_size=TURN)
    keys = [digest.digest()]
    for i in range(0, len(path), TURN):
        digest.update(path[i : i + TURN])
        keys.append(digest.digest())
    return keys


def peel(ids: np.ndarray, paths: list[bytes], lengths: list[list[int]], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Nodes of one piece of sorted conversations, given the paths next to it. A node's parts from several pieces
    add up: it is counted as begun only where its first row lies, and as a leaf only where its last row lies."""
    edges = [before, *paths, after]
    shared = np.array([-1 if a is None or b is None else _shared(a, b) for a, b in zip(edges, edges[1:])])
    depths, keys = np.array([len(p) // TURN for p in paths]), {}
    order = np.argsort(depths, kind="stable")
    ends_at = np.searchsorted(depths[order], np.arange(depths.max() + 2))
    left = {name: np.zeros(0, np.int64) for name in ("start", "rows", "least", "begun", "leaves", "saved")}
    out: list[tuple] = []
    for depth in range(int(depths.max()), -1, -1):
        ended = order[ends_at[depth] : ends_at[depth + 1]]
        one, none = np.ones(len(ended), np.int64), np.zeros(len(ended), np.int64)
        own = {"start": ended, "rows": one, "least": ids[ended], "begun": none, "leaves": none, "saved": none}
        merged = {name: np.concatenate([own[name], left[name]]) for name in left}
        in_order = np.argsort(merged["start"], kind="stable")
        merged = {name: values[in_order] for name, values in merged.items()}
        new = shared[merged["start"]] < depth
        new[0] = True
        first = np.flatnonzero(new)
        start, rows, children = merged["start"][first], np.add.reduceat(merged["rows"], first), np.add.reduceat(merged["begun"], first)
        ended_here = np.add.reduceat((in_order < len(ended)).astype(np.int64), first)
        begun = np.ones(len(first), np.int64)
        begun[0] = start[0] > 0 or shared[0] < depth
        last = (start + rows < len(ids)) | (shared[-1] < depth)
        leaves = np.add.reduceat(merged["leaves"], first) + ((ended_here == rows) & last)
        size = np.array([lengths[s][depth - 1] if depth else 0 for s in start.tolist()], np.int64)
        saved = np.add.reduceat(merged["saved"], first) + (rows - begun) * size
        left = {"start": start, "rows": rows, "least": np.minimum.reduceat(merged["least"], first), "begun": begun, "leaves": leaves, "saved": saved}
        for s, least, n, c, f, v, e in zip(*(a.tolist() for a in (start, left["least"], rows, children, leaves, saved, ended_here)), strict=True):
            key = keys.get(s) or keys.setdefault(s, _node_keys(paths[s]))
            out.append((key[depth], key[depth - 1] if depth else None, depth, least, n, c, f, v, ids[s : s + e]))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), _KINDS, strict=True)], names=[f.strip().split()[0] for f in _PARTS.split(",")])


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of ``conversations`` (``conv_id``, ``turns`` as from ``gather_turns``, empty or null
    for none; rows without ``conv_id`` are left out, further columns ignored), from the root without a turn on.

    Returns nodes and ends. A node has a key ``node``, ``depth``, the smallest ``conv_id`` below it and that of its
    parent (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the characters that
    a trie saves in its subtree by holding each turn once. Ends list for a ``node`` in ``ended``, ascending, the
    conversations with no further turn; where there are many, in several rows."""
    checkpoint_root(conversations.sparkSession)
    known = conversations.where("conv_id IS NOT NULL").withColumn("turns", F.coalesce("turns", F.array()))
    paths = known.select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.length").alias("lengths")
    )
    # Equal conversations are told apart by their id, so that many copies spread over tasks.
    ordered = stored(paths, "conversation-paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [p for b in batches if b.num_rows for p in (b.column("path")[0].as_py(), b.column("path")[-1].as_py())]
        if found:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": found[0], "last": found[-1]}])

    # Two conversations for each task.
    edges = sorted(ordered.select("path").mapInArrow(ends, "part long, first binary, last binary").collect())
    around = {e.part: (edges[i - 1].last if i else None, edges[i + 1].first if i + 1 < len(edges) else None) for i, e in enumerate(edges)}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = around.get(TaskContext.get().partitionId(), (None, None))
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [batch.column("conv_id").to_numpy(), batch.column("path").to_pylist(), batch.column("lengths").to_pylist()]
            if waiting:
                yield peel(*waiting, before, now[1][0])
                before = waiting[1][-1]
            waiting = now
        if waiting:
            yield peel(*waiting, before, after)

    parts = stored(ordered.mapInArrow(pieces, _PARTS), "trie-parts")
    counts = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *counts), "trie-nodes")
    # Both sides are stored, so Spark can split the many children of one parent over tasks.
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").drop("parent"), parts.where("size(ended) > 0").select("node", "ended")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas; a node's rows follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ended").to_pylist(), strict=True):
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
            else:
                if node is not None:
                    done.append({"node": node, "ends_sha256": digest.hexdigest()})
                node, digest = key, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])


def trie_report(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie, named by their smallest conversation and depth, with a digest of those that end there.
    One task reads all ids that end at one node, a row at a time, as the digest has to follow their order."""
    nodes, ends = prefix_trie(conversations)
    ordered = ends.repartition("node").sortWithinPartitions("node", F.col("ended")[0])
    digests = ordered.mapInArrow(_digests, "node binary, ends_sha256 string")
    numbers = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.join(digests, "node", "left").select(
        *numbers, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
