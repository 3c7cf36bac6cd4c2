"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

The links come from a self-join of binary tries. A trie node is a range of sorted fingerprints with
a common prefix; pairs of nodes are followed down together, the bits in which they differ add up,
and a pair is given up once they exceed the allowed distance. Fingerprints are dealt to tries by two
of ``distance + 2`` bit blocks: two fingerprints within the distance agree in at least two blocks, so
some trie holds both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from segmint.llm.common import documents, extended, slices, stored, utf8
from segmint.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Node pairs followed at a time, and fingerprints whose tries are followed together.
FRONTIER = 1 << 18
TOGETHER = 1 << 16
_BITS = 64


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is 1 if it is set in over half of the hashes of its word
    shingles (all of them, repeats included). A text of fewer words is one shingle; none gives 0."""
    found = text.lower().split()  # on bytes both touch ASCII only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(_BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of ``text`` as the long column ``fingerprint`` (replaced if there); null counts as empty."""
    docs = docs.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([simhash(t, words) for t in utf8(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)], names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(add, extended(docs, fingerprint=LongType()))


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups that hold ``a[i]`` and ``b[i]`` one label, their least member, for every i."""
    while True:
        x, y = labels[a], labels[b]
        if not (apart := x != y).any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (nearer := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = nearer


def trie_self_join(values: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """Link values (uint64, sorted and distinct inside each group) of a group that differ in at most
    ``distance`` bits. Returns for each position the least position it is linked to, over any steps."""
    labels = np.arange(len(values))
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    ends = np.append(starts[1:], len(values))
    more = ends - starts > 1
    starts, ends = starts[more], ends[more]
    ones = np.zeros((_BITS, len(values) + 1), np.int32)  # set bits before a position, by bit
    for bit in range(_BITS):
        np.cumsum((values >> np.uint64(bit)) & np.uint64(1), out=ones[bit, 1:])
    waiting = [(_BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, error = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():  # the rest of both paths at once
            x, y = a[leaves], b[leaves]
            near = np.bitwise_count(values[x] ^ values[y]) <= distance
            _unite(labels, x[near], y[near])
            a, a_end, b, b_end, error = pairs[:, ~leaves]
        if bit < 0 or not len(a):
            continue
        a_mid, b_mid = (end - (ones[bit, end] - ones[bit, start]) for start, end in ((a, a_end), (b, b_end)))
        same = a == b
        down = [
            np.stack([a, a_mid, b, b_mid, error]),
            np.stack([a_mid, a_end, b_mid, b_end, error]),
            np.stack([a, a_mid, b_mid, b_end, error + 1]),
            np.stack([a_mid, a_end, b, b_mid, error + 1])[:, ~same],
        ]
        down = np.concatenate(down, axis=1)
        full = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= distance)
        full &= ~((down[0] == down[2]) & (down[1] - down[0] == 1))  # a leaf with itself
        waiting.append((bit - 1, down[:, full]))
    return labels


def _masks(distance: int) -> list[int]:
    """For each pair of bit blocks the bits of both, as a signed long."""
    edges = [_BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [m - (1 << _BITS) * (m >> (_BITS - 1)) for m in (x | y for x, y in combinations(blocks, 2))]


def similar_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a``, ``b`` that connect all values of the column ``fingerprint`` (distinct longs)
    within ``distance`` bits: at most one edge for each value and trie, never all pairs of a group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches]
        if not held:
            return
        trie, key, value = (np.concatenate(x) for x in zip(*held, strict=True))
        value = value.view(np.uint64)
        order = np.lexsort((value, key, trie))
        trie, key, value = trie[order], key[order], value[order]
        new = np.append(True, (np.diff(trie) != 0) | (np.diff(key) != 0))
        group = np.cumsum(new)
        begins = np.append(np.flatnonzero(new), len(value))
        at = 0
        while at < len(value):
            end = int(begins[max(np.searchsorted(begins, at + TOGETHER, "right") - 1, np.searchsorted(begins, at, "right"))])
            part = value[at:end]
            labels = trie_self_join(part, group[at:end], distance)
            moved = np.flatnonzero(labels != np.arange(len(part)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(part[moved].view(np.int64)), pa.array(part[labels[moved]].view(np.int64))], names=["a", "b"])
            at = end

    keys = [F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_masks(distance))]
    dealt = distinct.select(F.explode(F.array(*keys)).alias("to"), "fingerprint").select("to.trie", "to.key", "fingerprint")
    return dealt.repartition("trie", "key").mapInArrow(link, "a long, b long")


def near_duplicate_roots(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``root`` of each distinct ``fingerprint`` in ``prints``: equal for all that links of at most
    ``distance`` bits connect. Equal fingerprints meet as one before anything else."""
    distinct = prints.select("fingerprint").distinct().checkpoint()
    roots = connected_components(similar_fingerprints(distinct, distance))
    return distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def group_near_duplicates(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fingerprint``: the smallest ``doc_id`` that a
    row reaches over links, itself included (null only if all are null). ``prints`` is read several times, so
    store it first."""
    own = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    own = stored(own.join(near_duplicate_roots(prints, distance), "fingerprint"), "fingerprint-roots")
    whole = stored(own.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    # From here on both sides of every join are stored, so that Spark can split frequent values over tasks.
    found = stored(own.join(whole, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.drop("component_id").join(found, "fingerprint")


def keep_one_of_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group one row stays, that with the smallest
    ``doc_id`` (null last; one of them where ids repeat)."""
    rows = stored(add_fingerprints(docs, words).withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    own = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    first = own.join(near_duplicate_roots(rows, distance), "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest document of its group of near duplicates."""
    prints = stored(add_fingerprints(documents(spark, data_dir, "doc_id", "text")).select("doc_id", "fingerprint"), "simhash")
    return group_near_duplicates(prints).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
