"""Exact de-duplication: counting quotient filters find repeated fingerprints, whole texts decide.

Each partition puts the 64-bit fingerprints of its texts into a counting quotient filter: the high
bits (the quotient) name a run, the low bits (the remainder) are stored sorted inside the run, with
a count. Such filters merge without loss by merging the sorted remainders. They are cut into slices
by their top bits, so many tasks merge them side by side. Only texts whose fingerprint has a count
above one are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import WHITE_SPACE, documents, stored

SLICE_BITS = 12
REMAINDER_BITS = 32
ADDED = ("keep_id", "group_size", "kept", "text_sha256")
_FILTER = "slice int, quotients binary, run_lengths binary, remainders binary, counts binary"


@dataclass
class CountingQuotientFilter:
    """Runs of sorted remainders: run ``i`` belongs to ``quotients[i]`` and holds ``run_lengths[i]`` entries."""

    quotients: np.ndarray  # uint32, ascending
    run_lengths: np.ndarray  # uint32
    remainders: np.ndarray  # uint32, ascending inside a run
    counts: np.ndarray  # int64

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> CountingQuotientFilter:
        """Fingerprints may repeat; their counts are added up."""
        order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
        ordered = fingerprints[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        distinct = ordered[starts]
        quotients, run_lengths = np.unique((distinct >> np.uint64(REMAINDER_BITS)).astype(np.uint32), return_counts=True)
        totals = np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
        return cls(quotients, run_lengths.astype(np.uint32), distinct.astype(np.uint32), totals)

    def fingerprints(self) -> np.ndarray:
        return np.repeat(self.quotients.astype(np.uint64) << np.uint64(REMAINDER_BITS), self.run_lengths) | self.remainders

    @classmethod
    def merged(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))

    def to_bytes(self) -> list[bytes]:
        return [self.quotients.tobytes(), self.run_lengths.tobytes(), self.remainders.tobytes(), self.counts.tobytes()]

    @classmethod
    def from_bytes(cls, *parts: bytes) -> CountingQuotientFilter:
        return cls(*(np.frombuffer(p, t) for p, t in zip(parts, (np.uint32, np.uint32, np.uint32, np.int64), strict=True)))


def repeated_fingerprints(fingerprints: DataFrame, column: str) -> DataFrame:
    """The values of a long column that occur more than once, each once; nulls are left out."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        values = np.sort(np.concatenate(values)) if values else np.empty(0, np.uint64)
        numbers, starts = np.unique(values >> np.uint64(64 - SLICE_BITS), return_index=True)
        rows = [
            [int(k), *CountingQuotientFilter.of(part, np.ones(len(part), np.int64)).to_bytes()]
            for k, part in zip(numbers, np.split(values, starts[1:]), strict=False)
        ]
        if rows:
            kinds = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["slice", "quotients", "run_lengths", "remainders", "counts"],
            )

    def merge(table: pa.Table) -> pa.Table:
        parts = zip(*(table.column(i).to_pylist() for i in range(1, 5)), strict=True)
        merged = CountingQuotientFilter.merged([CountingQuotientFilter.from_bytes(*p) for p in parts])
        return pa.table({column: merged.fingerprints()[merged.counts > 1].view(np.int64)})

    return fingerprints.select(column).mapInArrow(build, _FILTER).groupBy("slice").applyInArrow(merge, f"{column} long")


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """Add to each row of ``docs`` (``doc_id``, ``text``, any others) which row of its text stays.

    Texts are equal when they are the same after each run of ASCII white space becomes one space; a
    null text counts as empty. Adds ``keep_id`` (smallest ``doc_id`` of the equal texts; null only
    if all are null), ``group_size``, ``kept`` (true for exactly one row of a group, also where rows
    or ids repeat) and ``text_sha256`` of the normalised text. Columns already named so are replaced.
    """
    docs = docs.drop(*ADDED)
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    rows = docs.withColumn("_normal", normal).withColumns(
        {"_fingerprint": F.xxhash64("_normal"), "text_sha256": F.sha2(F.col("_normal").cast("binary"), 256)}
    )
    repeated = repeated_fingerprints(rows, "_fingerprint").checkpoint()
    single = rows.join(repeated, "_fingerprint", "left_anti").select(
        *docs.columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    candidates = rows.join(repeated, "_fingerprint").withColumn("_row", F.monotonically_increasing_id())
    candidates = stored(candidates.drop("_fingerprint"), "copies")
    # Grouping and joining on the text itself compares all bytes; the rows that stay meet once per text and task.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    # Both sides of the join are stored, so that Spark can split the rows of a frequent text over tasks.
    groups = stored(candidates.groupBy("_normal").agg(first.alias("_first"), F.count("*").alias("group_size")), "copy-groups")
    several = candidates.join(groups, "_normal").select(
        *docs.columns, F.col("_first.doc_id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_first._row")).alias("kept"), "text_sha256"
    )
    return single.unionByName(several)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its exact copies."""
    return mark_exact_copies(documents(spark, data_dir, "doc_id", "text")).select("doc_id", *ADDED)
