"""Benchmark decontamination: find test items inside training documents.

Items and documents are read as words. Every run of ``WINDOW_WORDS`` consecutive words of an item is a
pattern (a shorter item is one pattern) in a single Aho-Corasick automaton that scans each document
once; matches are mapped back to words and characters of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from segmint.llm.common import documents, extended, slices, utf8
from segmint.sources import read_table

WINDOW_WORDS = 10
#: The benchmark is sent to every task, so its size is checked first; split a larger one into several calls.
MOST_BENCHMARK_BYTES = 64 << 20
ADDED = ("n_words", "n_hit", "items", "spans")
#: Lower-cases A-Z and turns all other ASCII but digits and letters into spaces, byte for byte.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # before A-Z become lower case


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def benchmark_patterns(benchmark: DataFrame) -> dict[str, tuple[int, list[str]]]:
    """Each window of the items ``item_id``, ``text``, in spaces, with its number of words and its items.
    Items without an id or without words have none."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, over {MOST_BENCHMARK_BYTES}; check it in parts")
    found: dict[str, tuple[int, set[str]]] = {}
    for item in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text").collect():
        words = words_of(item.text.encode())
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            window = words[i : i + WINDOW_WORDS]
            found.setdefault(f" {b' '.join(window).decode()} ", (len(window), set()))[1].add(item.item_id)
    return {k: (n, sorted(items)) for k, (n, items) in found.items()}


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to ``docs`` what each text shares with the benchmark: ``n_words``; ``n_hit``, the words inside
    any occurrence of a window; ``items``, the ids of the items with such windows, sorted as text; and
    ``spans``, the hit stretches as code point offsets of the original text. A null text has no words.
    Columns already named so are replaced."""
    docs = docs.drop(*ADDED)
    sent = docs.sparkSession.sparkContext.broadcast(benchmark_patterns(benchmark))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for pattern, value in sent.value.items():
            automaton.add_word(pattern, value)
        automaton.make_automaton()
        for batch in slices(batches):
            columns = defaultdict(list)
            for text in utf8(batch):
                words = words_of(text)
                row = (len(words), 0, [], [])
                # A word's closing space also opens the next word; the automaton reports overlaps.
                if len(sent.value) and (matches := list(automaton.iter(f" {b' '.join(words).decode()} "))):
                    row = (len(words), *_hits(text.decode(), words, matches))
                for name, value in zip(ADDED, row, strict=True):
                    columns[name].append(value)
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(columns[n], k) for n, k in zip(ADDED, kinds, strict=True))], names=[*batch.schema.names, *ADDED]
            )

    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    return docs.mapInArrow(scan, extended(docs, n_words=LongType(), n_hit=LongType(), items=ArrayType(StringType()), spans=ArrayType(span)))


def _hits(text: str, words: list[bytes], matches: list) -> tuple[int, list[str], list[dict]]:
    """Hit words, items and original spans of matches ``(offset of the closing space, (words, items))``."""
    closing = np.cumsum([len(w.decode()) + 1 for w in words])  # where each word's closing space lies
    last = np.searchsorted(closing, [end for end, _ in matches])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last + 1, -1)
    np.add.at(change, last + 1 - [n for _, (n, _) in matches], 1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    places = [m.span() for m in _WORD.finditer(text)]
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return int(hit.sum()), sorted({item for _, (_, items) in matches for item in items}), spans


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items found in every document."""
    found = find_contamination(documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
