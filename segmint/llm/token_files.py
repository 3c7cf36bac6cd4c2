"""Token ids on disk, in canonical length-limited Huffman code.

One code covers all files: its lengths come from the counts of every id in the corpus. The files hold
independent blocks of whole documents in ascending ``doc_id`` order. A block lists the bit offset of
every ``STRIDE``-th id of a document, so a reader can start there, and decodes all stretches side by
side with one look-up in a table for each id.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmint.llm.common import documents, slices, stored, utf8
from segmint.llm.pieces import model_path
from segmint.session import work_path

#: Longest code in bits; the decoding table has two to this power entries.
LONGEST = 18
STRIDE = 256
BLOCK_IDS = 1 << 20
END_ID = 2
#: Words that are remembered before a worker starts over; this bounds memory, not results.
REMEMBERED = 3 << 19
_BLOCKS = "part int, before long, doc_ids array<long>, sizes array<long>, payload binary, checkpoints array<long>"
_SEPARATOR = b"<|startoftext|>"


#: Latin letters that normalisation only lower-cases, and at most one mark, which is a word of its own.
_LETTERS = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ÿ]+[.,]?")
#: Byte-level vocabularies write a printable Latin-1 byte as itself and number the others from 256 on.
_UNPRINTABLE = [b for b in range(256) if b != 10 and not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
_AS_CHARACTER = {b: 256 + i + (b > 10) for i, b in enumerate(_UNPRINTABLE)}


class WordTokenizer:
    """Encodes texts with a vocabulary whose tokens never span ASCII white space, and drops it: each
    distinct word is encoded once by the library and remembered. Words of plain letters go straight to
    the library's model, past its slower normaliser and splitter, if probes show that this gives the same."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.separator = self.library.token_to_id(_SEPARATOR.decode())
        self.known: dict[bytes, bytes] = {}
        probes = ["a", "The", "übergroß,", "Éa.", "naïveté", "ÀÿÞ", "l."]
        ids = [self.library.encode(w, add_special_tokens=False).ids for w in probes]
        self.direct = list(self.spell(probes)) == [array("I", x).tobytes() for x in ids]

    def spell(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that match ``_LETTERS``."""
        tokenize = self.library.model.tokenize
        marks = {mark: [t.id for t in tokenize(mark)] for mark in ".,"}
        for word in "\n".join(words).lower().encode().decode("latin-1").translate(_AS_CHARACTER).split("\n") if words else []:
            core, mark = (word[:-1], marks[word[-1]]) if word[-1] in marks else (word, [])
            yield array("I", [t.id for t in tokenize(core)] + mark).tobytes()

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        if self.direct:
            letters = [w for w in new if _LETTERS.fullmatch(w.decode())]
            self.known.update(zip(letters, self.spell([w.decode() for w in letters]), strict=True))
            new = [w for w in new if w not in self.known]
        plain = [w for w in new if _SEPARATOR not in w]
        for i in range(0, len(plain), 4096):  # one call for many words, kept apart by a special token
            part = plain[i : i + 4096]
            ids = np.array(self.library.encode(_SEPARATOR.join(part).decode(), add_special_tokens=False).ids, np.uint32)
            cuts = np.flatnonzero(ids == self.separator)
            data, begins, ends = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
            self.known.update((w, data[a:b]) for w, a, b in zip(part, begins, ends, strict=True))
        for w in set(new) - set(plain):
            self.known[w] = np.array(self.library.encode(w.decode(), add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: list[bytes], end: int) -> list[bytes]:
        """Ids of each text and the end id, as the bytes of 32-bit integers."""
        if self.direct:  # the normaliser ignores case, special tokens do not
            texts = [t if b"<|" in t else t.lower() for t in texts]
        words = [t.split() for t in texts]
        self.learn(set().union(*words))
        last = array("I", [end]).tobytes()
        return [b"".join(map(self.known.__getitem__, w)) + last for w in words]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that they share the remembered words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return WordTokenizer(definition)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code length of each id with a count, none over ``longest`` bits (package-merge); 0 for others."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights, packages, single = counts[order], counts[:0], []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        single.append(rank < len(weights))
        both = both[rank][: len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    taken = 2 * len(used) - 2
    for alone in reversed(single):
        leaves = int(alone[:taken].sum())
        lengths[order[:leaves]] += 1
        taken = 2 * (taken - leaves)
    return lengths


@dataclass
class CanonicalCode:
    """Codes in the order of length and id; ``table`` gives for the next ``longest`` bits the id and its length."""

    lengths: np.ndarray
    codes: np.ndarray
    table: np.ndarray
    longest: int

    @classmethod
    def of(cls, lengths: np.ndarray) -> CanonicalCode:
        longest = int(lengths.max(initial=1))
        order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        spans = 1 << (longest - lengths[order])
        codes = np.zeros(len(lengths), np.uint64)
        codes[order] = (np.cumsum(spans) - spans) >> (longest - lengths[order])
        table = np.zeros(1 << longest, np.int64)
        filled = np.repeat(order << 8 | lengths[order], spans)
        table[: len(filled)] = filled
        return cls(lengths, codes, table, longest)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """For each document, of ``sizes`` ids (one at least), its packed bits in whole 32-bit words and the
        bit offset of every ``STRIDE``-th id."""
        width = self.lengths[ids]
        ends = np.cumsum(width)
        last = np.cumsum(sizes)
        bits = np.diff(ends[last - 1], prepend=0)
        words = -(-bits // 32)
        first_word = np.cumsum(words) - words
        local = ends - width - np.repeat(np.cumsum(bits) - bits, sizes)
        begins = local + np.repeat(32 * first_word, sizes)
        word = begins >> 5
        placed = self.codes[ids] << (64 - (begins & 31) - width).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.zeros(int(words.sum()) + 1, np.uint64)
        packed[word[first]] = np.add.reduceat(placed, first)  # bits never overlap
        halves = (packed >> np.uint64(32)).astype(np.uint32)
        halves[1:] |= packed[:-1].astype(np.uint32)
        data = halves.astype(">u4").tobytes()
        payloads = [data[4 * a : 4 * (a + n)] for a, n in zip(first_word.tolist(), words.tolist(), strict=True)]
        return payloads, [local[a:b:STRIDE] for a, b in zip((last - sizes).tolist(), last.tolist(), strict=True)]

    def decode(self, payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """All ids of a block whose documents have ``sizes`` ids; the stretches between checkpoints advance together."""
        words = np.append(np.frombuffer(payload, ">u4").astype(np.uint64), np.uint64(0))
        pairs = np.append(words[:-1] << np.uint64(32) | words[1:], np.uint64(0))
        stretches = -(-sizes // STRIDE)
        number = np.arange(len(checkpoints)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        length = np.minimum(np.repeat(sizes, stretches) - number * STRIDE, STRIDE)
        order = np.argsort(-length, kind="stable")
        at = checkpoints[order].astype(np.int64)
        open_ = len(at) - np.searchsorted(length[order][::-1], np.arange(STRIDE), "right")  # stretches longer than each step
        out, mask = np.empty((STRIDE, len(at)), np.uint32), (1 << self.longest) - 1
        for row, n in zip(out, open_, strict=True):
            seen = pairs[at[:n] >> 5] >> (64 - self.longest - (at[:n] & 31)).astype(np.uint64)
            entry = self.table[seen.astype(np.int64) & mask]
            row[:n] = entry >> 8
            at[:n] += entry & 255
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return out.T[back][np.arange(STRIDE) < length[:, None]]


def tokenize(docs: DataFrame, tokenizer_file: str, end: int = END_ID) -> DataFrame:
    """Ids of each text with ``end`` behind them, stored once: ``doc_id``, ``tie`` (a hash of the text, to
    order equal ids) and ``ids``, the bytes of 32-bit integers."""
    with open(tokenizer_file) as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value)
        for batch in slices(batches):
            ids = pa.array(tokenizer.encode(utf8(batch), end), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tie"), ids], names=["doc_id", "tie", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text")
    return stored(rows.mapInArrow(encode, "doc_id long, tie long, ids binary"), "token-ids", compression="zstd")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """Occurrences of every id. What reaches the driver is one row for each id in use."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in slices(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(utf8(batch, "ids")), np.uint32), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write the ids of ``tokens`` (see ``tokenize``) below the new folder ``path``: ``blocks`` in ascending
    ``doc_id`` order (null first, equal ids by ``tie``), and ``code`` with the bits of each id."""
    spark = tokens.sparkSession
    lengths = code_lengths(count_ids(tokens))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)), "id long, bits long").coalesce(1).write.parquet(f"{path}/code")
    sent = spark.sparkContext.broadcast(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode.of(sent.value)
        for batch in slices(batches, "ids"):
            ids = utf8(batch, "ids")
            sizes = np.array([len(x) // 4 for x in ids])
            payloads, checkpoints = code.encode(np.frombuffer(b"".join(ids), np.uint32), sizes)
            columns = [pa.array(payloads, pa.binary()), pa.array(checkpoints, pa.list_(pa.int64())), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tie"), *columns], names=["doc_id", "tie", "payload", "checkpoints", "size"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held = 0, []

        def block() -> pa.RecordBatch:
            names, payloads, checkpoints, sizes = zip(*held, strict=True)
            begins = 8 * np.cumsum([0, *map(len, payloads[:-1])])
            offsets = np.concatenate([np.array(c, np.int64) + b for c, b in zip(checkpoints, begins, strict=True)])
            row = [TaskContext.get().partitionId(), before, names, sizes, b"".join(payloads), offsets]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
            columns = ["part", "before", "doc_ids", "sizes", "payload", "checkpoints"]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names=columns)

        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "payload", "checkpoints", "size")), strict=True):
                held.append(row)
                size += row[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    before, size, held = before + size, 0, []
        if held:
            yield block()

    coded = tokens.mapInArrow(encode, "doc_id long, tie long, payload binary, checkpoints array<long>, size long")
    ordered = coded.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.mapInArrow(join, _BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, columns: dict[str, tuple[str, pa.DataType, Callable]]) -> DataFrame:
    """Decode the files below ``path`` to one row per document, in blocks: ``doc_id``, ``start`` (number of
    ids of all documents before it), ``n_tokens``, and for each of ``columns`` what its function makes
    of the document's ids, given as name: (Spark type, Arrow type, function of a uint32 array)."""
    rows = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    lengths[[r.id for r in rows]] = [r.bits for r in rows]
    sent = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode.of(sent.value)
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = at["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = code.decode(at["payload"].as_py(), at["checkpoints"].values.to_numpy(), sizes)
                texts = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [at["doc_ids"].values, pa.array(at["offset"].as_py() + at["before"].as_py() + ends - sizes), pa.array(sizes)]
                    + [pa.array([f(x) for x in texts], kind) for _, kind, f in columns.values()],
                    names=["doc_id", "start", "n_tokens", *columns],
                )

    schema = ", ".join(["doc_id long, start long, n_tokens long", *(f"{name} {kind}" for name, (kind, _, _) in columns.items())])
    return blocks.join(F.broadcast(starts), "part").mapInArrow(decode, schema)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to new files and report place, number and checksum of each document's ids, as read back."""
    path = work_path(spark, "token-files")
    write_token_files(tokenize(documents(spark, data_dir, "doc_id", "text"), model_path("word_bpe_49k.json")), path)
    checksum = ("long", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return read_token_files(spark, path, {"ids_crc32": checksum})
