"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is a row of characters; the agenda holds every adjacent pair whose union is a piece, ordered
by score and then by place, and the best pair is merged until none is left. What no piece covers
falls back to byte pieces. In vocabularies where the space mark only ever starts a piece, no merge
crosses from one word into the next, so each distinct word is merged once and remembered.
All remembered words of an Arrow batch are checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

from segmint.llm.common import documents, extended, slices, utf8

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words that are remembered before it starts over; this bounds memory, not results.
REMEMBERED = 1 << 19
#: Words up to this many characters are merged side by side, so many at a time.
SHORT, TOGETHER = 48, 4096
NEVER = (1 << 31) - 1


class PieceEncoder:
    """Encodes with the pieces and scores of a loaded merge-type model.

    A symbol is a piece's id, or, for a character that no piece covers, the number of pieces plus its
    code point. ``rank`` orders pieces by score, the best first; equal scores share a rank.
    """

    def __init__(self, library: SentencePieceProcessor):
        self.library = library
        self.size = library.get_piece_size()
        own = [i for i in range(self.size) if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
        ids = {library.id_to_piece(i): i for i in own}
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in ids)
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.rank = np.full(self.size + 1, NEVER, np.int32)
        self.rank[own] = np.unique([-library.get_score(i) for i in own], return_inverse=True)[1]
        halves = ((ids.get(piece[:k]), ids.get(piece[k:]), i) for piece, i in ids.items() for k in range(1, len(piece)))
        unions = {left * self.size + right: i for left, right, i in halves if left is not None and right is not None}
        self.pairs = np.array(sorted(unions), np.int64)
        self.unions = np.array([*(unions[k] for k in self.pairs.tolist()), self.size], np.int32)
        self.union_of = unions
        self.known: dict[str, bytes] = {}

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes; the number of pieces where it makes none."""
        union = np.full(left.shape, self.size, np.int32)
        pieces = (left < self.size) & (right < self.size) & (right >= 0)
        wanted = left[pieces].astype(np.int64) * self.size + right[pieces]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        union[pieces] = np.where(self.pairs[at] == wanted, self.unions[at], self.size)
        return union

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge the best-ranked adjacent pair, leftmost on ties, until none is left: a heap as agenda."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and max(symbols[left], symbols[right]) < self.size:
                union = self.union_of.get(symbols[left] * self.size + symbols[right])
                if union is not None:
                    heapq.heappush(agenda, (int(self.rank[union]), left, symbols[left], symbols[right], union))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, first, second, union = heapq.heappop(agenda)
            right = after[left]
            if right < 0 or symbols[left] != first or symbols[right] != second:
                continue  # one side has merged meanwhile
            symbols[left], symbols[right] = union, -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [s for s in symbols if s >= 0]

    def merge_short(self, symbols: np.ndarray) -> np.ndarray:
        """The same for many words at once, one word a row, padded with -1: the agenda is a row of pair
        ranks, and each round merges the best pair of every word that still has one."""
        out = symbols.copy()
        rows = np.arange(len(symbols))
        union = self.union(symbols[:, :-1], symbols[:, 1:])
        while len(rows) and symbols.shape[1] > 1:
            rank = self.rank[union]
            best = rank.argmin(axis=1)
            each = np.arange(len(rows))
            open_ = rank[each, best] < NEVER
            if not open_.all():
                out[rows[~open_], : symbols.shape[1]] = symbols[~open_]
                out[rows[~open_], symbols.shape[1] :] = -1
                rows, symbols, union, best = rows[open_], symbols[open_], union[open_], best[open_]
                each = each[: len(rows)]
                if not len(rows):
                    break
            symbols[each, best] = union[each, best]
            keep = np.arange(symbols.shape[1]) != best[:, None] + 1
            symbols = symbols[keep].reshape(len(rows), -1)
            union = union[keep[:, 1:]].reshape(len(rows), -1)
            for left in (best - 1, best):
                valid = np.flatnonzero((left >= 0) & (left < union.shape[1]))
                union[valid, left[valid]] = self.union(symbols[valid, left[valid]], symbols[valid, left[valid] + 1])
        out[rows, : symbols.shape[1]] = symbols
        out[rows, symbols.shape[1] :] = -1
        return out

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words``, which are ordered by length, and the number of ids of each word."""
        symbols, counts = [], []
        short = sum(len(w) <= SHORT for w in words)
        for begin in range(0, short, TOGETHER):
            part = words[begin : min(begin + TOGETHER, short)]
            width = len(part[-1])
            padded = "".join(w.ljust(width, "\0") for w in part).encode("utf-32-le")
            rows = self.symbols[np.frombuffer(padded, np.uint32)].reshape(len(part), width)
            rows[np.arange(width) >= np.array([len(w) for w in part])[:, None]] = -1
            rows = self.merge_short(rows)
            symbols.append(rows[rows >= 0])
            counts.append((rows >= 0).sum(axis=1))
        for word in words[short:]:
            symbols.append(np.array(self.merge_long(self.symbols[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist())))
            counts.append([len(symbols[-1])])
        if not symbols:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        ids, count = np.concatenate(symbols), np.concatenate(counts)
        if (bare := ids >= self.size).any():  # characters that no piece covers become byte pieces
            characters = [chr(x - self.size).encode() for x in ids[bare].tolist()]
            width = np.ones(len(ids), np.int64)
            width[bare] = [len(c) for c in characters]
            count = np.add.reduceat(width, np.cumsum(count) - count)
            ids = np.repeat(ids, width)
            ids[ids >= self.size] = self.bytes[np.frombuffer(b"".join(characters), np.uint8)]
        return ids.astype(np.int32), count

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the bytes of 32-bit integers."""
        marked = [self.library.normalize(t) if t else "" for t in texts]
        words = [_WORD.findall(t) if self.words_apart else [t] * bool(t) for t in marked]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted(set().union(*words) - self.known.keys(), key=len)
        ids, count = self.ids_of(new)
        self.check(new, ids, count)
        ends, data = (4 * np.cumsum(count)).tolist(), ids.tobytes()
        self.known.update((w, data[begin:end]) for w, begin, end in zip(new, [0, *ends], ends, strict=False))
        return [b"".join(map(self.known.__getitem__, found)) for found in words]

    def check(self, words: list[str], ids: np.ndarray, count: np.ndarray) -> None:
        """Compare with the library, which puts one space mark before a text itself, but not before an empty one."""
        theirs = self.library.encode([w[1:] for w in words], num_threads=1)
        if SPACE in words:
            theirs[words.index(SPACE)] = [self.library.piece_to_id(SPACE)]
        if np.array_equal(count, [len(x) for x in theirs]) and np.array_equal(ids, np.fromiter(chain.from_iterable(theirs), np.int32)):
            return
        for word, own, its in zip(words, np.split(ids, np.cumsum(count)[:-1]), theirs, strict=True):
            if own.tolist() != its:
                raise ValueError(f"the library encodes {word[:80]!r} as {its[:20]}, the agenda as {own[:20]}")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share the remembered words."""
    return PieceEncoder(SentencePieceProcessor(model_proto=model))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` (array of int, no begin or end ids) and ``decoded``, the text that the library
    decodes from them, to ``docs``. A null text counts as empty and has no ids. ``model_file`` is
    read once on the driver and sent to the tasks. Columns already named so are replaced."""
    docs = docs.drop("ids", "decoded")
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in slices(batches, most=4 << 20):
            ids = encoder.encode([t.decode() for t in utf8(batch)])
            values = np.frombuffer(b"".join(ids), np.int32)
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            decoded = [encoder.library.decode(np.frombuffer(x, np.int32).tolist()) for x in ids]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(decoded, pa.string())], names=[*batch.schema.names, "ids", "decoded"])

    return docs.mapInArrow(encode, extended(docs, ids=ArrayType(IntegerType()), decoded=StringType()))


def model_path(name: str) -> str:
    """A model or vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of every document's piece ids and of the text decoded from them."""
    encoded = encode_pieces(documents(spark, data_dir, "doc_id", "text"), model_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
