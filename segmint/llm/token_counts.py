"""Token counts of whole texts, however long.

Encoding a huge text at once takes many times its size in memory. It is cut into chunks that overlap, each
encoded with offsets. Both encodings of an overlap must agree on where a word begins; from there on they
are the same, so the chunks are spliced there. Where they agree nowhere, the overlap is widened.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Encoding, Tokenizer

from segmint.llm.common import documents, extended, slices, utf8
from segmint.llm.pieces import model_path
from segmint.llm.token_files import WordTokenizer

#: Characters of a chunk and of its overlap with the next one. They change memory and speed, never a count.
CHUNK, OVERLAP = 1 << 15, 1 << 9
#: Tokens that a text may hold before it counts as too long for training.
LIMIT = 2048


class TokenCounter:
    """Counts as the tokenizers library does without added special tokens; their strings inside texts are
    handled as its default. The vocabulary must find its words from left to right, looking ahead or back
    by no more than its longest added token."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.margin = 1 + max((len(t.content) for t in self.library.get_added_tokens_decoder().values()), default=0)
        # Where white space only separates tokens, every distinct word of the shorter texts is encoded once.
        spaced, joined = (self.encode(t).ids for t in ("a b\n\n c", "abc"))
        alone = [i for word in "abc" for i in self.encode(word).ids]
        self.words = WordTokenizer(definition) if spaced == alone != joined else None

    def encode(self, text: str) -> Encoding:
        return self.library.encode(text, add_special_tokens=False)

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each text, given as UTF-8."""
        counts = [0] * len(texts)
        short = [i for i, t in enumerate(texts) if len(t) <= self.chunk]
        if self.words:
            found = [len(ids) // 4 - 1 for ids in self.words.encode([texts[i] for i in short], 0)]
        else:
            found = [len(e) for e in self.library.encode_batch_fast([texts[i].decode() for i in short], add_special_tokens=False)]
        for i, n in zip(short, found, strict=True):
            counts[i] = n
        for i in set(range(len(texts))).difference(short):
            counts[i] = self.count_spliced(texts[i].decode())
        return counts

    def count_spliced(self, text: str) -> int:
        """Number of tokens of a text, from overlapping chunks."""
        total = begin = first = 0  # tokens from ``first`` on are not counted yet; the chunk starts at ``begin``
        end, agreed = self.chunk, 0  # ``agreed`` is the place where the last splice was made
        current = self.encode(text[:end])
        while end < len(text):
            overlap, found = self.overlap, None
            while found is None and end - overlap > agreed:
                start = end - overlap
                until = start + max(self.chunk, 2 * overlap)
                following = self.encode(text[start:until])
                found = self.common_start(text, current, begin, following, start, end)
                overlap *= 2
            if found is None:  # nowhere in the chunk: make the chunk itself longer
                begin, end, first = agreed, agreed + 2 * (end - agreed), 0
                current = self.encode(text[begin:end])
                continue
            agreed, before, after = found
            total += before - first
            current, begin, first, end = following, start, after, until
        return total + len(current) - first

    def common_start(self, text: str, left: Encoding, left_begin: int, right: Encoding, begin: int, end: int) -> tuple[int, int, int] | None:
        """The first place in the overlap ``begin`` to ``end`` of two encodings that is proven to split the whole
        text's encoding too, with the number of tokens before it in each. It must start a word in both, as what
        follows then depends on the same text; lie so far inside that no added token is cut; and not be a
        character that could combine with the one before it."""
        inside = range(begin + self.margin, end - self.margin)
        starts = _word_starts(left, left_begin, inside)
        for place, after in _word_starts(right, begin, inside).items():
            if place in starts and not _combines(text[place]):
                return place, starts[place], after
        return None


def _word_starts(encoding: Encoding, begin: int, inside: range) -> dict[int, int]:
    """Places in ``inside`` where a word begins, with the number of tokens before. Normalisation can turn one
    character into two words; such a place does not count."""
    words, offsets = encoding.word_ids, encoding.offsets
    new = (i for i in range(1, len(words)) if words[i] != words[i - 1] and offsets[i][0] >= offsets[i - 1][1])
    return {begin + offsets[i][0]: i for i in new if begin + offsets[i][0] in inside}


def _combines(character: str) -> bool:
    """Whether normalisation may join the character to the one before it: marks, and vowels and finals of Hangul."""
    return unicodedata.category(character)[0] in "MC" or "ᅠ" <= character <= "ᇿ"


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that they share the remembered words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of ``text``, to ``docs``; a column already named so is replaced.
    A null or empty text has none. Texts are read where they are: nothing is shuffled."""
    docs = docs.drop("n_tokens")
    with open(tokenizer_file) as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(sent.value)
        for batch in slices(batches):
            counts = pa.array(counter.count(utf8(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, extended(docs, n_tokens=LongType()))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for training."""
    counted = count_tokens(documents(spark, data_dir, "doc_id", "text"), model_path("word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"),
    )
