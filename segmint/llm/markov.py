"""A hidden Markov language model over words.

A latent state emits a word in two steps: the state draws one of ``BUCKETS`` hash buckets, the bucket
draws the word by its count in the corpus. The first step is learned by Baum-Welch, whose expected
counts every partition contributes and Spark adds up; the second is exact for every word however
large the vocabulary grows. What is broadcast has a fixed size: states x buckets.

The corpus is kept as blocks: texts as numbers into the block's own word list. Global word counts reach
a block once for each of its distinct words, not once for each token.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import documents, id_remainder, slices, stored, utf8

STATES = 6
BUCKETS = 1 << 14
ROUNDS = 6
#: Training takes texts in stretches of so many words, each read with so many words before and behind it.
#: Scoring never cuts.
STRETCH, AROUND = 128, 16
#: How many words the corpus-wide bucket frequencies weigh in what a state emits.
PRIOR_WORDS = BUCKETS
END = b"\n"  # no word holds white space
BLOCK_BYTES = 16 << 20
_BLOCK = "doc_ids array<long>, training array<boolean>, sizes array<long>, tokens binary, buckets binary, words array<binary>, counts array<long>"


@dataclass
class HiddenMarkov:
    start: np.ndarray  # (states,)
    move: np.ndarray  # (states, states), from row to column
    emit: np.ndarray  # (buckets, states): probability of a bucket in a state


def forward(model: HiddenMarkov, seen: np.ndarray, begins: np.ndarray, sizes: np.ndarray, start: np.ndarray | None = None, trace: list | None = None) -> np.ndarray:
    """Log likelihood of each stretch ``seen[begin : begin + size]`` by the scaled forward recursion, all
    stretches side by side. ``sizes`` must fall; a step holds the stretches that are still open. ``start``
    holds each stretch's first states where they differ from the model's."""
    start = model.start if start is None else start
    total = np.zeros(len(sizes))
    state = None
    open_ = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), "right")
    for step, n in enumerate(open_):
        state = model.emit[seen[begins[:n] + step]] * (start if state is None else state[:n] @ model.move)
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
        if trace is not None:
            trace.append((state, scale))
    return total


@dataclass
class Stretches:
    """Parts of texts, longest first. Of ``size`` words from ``begin`` on, ``counted`` words behind the first ``before``
    belong to the stretch; the others only tell in which state it begins and ends."""

    begin: np.ndarray
    size: np.ndarray
    before: np.ndarray
    counted: np.ndarray

    @classmethod
    def of_texts(cls, begins: np.ndarray, sizes: np.ndarray, stretch: int = STRETCH, around: int = AROUND) -> Stretches:
        parts = -(-sizes // stretch)
        at = stretch * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        left = np.repeat(sizes, parts) - at
        before, counted = np.minimum(at, around), np.minimum(left, stretch)
        size = before + np.minimum(left, counted + around)
        order = np.argsort(-size, kind="stable")
        return cls(*(x[order] for x in (np.repeat(begins, parts) + at - before, size, before, counted)))

    def __getitem__(self, part: slice) -> Stretches:
        return Stretches(self.begin[part], self.size[part], self.before[part], self.counted[part])


def expected_counts(model: HiddenMarkov, seen: np.ndarray, parts: Stretches) -> HiddenMarkov:
    """Expected starts, moves and emissions of the counted words (forward-backward). A move counts with the
    word that it leads to, a start with the first word of a text."""
    states = len(model.start)
    settled = np.full(states, 1 / states) @ np.linalg.matrix_power(model.move, 1 << 10)
    trace: list = []
    forward(model, seen, parts.begin, parts.size, np.where(parts.before[:, None] == 0, model.start, settled), trace)
    found = HiddenMarkov(np.zeros(states), np.zeros((states, states)), np.zeros((BUCKETS, states)))
    weights, places = [], []
    behind = counted = np.empty((0, states))  # of the next step: emission times backward message, scaled
    for step in range(len(trace) - 1, -1, -1):
        state, scale = trace[step]
        n = len(state)
        back = np.ones_like(state)
        back[: len(behind)] = behind @ model.move.T
        found.move += model.move * (state[: len(behind)].T @ counted)
        inside = ((step >= parts.before[:n]) & (step < parts.before[:n] + parts.counted[:n]))[:, None]
        places.append(seen[parts.begin[:n] + step])
        weights.append(state * back * inside)
        behind = model.emit[places[-1]] * back / scale[:, None]
        counted = behind * inside
    if trace:
        found.start += weights[-1].sum(axis=0)
        at, weight = np.concatenate(places), np.concatenate(weights)
        found.emit = np.stack([np.bincount(at, w, BUCKETS) for w in weight.T], axis=1)
    return found


def word_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """The corpus as stored blocks with ``block`` as key: word lists, counts over the block's training
    texts, and all texts as numbers into the list, each closed by an end token."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=BLOCK_BYTES):
            number: dict[bytes, int] = defaultdict(count().__next__)
            learned = np.array(batch.column("training").to_pylist(), bool)
            texts = [np.array([number[w] for w in t.lower().split()] + [number[END]], np.int32) for t in utf8(batch)]
            sizes = np.array([len(t) for t in texts])
            tokens = np.concatenate(texts)
            counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(number))
            buckets = np.array([zlib.crc32(w) % BUCKETS for w in number], np.int32)
            row = [batch.column("doc_id").to_pylist(), learned, sizes, pa.compress(tokens, codec="zstd", asbytes=True), buckets.tobytes(), list(number), counts]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            names = ["doc_ids", "training", "sizes", "tokens", "buckets", "words", "counts"]
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(True)).alias("training"))
    return stored(rows.mapInArrow(build, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "word-blocks")


def _block(batch: pa.RecordBatch, row: int) -> dict:
    at = {name: batch.column(name)[row] for name in batch.schema.names}
    sizes = at["sizes"].values.to_numpy()
    tokens = pa.decompress(at["tokens"].as_buffer(), 4 * int(sizes.sum()), codec="zstd", asbytes=True)
    return {"sizes": sizes, "tokens": np.frombuffer(tokens, np.int32), "buckets": np.frombuffer(at["buckets"].as_py(), np.int32), "at": at}


def train(blocks: DataFrame, frequency: np.ndarray, rounds: int = ROUNDS, seed: int = 11) -> HiddenMarkov:
    """Baum-Welch over the training texts of all blocks, from sticky states with jittered bucket ``frequency``."""
    spark, rng = blocks.sparkSession, np.random.default_rng(seed)
    prior = (frequency + 1) / (frequency.sum() + BUCKETS)
    emit = prior[:, None] * rng.gamma(2.0, 0.5, (BUCKETS, STATES))
    model = HiddenMarkov(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), emit / emit.sum(axis=0))
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(model)

        def gather(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + STATES + BUCKETS, STATES))
            for batch in batches:
                for row in range(batch.num_rows):
                    block = _block(batch, row)
                    ends = np.cumsum(block["sizes"])
                    learned = block["at"]["training"].values.to_numpy(zero_copy_only=False)
                    parts = Stretches.of_texts((ends - block["sizes"])[learned], block["sizes"][learned])
                    seen = block["buckets"][block["tokens"]]
                    for i in range(0, len(parts.begin), 1 << 12):
                        found = expected_counts(sent.value, seen, parts[i : i + (1 << 12)])
                        total += np.concatenate([found.start[None], found.move, found.emit])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], names=["row", *names])

        names = [f"s{i}" for i in range(STATES)]
        counted = blocks.select("training", "sizes", "tokens", "buckets").mapInArrow(gather, f"row long, {', '.join(f'{n} double' for n in names)}")
        total = np.zeros((1 + STATES + BUCKETS, STATES))
        for r in counted.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():
            total[r.row] = r[1:]
        start, move, emit = total[0] + 1, total[1 : 1 + STATES] + 1, total[1 + STATES :] + prior[:, None] * PRIOR_WORDS
        model = HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Train on the rows where ``training`` holds and score every whole text: ``doc_id``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts) and ``score`` (by the hidden Markov model).

    Words are runs without ASCII white space, with A-Z in lower case. A null text has the end token only.
    Without training rows every token counts as unseen. A null ``training`` counts as true.
    """
    blocks = word_blocks(docs, training)
    lists = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
    local = lists.select("block", "place", "word.words", "word.counts")
    # A word's bucket depends on the word alone, so both levels of counts come from one table.
    known = local.where("counts > 0").groupBy("words").agg(F.sum("counts").alias("n"))
    known = stored(known, "word-counts")
    bucket = F.crc32("words") % BUCKETS
    sums = known.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    frequency, distinct = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in sums:
        frequency[r.bucket], distinct[r.bucket] = r.n, r.words
    model = train(blocks, frequency)
    sent = docs.sparkSession.sparkContext.broadcast((model, frequency, distinct))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequency, distinct = sent.value
        tokens_seen, vocabulary = frequency.sum(), distinct.sum()
        for batch in batches:
            for row in range(batch.num_rows):
                block = _block(batch, row)
                sizes, tokens, buckets = block["sizes"], block["tokens"], block["buckets"]
                n = block["at"]["counts"].values.to_numpy().astype(float)
                if (found := block["at"]["found"]).is_valid:
                    n[found.values.field("place").to_numpy()] = found.values.field("n").to_numpy()
                begins = np.cumsum(sizes) - sizes
                order = np.argsort(-sizes, kind="stable")
                chain = np.empty(len(sizes))
                chain[order] = forward(model, buckets[tokens], begins[order], sizes[order]) / np.log(10)
                word = np.log10(n + 1)
                inside = word - np.log10(frequency + distinct + 1)[buckets]
                columns = [
                    block["at"]["doc_ids"].values,
                    sizes,
                    np.add.reduceat((n > 0)[tokens].astype(np.int64), begins),
                    np.full(len(sizes), int(tokens_seen)),
                    np.add.reduceat(word[tokens], begins) - sizes * np.log10(tokens_seen + vocabulary + 1),
                    chain + np.add.reduceat(inside[tokens], begins),
                ]
                names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    # A word that no other block counts needs no message: its count is the block's own.
    found = local.join(known, "words").where("n != counts").groupBy("block").agg(F.collect_list(F.struct("place", "n")).alias("found"))
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.select("block", "doc_ids", "sizes", "tokens", "buckets", "counts").join(found, "block", "left").mapInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model that a seventh of the documents is held out of."""
    held_out = id_remainder("doc_id", 7) == 2
    return score_texts(documents(spark, data_dir, "doc_id", "text"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
