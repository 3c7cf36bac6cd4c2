"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on a bounded sample of labelled
excerpts. It labels every byte position of a text; a document's probabilities are the mean over
its positions. Texts are read whole, in windows of ``WINDOW`` bytes that run side by side, so a very
long text costs what many short ones of the same total length do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from segmint.llm.common import documents, extended, id_remainder, slices, utf8

UNDETERMINED = "und"
WINDOW = 64
HIDDEN = 8
#: Windows that run side by side; their arrays stay in a core's cache.
LANES = 1024


@dataclass
class Direction:
    """One direction's weights, gates in the order update, reset, candidate. ``table`` holds the
    input weights plus bias of each byte value."""

    table: np.ndarray  # (256, 3H)
    state: np.ndarray  # (3H, H)


@dataclass
class ByteTagger:
    """A trained network: ``languages`` names the rows of ``out``."""

    languages: list[str]
    forward: Direction
    backward: Direction
    out: np.ndarray  # (languages, 2H)
    bias: np.ndarray  # (languages, 1)

    def weights(self) -> list[np.ndarray]:
        return [self.forward.table, self.forward.state, self.backward.table, self.backward.state, self.out, self.bias]


def _run(d: Direction, steps: np.ndarray, states: np.ndarray, trace: list | None = None) -> None:
    """Write one direction's states (steps, H, lanes) over ``steps`` (steps, lanes) of bytes. A gate
    is (1 + tanh a) / 2, the logistic function of 2a."""
    hidden = d.state.shape[1]
    h = np.zeros((hidden, steps.shape[1]), np.float32)
    seen = np.empty((steps.shape[1], 3 * hidden), np.float32)
    for t, values in enumerate(steps):
        x = np.take(d.table, values, axis=0, out=seen, mode="clip").T
        u = d.state @ h
        gates = u[: 2 * hidden] + x[: 2 * hidden]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        z, r = gates[:hidden], gates[hidden:]
        n = r * u[2 * hidden :]
        n += x[2 * hidden :]
        np.tanh(n, out=n)
        if trace is not None:
            trace.append((h, z, r, n, u[2 * hidden :]))
        h = np.add(n, z * (h - n), out=states[t])


def _probabilities(model: ByteTagger, steps: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities (steps, languages, lanes) of every position, and the joined states."""
    both = np.empty((len(steps), 2 * HIDDEN, steps.shape[1]), np.float32)
    _run(model.forward, steps, both[:, :HIDDEN], traces[0])
    _run(model.backward, steps[::-1], both[::-1, HIDDEN:], traces[1])
    scores = model.out @ both
    scores += model.bias
    np.exp(scores, out=scores)  # states lie in [-1, 1], so the scores are small
    scores /= scores.sum(axis=1, keepdims=True)
    return scores, both


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (windows, WINDOW) of all texts, zero-padded, and each window's text and length."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    joined = b"".join(t + bytes(-len(t) % WINDOW) for t in texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), owner, np.minimum(sizes[owner] - number * WINDOW, WINDOW)


def document_probabilities(model: ByteTagger, texts: list[bytes]) -> np.ndarray:
    """Mean position probabilities (texts, languages); zeros for an empty text."""
    total = np.zeros((len(texts), len(model.languages)))
    windows, owner, length = _windows(texts)
    for i in range(0, len(windows), LANES):
        part = slice(i, i + LANES)
        p, _ = _probabilities(model, windows[part].T.astype(np.intp))
        if (short := length[part] < WINDOW).any():
            p[:, :, short] *= (np.arange(WINDOW)[:, None] < length[part][short])[:, None, :]
        np.add.at(total, owner[part], p.sum(axis=0).T)
    return total / np.maximum([[len(t)] for t in texts], 1)


def _gradient(d: Direction, steps: np.ndarray, trace: list, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: ``given`` is the loss gradient at each state."""
    hidden = d.state.shape[1]
    g_state, carried = np.zeros_like(d.state), np.zeros_like(given[0])
    entered = np.empty((3 * hidden, *steps.shape), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, n, un = trace[t]
        g = given[t] + carried
        gn = g * (1 - z) * (1 - n * n)
        gates = np.concatenate([2 * g * (h - n) * z * (1 - z), 2 * gn * un * r * (1 - r), gn])
        entered[:, t] = gates
        gates[2 * hidden :] *= r
        g_state += gates @ h.T
        carried = g * z + d.state.T @ gates
    seen = steps.ravel()
    return np.stack([np.bincount(seen, row.ravel(), 256) for row in entered], axis=1).astype(np.float32), g_state


def train(texts: list[bytes], labels: list[str], rounds: int = 300, batch: int = 256, seed: int = 7) -> ByteTagger:
    """Fit a tagger by Adam steps over windows drawn evenly from all languages. A part of the
    windows is cut short, so that short texts look familiar too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    new = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    side = lambda: Direction(new(256, 3 * HIDDEN, scale=0.3), new(3 * HIDDEN, HIDDEN, scale=0.3))
    model = ByteTagger(languages, side(), side(), new(len(languages), 2 * HIDDEN, scale=0.3), np.zeros((len(languages), 1), np.float32))
    windows, owner, length = _windows(texts)
    truth = np.searchsorted(languages, labels)[owner]
    by_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    weights = model.weights()
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        chosen = np.array([rng.choice(by_language[k]) for k in rng.integers(len(languages), size=batch)])
        kept = np.where(rng.random(batch) < 0.25, rng.integers(4, WINDOW, batch), WINDOW)
        kept = np.minimum(kept, length[chosen])
        valid = np.arange(WINDOW)[:, None] < kept
        steps = np.where(valid, windows[chosen].T, 0).astype(np.intp)
        ahead, back = [], []
        p, both = _probabilities(model, steps, (ahead, back))
        p[:, truth[chosen], np.arange(batch)] -= 1
        p *= (valid / np.float32(valid.sum())).astype(np.float32)[:, None, :]
        into = model.out.T @ p
        gradients = [
            *_gradient(model.forward, steps, ahead, into[:, :HIDDEN]),
            *_gradient(model.backward, steps[::-1], back, into[::-1, HIDDEN:]),
            np.einsum("tkn,thn->kh", p, both),
            p.sum(axis=(0, 2))[:, None],
        ]
        rate = 0.02 * min(1.0, 2 * (1 - step / (rounds + 1)))
        for w, g, m, v in zip(weights, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_excerpts(docs: DataFrame, per_language: int = 300, characters: int = 512) -> tuple[list[bytes], list[str]]:
    """A bounded training sample: for each language ``per_language`` documents in the order of a
    hash of id and text, and of each an excerpt of ``characters`` from a hashed position."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    # One row for each language. Hashes below a bound that leaves several times the sample are enough to rank.
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    bound = F.least(F.lit(1.0), 8.0 * per_language / F.col("n")) * 2.0**64 - 2.0**63
    order = F.xxhash64("doc_id", "text")
    start = F.pmod(order, F.greatest(F.length("text") - characters, F.lit(1))) + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt"))
    rows = (
        labelled.join(F.broadcast(counts.select("lang", bound.alias("_bound"))), "lang")
        .where(order.cast("double") <= F.col("_bound"))
        .select("lang", order.alias("order"), F.substring("text", start.cast("int"), F.lit(characters)).alias("excerpt"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= per_language)
        .orderBy("lang", "rank")
        .collect()
    )
    return [r.excerpt.encode() for r in rows], [r.lang for r in rows]


def identify_languages(docs: DataFrame, training: Column | None = None, **sample: int) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the prediction's mean probability) to ``docs``.

    The network learns from ``text`` and ``lang`` of the rows where ``training`` holds (all rows when
    not given) and predicts from ``text`` alone. A null text, a text without a letter, and every
    text when nothing is labelled get ``und`` and score 0. Other columns pass through; columns
    already named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    texts, labels = labelled_excerpts(docs if training is None else docs.where(training), **sample)
    sent = docs.sparkSession.sparkContext.broadcast(train(texts, labels) if texts else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches):
            texts = utf8(batch)
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            spoken = [i for i, t in enumerate(texts) if model and any(map(str.isalpha, t.decode()))]
            if spoken:
                p = document_probabilities(model, [texts[i] for i in spoken])
                for i, k, s in zip(spoken, p.argmax(axis=1), p.max(axis=1), strict=True):
                    names[i], scores[i] = model.languages[k], min(float(s), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(predict, extended(docs, lang_pred=StringType(), score=DoubleType()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang").withColumn("held_out", id_remainder("doc_id", 3) == 1)
    return identify_languages(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")
