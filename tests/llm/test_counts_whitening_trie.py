"""Token counts, whitening and the conversation trie against the library or brute force, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmint.llm import prefix_trie, token_counts, whitening
from segmint.llm.pieces import model_path

#: Made-up pieces of text: marks that combine, letters that change length in lower case, control strings, long runs.
PARTS = ["a", "b", " ", "\n", "é", "é", "́", "東", "。", "'s", "<|endoftext|>", "12", "!!", "😀", "한", "ᅡ", "Σ", "İ", "x" * 150, " " * 120]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_counts_equal_the_library(name):
    with open(model_path(name)) as f:
        counter = token_counts.TokenCounter(f.read(), chunk=200, overlap=40)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 800)))
        expected = len(counter.encode(text))
        assert counter.count_spliced(text) == expected
        assert counter.count([text.encode(), b""]) == [expected, 0]


def test_token_counts_of_odd_rows(spark):
    long = "Lorem ipsum, dolor. " * 20000 + "z" * 70000
    rows = [(1, None, 9), (2, "", 9), (3, long, 9), (3, long, 9), (None, " <|endoftext|>x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(model_path("word_bpe_49k.json"))
    expected = [len(library.encode(t or "", add_special_tokens=False)) for _, t, _ in rows]
    counted = token_counts.count_tokens(docs, model_path("word_bpe_49k.json"))
    assert sorted(r.n_tokens for r in counted.collect()) == sorted(expected)
    assert token_counts.count_tokens(docs.limit(0), model_path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_plain_algebra(spark, by_copies):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 50, (60, 5)) * np.array([1, 2, 3, 4, 0]) + 1_000_000  # the last entry never varies
    rows = [*x.tolist(), *[x[0].tolist()] * 40, None, [], [1, None, 2, 3, 4]]
    table = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(rows)], "id long, x array<long>, copies string")
    fitted = whitening.fit_whitening(table, by_copies, components=16)
    fit = np.concatenate([x, np.repeat(x[:1], 40, 0)]) if by_copies else np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    assert fitted.n == len(fit) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[:0:-1] / values.sum())
    got = {r.id: r.whitened for r in whitening.whitened_rows(table, fitted).collect()}
    assert sorted(got) == list(range(100))
    expected = (np.array(rows[:100]) - fit.mean(0)) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs([got[i] for i in range(100)]), np.abs(expected))
    assert whitening.fit_whitening(table.limit(0)) is None


def test_equal_vectors_have_no_components(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, x array<long>")
    fitted = whitening.fit_whitening(table)
    assert (fitted.n, fitted.explained, fitted.identity_error) == (1, [], 0.0)
    assert [r.whitened for r in whitening.whitened_rows(table, fitted).collect()] == [[], []]


def _brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)

    def subtree(node):
        parts = [subtree(child) for child in below[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in parts) or 1, own + sum(saved for _, saved in parts)

    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below[node]), *subtree(node), tuple(sorted(ends[node])))
        for node, m in members.items()
    }


@pytest.mark.parametrize("piece", ["1", "7", "10000"])
def test_trie_equals_brute_force(spark, piece):
    # Made-up chat turns: many equal beginnings, a frequent conversation, one without a turn and a very long one.
    rng = random.Random(4)
    conversations = {i: [(rng.choice("ua"), rng.choice(["", "hi", "東京!"])) for _ in range(rng.randint(0, 4))] for i in range(100)}
    conversations |= {i: [("u", "hello"), ("a", "yes")] for i in range(100, 180)} | {200: [], 201: [("u", "hello"), *[("a", "on")] * 500]}
    rows = [(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)] + [(None, 1, "u", "lost", "x")]
    rows = [(c, t or None, role, text or None, node) for c, t, role, text, node in rows]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    gathered = prefix_trie.gather_turns(turns)
    silent = [(c,) for c, t in conversations.items() if not t]
    every = gathered.unionByName(spark.createDataFrame(silent, "conv_id long"), allowMissingColumns=True)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", piece)
    try:
        nodes, ends = prefix_trie.prefix_trie(every)
        ended = ends.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("ended"))).alias("ended"))
        got = nodes.join(ended, "node", "left").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    numbers = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert len(got) == len(expected := _brute_force(conversations))
    assert {(*(r[c] for c in numbers), tuple(r.ended or ())) for r in got} == expected


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.trie_report(prefix_trie.gather_turns(none)).count() == 0
