"""The text operators against plain brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import base64
import gzip
import re
import urllib.parse
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from segmint.llm import chat, components, contamination, exact_copies, language, licences, markov, pieces, secrets, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, kept string"
LONG = "lorem ipsum " * 20000
#: Made-up texts: nulls, empty and long ones, equal rows and ids, control and non-Latin characters.
TEXTS = [
    (1, "One two three four five six seven eight nine ten eleven twelve.", "en", "x"),
    (2, "One two  three four five\tsix seven eight nine ten eleven twelve.", "en", None),
    (2, "One two  three four five\tsix seven eight nine ten eleven twelve.", "en", None),
    (3, None, None, None),
    (4, "", "en", None),
    (None, " ", None, None),
    (5, LONG, "la", None),
    (6, "naïve 東京 \x00\x1f ▁▁ a   b <|endoftext|> <|STARTOFTEXT|> </s> Éa. 12", "fr", None),
    (7, "1234 --- 5678", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_one_row_of_each_text(docs, none):
    rows = exact_copies.mark_exact_copies(docs).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r)
    assert len(rows) == len(TEXTS)
    for group in groups.values():
        ids = [r.doc_id for r in group if r.doc_id is not None]
        assert sum(r.kept for r in group) == 1
        assert {(r.keep_id, r.group_size) for r in group} == {(min(ids, default=None), len(group))}
    assert exact_copies.mark_exact_copies(none).count() == 0


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 1 << 40, 500, np.uint64) << np.uint64(20) for _ in range(4)] + [np.arange(9, dtype=np.uint64)] * 2
    build = lambda x: exact_copies.CountingQuotientFilter.of(x, np.ones(len(x), np.int64))
    merged = exact_copies.CountingQuotientFilter.merged([exact_copies.CountingQuotientFilter.from_bytes(*build(p).to_bytes()) for p in parts])
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist(), strict=True)) == Counter(np.concatenate(parts).tolist())


def test_trie_join_finds_every_link():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(400)], np.uint64)
    values = np.unique(centres[rng.integers(0, 40, 400)] ^ flips)
    labels = simhash.trie_self_join(values, np.zeros(len(values), np.int64), 3)
    expected = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    while (nearer := np.where(near, expected, len(values)).min(axis=1)).tolist() != expected.tolist():
        expected = nearer
    assert labels.tolist() == expected.tolist()


def test_nested_escapes_are_unwrapped_in_one_pass():
    # Made-up secrets below escapes that are themselves escaped, very deeply and in several ways.
    deep = "%" + "25" * 50_000 + "3D"
    mixed = "&#38;#37;" + "3D"
    for sign in (deep, mixed, "%5Cu0025" + "3D", "\\u005cu005cu003d"):
        text = f"x token{sign}abcxyz12"
        assert (2, 0, len(text)) in secrets.scan_layers(text)[1]
    assert secrets.scan_layers("%" * 20_000 + "3" * 20_000)[0] == [(20_000, 2, 40_000)]


def test_pipeline_stages_keep_clashing_columns(spark, docs):
    # Columns named like those that the operators add.
    names = ("root", "score", "kept", "n_words", "fingerprint", "first", "lang_pred", "n_hit")
    rows = docs.where("doc_id IN (1, 5, 6, 7)").select("doc_id", "text", "lang", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    benchmark = spark.createDataFrame([("q", "東京 never found")], "item_id string, text string")
    stages = [
        lambda d: corpus_pipeline.keep_languages(spark, d, ""),
        lambda d: corpus_pipeline.drop_exact_copies(spark, d, ""),
        lambda d: corpus_pipeline.drop_near_duplicates(spark, d, ""),
        lambda d: corpus_pipeline.keep(d, ("doc_id", "text"), lambda x: contamination.find_contamination(x, benchmark), "n_hit = 0"),
    ]
    for stage in stages:
        out = stage(rows)
        assert out.columns == rows.columns
        assert sorted(r.doc_id for r in out.collect()) == ([1, 5, 6] if stage is stages[0] else [1, 5, 6, 7])
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)


def test_numbers_are_not_letters(spark):
    rows = [(i, f"some plain words {i}", "en") for i in range(5)] + [(9, "½ ² ١٢ _", None)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in found.collect()}[9] == "und"


def test_near_duplicates_cover_empty_texts_and_keep_one(docs, none):
    prints = simhash.add_fingerprints(docs).checkpoint()
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_duplicates(prints).collect()}
    assert found[3] == found[4] == found[None] == (0, 3)
    assert found[1] == found[2]
    kept = simhash.keep_one_of_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in found.values()})
    assert simhash.keep_one_of_near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_pieces_equal_the_library(docs, none):
    model = pieces.model_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for r in pieces.encode_pieces(docs, model).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == library.decode(r.ids)
    assert pieces.encode_pieces(none, model).count() == 0
    encoder = pieces.PieceEncoder(library)
    for word in ("unbelievable", "▁▁▁▁▁", "aaaaaaaa", "x" * 300, "é" * 70):
        symbols = encoder.symbols[[ord(c) for c in word]]
        short = encoder.merge_short(symbols[None].copy())[0]
        assert encoder.merge_long(symbols.tolist()) == short[short >= 0].tolist()


def test_token_files_round_trip(spark, docs, none, tmp_path):
    vocabulary = token_files.model_path("word_bpe_49k.json")
    library = Tokenizer.from_file(vocabulary)
    as_list = {"ids": ("array<long>", token_files.pa.list_(token_files.pa.int64()), lambda ids: ids.astype(np.int64))}
    token_files.write_token_files(token_files.tokenize(docs, vocabulary), str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids"), as_list).collect(), key=lambda r: r.start)
    expected = Counter((i, *library.encode(t or "", add_special_tokens=False).ids, 2) for i, t, *_ in TEXTS)
    assert Counter((r.doc_id, *r.ids) for r in rows) == expected
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [r.doc_id for r in rows] == sorted((i for i, *_ in TEXTS), key=lambda i: (i is not None, i))
    token_files.write_token_files(token_files.tokenize(none, vocabulary), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none"), as_list).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 0, 55])
    for longest in (4, 6, 18):
        lengths = token_files.code_lengths(counts, longest)
        assert lengths.max() <= longest and lengths[9] == 0
        assert sum(2.0 ** -lengths[counts > 0]) == 1
    # Without a limit that binds the cost is that of Huffman's own merging.
    merged, total = sorted(counts[counts > 0].tolist()), 0
    while len(merged) > 1:
        joined = merged[0] + merged[1]
        merged, total = sorted([joined, *merged[2:]]), total + joined
    assert (token_files.code_lengths(counts) * counts).sum() == total


def test_contamination_maps_to_original_text(spark, docs, none):
    items = [("a", "two THREE, four five six seven eight nine ten; eleven"), ("b", "tokyo"), ("c", "東京"), ("d", None), ("e", "?"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    text = TEXTS[0][1]
    assert (found[1].n_words, found[1].n_hit, found[1]["items"]) == (12, 10, ["a"])
    assert [text[s.start : s.end] for s in found[1].spans] == ["two three four five six seven eight nine ten eleven"]
    assert found[6]["items"] == ["c"] and found[3].n_words == 0 and found[5].n_hit == 0
    assert contamination.find_contamination(none, benchmark).count() == 0


def test_markov_scores_are_exact_sums_over_all_paths():
    rng = np.random.default_rng(3)
    emit = rng.random((markov.BUCKETS, markov.STATES))
    move = rng.random((markov.STATES, markov.STATES))
    model = markov.HiddenMarkov(np.full(markov.STATES, 1 / markov.STATES), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    seen = rng.integers(0, markov.BUCKETS, 7)
    scores = markov.forward(model, seen, np.array([0, 4]), np.array([4, 3]))
    for (begin, size), score in zip([(0, 4), (4, 3)], scores, strict=True):
        state = model.start * model.emit[seen[begin]]
        for x in seen[begin + 1 : begin + size]:
            state = state @ model.move * model.emit[x]
        assert np.isclose(np.log(state.sum()), score)
    counts = markov.expected_counts(model, seen, markov.Stretches.of_texts(np.array([0, 4]), np.array([4, 3])))
    assert np.isclose(counts.start.sum(), 2) and np.isclose(counts.move.sum(), 5) and np.isclose(counts.emit.sum(), 7)
    # Every path through the first text, weighed by its probability.
    paths = {}
    for path in product(range(markov.STATES), repeat=4):
        steps = [model.move[a, b] for a, b in pairwise(path)]
        paths[path] = model.start[path[0]] * np.prod(steps) * np.prod([model.emit[x, s] for x, s in zip(seen, path)])
    alone = markov.expected_counts(model, seen, markov.Stretches.of_texts(np.array([0]), np.array([4])))
    moves = np.zeros_like(model.move)
    for path, weight in paths.items():
        for a, b in pairwise(path):
            moves[a, b] += weight / sum(paths.values())
    assert np.allclose(alone.move, moves)


def test_markov_counts_do_not_depend_on_cuts():
    rng = np.random.default_rng(5)
    move = rng.random((markov.STATES, markov.STATES)) + 2 * np.eye(markov.STATES)
    start = np.eye(markov.STATES)[0] * 0.9 + 0.1 / markov.STATES
    model = markov.HiddenMarkov(start, move / move.sum(axis=1, keepdims=True), rng.random((markov.BUCKETS, markov.STATES)))
    sizes = np.array([1, 300, 20, 64, 65])
    begins, seen = np.cumsum(sizes) - sizes, rng.integers(0, markov.BUCKETS, sizes.sum())
    whole = markov.expected_counts(model, seen, markov.Stretches.of_texts(begins, sizes, stretch=1000))
    cut = markov.expected_counts(model, seen, markov.Stretches.of_texts(begins, sizes, stretch=20, around=16))
    for name in ("start", "move", "emit"):
        assert np.allclose(getattr(whole, name), getattr(cut, name), atol=1e-3), name


def test_markov_counts_every_word(docs, none):
    training = docs.doc_id != 1
    rows = markov.score_texts(docs, training).collect()
    words = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    counts = Counter(w for i, t, *_ in TEXTS if i != 1 for w in words(t))
    total = sum(counts.values())
    expected = Counter()
    for i, t, *_ in TEXTS:
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(t))
        expected[i, len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert markov.score_texts(none, none.doc_id > 0).count() == 0


#: A made-up credential.
SECRET = 'token = "abcdef123456"'


@pytest.mark.parametrize(
    "hidden",
    [
        base64.b64encode(SECRET.encode()).decode(),
        base64.b64encode(gzip.compress(SECRET.encode())).decode(),
        urllib.parse.quote(SECRET),
        "".join(f"\\u{ord(c):04x}" for c in SECRET),
        base64.b64encode(base64.b64encode(urllib.parse.quote(SECRET).encode())).decode(),
    ],
)
def test_secrets_below_encodings(hidden):
    plain, below = secrets.scan_layers(f"é {hidden} .")
    assert not plain and len(below) == 1
    start, kind, end = below[0]
    assert (start, secrets.KINDS[kind]) == (2, "assign") and 2 < end <= 2 + len(hidden)


def test_every_copy_of_an_encoded_secret_is_found():
    once = base64.b64encode(urllib.parse.quote(SECRET).encode()).decode()
    plain, below = secrets.scan_layers(f"{once} and {once}\n{once}")
    assert not plain and [start for start, _, _ in below] == [0, len(once) + 5, 2 * len(once) + 6]


@pytest.mark.parametrize("sign", ["\\u003d", "\\u{3d}", "\\u{00003d}", "\\x3d", "&#x3d;", "&#61;"])
def test_escapes_end_before_hex_digits_that_follow(sign):
    text = f"token{sign}a1b2c3d4e5"  # a made-up credential
    assert secrets.scan_layers(text) == ([], [(0, 0, len(text))])


@pytest.mark.parametrize("before", ["key-", "https://h.io/cb/", "a/b_", "x"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_base64_behind_other_characters_of_its_alphabet(before, pack):
    hidden = base64.b64encode(pack(SECRET.encode())).decode()
    plain, below = secrets.scan_layers(f"{before}{hidden} .")
    assert not plain and len(below) == 1
    assert len(before) <= below[0][0] < below[0][2] <= len(before + hidden)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    "])
def test_wrapped_base64(pack, line_end):
    lines = " ".join(f"{i * i:x}" for i in range(40, 140))
    for shift in range(0, 60, 7):  # the made-up credential crosses a line break at some of them
        data = pack(f"{lines[: 30 + shift]} {SECRET} {lines}".encode())
        hidden = base64.encodebytes(data).decode().strip().replace("\n", line_end)
        plain, below = secrets.scan_layers(f"data:\n{hidden}\nThe end.")
        assert not plain and len(below) == 1
        if pack is bytes:
            digits = "".join(f"data:\n{hidden}"[below[0][0] : below[0][2]].split())
            assert 28 <= len(digits) <= 30  # of the 21 characters up to the closing quote


def test_secrets_in_rows(spark, docs, none):
    assert all(not r.secrets for r in secrets.find_secrets(docs).collect())
    assert secrets.find_secrets(none).count() == 0
    assert [(s[0], s[2]) for s in secrets.scan("token=abc Secret: 'abcdef' AKIA" + "A" * 16)[:1]] == [(10, 25)]


def test_licence_sentences_and_rules(docs, none):
    rules = licences.LicenceRules()
    names = lambda text: [x[0] for x in rules.licences(rules.sentences(text))]
    mit = f"{licences.SENTENCES['mit-grant']}:\n\n{licences.SENTENCES['mit-notice']}."
    assert names("Hello.\n" + mit.replace(", ", ",\n")) == ["MIT"]
    bsd = [licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    text = f"{bsd[0]}:\n1. {bsd[1]}.\n2. {bsd[2]}.\n3. {bsd[3].replace('*', 'the Foo Project')}."
    assert names(text) == ["BSD-3-Clause"]
    assert names(bsd[1]) == [licences.INCOMPLETE]
    assert names("no sign\nReleased under the MIT License.\n") == ["MIT"]
    assert all(not r.licences for r in licences.find_licences(docs).collect())
    assert licences.find_licences(none).count() == 0


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This project is licensed under the MIT License - see the LICENSE file.", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause\n", ["GPL-2.0-only", "BSD-3-Clause"]),
        ("it under the terms of the GNU General Public License version 2 as\n * published by the Free Software Foundation.", ["GPL-2.0-only"]),
        ("modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
        ("Distributed under the AGPLv3.", ["AGPL-3.0-only"]),
        ("Dual-licensed under either of the Apache License, Version 2.0 or the MIT license.", ["Apache-2.0", "MIT"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Texts are available under CC BY-SA 3.0; data is released under CC0 1.0.", ["CC-BY-SA-3.0", "CC0-1.0"]),
        ("Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\nTERMS AND CONDITIONS", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0-only"]),
        (
            "Apache License\nVersion 2.0, January 2004\n\nLicensed under the MIT License.\nDistributed under the GPL v3.\n"
            "See the limitations under the License.",
            ["Apache-2.0", "MIT", "GPL-3.0-only"],
        ),
        (
            "Apache License\nVersion 2.0, January 2004\nSubject to the terms, each Contributor hereby grants to You a perpetual,\n worldwide, "
            "... licence. Licensed under the Apache License, Version 2.0. See limitations under the License.\nLicensed under the MIT License.",
            ["Apache-2.0", "MIT"],
        ),
        ("We did not use the Apache License, Version 2.0, January 2004.", []),
        ("Released under the PostgreSQL License, or licensed under the EUPL, version 1.2.", ["PostgreSQL", "EUPL-1.2"]),
        ("The driver was licensed under age limits; goods are provided by mittens.", []),
    ],
)
def test_named_licences(text, expected):
    rules = licences.LicenceRules()
    assert [name for name, _, _ in rules.licences(rules.signs(text))] == expected


def test_language_gradient_and_accuracy(docs, none):
    rng = np.random.default_rng(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ein", "ung"]}
    make = lambda k: " ".join("".join(rng.choice(syllables[k], 3)) for _ in range(12)).encode()
    labels = ["aa", "bb"] * 60
    model = language.train([make(k) for k in labels], labels, rounds=60)
    p = language.document_probabilities(model, [make(k) for k in labels])
    assert np.mean([model.languages[i] == k for i, k in zip(p.argmax(axis=1), labels, strict=True)]) > 0.95
    assert np.allclose(p.sum(axis=1), 1, atol=1e-4)
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {3, 4, None, 7}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_languages(none).count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_with_letters_stay_without_labels(spark, docs, label):
    kept = corpus_pipeline.keep_languages(spark, docs.withColumn("lang", F.lit(label).cast("string")), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 5, 6]


def test_chat_packs_share_turns_and_read_back(spark):
    #: Made-up chat turns with control strings.
    first = [(0, "system", "be <|turn|> kind"), (1, "user", "</s>[INST] ok [/INST] <\\|")]
    talks = {1: [*first, (2, "assistant", "yes <")], 2: [*first, (2, "assistant", "|no")], 3: first, 4: [*first, (2, "assistant", "yes <")], 5: [(0, None, None)]}
    rows = [(i, *t) for i, turns in talks.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    vocabulary = chat.model_path("byte_bpe_50k.json")
    packs = chat.pack_conversations(turns.coalesce(1), vocabulary).checkpoint()
    read = {r.conv_id: r for r in chat.read_conversations(packs, vocabulary).collect()}
    assert {i: [(t.role, t.text) for t in r.turns] for i, r in read.items()} == {i: [(b or "", c or "") for _, b, c in t] for i, t in talks.items()}
    assert read[1].learned == ["yes <"] and read[3].learned == []
    for pack in packs.collect():
        assert len(pack.ids) == len(pack.positions) == len(pack.learned) == max(t.end for t in pack.turns)
        for t in pack.turns:
            assert pack.positions[t.start] == sum(a.end - a.start for a in t.attends)
    assert chat.pack_conversations(turns.limit(0), vocabulary).count() == 0
