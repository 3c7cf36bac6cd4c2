"""Licence recognition by sentences.

A text is cut into sentences; each is normalised and looked up among known licence sentences. The
identifiers found, in their order, are then matched against rules: a licence is a fixed sequence of
sentences. Longer and more specific rules come first. Licences that a text only names, and full texts with
their title, are found by ``licence_names``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from segmint.llm.common import documents, extended, slices, utf8
from segmint.llm.licence_names import full_texts, named

#: Known licence sentences by identifier. ``*`` stands for any words, such as a holder's name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-name": "Released under the MIT License",
    "mit-name-2": "Licensed under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of * may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-name": "Licensed under the Apache License, Version 2.0",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the License)",
    "apache-2-comply": "you may not use this file except in compliance with the License",
    "gpl-3-name": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licences as sequences of sentence identifiers, in the order in which they are tried.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-header", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2-name",)),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-name-2",)),
    ("GPL-3.0-only", ("gpl-3-name",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("MPL-2.0", ("mpl-2-header",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("Unlicense", ("unlicense",)),
)
INCOMPLETE = "incomplete"
#: A sentence may end at a mark before white space or at the end of a line; known ones reach over up to ``MOST_CUTS`` such places.
_END = re.compile(r"[.:;!?]+(?=\s|$)|\n")
MOST_CUTS = 16
_BETWEEN = re.compile(r"[\W_]+")


def normalise(sentence: str) -> str:
    return _BETWEEN.sub(" ", sentence.lower()).strip()


def _cut(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    for m in _END.finditer(text):
        yield at, m.start()
        at = m.end()
    yield at, len(text)


class LicenceRules:
    def __init__(self) -> None:
        self.exact: dict[str, str] = {}
        self.open: list[tuple[str, str, str]] = []
        for name, sentence in SENTENCES.items():
            parts = [normalise(sentence[a:b]) for a, b in _cut(sentence)]
            whole = " ".join(p for p in parts if p)
            if "*" in sentence:
                before, after = map(normalise, sentence.split("*"))
                self.open.append((f"{before} ", f" {after}", name))
            else:
                self.exact[whole] = name
        self.begins = {tuple(s.split()[:2]) for s in [*self.exact, *(before for before, _, _ in self.open)]}

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Known sentences of a text in order, as identifier, start and end, the longest at each place. A
        list number, as in ``1. Redistributions``, is set apart by the cut at its mark."""
        found, cuts, i = [], list(_cut(text)), 0
        while i < len(cuts):
            taken, start = 1, cuts[i][0]
            words = normalise(text[start : cuts[i][1]])
            if tuple(words.split(" ", 2)[:2]) in self.begins:
                for n in range(min(MOST_CUTS, len(cuts) - i), 0, -1):
                    whole = normalise(text[start : cuts[i + n - 1][1]]) if n > 1 else words
                    if name := self.exact.get(whole) or next((k for b, a, k in self.open if whole.startswith(b) and whole.endswith(a)), None):
                        start += len(text[start : cuts[i][1]]) - len(text[start : cuts[i][1]].lstrip())
                        found.append((name, start, cuts[i + n - 1][1]))
                        taken = n
                        break
            i += taken
        return found

    def signs(self, text: str) -> list[tuple[str, int, int]]:
        """Known sentences and named licences in order. Of those that overlap, a full text comes before the
        sentences in it, and a sentence before the name in it."""
        whole = sorted(full_texts(text), key=lambda x: x[1])
        taken: list[tuple[str, int, int]] = []
        for group in (whole, self.sentences(text), named(text)):
            before = sorted((a, b) for _, a, b in taken)
            starts = [a for a, _ in before]
            for name, start, end in group:
                i = bisect_left(starts, end)
                if not i or before[i - 1][1] <= start:
                    taken.append((name, start, end))
        return sorted(taken, key=lambda x: x[1:])

    def licences(self, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Licences of a sequence of known sentences and names. A sentence that completes no rule is ``incomplete``."""
        out, i, names = [], 0, tuple(name for name, _, _ in found)
        while i < len(found):
            name, n = next(((k, len(rule)) for k, rule in RULES if names[i : i + len(rule)] == rule), (INCOMPLETE if names[i] in SENTENCES else names[i], 1))
            out.append((name, found[i][1], found[i + n - 1][2]))
            i += n
        return out


def find_licences(docs: DataFrame) -> DataFrame:
    """Add ``licences`` to ``docs``: an array of ``name``, ``start`` and ``end`` (code points of ``text``, end
    exclusive) in order of place. A null or empty text has none. A column already named so is replaced."""
    docs = docs.drop("licences")
    kind = pa.list_(pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = LicenceRules()
        for batch in slices(batches):
            rows = [[dict(zip(("name", "start", "end"), x, strict=True)) for x in rules.licences(rules.signs(t.decode()))] for t in utf8(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "licences"])

    item = StructType([StructField("name", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    return docs.mapInArrow(find, extended(docs, licences=ArrayType(item)))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes: the distinct names, sorted, and all places."""
    found = find_licences(documents(spark, data_dir, "doc_id", "text"))
    places = F.transform("licences", lambda x: F.concat_ws(":", x["name"], x["start"], x["end"]))
    return found.select(
        "doc_id",
        F.size("licences").cast("long").alias("n_licences"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("licences", lambda x: x["name"]))), ",").alias("names"),
        F.array_join(places, ",").alias("places"),
    )
