"""License scan by a positional index of rare words.

The index maps the rarest mandatory words of every licence text to their places in it. A
document's occurrences of those words vote for the place where a licence text would start;
places where all votes agree are kept if the mandatory phrases stand exactly where they belong.
Rarity is measured over the whole corpus. All words and all places of a document count.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.text import word_bytes
from parcelflow.sources.shipping import ship_package


@dataclass(frozen=True)
class LicenseText:
    """Words of a licence or of its notice; every phrase in ``required`` must be in place.

    Without ``required`` the whole text must stand word for word.
    """

    label: str
    text: str
    required: tuple[str, ...] = ()


# Short references that name a licence.
REFERENCES = (
    LicenseText("mit", "under the mit license"),
    LicenseText("apache-2", "apache license version 2"),
    LicenseText("cc-by-nc", "cc by nc"),
)
# Grants and notices as their licences word them. The required phrases reach to the words that tell a
# licence from others with the same beginning.
NOTICES = (
    LicenseText(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge to any person obtaining a copy of this software", "to deal in"),
    ),
    LicenseText(
        "ncsa",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal with the Software without restriction",
        ("free of charge to any person obtaining a copy of this software", "to deal with"),
    ),
    LicenseText(
        "ofl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, "
        "study, copy, merge, embed, modify, redistribute, and sell modified and unmodified copies of the Font Software",
        ("to any person obtaining a copy of the font software",),
    ),
    LicenseText("ofl", "SIL Open Font License"),
    LicenseText(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        ("apache license version 2 0", "you may not use this file except in compliance with the license"),
    ),
    LicenseText(
        "mpl-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at",
        ("mozilla public license version 1 1",),
    ),
    LicenseText(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license v 2",),
    ),
    LicenseText(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    # The third condition, with its number and without.
    LicenseText("bsd-3", "materials provided with the distribution. 3. Neither the name of"),
    LicenseText("bsd-3", "materials provided with the distribution. Neither the name of"),
    LicenseText("gpl", "licensed under the GNU General Public License", ("gnu general public license",)),
    LicenseText(
        "gpl-2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"
    ),
    LicenseText(
        "gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    ),
    LicenseText("lgpl", "GNU Lesser General Public License"),
    LicenseText("agpl", "GNU Affero General Public License"),
    LicenseText(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee is hereby granted provided that",),
    ),
    LicenseText(
        "0bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted. The software is provided as is and the author disclaims all warranties",
        ("for any purpose with or without fee is hereby granted the software is provided",),
    ),
    LicenseText(
        "zlib",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software",
        ("in no event will the authors be held liable for any damages arising from the use of this software",),
    ),
    LicenseText("unlicense", "This is free and unencumbered software released into the public domain"),
    LicenseText("epl", "Eclipse Public License"),
    LicenseText("bsl", "Boost Software License"),
    LicenseText("ogl-3", "Open Government Licence v3.0"),
    LicenseText("cc0", "CC0 1.0 Universal"),
    LicenseText("cc-by", "Creative Commons Attribution 4.0 International"),
    LicenseText("cc-by-sa", "cc by sa"),
    LicenseText("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseText("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
)

_COUNT_SCHEMA = "word binary, n bigint"
# Stands for all documents among the counted words; no word is empty.
_ALL = b""
_PLACE = pa.struct(
    [("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64()), ("exact", pa.bool_())]
)


def document_frequencies(
    documents: DataFrame, vocabulary: Sequence[bytes], text: str = "text"
) -> tuple[dict[bytes, int], int]:
    """In how many documents each word of a fixed, small vocabulary stands, and how many documents there are."""
    words = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            seen[_ALL] += len(batch[0])
            for t in batch[0]:
                seen.update(words.intersection(word_bytes(t.as_py())))
        yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counted = documents.select(F.col(text)).mapInArrow(count, _COUNT_SCHEMA)
    totals = {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return totals, totals.pop(_ALL, 0)


class LicenseIndex:
    """Postings (licence text, place in it) of each licence text's rarest mandatory words."""

    def __init__(self, texts: Sequence[LicenseText], frequencies: dict[bytes, int], n_documents: int, rare_words: int = 2):
        self.texts = [(t.label, word_bytes(t.text), not t.required) for t in texts]
        self.required: list[list[tuple[int, list[bytes]]]] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.votes: list[int] = []
        self.weights = []
        for k, t in enumerate(texts):
            words = self.texts[k][1]
            phrases = [word_bytes(p) for p in t.required] or [words]
            self.required.append([(_find(words, p), p) for p in phrases])
            weight = {w: math.log((1 + n_documents) / (1 + frequencies.get(w, 0))) + 1e-3 for w in words}
            # Mandatory words are in every place that counts, so all of the rarest must vote for it.
            phrased = {at + i for at, p in self.required[k] for i in range(len(p))}
            rare = sorted({words[i] for i in phrased}, key=lambda w: (-weight[w], w))[:rare_words]
            places = [(words[i], i) for i in sorted(phrased) if words[i] in rare]
            for w, i in places:
                self.postings[w].append((k, i))
            self.votes.append(len(places))
            self.weights.append([weight[w] for w in words])

    def places(self, words: list[bytes]) -> list[dict]:
        """Every place where a licence text stands, in order, with the share of its weight found there."""
        if self.postings.keys().isdisjoint(words):
            return []
        votes: Counter[tuple[int, int]] = Counter()
        for i, w in enumerate(words):
            if w in self.postings:
                votes.update((i - at, k) for k, at in self.postings[w])
        found = []
        for (start, k), n in votes.items():
            label, own, exact = self.texts[k]
            if n < self.votes[k] or any(
                start + at < 0 or words[start + at : start + at + len(p)] != p for at, p in self.required[k]
            ):
                continue
            here = zip(own, self.weights[k], range(start, start + len(own)))
            share = sum(x for w, x, i in here if 0 <= i < len(words) and words[i] == w) / sum(self.weights[k])
            found.append({"label": label, "start": max(start, 0), "length": len(own), "score": share, "exact": exact})
        return sorted(found, key=lambda p: (p["start"], p["label"], p["length"]))


def _find(words: list[bytes], phrase: list[bytes]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def scan_licenses(
    documents: DataFrame, texts: Sequence[LicenseText] = REFERENCES + NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its key, n_words, and ``places`` (label, start, length, score, exact).

    Starts are word numbers from 0; ``exact`` marks texts that had to match word for word.
    Null and empty texts have no words and no places. Other columns are not read. Repeated
    rows give repeated results; the order of rows is not kept.
    """
    ship_package(documents.sparkSession)
    vocabulary = sorted({w for t in texts for w in word_bytes(t.text)})
    index = LicenseIndex(texts, *document_frequencies(documents, vocabulary, text))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_bytes(t.as_py()) for t in batch[1]]
            yield pa.record_batch(
                [
                    batch[0],
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array([index.places(w) for w in words], pa.list_(_PLACE)),
                ],
                [key, "n_words", "places"],
            )

    kind = documents.schema[key].dataType.simpleString()
    place = "struct<label:string,start:bigint,length:bigint,score:double,exact:boolean>"
    return documents.select(key, text).mapInArrow(scan, f"`{key}` {kind}, n_words bigint, places array<{place}>")


def license_summary(scanned: DataFrame, references: Sequence[LicenseText] = REFERENCES) -> DataFrame:
    """Per document: how often and where ``references`` stand, their labels, all labels, and the best score."""
    names = sorted({(r.label, len(word_bytes(r.text))) for r in references})

    def is_reference(p):
        own = F.lit(False)
        for label, length in names:
            own = own | ((p["label"] == label) & (p["length"] == length))
        return p["exact"] & own

    return scanned.withColumn("_own", F.filter("places", is_reference)).select(
        *[c for c in scanned.columns if c != "places"],
        F.size("_own").cast("bigint").alias("n_base"),
        F.array_min("_own.start").alias("first_word"),
        F.array_max("_own.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("_own.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("places.score"), F.lit(0.0))).alias("score"),
    )
