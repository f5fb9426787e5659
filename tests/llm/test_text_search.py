"""Licence, benchmark and URL searches against brute-force versions."""

import re

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import decontamination, jobs, license_scan, url_filter


def _documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()


@pytest.mark.parametrize("name", ["sf_small", "odd_dir"])
def test_every_reference_place_is_found(spark, request, words, name):
    folder = request.getfixturevalue(name)
    phrases = {r.label: words(r.text) for r in license_scan.REFERENCES}
    got = {r.doc_id: r for r in jobs.find_licenses(spark, folder).collect()}
    found = 0
    for d in _documents(spark, folder):
        own, row = words(d.text), got.pop(d.doc_id)
        places = [(i, k) for k, p in phrases.items() for i in range(len(own)) if own[i : i + len(p)] == p]
        labels = sorted({k for _, k in places})
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.base_labels) == (len(own), len(places), ",".join(labels))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        found += len(places)
    assert not got and found


def test_changed_notices_and_odd_rows(spark, odd_documents, no_documents):
    notice = (
        "x Permission is hereby given, free of charge, to any person obtaining a copy of this software and associated "
        "documentation papers (the Software), to deal in it"
    )
    rows = spark.createDataFrame([(1, notice), (2, "free of charge to a person")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in license_scan.license_summary(license_scan.scan_licenses(rows)).collect()}
    assert (got[1].labels, got[1].base_labels, got[2].labels) == ("mit", "", "")
    assert 0.5 < got[1].score < 1 and got[2].score == 0
    odd = license_scan.license_summary(license_scan.scan_licenses(odd_documents)).collect()
    assert sorted(r.doc_id for r in odd if r.base_labels == "mit") == [12, 15] and len(odd) == 13
    assert license_scan.scan_licenses(no_documents).count() == 0


HEADERS = {
    "apache-2": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at",
    "mpl-1.1": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
    "this file except in compliance with the License. You may obtain a copy of the License at",
    "ofl": "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, study",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including',
    "ncsa": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal with the Software without restriction, including',
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    'granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES',
    "agpl": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "gpl,gpl-3": "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version.",
    "bsd-3": "other materials provided with the distribution.\n3. Neither the name of the copyright holder nor",
}


def test_similar_notices_are_told_apart(spark):
    rows = spark.createDataFrame([(i, f"Copyright 2020\n{t} more") for i, t in enumerate(HEADERS.values())], "doc_id int, text string")
    got = {r.doc_id: r.labels for r in license_scan.license_summary(license_scan.scan_licenses(rows)).collect()}
    assert [got[i] for i in range(len(HEADERS))] == list(HEADERS)


def test_rarity_counts_all_documents(spark):
    rows = spark.createDataFrame([("a b a",), ("b",), ("c",), (None,)], "text string")
    assert license_scan.document_frequencies(rows, [b"a", b"b", b"x"]) == ({b"a": 1, b"b": 2}, 4)


def leaks(documents, items, words, size=10):
    """Hit words and items of each document, window by window."""
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for key, text in documents:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        yield key, len(own), len(hit), sorted(found)


@pytest.mark.parametrize("name", ["sf_small", "odd_dir"])
def test_benchmark_leaks(spark, request, words, sha, name):
    folder = request.getfixturevalue(name)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    want = {(k, n, h, len(i), sha(",".join(i)), h > 0) for k, n, h, i in leaks(map(tuple, _documents(spark, folder)), items, words)}
    assert {tuple(r) for r in jobs.find_benchmark_leaks(spark, folder).collect()} == want
    assert any(w[-1] for w in want)


def test_leaks_of_short_items_and_odd_rows(spark, words, odd_documents, no_documents):
    # Made-up items of every length up to a window and beyond, two alike, and some without words.
    texts = ["One", "b c", "b c d", "b c d e f", "b c d e f g h i j k l", "b c d", "", None, "--", "Word1 the Ärger 1 word2"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    documents = [(1, "a b c d e f g h i j k l m"), (2, "one, ONE b! c?"), (3, "b c x b c d e"), (3, "b"), (None, "b c"), (4, None), (2, "one, ONE b! c?")]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    for rows in (frame, odd_documents):
        want = sorted(map(str, leaks([(r.doc_id, r.text) for r in rows.collect()], enumerate(texts), words)))
        found = decontamination.find_windows(rows, items).withColumn("hit", decontamination.covered_words(F.col("spans")))
        assert sorted(str((r.doc_id, r.n_words, r.hit, r["items"])) for r in found.collect()) == want
    assert decontamination.find_windows(no_documents, items).count() == 0
    nothing = decontamination.find_windows(frame, items.limit(0)).collect()
    assert len(nothing) == len(documents) and not any(r.spans for r in nothing)


def test_large_benchmarks_use_a_filter(spark, monkeypatch, sf_small):
    """Shingles that are too many to broadcast are joined behind the filter, with equal results."""
    folder = sf_small
    want = sorted(jobs.find_benchmark_leaks(spark, folder).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    assert sorted(jobs.find_benchmark_leaks(spark, folder).collect()) == want


def test_filter_passes_every_hash_of_its_table(spark):
    hashes = spark.range(50_000).select(F.xxhash64("id").alias("h"), (F.col("id") < 20_000).alias("inside"))
    bits = decontamination.bit_filter(hashes.where("inside"), "h")
    passed = hashes.join(F.broadcast(bits), decontamination.may_contain(F.col("bits"), F.col("h")), "left_semi")
    counts = {r.inside: r["count"] for r in passed.groupBy("inside").count().collect()}
    assert counts[True] == 20_000 and counts.get(False, 0) < 100


def test_urls(spark, odd_dir):
    for r in jobs.judge_page_urls(spark, odd_dir).join(spark.read.parquet(f"{odd_dir}/pages.parquet"), "page_id").collect():
        match = re.search(r"://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [u for u in jobs.URL_RULES if f".{host}".endswith(f".{u.host}") and path.startswith(u.path)]
        rule = max(fits, key=lambda u: len(u.name), default=None)
        assert (r.host, r.path, r["rule"]) == (host, path, rule and rule.name)
        assert rule is None or r.verdict == rule.verdict


def test_url_words(spark):
    urls = {
        "http://free-casino.example/": "block", "http://free.example/": "allow", "http://carefree-casinos.example/": "allow",
        "HTTP://X.example/XXX?q": "block", "no scheme": "allow", "": "allow", None: "allow", "http://a/free/free": "allow",
    }
    rows = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    assert {r.url: r.verdict for r in url_filter.judge_urls(rows).collect()} == urls


def test_escaped_and_weighted_words(spark, tmp_path):
    urls = {
        "http://a.example/?q=%20casino%20poker": "block", "http://a.example/?q=casino+poker": "block",
        "http://a.example/c%61sino-pok%65r": "block", "http://a.example/free-loan-advice": "allow",
        "http://a.example/casino": "allow", "http://a.example/casino/casino": "allow", "http://a.example/%58XX": "block",
        "http://a.example/100%/x%zz": "allow", "http://a.example/%ff%20": "allow",
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in url_filter.judge_urls(rows).collect()} == urls

    (tmp_path / "terms.txt").write_text("# made up for the test\nspam strict\n\nLoan 2\nadvice 1\n")
    strict, soft = url_filter.read_vocabulary(spark, str(tmp_path / "terms.txt"))
    assert (strict, soft) == (["spam"], {"loan": 2, "advice": 1})
    judged = url_filter.judge_urls(rows, strict=strict, soft=soft).where("verdict = 'block'").collect()
    assert [r.url for r in judged] == ["http://a.example/free-loan-advice"]
