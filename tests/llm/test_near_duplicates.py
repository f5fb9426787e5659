import random

import numpy as np
import pytest

from parcelflow.llm import jobs, near_duplicates as nd


def shingle_set(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c for c in text or "")
    words = [w for w in text.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Smallest linked doc_id of every document, by comparing all pairs."""
    sets = [(key, shingle_set(text)) for key, text in rows]
    names = {key: key for key, _ in sets}

    def root(x):
        while names[x] != x:
            x = names[x]
        return x

    where = {}
    for i, (_, s) in enumerate(sets):
        for x in s:
            where.setdefault(x, []).append(i)
    for i, (a, s) in enumerate(sets):
        for j in {j for x in s for j in where[x] if j > i}:
            b, t = sets[j]
            common = len(s & t)
            if 100 * common >= 75 * (len(s) + len(t) - common):
                x, y = sorted((root(a), root(b)))
                names[y] = x
    return {(key, len(s), root(key), root(key) == key) for key, s in sets}


@pytest.mark.parametrize("name", ["sf_small", "odd_dir"])
def test_groups_of_documents(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = groups(map(tuple, rows))
    assert {tuple(r) for r in jobs.group_near_duplicates(spark, folder).collect()} == want
    assert any(not w[-1] for w in want)


def test_groups_that_only_chains_hold_together(spark):
    """Made-up texts that drift: neighbours are similar, the ends of a chain are not; one passage is in all."""
    draw = random.Random(3)
    passage = [f"p{i}" for i in range(40)]
    rows = []
    for chain in range(6):
        text = [f"c{chain}w{draw.randrange(10**6)}" for _ in range(120)]
        for _ in range(60):
            at = draw.randrange(110)
            text[at : at + 3] = [f"n{draw.randrange(10**6)}" for _ in range(3)]
            rows.append((draw.randrange(10**9), " ".join(text + passage)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = groups(rows)
    assert {tuple(r) for r in nd.near_duplicates(frame).collect()} == want
    assert len({w[2] for w in want}) < 60


def test_odd_rows(spark, odd_documents, no_documents):
    want = groups([(r.doc_id, r.text) for r in odd_documents.collect()])
    assert {tuple(r) for r in nd.near_duplicates(odd_documents).collect()} == want
    assert nd.near_duplicates(no_documents).count() == 0
    rows = [(None, "a b"), (None, "x y"), (4, "a b"), (4, "a b"), (2, "A  B"), (7, None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in got))) == sorted(
        map(str, [(None, 2, False), (None, None, True), (4, 2, False), (4, 2, False), (2, 2, True), (7, 7, True)])
    )


def test_index_finds_all_pairs_within_the_signature_distance():
    rng = np.random.default_rng(1)
    n = nd.CHUNKS * nd.WIDTH
    for _ in range(200):
        a = rng.integers(0, 2**63, n, dtype=np.uint64)
        b = a.copy()
        changed = rng.choice(n, nd.CHUNKS * (nd.ERRORS + 1) - 1, replace=False)
        b[changed] = rng.integers(0, 2**63, len(changed), dtype=np.uint64)
        keys = nd.index_keys(np.stack([a, b]))
        assert set(keys[0]) & set(keys[1])


def test_components(spark):
    draw = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(draw.randrange(60), draw.randrange(60)) for _ in range(40)]
    names = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in names:
        for a, b in edges:
            if a != b:
                names[a] = names[b] = min(names[a], names[b])
    got = nd.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert dict(map(tuple, got)) == names


def test_long_chains_take_few_rounds(spark, monkeypatch):
    steps, write = [], nd.materialize
    monkeypatch.setattr(nd, "materialize", lambda df, name: steps.append(name) or write(df, name))
    chains = [(i, i + 1) for i in range(1000)] + [(5000 - i, 4999 - i) for i in range(50)] + [(7000, 7000)]
    found = nd.connected_components(spark.createDataFrame(chains, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1001)}, **{i: 4950 for i in range(4950, 5001)}}
    assert steps.count("hooks") <= 12
