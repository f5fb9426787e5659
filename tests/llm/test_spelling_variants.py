import random
from collections import Counter

import numpy as np
import pytest

from parcelflow.llm import spelling_variants as sv


def edits(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(n, ratio=10):
    """The same result from all pairs of words."""
    form, near = {}, {}
    for word in n:
        found = [other for other in n if edits(word, other)]
        near[word] = len(found)
        best = min(found, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best is not None and n[best] >= ratio * n[word] else None
    rows = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, n[word], near[word], n.get(form[word]))
    return rows


@pytest.fixture(scope="module")
def vocabulary():
    """Made-up words close to each other, with counts that let forms follow forms."""
    pick = random.Random(3)
    words = {"".join(pick.choices("abcdé", k=pick.randint(3, 6))) for _ in range(700)}
    words |= {"straße", "strasse", "strase", "ÿ" * 400, "ÿ" * 399, "×÷", "z"}
    return {w: 10 ** pick.randint(0, 4) * pick.randint(1, 3) for w in sorted(words)}


@pytest.mark.parametrize("cell_words", [20_000, 16])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, vocabulary, cell_words):
    monkeypatch.setattr(sv, "CELL_WORDS", cell_words)
    words = spark.createDataFrame([(bytearray(w.encode("latin-1")), n) for w, n in vocabulary.items()], "code binary, n bigint")
    rows = sv.spelling_variants(words).collect()
    assert len(rows) == len(vocabulary)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert got == variants(vocabulary)


def test_a_small_sample_still_places_every_word(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(sv, "SAMPLE_WORDS", 60)
    monkeypatch.setattr(sv, "CELL_WORDS", 30)
    words = spark.createDataFrame([(bytearray(w.encode("latin-1")), n) for w, n in vocabulary.items()], "code binary, n bigint")
    got = {r.code.decode("latin-1"): r.n_near for r in sv.near_words(words).collect()}
    assert got == {w: row[3] for w, row in variants(vocabulary).items()}


def test_words_are_counted_over_whole_texts(spark, odd_documents):
    import re

    got = {r.code.decode("latin-1"): r.n for r in sv.count_words(odd_documents, 3, 2).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter()
    for row in odd_documents.collect():
        want.update(re.findall("[A-Za-zÀ-ÿ]{3,}", (row.text or "").translate(lower)))
    assert got == {w: n for w, n in want.items() if n >= 2}


def test_no_words(spark, no_documents):
    assert sv.spelling_variants(sv.count_words(no_documents)).collect() == []


def test_a_visit_reaches_every_vector_one_step_away():
    pick = np.random.default_rng(5)
    counts = pick.integers(0, 4, (500, 90)).astype(np.uint8) * (pick.random((500, 90)) < 0.1)
    counts[:, 45] += 1
    tree = sv.build_tree(counts, 8)
    step = counts.astype(int)
    step[np.arange(500), pick.integers(0, 45, 500)] += 1
    step[:, 45] -= 1
    seen = {(int(q), int(p)) for leaf, rows in sv.visit(tree, step, True, True) for q in rows for p in leaf}
    assert all((i, i) in seen for i in range(500))
