"""Group spelling variants: words one edit apart, each pointing to a far more frequent form.

One inserted, deleted or replaced letter moves a word's vector of letter counts by at most one
up and one down, an L1 distance of at most two. Words of each length are dealt to the leaves of
a k-d tree over these vectors. A word then visits the leaves of its own length, and of the next,
whose boxes such a step can reach, and the letters of the words found there are compared in order.

Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), held as one byte a letter.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import materialize
from parcelflow.sources.shipping import ship_package

# The trees that deal words to tasks are fitted on at most about so many words; all words are searched.
SAMPLE_WORDS = 200_000
# Words that a task holds at once; with very many words this grows, as a cell needs some of the sample.
CELL_WORDS = 20_000
_SAMPLE_PER_CELL = 16
_LEAF_WORDS = 48
_BLOCK = 1 << 16
_COUNTED = 500_000

_LETTERS = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256)
)
# Dimension of each letter in a count vector.
_DIMENSION = np.zeros(256, np.intp)
_DIMENSION[0x61:0x7B] = np.arange(26)
_DIMENSION[0xC0:] = np.arange(26, 90)
_WEIGHTS = np.random.default_rng(1).integers(1, 2**63, 1 << 10, dtype=np.uint64)

# Roles of a word in a cell: held there, or looking for words of its own length or of the next.
_HELD, _SAME, _LONGER = 0, 1, 2


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of Latin letters with A-Z lower-cased, one byte a letter."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []


def count_words(documents: DataFrame, min_letters: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """(code, n): words of at least ``min_letters`` letters that occur ``min_count`` times or more.

    Missing texts have no words; repeated rows count each time.
    """
    ship_package(documents.sparkSession)

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["code", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in batches:
            for value in rows[0]:
                counts.update([run for run in letter_runs(value.as_py()) if len(run) >= min_letters])
                if len(counts) > _COUNTED:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    counted = documents.select(text).mapInArrow(count, "code binary, n bigint")
    return counted.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Count vectors of equally long words, given as a matrix of letters."""
    counts = np.zeros((len(words), 90), np.uint8 if words.shape[1] < 256 else np.int32)
    rows = np.arange(len(words))
    for column in words.T:
        counts[rows, _DIMENSION[column]] += 1
    return counts


def build_tree(counts: np.ndarray, leaf_size: float) -> tuple:
    """K-d tree of count vectors: ``(letter, most, below, above)``, or ``(rows,)`` for a leaf."""

    def build(rows: np.ndarray) -> tuple:
        if len(rows) <= leaf_size:
            return (rows,)
        own = counts[rows]
        below = np.stack([np.count_nonzero(own <= most, axis=0) for most in range(4)])
        most, letter = np.unravel_index(np.abs(2 * below - len(rows)).argmin(), below.shape)
        if below[most, letter] in (0, len(rows)):
            return (rows,)  # equal vectors, or ones that differ in high counts only
        low = own[:, letter] <= most
        return (int(letter), int(most), build(rows[low]), build(rows[~low]))

    return build(np.arange(len(counts)))


def visit(tree: tuple, counts: np.ndarray, more: bool, fewer: bool) -> Iterator[tuple]:
    """Leaves whose boxes vectors can reach, each with the vectors' row numbers.

    A vector may gain one letter if ``more`` and lose one if ``fewer``.
    """

    def walk(node: tuple, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple]:
        if len(node) == 1:
            yield node[0], rows
            return
        letter, most, below, above = node
        count = counts[rows, letter]
        inside = count <= most
        low, high = inside | (fewer & (count == most + 1)), ~inside | (more & (count == most))
        if low.any():
            yield from walk(below, rows[low], more[low], (fewer & inside)[low])
        if high.any():
            yield from walk(above, rows[high], (more & ~inside)[high], fewer[high])

    every = np.arange(len(counts))
    yield from walk(tree, every, np.full(len(every), more), np.full(len(every), fewer))


def _number_leaves(tree: tuple, numbers: Iterator[int]) -> tuple:
    if len(tree) == 1:
        return (next(numbers),)
    return (*tree[:2], _number_leaves(tree[2], numbers), _number_leaves(tree[3], numbers))


def _matrix(codes: pa.Array, length: int) -> np.ndarray:
    """Letters of equally long words, one word a row."""
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, length)


def fit_cells(words: DataFrame) -> tuple[dict[int, tuple], int]:
    """A tree for each word length whose leaves are numbered cells of about ``CELL_WORDS`` words, and their number."""
    total = words.count()
    part = F.pmod(F.xxhash64("code"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_WORDS / max(1, total)) * (1 << 30))
    by_length: dict[int, list[bytes]] = {}
    for row in words.where(part).select("code").collect():
        by_length.setdefault(len(row.code), []).append(bytes(row.code))
    size = max(_SAMPLE_PER_CELL, CELL_WORDS * SAMPLE_WORDS / max(total, SAMPLE_WORDS))
    trees, cells = {}, 0
    for length, codes in by_length.items():
        numbers = itertools.count()
        trees[length] = _number_leaves(build_tree(letter_counts(_matrix(pa.array(codes), length)), size), numbers)
        cells += next(numbers)
    return trees, cells


def _deal(trees: dict[int, tuple]):
    """Send each word to the cell that holds it and to all cells that may hold a near word."""
    schema = ["length", "cell", "role", "code", "n"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(pc.binary_length(batch[0]))
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(_matrix(batch[0].take(pa.array(rows)), length))
                for role, at, more, fewer in (
                    (_HELD, length, False, False), (_SAME, length, True, True), (_LONGER, length + 1, True, False)
                ):
                    found = list(visit(trees.get(at, (0,)), counts, more, fewer))
                    taken = pa.array(rows[np.concatenate([r for _, r in found])])
                    cells = np.repeat([cell for cell, _ in found], [len(r) for _, r in found])
                    same = np.ones(len(taken), np.int32)
                    yield pa.record_batch(
                        [same * np.int32(at), cells.astype(np.int32), same * np.int32(role), batch[0].take(taken), batch[1].take(taken)],
                        schema,
                    )

    return deal


def _signature(counts: np.ndarray) -> np.ndarray:
    """64 bits of which one more or one fewer letter flips exactly one."""
    bits = np.zeros(len(counts), np.uint64)
    for letter in np.flatnonzero(counts.any(axis=0)).tolist():
        count, shared = counts[:, letter].astype(np.int64), 52 + letter % 12
        if letter < 26:
            bits |= (count > 0).astype(np.uint64) << np.uint64(2 * letter)
            bits |= (count > 1).astype(np.uint64) << np.uint64(2 * letter + 1)
            count = np.maximum(count - 2, 0)
        bits ^= (count & 1).astype(np.uint64) << np.uint64(shared)
    return bits


def _halves(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a word's beginning and end; one edit against a word of ``length`` letters leaves one as it is."""
    weights = np.resize(_WEIGHTS, max(1, length))
    head, wide = length // 2, words.astype(np.uint64)
    tail = length - head
    return wide[:, :head] @ weights[:head], wide[:, words.shape[1] - tail :] @ weights[:tail]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of words differs by exactly one letter replaced, or added to the first."""
    length = short.shape[1]
    differs = short != long[:, :length]
    if long.shape[1] == length:
        return np.count_nonzero(differs, axis=1) == 1
    before = np.logical_or.accumulate(differs, axis=1)
    return (~before | (short == long[:, 1:])).all(axis=1)


class _Cell:
    """The words held in one cell, indexed by a k-d tree of their own."""

    def __init__(self, words: np.ndarray, n: np.ndarray):
        self.words, self.n = words, n
        counts = letter_counts(words)
        self.tree, self.signature = build_tree(counts, _LEAF_WORDS), _signature(counts)

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all pairs of a given word and a held word one edit apart."""
        length = words.shape[1]
        counts = letter_counts(words)
        signature, (head, tail) = _signature(counts), _halves(words, length)
        own_head, own_tail = _halves(self.words, length)
        pairs = [(np.empty(0, np.intp),) * 2]
        for held, rows in visit(self.tree, counts, True, length == self.words.shape[1]):
            close = np.bitwise_count(signature[rows, None] ^ self.signature[held]) <= 2
            at, to = np.nonzero(close)
            at, to = rows[at], held[to]
            half = (head[at] == own_head[to]) | (tail[at] == own_tail[to])
            at, to = at[half], to[half]
            right = one_edit(words[at], self.words[to])
            pairs.append((at[right], to[right]))
        return tuple(np.concatenate(side) for side in zip(*pairs))


def _summary(words: np.ndarray, at: np.ndarray, near: np.ndarray, n: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
    """Per word with near words: their number, and the most frequent of them (first in order among equals)."""
    texts = np.ascontiguousarray(near).view(f"S{near.shape[1]}")[:, 0]
    order = np.lexsort((texts, -n))
    rank = np.empty(len(order), np.intp)
    rank[order] = np.arange(len(order))
    best = np.full(len(words), len(order))
    np.minimum.at(best, at, rank[to])
    found = np.flatnonzero(best < len(order))
    first = order[best[found]]
    return pa.record_batch(
        [
            pa.array([w.tobytes() for w in words[found]], pa.binary()),
            pa.array(np.bincount(at, minlength=len(words))[found].astype(np.int64)),
            pa.array(-n[first]),
            pa.array(texts[first].tolist(), pa.binary()),
        ],
        ["code", "n_near", "minus_n", "near"],
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, int], pa.Table]]:
    """Sorted rows by (length, cell, role); rows that look for others come in blocks of bounded size."""
    key, parts = None, []
    for batch in batches:
        keys = np.stack([np.asarray(batch[i]) for i in range(3)])
        cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            own = tuple(keys[:, start].tolist())
            if parts and (own != key or (own[2] != _HELD and sum(p.num_rows for p in parts) >= _BLOCK)):
                yield key, pa.Table.from_batches(parts)
                parts = []
            key = own
            parts.append(batch.slice(start, end - start))
    if parts:
        yield key, pa.Table.from_batches(parts)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cell, place = None, None
    for (length, number, role), rows in _blocks(batches):
        words = _matrix(rows["code"], length - (role == _LONGER))
        n = rows["n"].to_numpy()
        if role == _HELD:
            cell, place = _Cell(words, n), (length, number)
        elif place == (length, number):
            at, to = cell.near(words)
            yield _summary(words, at, cell.words, cell.n, to)
            if role == _LONGER:
                yield _summary(cell.words, to, words, n, at)


def near_words(words: DataFrame) -> DataFrame:
    """Adds to each word (``code``, ``n``) the number of words one edit away and the most frequent of them.

    Among equally frequent ones the first in code-point order counts. ``words`` must be distinct.
    """
    ship_package(words.sparkSession)
    trees, cells = fit_cells(words)
    dealt = words.mapInArrow(_deal(trees), "length int, cell int, role int, code binary, n bigint")
    placed = dealt.repartition(max(1, cells), "length", "cell").sortWithinPartitions("length", "cell", "role")
    found = placed.mapInArrow(_search, "code binary, n_near bigint, minus_n bigint, near binary")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct("minus_n", "near")))
    every = words.select("code", "n").unionByName(found, allowMissingColumns=True)
    return every.groupBy("code").agg(
        F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best")
    ).select("code", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(code, root): where the chain of forms (``code``, ``form``) that begins at each word ends.

    Chains have at most ``steps`` links; every round doubles how far each word sees.
    """
    roots = forms.select("code", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        ahead = roots.select(F.col("code").alias("root"), F.col("root").alias("next"))
        roots = materialize(
            roots.join(ahead, "root", "left").select("code", F.coalesce("next", "root").alias("root")), "form-roots"
        )
    return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Word, n, n_near, form, form_n and root of every word (``code``, ``n``).

    A word's ``form`` is its most frequent near word, if that occurs ``ratio`` times as often or
    more; ``root`` is the last word on the way from form to form, or the word itself. An empty
    table gives no rows.
    """
    near = materialize(near_words(materialize(words, "words")), "near-words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = near.where(is_form).select("code", F.col("near").alias("form"))
    # Each link multiplies the count by the ratio, which bounds the length of a chain.
    most = near.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(forms, 1 + int(math.log(most, ratio)))
    text = lambda c: F.decode(c, "ISO-8859-1")
    return near.join(roots, "code", "left").select(
        text("code").alias("word"),
        text(F.when(is_form, F.col("near"))).alias("form"),
        text(F.coalesce("root", "code")).alias("root"),
        "n",
        "n_near",
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
