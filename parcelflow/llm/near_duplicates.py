"""Near-duplicate groups by a multi-index join of b-bit MinHash signatures.

A signature has CHUNKS * WIDTH values of 16 bits. If two signatures differ in fewer than
CHUNKS * (ERRORS + 1) values, then by the pigeonhole principle some chunk differs in at most
ERRORS values, so indexing every chunk under all ways to leave ERRORS values out finds every
such pair. At a similarity of 0.75 a pair is missed with a probability of 8e-7. Candidates are
confirmed on their full shingle sets.

Groups may be very large, so no bucket is expanded into its pairs. Documents with equal sets
are one node. Nodes are first compared with the outermost members of their buckets; afterwards
only nodes whose buckets still hold different groups are compared with the other groups there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.memos import worker_memo
from parcelflow.session import materialize
from parcelflow.sources.shipping import ship_package

SHINGLE = 5
SIMILARITY = 75  # per cent
CHUNKS, WIDTH, ERRORS = 14, 5, 1
# Sketches of one bit for each of 64 * SKETCH_WORDS further hashes. At the similarity bound an
# eighth of the bits differ, 256; more than 330 do so once in a million pairs.
SKETCH_WORDS = 32
SKETCH_DISTANCE = 330

_RANDOM = np.random.default_rng(20_240_229)
_PLACES = _RANDOM.integers(0, 2**63, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES = _RANDOM.integers(0, 2**63, CHUNKS * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_HASHES = _RANDOM.integers(0, 2**63, 64 * SKETCH_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEPT = np.array(list(combinations(range(WIDTH), WIDTH - ERRORS)))
_KEY_SALTS = _RANDOM.integers(0, 2**63, (CHUNKS, len(_KEPT)), dtype=np.uint64)
_MAX_WORDS = 200_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sorted distinct 64-bit hashes of a text's word shingles."""

    def __init__(self):
        from xxhash import xxh3_64_intdigest

        class Memo(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = value = xxh3_64_intdigest(word)
                return value

        self.words = Memo()

    def shingles(self, text: str | None) -> np.ndarray:
        """Words are lower-cased (A-Z) runs without ASCII white space; fewer than five make one shingle."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(self.words) > _MAX_WORDS:
            self.words.clear()
        w = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        if not len(w):
            return w
        size = min(SHINGLE, len(w))
        runs = len(w) - size + 1
        total = np.repeat(_PLACES[SHINGLE:] * np.uint64(size), runs)
        for k in range(size):
            total += w[k : k + runs] * _PLACES[k]
        return np.unique(_mix(total))


def signature(shingles: np.ndarray, hashes: np.ndarray = _HASHES) -> np.ndarray:
    """MinHash values of a non-empty shingle set, before they are cut to their low bits."""
    least = np.full(len(hashes), np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 256):
        np.minimum(least, (shingles[at : at + 256, None] * hashes).min(axis=0), out=least)
    return _mix(least)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """All chunk keys of each row of signatures."""
    low = (signatures & np.uint64(0xFFFF)).reshape(-1, CHUNKS, WIDTH)[:, :, _KEPT]
    packed = np.zeros(low.shape[:3], np.uint64)
    for k in range(low.shape[3]):
        packed = packed * np.uint64(1 << 16) + low[..., k]
    return _mix(packed ^ _KEY_SALTS).reshape(len(signatures), -1).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of many MinHash values, packed into 64-bit integers."""
    bits = (signature(shingles, _SKETCH_HASHES) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits).view(np.int64)


def _signed(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest of the shingle set, keys); no digest without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        shingler = worker_memo("shingles", Shingler)
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                counts, digests = [], []
                signatures = np.zeros((len(part), len(_HASHES)), np.uint64)
                for row, t in enumerate(part[1]):
                    own = shingler.shingles(t.as_py())
                    counts.append(len(own))
                    digests.append(xxh3_128_digest(own.tobytes()) if len(own) else None)
                    if len(own):
                        signatures[row] = signature(own)
                keys = index_keys(signatures)
                ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                yield pa.record_batch(
                    [
                        part[0], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    ],
                    ["doc_id", "n_shingles", "digest", "keys"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"
    )


_SKETCH = [f"s{k}" for k in range(SKETCH_WORDS)]


def _shingle_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles, sketch words) of the documents that are compared; shingles are 64-bit hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = worker_memo("shingles", Shingler)
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                sets = [shingler.shingles(t.as_py()) for t in part[1]]
                words = np.stack([sketch(x) for x in sets], axis=1)
                hashes = pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))
                yield pa.record_batch(
                    [part[0], hashes, *map(pa.array, words)],
                    ["node", "shingles", *_SKETCH],
                )

    own = documents.select(F.col("doc_id").cast("bigint").alias("node"), "text").join(nodes, "node", "left_semi")
    return own.mapInArrow(pack, ", ".join(["node bigint, shingles array<bigint>", *(f"{w} bigint" for w in _SKETCH)]))


def confirm(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``similarity`` per cent in common."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_x"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_y"))
    common = F.size(F.array_intersect("_x", "_y"))
    linked = 100 * common >= similarity * (F.size("_x") + F.size("_y") - common)
    return pairs.join(first, "a").join(second, "b").where(linked).select("a", "b")


def _follow(hooks: DataFrame) -> DataFrame:
    """(a, up) with every link followed to its end; each round doubles how far a node sees."""
    while True:
        onward = hooks.select(F.col("a").alias("up"), F.col("up").alias("_next"))
        hooks = materialize(hooks.join(onward, "up").select("a", F.col("_next").alias("up"), (F.col("up") != F.col("_next")).alias("_moved")), "hooks")
        if hooks.where("_moved").isEmpty():
            return hooks.drop("_moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of undirected edges (a, b); a component is named by its smallest node.

    Every round hooks each node to its smallest neighbour, follows these hooks to their ends and
    contracts the edges to them. At least half of the nodes that still have edges go in each
    round, and a chain of any length in about as many steps as its length has binary digits.
    """
    live = materialize(edges.where(F.col("a") != F.col("b")).distinct(), "edges")
    labels = None
    while True:
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = _follow(materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "hooks"))
        if labels is None:
            labels = hooked.select(F.col("a").alias("node"), F.col("up").alias("component"))
        else:
            onward = hooked.withColumnRenamed("a", "component")
            labels = materialize(
                labels.join(onward, "component", "left").select("node", F.coalesce("up", "component").alias("component")),
                "labels",
            )
        a, b = hooked.withColumnRenamed("up", "_a"), hooked.select(F.col("a").alias("b"), F.col("up").alias("_b"))
        moved = live.join(a, "a").join(b, "b").where(F.col("_a") != F.col("_b"))
        live = materialize(moved.select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "edges")
        if live.isEmpty():
            return labels


def _first_pairs(buckets: DataFrame) -> DataFrame:
    """Each node with the smallest and the largest node that it shares a bucket with."""
    outer = buckets.groupBy("node").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    pairs = outer.select(F.col("node"), F.explode(F.array("low", "high")).alias("other")).where("node != other")
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _open_pairs(buckets: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different groups within a bucket whose sketches allow a link.

    All members of a bucket's first group are compared with members of the others only, so a
    large group that is already joined adds no pairs of its own. A pair that shares several
    buckets is taken from the first of them.
    """
    named = buckets.join(components, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = named.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("_last"))
    members = materialize(named.join(mixed.where("first != _last").drop("_last"), "key"), "open-buckets")
    # A node is in CHUNKS * WIDTH buckets at most.
    known = members.groupBy("node").agg(F.collect_set("key").alias("keys")).join(sets.select("node", *_SKETCH), "node")
    members = members.join(known, "node")
    left, right = members.alias("l"), members.where("component != first").alias("r")
    different = (F.col("l.component") != F.col("r.component")) & (
        (F.col("l.component") == F.col("l.first")) | (F.col("l.node") < F.col("r.node"))
    )
    distance = sum((F.bit_count(F.col(f"l.{w}").bitwiseXOR(F.col(f"r.{w}"))) for w in _SKETCH), F.lit(0))
    first_shared = F.array_min(F.array_intersect("l.keys", "r.keys")) == F.col("l.key")
    same = F.col("l.key") == F.col("r.key")
    pairs = left.join(right, same & different & (distance <= SKETCH_DISTANCE) & first_shared)
    return pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept, from doc_id (integer) and text.

    component_id is the smallest doc_id that links lead to, itself included; that document is
    kept. Documents without words are linked with nothing. Repeated rows have equal results.
    A row without doc_id is linked only with equal shingle sets, names no group, and is kept
    if no row with a doc_id stands for it. Other columns are not read.
    """
    ship_package(documents.sparkSession)
    signed = materialize(_signed(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")), "signatures")
    # One node stands for all documents with the same shingle set.
    classes = materialize(
        signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("node")), "classes"
    )
    heads = signed.withColumnRenamed("doc_id", "node").join(classes, ["digest", "node"], "left_semi")
    indexed = heads.select("node", F.explode("keys").alias("key"))
    shared = indexed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    buckets = materialize(indexed.join(shared, "key"), "buckets")

    sets = materialize(_shingle_sets(documents, buckets.select("node").distinct()), "shingle-sets")
    edges = materialize(confirm(_first_pairs(buckets), sets), "links")
    components = materialize(connected_components(edges), "components")
    more = materialize(confirm(_open_pairs(buckets, components, sets), sets), "links")
    if not more.isEmpty():
        components = connected_components(edges.unionByName(more))
    groups = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("_group"))
    found = signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("_group", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")
    )
