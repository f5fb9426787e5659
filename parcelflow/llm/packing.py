"""Best-fit packing of token pieces into sequences of a fixed capacity.

Pieces of one length are interchangeable, so best fit is decided on counts: how many pieces have
each length, and how many sequences have each gap. The capacity bounds the number of lengths,
whatever the size of the corpus, and one loop goes through them from long to short: all pieces of
a length go to the smallest gaps that hold them, the gaps shrink, and the next length follows.
Spark counts the lengths, ranks the pieces of each length, and places every piece by its rank.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.tokenizing import read_definition, worker_encoder
from parcelflow.session import materialize
from parcelflow.sources.shipping import ship_package

CAPACITY = 1024
# Least number of parts into which the pieces of one length are split for ranking.
PARTS = 256


def encode_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Token ids of whole texts, each ended by ``end_id``, in pieces of at most ``capacity``.

    Returns key, piece (from 0), start (the document's ids before it), length, and ids as
    little-endian unsigned 32-bit integers. Only longer documents are cut; their first piece
    takes what the full ones leave. A null text is empty and gives one piece with the end id.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, "<u4")
        names = ["_row", "piece", "start", "length", "ids"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows: list[list] = [[] for _ in names]
                for k, encoded_text in enumerate(encoder.encode(t.as_py() for t in part[1])):
                    ids = encoded_text + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        for column, value in zip(rows, (k, piece, a, b - a, ids[4 * a : 4 * b])):
                            column.append(value)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(values, kind) for values, kind in zip(rows, types)]
                yield pa.record_batch([part[0].take(arrays[0]), *arrays[1:]], [key, *names[1:]])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        encode, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary"
    )


def place_runs(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit supersteps over runs: (length, first rank, pieces, first sequence, offset) of each match.

    Pieces with ranks from the first on go, one each, into consecutive sequences at the offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    matches, opened = [], 0

    def match(length: int, rank: int, n: int, sequence: int, gap: int) -> None:
        matches.append((length, rank, n, sequence, capacity - gap))
        if gap > length:
            gaps[gap - length].append((sequence, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        gap = length
        while left and gap < capacity:
            if not gaps[gap]:
                gap += 1
                continue
            sequence, n = gaps[gap].pop()
            taken = min(n, left)
            if taken < n:
                gaps[gap].append((sequence + taken, n - taken))
            match(length, rank, taken, sequence, gap)
            rank, left = rank + taken, left - taken
            if gap >= 2 * length:
                gap -= length
        # No gap holds the rest: new sequences take as many of them as fit, layer by layer.
        full, rest = divmod(left, capacity // length)
        for n, layers in ((full, capacity // length), (1, rest)):
            if not n or not layers:
                continue
            for layer in range(layers):
                matches.append((length, rank, n, opened, layer * length))
                rank += n
            if capacity > layers * length:
                gaps[capacity - layers * length].append((opened, n))
            opened += n
    return matches


def pack(pieces: DataFrame, order: Sequence[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled from 0 without gaps between pieces. ``order`` names columns that tell
    the pieces apart; equal rows are interchangeable. All columns pass through, except that
    existing ones with the added names are replaced. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Larger corpora are run with more shuffle partitions, and get as many parts.
    parts = max(PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.select(*keep, F.pmod(F.xxhash64(*order), F.lit(parts)).alias("_part"))
    counts = materialize(pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in totals):
        raise ValueError(f"piece lengths must lie in 1 to {capacity}")
    places = spark.createDataFrame(
        place_runs(totals, capacity), "_length bigint, _first bigint, _count bigint, _sequence bigint, offset bigint"
    )
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    ranked = (
        pieces.withColumn("_local", local)
        .join(before, ["length", "_part"])
        .withColumn("_rank", F.col("_before") + F.col("_local"))
    )
    rank, first = F.col("_rank"), F.col("_first")
    # The runs depend on the capacity alone, not on the number of pieces.
    placed = ranked.join(
        F.broadcast(places), (F.col("length") == F.col("_length")) & (rank >= first) & (rank < first + F.col("_count"))
    )
    return placed.select(*keep, (F.col("_sequence") + rank - first).alias("sequence_id"), "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id, its number of tokens, and the ids of its pieces in place."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_pieces")
    )
    joined = F.aggregate("_pieces.ids", F.lit(b""), lambda a, b: F.concat(a, b))
    return grouped.select("sequence_id", "n_tokens", joined.alias("ids"))
