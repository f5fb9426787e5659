"""Quality classifier by compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled text. Text that
compresses better with the good dictionary looks like good text; the normalised difference
of the two compressed sizes is turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.sources.shipping import ship_package

# Texts are compressed in blocks, so a long text is judged by the dictionaries to its end
# and not by what its own beginning has taught the compressor.
BLOCK_BYTES = 512
PIECE_BYTES = 256


@dataclass(frozen=True)
class CompressionClassifier:
    """Trained dictionaries and the logistic curve (slope, offset) over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def compressors(self):
        import zstandard

        made = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            made.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )
        return made

    def score(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -50, 50)))


def size_difference(text: str | None, compressors) -> float:
    """(bad - good) / (bad + good) over the compressed sizes of the whole text; 0 for an empty one."""
    good, bad = compressors
    data = (text or "").encode("utf-8", "surrogatepass")
    with_good = with_bad = 0
    for i in range(0, len(data), BLOCK_BYTES):
        block = data[i : i + BLOCK_BYTES]
        with_good += len(good.compress(block))
        with_bad += len(bad.compress(block))
    return (with_bad - with_good) / (with_bad + with_good) if data else 0.0


def _pieces(texts: list[str], rng: np.random.Generator) -> list[bytes]:
    out = []
    for t in texts:
        data = t.encode("utf-8", "surrogatepass")
        at = int(rng.integers(0, max(1, len(data) - PIECE_BYTES + 1)))
        out.append(data[at : at + PIECE_BYTES])
    return [p for p in out if p]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and offset by Newton steps; a small ridge keeps separable samples finite."""
    if len(x) == 0 or not np.any(x):
        return 1.0, 0.0
    scale = float(np.std(x)) or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (y - p)) - 1e-2 * w
        hessian = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2)
        w = w + np.linalg.solve(hessian, gradient)
    return float(w[0] / scale), float(w[1])


def _sample(
    documents: DataFrame, labels: DataFrame, key: str, per_class: int, seed: int
) -> tuple[dict[int, list[str]], dict[int, float]]:
    """One window of text from at most ``per_class`` documents of each label, and how many labels each stands for."""
    order = F.xxhash64(F.col(key), F.lit(seed))
    usable = labels.select(key, F.col("quality").cast("int").alias("quality"))
    usable = usable.where(F.col(key).isNotNull() & F.col("quality").isin(0, 1))
    counts = dict(usable.distinct().groupBy("quality").count().collect())
    picked = [usable.where(F.col("quality") == q).distinct().orderBy(order, key).limit(per_class) for q in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # 2 * per_class keys at most
    size = 4 * BLOCK_BYTES
    at = F.pmod(order, F.greatest(F.char_length("text") - size, F.lit(1))).cast("int") + 1
    windows = documents.where(F.length("text") > 0).select(key, F.substr("text", at, F.lit(size)).alias("_window"))
    rows = windows.join(chosen, key).groupBy(key, "quality").agg(F.min("_window").alias("_window")).collect()
    rows.sort(key=lambda r: (str(r[key]), r["_window"]))
    windows_of = {q: [r["_window"] for r in rows if r["quality"] == q] for q in (0, 1)}
    return windows_of, {q: max(1.0, counts.get(q, 0) / per_class) for q in (0, 1)}


def train(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    per_class: int = 4000,
    dictionary_bytes: int = 64 << 10,
    seed: int = 7,
) -> CompressionClassifier:
    """Fit on documents with a label ``quality`` (1 good, 0 bad), at most ``per_class`` of each.

    The documents are those whose keys have the smallest hashes, so the sample is the same
    however the tables are stored. One window of each text reaches the driver. Half of the
    sample makes the dictionaries, half the curve. The curve weights each class by its number of
    labels, so a score means the same whether or not the sample is smaller than the table. Rows
    without key, label or text are not used. With too little text of a class, raw samples stand in for its trained dictionary.
    """
    import zstandard

    sample, stands_for = _sample(documents, labels, key, per_class, seed)
    rng = np.random.default_rng(seed)
    dictionaries = []
    for q in (1, 0):
        pieces = _pieces(sample[q][::2], rng)
        try:
            dictionaries.append(zstandard.train_dictionary(dictionary_bytes, pieces).as_bytes())
        except zstandard.ZstdError:
            dictionaries.append(b"".join(pieces)[-dictionary_bytes:])
    held = [(t, q) for q in (0, 1) for t in sample[q][1::2]]
    compressors = CompressionClassifier(*dictionaries, slope=1.0, offset=0.0).compressors()
    x = np.array([size_difference(t, compressors) for t, _ in held])
    y = np.array([q for _, q in held], dtype=float)
    weight = np.array([stands_for[q] for _, q in held], dtype=float)
    return CompressionClassifier(*dictionaries, *_logistic(x, y, weight / weight.mean() if held else weight))


def score_quality(
    documents: DataFrame, model: CompressionClassifier, text: str = "text", name: str = "score"
) -> DataFrame:
    """Add a score in 0 to 1 (higher: more likely good) for every whole text.

    Only the text counts. Null and empty texts get the score of no difference. An existing
    column of that ``name`` is replaced.
    """
    ship_package(documents.sparkSession)
    keep = [c for c in documents.columns if c != name]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = shared.value.compressors()
        for texts in batches:
            differences = np.array([size_difference(t, compressors) for t in texts], dtype=float)
            yield pd.Series(shared.value.score(differences))

    return documents.select(*keep, scored(F.col(text)).alias(name))


def fold(key: Column) -> Column:
    """Remainder by 4 of the CRC-32 of a key's text; null keys count as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4
