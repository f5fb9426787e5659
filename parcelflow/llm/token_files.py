"""Flat token files that training jobs map into memory.

A folder holds, for every part, ``part-N.ids`` (the ids of its documents, one after another, as
flat unsigned integers), ``part-N.offsets`` (64-bit offsets of its documents, and its end) and
``part-N.keys`` (their 64-bit keys). Parts follow each other in ascending key order; where a
part begins in the whole corpus is the sum of the parts before it.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.tokenizing import read_definition, worker_encoder
from parcelflow.sources.shipping import ship_package

# Stands for a missing key.
NO_KEY = -(2**63)
_BATCH_BYTES = 8 << 20


def mapped_folder(path: str) -> str:
    """Plain path of a folder on a mounted, shared file system; memory maps need one."""
    plain = path.removeprefix("file://").removeprefix("file:") if path.startswith("file:") else path
    if "://" in plain:
        raise ValueError(f"token files are mapped into memory and need a mounted folder, not {path}")
    return plain


def _write(path: str, data) -> None:
    """Write under a name of its own first, so that a lost or repeated task leaves no partial file."""
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as f:
        for block in data:
            f.write(block)
    os.replace(own, path)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    parts: int | None = None,
) -> None:
    """Encode whole texts, end each with ``end_id``, and write them in ascending order of the integer key.

    Null texts are empty, null keys come first, repeated rows are written as often as they
    occur. Ids take 16 bits if the vocabulary allows it, else 32. An empty table gives parts
    without documents. A task that runs twice writes the same files.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = mapped_folder(path)
    os.makedirs(folder, exist_ok=True)
    definition = read_definition(tokenizer_path)
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_buffer(definition).get_vocab_size(), end_id + 1)
    dtype = "<u2" if size <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype).tobytes()
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, dtype)
        part = TaskContext.get().partitionId()
        offsets, keys = array("q", [0]), array("q")

        def encoded() -> Iterator[bytes]:
            for batch in batches:
                for k, encoded_text in zip(batch[0], encoder.encode(t.as_py() for t in batch[1])):
                    ids = encoded_text + end
                    keys.append(NO_KEY if k.as_py() is None else k.as_py())
                    offsets.append(offsets[-1] + len(ids) // encoder.dtype.itemsize)
                    yield ids

        name = f"{folder}/part-{part:06d}"
        _write(f"{name}.ids", encoded())
        _write(f"{name}.offsets", [offsets])
        _write(f"{name}.keys", [keys])
        yield pa.record_batch(
            [pa.array([part]), pa.array([len(keys)]), pa.array([offsets[-1]]), pa.array([dtype])],
            ["part", "n_documents", "n_tokens", "dtype"],
        )

    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col(key).cast("bigint").alias(key), text)
        .repartitionByRange(parts, F.col(key).asc_nulls_first())
        .sortWithinPartitions(F.col(key).asc_nulls_first(), F.xxhash64(text))
    )
    manifest = ordered.mapInArrow(write, "part bigint, n_documents bigint, n_tokens bigint, dtype string")
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a folder: key, start (all ids before it), n_tokens, and ids as 32-bit integers."""
    ship_package(spark)
    folder = mapped_folder(path)
    manifest = spark.read.parquet(f"{path}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist() if r["n_documents"]):
            name = f"{folder}/part-{row['part']:06d}"
            ids = np.memmap(f"{name}.ids", dtype=row["dtype"], mode="r")
            offsets = np.memmap(f"{name}.offsets", dtype="<i8", mode="r")
            keys = np.memmap(f"{name}.keys", dtype="<i8", mode="r")
            at = 0
            while at < len(keys):
                # As many documents as fit in a batch, and one at least.
                to = int(np.searchsorted(offsets, offsets[at] + _BATCH_BYTES // 4, side="right")) - 1
                to = min(max(to, at + 1), len(keys))
                own = keys[at:to]
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1 : to + 1])]
                yield pa.record_batch(
                    [
                        pa.array(own, mask=np.asarray(own == NO_KEY)),
                        pa.array(offsets[at:to] + row["base"]),
                        pa.array(np.diff(offsets[at : to + 1])),
                        pa.array(texts, pa.binary()),
                    ],
                    [key, "start", "n_tokens", "ids"],
                )
                at = to

    files = based.repartition(max(1, manifest.count()), "part").select("part", "base", "n_documents", "dtype")
    return files.mapInArrow(read, f"`{key}` bigint, start bigint, n_tokens bigint, ids binary")
