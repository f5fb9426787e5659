"""Token counts with a cache keyed on content and tokenizer digests.

A text is encoded only if neither this run nor an earlier one has counted the same content
with the same tokenizer. The cache is a Parquet folder that every run appends to; rows are
never changed, so a run that fails or is repeated at worst adds equal rows again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.tokenizing import read_definition, worker_encoder
from parcelflow.session import fresh_path
from parcelflow.sources.shipping import ship_package

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def content_digest(text: Column) -> Column:
    """Digest of the normalised content: null becomes the empty text, nothing else changes counts."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def open_cache(spark, path: str) -> DataFrame:
    """The stored counts below ``path``; a folder that no run has written yet is an empty cache."""
    spark.createDataFrame([], CACHE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text to every row, in any order.

    Other columns pass through, except that existing columns with those two names are
    replaced. Without ``cache_path`` the cache lasts for this run. Repeated rows and equal
    texts are encoded once and all get the count; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    cache_path = cache_path or fresh_path(spark, "token-counts")
    definition = read_definition(tokenizer_path)
    version = hashlib.sha256(definition).hexdigest()
    shared = spark.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, "<u4")
        for batch in batches:
            counts = [len(ids) // encoder.dtype.itemsize for ids in encoder.encode(t.as_py() for t in batch["_text"])]
            yield pa.record_batch([batch["digest"], pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    def known() -> DataFrame:
        stored = open_cache(spark, cache_path).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    body = F.coalesce(F.col(text), F.lit(""))
    # One text per digest leaves each map task, so a text that a third of the rows share is
    # no hot group; what the cache holds goes before the texts are encoded.
    distinct = documents.select(content_digest(F.col(text)).alias("digest"), body.alias("_text"))
    misses = distinct.groupBy("digest").agg(F.first("_text").alias("_text")).join(known(), "digest", "left_anti")
    fresh = misses.mapInArrow(count, "digest binary, n_tokens bigint")
    fresh.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    keep = [c for c in documents.columns if c not in ("n_bytes", "n_tokens")]
    sized = documents.select(
        *keep, F.octet_length(body).cast("bigint").alias("n_bytes"), content_digest(F.col(text)).alias("_digest")
    )
    counts = known().withColumnRenamed("digest", "_digest")
    return sized.join(counts, "_digest", "left").select(*keep, "n_bytes", "n_tokens")
