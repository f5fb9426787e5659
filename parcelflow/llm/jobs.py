"""The corpus operations applied to a folder of tables, one function per result.

Each takes the session and the folder and returns one row per document, page or conversation.
Tokenizer definitions are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import (
    decontamination,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    url_filter,
    warc,
    whitening,
)
from parcelflow.session import fresh_path, materialize

URL_RULES = (
    url_filter.UrlRule("allow", "org"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)
# Documents from this score on count as good.
GOOD_SCORE = 0.7
TOKEN_LIMIT = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence references and notices in every document."""
    return license_scan.license_summary(license_scan.scan_licenses(read_table(spark, folder, "documents")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 1024 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Encode, cut and pack documents; ids are given by their CRC-32."""
    pieces = materialize(
        packing.encode_pieces(documents, tokenizer("byte_bpe_50k.json"), end_id=2), "token-pieces"
    )
    listed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(listed, ["doc_id", "piece", "ids_crc32"])


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files and list what the files hold."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=1
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark windows that stand in documents."""
    found = decontamination.find_windows(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = decontamination.covered_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(
        read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer("byte_bpe_50k.json")
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = quality_classifier.fold(F.col("doc_id")) == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = quality_classifier.score_quality(documents, quality_classifier.train(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document, and which document of it is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of rules with guaranteed cutoffs."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.judge_documents(documents, read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and list the records that the archives hold."""
    path = fresh_path(spark, "page-archives")
    warc.write_archives(read_table(spark, folder, "pages").withColumnRenamed("page_id", "id"), path)
    return warc.read_records(spark, path).select(
        F.col("id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its eight leading components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=8)
