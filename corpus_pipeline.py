"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the
other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import decontamination, jobs, near_duplicates, quality_classifier, quality_rules
from parcelflow.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the bound for good ones."""
    model = quality_classifier.train(docs, jobs.read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_quality(docs, model, name="_quality_score")
    return scored.where(F.col("_quality_score") >= jobs.GOOD_SCORE).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rule or a rule with a guaranteed cutoff rejects."""
    whole = docs.select("doc_id", "lang", "text", F.struct(*docs.columns).alias("_document"))
    judged = quality_rules.judge_documents(whole, jobs.read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Every row is judged by its own text, also without a doc_id or with one that other rows share.
    Rows that are equal in both are one document.
    """
    row = F.xxhash64("doc_id", "text")
    judged = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    extra = materialize(judged.where(~F.col("kept")).select(F.col("doc_id").alias("_row")), "near-duplicates")
    return docs.join(extra, row == F.col("_row"), "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item.

    Every row is judged by its own text, also without a doc_id or with one that other rows share.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    found = decontamination.find_windows(
        docs.select(row.alias("row"), "text"), jobs.read_table(spark, sf_dir, "benchmark"), key="row"
    )
    leaks = materialize(found.where(F.size("spans") > 0).select("row.doc_id", "row.digest"), "benchmark-leaks")
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["digest"])
    return docs.join(leaks, same, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all token pieces in training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written before the next."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
