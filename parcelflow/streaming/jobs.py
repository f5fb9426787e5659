"""Runnable streaming jobs: each takes ``(spark, folder)`` of raw tables and streams one table.

Checkpoints, sinks and served tables go to fresh folders below the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.plans.store import ServedStore
from parcelflow.session import fresh_path
from parcelflow.sources.tables import Tables
from parcelflow.streaming import ingest


def route_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    work = fresh_path(spark, "route-arrivals-stream")
    return ingest.route_arrivals_stream(
        spark, t.path("snapshot_arrival"), t.spec_dataset, f"{work}/routed", f"{work}/checkpoint"
    )


def ingest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    work = fresh_path(spark, "ingest-arrivals")
    job = ingest.ArrivalIngest(spark, t, ServedStore(spark), f"{work}/status")
    return job.run(t.path("snapshot_arrival"), f"{work}/checkpoint")


def dataset_freshness_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    work = fresh_path(spark, "freshness-stream")
    job = ingest.FreshnessStream(spark, t, ServedStore(spark))
    return job.run(t.path("collection_log"), f"{work}/checkpoint")


def sync_facts_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    work = fresh_path(spark, "fact-stream")
    job = ingest.FactPageStream(spark, t, ServedStore(spark), f"{work}/held")
    return job.run(t.path("fact_page"), f"{work}/checkpoint")
