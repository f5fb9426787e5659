"""Runnable fact-sync and arrival-routing jobs: each takes ``(spark, folder)`` of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import catalogue, facts, routing
from parcelflow.plans.store import ServedStore
from parcelflow.session import materialize
from parcelflow.sources.tables import Tables

UPSERT_CUTOFF = dt.datetime(2026, 4, 15)

FACT_DDL = ", ".join(f"{c} {t.upper()}" for c, t in facts.FACT_COLUMNS) + ", bucket STRING"
# Partitions of the served fact table. A table keeps the number that it was created with.
FACT_BUCKETS = 16

ROUTE_ARRIVALS_SQL = routing.ROUTE_ARRIVALS_SQL
LATEST_ARRIVAL_PER_SOURCE_SQL = routing.LATEST_ARRIVAL_PER_SOURCE_SQL


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(facts.distinct_pages(Tables(spark, folder).fact_page), "fact-pages")


def synced_pages(tables: Tables) -> DataFrame:
    """Pages of datasets whose facts are synced (served catalogue rows with a collection).

    Written once (bodies parsed to VARIANT), since chain building reads them several times.
    """
    served = facts.synced_datasets(catalogue.dataset_catalogue(tables.spec_dataset, tables.dataset_theme))
    return materialize(facts.distinct_pages(tables.fact_page.join(served, "dataset", "left_semi")), "fact-pages")


def synced_chains(tables: Tables) -> DataFrame:
    """Chain rows of the synced pages, written once for the check and the upsert."""
    return materialize(facts.chain_pages(synced_pages(tables)), "fact-chains")


def fact_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_page_chains(_pages(spark, folder))


def fact_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_page_rows(_pages(spark, folder))


def falsy_to_null_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.falsy_to_null_facts(_pages(spark, folder))


def served_facts(store: ServedStore) -> DataFrame:
    """The served fact table, created empty on first use."""
    store.ensure_table("fact", FACT_DDL, "bucket")
    return store.read("fact").select(*facts.FACT_NAMES)


def merge_facts(store: ServedStore, objects: DataFrame) -> DataFrame:
    """Upsert fact objects into the served fact table and return it.

    The table is partitioned by a hash of ``fact``. Only partitions that hold one of the objects'
    facts are written anew, and only if every object could be applied, which is observed on the
    pass that folds the objects into one row per fact.
    """
    served_facts(store)
    watched, observed = facts.observe_applicability(objects)
    bucket = F.pmod(F.xxhash64("fact"), F.lit(FACT_BUCKETS)).cast("string")
    latest = materialize(facts.latest_supplied(watched).withColumn("bucket", bucket), "latest-facts")
    facts.raise_if_inapplicable(observed)
    touched = [r.bucket for r in latest.select("bucket").distinct().collect()]
    current = store.read("fact").where(F.col("bucket").isin(touched)).select(*facts.FACT_NAMES)
    store.replace_partitions("fact", facts.apply_latest(current, latest).withColumn("bucket", bucket), column="bucket")
    return served_facts(store)


def sync_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the served fact table from every synced page, in fetch order."""
    objects = facts.fact_objects(synced_chains(Tables(spark, folder)))
    return merge_facts(ServedStore(spark), objects)


def upsert_facts(spark: SparkSession, folder: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Sync chains whose head was fetched before ``cutoff``, then upsert the later chains."""
    objects = facts.fact_objects(synced_chains(Tables(spark, folder)))
    # Fetch times are wall-clock (timestamp_ntz); compare without any session time zone.
    bound = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    earlier = objects.where(F.col("head_fetched_at") < bound)
    later = objects.where(~(F.col("head_fetched_at") < bound))
    store = ServedStore(spark)
    merge_facts(store, earlier)
    return merge_facts(store, later)


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and updates that each fetched chain made in the served fact table."""
    chained = synced_chains(Tables(spark, folder))
    objects = facts.fact_objects(chained)
    facts.check_applicable(objects)
    return facts.fact_changes(chained, objects)


def fact_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    chained = synced_chains(Tables(spark, folder))
    return facts.fact_load_counts(chained, facts.fact_objects(chained))


def route_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return routing.route_arrivals(t.snapshot_arrival, t.spec_dataset)


def latest_arrival_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return routing.latest_arrival_per_source(route_arrivals(spark, folder))


def sync_facts_from_api(store: ServedStore, tables: Tables, url_template: str) -> DataFrame:
    """Fetch every synced dataset's fact pages from the API and upsert them into ``fact``.

    Datasets come from the served catalogue grouped by collection; each dataset's chain is
    fetched by one task, pages are written once, then ordered and upserted onto the served
    fact table (created empty on first use).
    """
    from parcelflow.sources.fact_api import read_fact_pages

    served = catalogue.datasets_by_collection(
        catalogue.dataset_catalogue(tables.spec_dataset, tables.dataset_theme)
    )
    datasets = sorted({d for r in served.select("datasets").collect() for d in r.datasets})
    if not datasets:
        return served_facts(store)
    pages = materialize(facts.distinct_pages(read_fact_pages(store.spark, datasets, url_template)), "api-pages")
    objects = facts.fact_objects(materialize(facts.chain_pages(pages), "api-chains"))
    return merge_facts(store, objects)
