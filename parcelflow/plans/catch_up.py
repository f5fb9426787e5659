"""Catch up after an outage: load each source once, from its newest snapshot file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.plans import dataset_load as dl
from parcelflow.plans import metadata_load as ml
from parcelflow.plans.load_report import served_rows
from parcelflow.plans.store import ServedStore
from parcelflow.sources.sqlite import SqliteMetadataTables

OUTCOME_DDL = "source string, outcome string, entity_rows bigint, old_entity_rows bigint"


def catch_up(store: ServedStore, latest: DataFrame, folder: str, spec_dataset: DataFrame) -> DataFrame:
    """Load every source of ``latest`` from ``<folder>/<source>.sqlite3`` and report what was published.

    ``latest`` has one row per source with its newest event, as ``latest_arrival_per_source`` finds
    it. All dataset files are read by one load. A source whose geometry is refused has failed; one
    without rows counts as loaded.
    """
    actions = {r.source: r.action for r in latest.select("source", "action").collect()}
    datasets = sorted(source for source, action in actions.items() if action == "dataset")
    dl.ensure_dataset_tables(store)
    result = dl.DatasetLoadResult()
    if datasets:
        result = dl.load_sqlite_snapshots(store, [f"{folder}/{source}.sqlite3" for source in datasets], spec_dataset)
    if "metadata" in actions.values():
        ml.load_metadata_snapshot(store, SqliteMetadataTables(store.spark, f"{folder}/{ml.METADATA_SOURCE}.sqlite3"))
    counts = served_rows(store, result.loaded, metadata=False)
    outcomes = [
        (source, "failed" if source in result.failed else "loaded",
         *(counts.get((source, table), (0, 0))[0] for table in ("entity", "old_entity")))
        for source in actions
    ]
    return latest.join(store.spark.createDataFrame(outcomes, OUTCOME_DDL), "source").select(
        "source", "action", "event_id", "event_time", "outcome", "entity_rows", "old_entity_rows"
    )
