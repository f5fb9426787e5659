"""Run the loads that arrivals ask for, and keep a lasting report of what each did to every table.

All sources of a batch of events are loaded together. Their snapshots stay the same for the whole
batch, so only the first event of a source meets earlier rows; each later one would remove and
publish the same rows again, and is reported so without repeating the work. So is an event of a
later batch, or of one that is replayed after a crash, whose snapshot still holds the served rows.

The report is a stored table that every batch extends. What was served before a batch is written
down before its loads begin: a batch that is replayed after a crash still reports what the first
try removed, and events that already are in the report add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.plans import dataset_load as dl
from parcelflow.plans import metadata_load as ml
from parcelflow.plans.store import ServedStore
from parcelflow.sources.tables import Tables

REPORT_COLUMNS = ["event_id", "source", "table_name", "status", "deleted", "inserted", "repaired"]
REPORT_DDL = (
    "event_id STRING, source STRING, table_name STRING, status STRING, deleted BIGINT, inserted BIGINT, repaired BIGINT"
)
BEFORE_DDL = "batch STRING, source STRING, table_name STRING, n BIGINT"
DATASET_TABLES = ("entity", "old_entity")


def served_rows(store: ServedStore, sources: list[str], metadata: bool) -> dict[tuple[str, str], tuple[int, int]]:
    """Served and repaired rows by source and table: at most a row per dataset and table."""
    found = {}
    for table in DATASET_TABLES:
        repaired = F.count_if("repaired") if table == "entity" else F.lit(0)
        counts = store.read(table).where(F.col("dataset").isin(sources)).groupBy("dataset")
        for row in counts.agg(F.count(F.lit(1)).alias("n"), repaired.alias("repaired")).collect() if sources else []:
            found[row.dataset, table] = (row.n, row.repaired)
    for row in ml.served_table_counts(store).collect() if metadata else []:
        found[ml.METADATA_SOURCE, row.table_name] = (row.row_count, 0)
    return found


def _rows_before(store: ServedStore, batch: str, sources: list[str], metadata: bool) -> dict[tuple[str, str], int]:
    """Rows served before the first try of ``batch``, written down on that try."""
    store.ensure_table("load_before", BEFORE_DDL)
    noted = store.read("load_before").where(F.col("batch") == batch).collect()
    if noted:
        return {(r.source, r.table_name): r.n for r in noted}
    before = {key: n for key, (n, _) in served_rows(store, sources, metadata).items()}
    # The row without a source marks a batch that met no earlier rows.
    rows = [(batch, None, None, 0), *((batch, *key, n) for key, n in before.items())]
    store.spark.createDataFrame(rows, BEFORE_DDL).coalesce(1).write.insertInto(store.name("load_before"))
    return before


def run_loads(store: ServedStore, tables: Tables, events: DataFrame, batch: str) -> list[str]:
    """Load what ``events`` name, extend the report, and return the sources whose load failed.

    ``events`` has one row per event: event_id, received_at, source and action. Only the names of
    the sources, and counts per source and table, reach the driver.
    """
    dl.ensure_dataset_tables(store)
    ml.ensure_metadata_tables(store)
    store.ensure_table("load_report", REPORT_DDL)
    loads = events.where(F.col("action").isin("dataset", "metadata"))
    named = {(r.source, r.action) for r in loads.select("source", "action").distinct().collect()}
    if not named:
        return []
    sources = sorted(source for source, action in named if action == "dataset")
    metadata = any(action == "metadata" for _, action in named)
    before = _rows_before(store, batch, sources, metadata)

    result, replaced = dl.DatasetLoadResult(), []
    if sources:
        result = dl.load_dataset_snapshots(
            store, tables.snapshot_entity, tables.snapshot_old_entity, tables.spec_dataset, sources=sources,
            keep_unchanged=True,
        )
    if metadata:
        replaced = ml.publish_metadata(store, tables)

    after = served_rows(store, result.loaded, metadata)
    outcomes = []
    for source, action in sorted(named):
        for table in DATASET_TABLES if action == "dataset" else ml.SERVED_FROM_EXTRACT:
            n, repaired = after.get((source, table), (0, 0))
            loaded = n > 0 and (table in replaced if action == "metadata" else source in result.loaded)
            status = "failed" if source in result.failed else "loaded" if loaded else "no_data"
            counts = (before.get((source, table), 0), n, repaired) if loaded else (0, 0, 0)
            outcomes.append((source, table, status, *counts))
    _append(store, loads, outcomes)
    return result.failed


def _append(store: ServedStore, loads: DataFrame, outcomes: list[tuple]) -> None:
    """Add a row per event and table to the report, unless the event is in it already."""
    did = store.spark.createDataFrame(
        outcomes, "source string, table_name string, status string, before bigint, inserted bigint, repaired bigint"
    )
    first = loads.groupBy("source").agg(F.min(F.struct("received_at", "event_id"))["event_id"].alias("first_event"))
    rows = loads.join(first.join(did, "source"), "source").select(
        "event_id", "source", "table_name", "status",
        F.when(F.col("event_id") == F.col("first_event"), F.col("before")).otherwise(F.col("inserted")).alias("deleted"),
        "inserted", "repaired",
    )
    known = store.read("load_report").select("event_id", "source", "table_name")
    rows.join(known, known.columns, "left_anti").select(*REPORT_COLUMNS).write.insertInto(store.name("load_report"))


def report_failures(store: ServedStore, run: str, failed: list[str]) -> None:
    """Put the sources that a load without an event refused in the report, under the name of the run."""
    store.ensure_table("load_report", REPORT_DDL)
    rows = [(run, source, table, "failed", 0, 0, 0) for source in failed for table in DATASET_TABLES]
    if rows:
        store.spark.createDataFrame(rows, REPORT_DDL).coalesce(1).write.insertInto(store.name("load_report"))


def report(store: ServedStore) -> DataFrame:
    """Every load so far: one row per event and table that it loads."""
    return store.read("load_report").select(*REPORT_COLUMNS)
