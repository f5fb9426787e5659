"""Runnable maintenance, geometry and load jobs: each takes ``(spark, folder)`` of raw tables.

Jobs that publish write to a fresh warehouse below the session's work root
(``spark.checkpoint.dir``) and return a DataFrame over the published tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.sequence import sequence_number
from parcelflow.operators import catalogue
from parcelflow.operators import geometry as geo
from parcelflow.operators import maintenance as mt
from parcelflow.operators import routing
from parcelflow.operators.catalogue import valid_datasets
from parcelflow.operators.exports import export_entity as export_entity_rows
from parcelflow.operators.exports import export_old_entity as export_old_entity_rows
from parcelflow.operators.exports import export_organisation as export_organisation_rows
from parcelflow.plans import dataset_load as dl
from parcelflow.plans import extract_load as xl
from parcelflow.plans import load_report
from parcelflow.plans import metadata_load as ml
from parcelflow.plans.store import ServedStore, jvm_escape
from parcelflow.session import fresh_path, materialize
from parcelflow.sources.extracts import bind_by_name, read_pipe_csv, write_blank_files, write_pipe_csv
from parcelflow.sources.tables import Tables

DEFAULT_SOURCE = "flood-risk-zone"
METADATA_SOURCE = ml.METADATA_SOURCE
RELOAD_CASES = ("one_row", "header_only", "blank_empty_snapshot", "blank_with_rows")


# --- scoping, replacing and pruning ---------------------------------------------------


def scope_to_source(spark: SparkSession, folder: str) -> DataFrame:
    return mt.scope_to_source(export_entity_rows(Tables(spark, folder).snapshot_entity))


def _replace_inputs(spark: SparkSession, folder: str, source: str) -> tuple[DataFrame, DataFrame]:
    extract = export_entity_rows(Tables(spark, folder).snapshot_entity)
    existing = extract.where(F.col("source") != F.lit(source))
    incoming = mt.scope_to_source(extract.where(F.col("source") == F.lit(source)), source)
    return existing, incoming


def replace_dataset_entities(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Publish all other snapshots' rows, then swap in the rows of one dataset."""
    existing, incoming = _replace_inputs(spark, folder, source)
    store = ServedStore(spark)
    kinds = dict(existing.dtypes)
    columns = [c for c in existing.columns if c != "dataset"] + ["dataset"]
    store.ensure_table("entity_extract", ", ".join(f"{c} {kinds[c]}" for c in columns), "dataset")
    existing.select(*columns).write.insertInto(store.name("entity_extract"))
    store.replace_partitions("entity_extract", incoming, replace=[source])
    return store.read("entity_extract").select(*existing.columns)


def replace_dataset_counts(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    existing, incoming = _replace_inputs(spark, folder, source)
    return mt.replace_counts(existing, incoming, source)


def replace_dataset_old_entities(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    extract = export_old_entity_rows(Tables(spark, folder).snapshot_old_entity)
    even = F.substring("old_entity", -1, 1).isin("0", "2", "4", "6", "8")
    existing = extract.where(~F.col("dataset").eqNullSafe(F.lit(source)) | even)
    incoming = extract.where(F.col("dataset") == F.lit(source))
    return mt.replace_dataset(existing, incoming, source)


def prune_invalid_datasets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mt.prune_datasets(export_entity_rows(t.snapshot_entity), valid_datasets(t.spec_dataset), True)


def prune_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mt.prune_report(export_entity_rows(t.snapshot_entity), t.spec_dataset)


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mt.snapshot_manifest(t.snapshot_entity, t.snapshot_old_entity, t.spec_dataset)


def empty_extract_guard(spark: SparkSession, folder: str) -> DataFrame:
    return mt.empty_extract_guard(snapshot_manifest(spark, folder))


def old_entity_reload_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Served retired ids after each of four reloads of every valid source with two or more of them.

    Each case first loads the full extract files, then the files of the case. Entity files are
    blank although the snapshot has entities, so the loader leaves served entities as they are.
    """
    t = Tables(spark, folder)
    valid = valid_datasets(t.spec_dataset).distinct().withColumnRenamed("dataset", "source")
    every = mt.scope_to_source(export_old_entity_rows(t.snapshot_old_entity, with_source=True)).join(valid, "source", "left_semi")
    counts = every.groupBy("source").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    held = {r.source: r.n for r in counts.collect()}
    names = spark.createDataFrame([(s,) for s in held], "source string")
    full = every.join(names, "source", "left_semi").select(*every.columns)
    greatest = full.groupBy("source").agg(
        F.max_by(F.struct(*full.columns), F.col("old_entity").cast("decimal(38,0)")).alias("r")
    ).select("r.*")
    header = "|".join(c for c in full.columns if c != "source")

    root = fresh_path(spark, "reload-extracts")
    write_pipe_csv(full.hint("rebalance", "source"), f"{root}/full/old_entity", partition_by=["source"])
    write_pipe_csv(greatest, f"{root}/one_row/old_entity", partition_by=["source"])
    names.withColumn("value", F.lit(header)).write.partitionBy("source").text(f"{root}/header_only/old_entity")
    folders = [f"source={jvm_escape(spark, s)}" for s in held]
    for case in ("full", *RELOAD_CASES):
        write_blank_files(spark, [f"{root}/{case}/entity/{f}" for f in folders])
        if case.startswith("blank"):
            write_blank_files(spark, [f"{root}/{case}/old_entity/{f}" for f in folders])

    store = ServedStore(spark)
    results = []
    for case in RELOAD_CASES:
        for files in ("full", case):
            rows = [(s, "old_entity", 0 if files == "blank_empty_snapshot" else n, True) for s, n in held.items()]
            rows += [(s, "entity", 1, True) for s in held]
            manifest = spark.createDataFrame(rows, "source string, table_name string, source_rows bigint, valid boolean")
            xl.load_source_extracts(store, f"{root}/{files}", manifest, t.spec_dataset)
        left = store.read("old_entity").groupBy(F.col("dataset").alias("source")).agg(F.count(F.lit(1)).alias("rows_left"))
        after = names.join(left, "source", "left").select(
            "source", F.lit(case).alias("case_name"), F.coalesce("rows_left", F.lit(0)).cast("bigint").alias("rows_left")
        )
        results.append(materialize(after, f"reload-{case.replace('_', '-')}"))
    return reduce(DataFrame.unionByName, results)


def conform_old_entity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    loadable = geo.loadable_rows(t.snapshot_entity, t.spec_dataset)
    sources = dl.snapshot_sources(t.snapshot_entity, t.snapshot_old_entity, t.spec_dataset)
    ok = sources.join(geo.failed_sources(loadable), "source", "left_anti")
    extract = export_old_entity_rows(t.snapshot_old_entity.join(ok, "source", "left_semi"))
    return dl.conform_old_entities(extract)


def replace_metadata_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish half of the organisations, then swap in the full extract."""
    organisation = Tables(spark, folder).organisation
    incoming = export_organisation_rows(organisation)
    half = organisation.count() // 2
    numbered = sequence_number(organisation, ["organisation"], "_number")
    existing = export_organisation_rows(numbered.where(F.col("_number") <= half).drop("_number"))
    store = ServedStore(spark)
    ml.ensure_metadata_tables(store)
    store.replace_table("organisation", existing)
    ml.publish_metadata_table(store, "organisation", incoming)
    return store.read("organisation")


# --- geometry ---------------------------------------------------------------------------


def _published(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    loadable = geo.loadable_rows(t.snapshot_entity, t.spec_dataset, None if source is None else [source])
    return geo.published_before_repair(loadable, geo.collect_failed(loadable))


def parse_entity_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return geo.parse_entity_geometry(Tables(spark, folder).snapshot_entity)


def quarantine_unparseable_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Write unparseable rows to a quarantine table and return it."""
    t = Tables(spark, folder)
    bad = geo.unparseable_geometry(t.snapshot_entity, t.spec_dataset)
    store = ServedStore(spark)
    store.ensure_table("geometry_quarantine", "source STRING, entity BIGINT, geometry STRING, valid_source BOOLEAN")
    store.replace_table("geometry_quarantine", bad)
    return store.read("geometry_quarantine")


def geometry_audit(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geometry_audit(_published(spark, folder))


def geometry_audit_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geometry_audit_by_dataset(_published(spark, folder))


def repair_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return geo.repair_report(geo.with_repair(_published(spark, folder), "all"))


def repair_multipolygons(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return geo.repair_report(geo.with_repair(_published(spark, folder, source), "multi"))


def repair_collections(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return geo.repair_report(geo.with_repair(_published(spark, folder, source), "collection"))


def subdivide_geometries(spark: SparkSession, folder: str, max_vertices: int = 256) -> DataFrame:
    repaired = geo.repaired_entities(_published(spark, folder))
    return geo.subdivide_geometries(repaired, max_vertices, spread=False).select("entity", "dataset", "vertices", "area")


# --- loads ------------------------------------------------------------------------------


def _load_all(spark: SparkSession, folder: str, store: ServedStore | None = None) -> tuple[ServedStore, dl.DatasetLoadResult]:
    t = Tables(spark, folder)
    store = store or ServedStore(spark)
    result = dl.load_dataset_snapshots(store, t.snapshot_entity, t.snapshot_old_entity, t.spec_dataset)
    load_report.report_failures(store, f"load-{uuid.uuid4().hex}", result.failed)
    return store, result


def load_dataset_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _load_all(spark, folder)
    return dl.served_entities(store)


def load_old_entities(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _load_all(spark, folder)
    return dl.served_old_entities(store)


def reload_same_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _load_all(spark, folder)
    _load_all(spark, folder, store)
    return dl.served_entities(store)


def refresh_subdivided_complex(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _load_all(spark, folder)
    return geo.piece_summary(store.read("entity_subdivided"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.load_audit(t.snapshot_entity, t.snapshot_old_entity, t.spec_dataset)


def report_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load of every arrival, in the order in which they were first received, and return the report."""
    t = Tables(spark, folder)
    routed = routing.first_delivery(routing.route_arrivals(t.snapshot_arrival, t.spec_dataset))
    events = materialize(routed.select("event_id", "received_at", "source", "action"), "arrivals")
    store = ServedStore(spark)
    load_report.run_loads(store, t, events, "all-arrivals")
    return load_report.report(store)


def load_metadata_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    store = ServedStore(spark)
    return ml.load_metadata_snapshot(store, Tables(spark, folder))


def metadata_extract_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return ml.extract_manifest(ml.metadata_extracts(Tables(spark, folder)))


def load_source(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return ml.load_source(ServedStore(spark), Tables(spark, folder), source)


# --- extracts ---------------------------------------------------------------------------

SNAPSHOT_ENTITY_TYPES = [("entity", "bigint"), ("source", "string")] + [
    (c, "string") for c in ["name", "entry_date", "start_date", "end_date", "dataset", "json",
                            "organisation_entity", "prefix", "reference", "typology", "geojson",
                            "geometry", "point", "quality"]
]


def entity_extract_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all snapshot entity rows as extract files and read them back by header name."""
    path = fresh_path(spark, "entity-extract")
    write_pipe_csv(Tables(spark, folder).snapshot_entity, path, mode="overwrite")
    return bind_by_name(read_pipe_csv(spark, path), SNAPSHOT_ENTITY_TYPES)


def catalogue_extract_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the served catalogue as an extract and load it back into the served columns."""
    from parcelflow.plans.catalogue_jobs import export_dataset_catalogue

    path = fresh_path(spark, "catalogue-extract")
    write_pipe_csv(export_dataset_catalogue(spark, folder), path, mode="overwrite")
    return bind_by_name(read_pipe_csv(spark, path), [(c, "string") for c in catalogue.CATALOGUE_COLUMNS])


def write_entity_extracts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write each snapshot's entity and retired-id extracts to one folder per source and table.

    Both tables are written partitioned by source in one job each; a source without rows
    in a table gets an empty file (no header) in its folder. Row counts come from one
    aggregation over the snapshot tables that reads only their ``source`` column, rather
    than from parsing the written text again.
    """
    t = Tables(spark, folder)
    root = root or fresh_path(spark, "extracts")
    tables = {
        "entity": export_entity_rows(t.snapshot_entity),
        "old_entity": export_old_entity_rows(t.snapshot_old_entity, with_source=True),
    }
    sources = sorted(
        r.source for r in t.snapshot_entity.select("source").unionByName(t.snapshot_old_entity.select("source"))
        .distinct().collect()
    )
    results = []
    for table, rows in tables.items():
        path = f"{root}/{table}"
        write_pipe_csv(rows.hint("rebalance", "source"), path, partition_by=["source"], mode="overwrite")
        written = set(ServedStore.partition_values(spark, path, "source"))
        write_blank_files(spark, [f"{path}/source={jvm_escape(spark, s)}" for s in sources if s not in written])
        counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
        names = spark.createDataFrame([(s,) for s in sources], "source string")
        results.append(
            names.join(counts, "source", "left").select(
                "source", F.lit(table).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                (F.coalesce("rows", F.lit(0)) > 0).alias("has_header"),
            )
        )
    return results[0].unionByName(results[1])


def write_catalogue_extracts(tables: Tables, root: str) -> None:
    """Write the eight catalogue extracts below ``root``; one without rows becomes a blank file, without a header."""
    for name, rows in ml.metadata_extracts(tables).items():
        extract = materialize(rows, "catalogue-extract")
        if extract.isEmpty():
            write_blank_files(tables.spark, [f"{root}/{name}"])
        else:
            write_pipe_csv(extract, f"{root}/{name}")


def load_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extract files of every snapshot and of the catalogue, then load the served tables from them."""
    t = Tables(spark, folder)
    root = fresh_path(spark, "extracts")
    xl.write_row_counts(write_entity_extracts(spark, folder, root), root)
    write_catalogue_extracts(t, f"{root}/catalogue")
    store = ServedStore(spark)
    xl.load_metadata_extracts(store, f"{root}/catalogue")
    xl.load_source_extracts(store, root, snapshot_manifest(spark, folder), t.spec_dataset, counted=True)
    return dl.served_entities(store)
