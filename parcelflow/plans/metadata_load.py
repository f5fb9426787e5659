"""Load the metadata snapshot: publish seven catalogue tables, then prune served entities.

All eight extracts are built (and analysed) before anything is replaced, so a missing
input stops the load with every served table unchanged. Each table is then replaced
whole, one at a time, by a location swap. Pruning drops whole ``dataset`` partitions of
the served entity table, a catalog operation that reads no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from parcelflow.operators import catalogue, exports
from parcelflow.operators.catalogue import valid_datasets
from parcelflow.plans import dataset_load as dl
from parcelflow.plans.store import ServedStore
from parcelflow.session import materialize
from parcelflow.sources.tables import Tables

METADATA_SOURCE = "catalogue"

# Served table name -> extract name; the lookup extract is produced but not loaded.
SERVED_FROM_EXTRACT = {
    "dataset": "dataset",
    "typology": "typology",
    "organisation": "organisation",
    "dataset_collection": "dataset_collection",
    "dataset_publication": "dataset_publication",
    "attribution": "attribution",
    "licence": "licence",
}

EXTRACT_ORDER = [
    "dataset", "organisation", "typology", "dataset_collection", "dataset_publication", "lookup",
    "attribution", "licence",
]


def metadata_extracts(tables: Tables) -> dict[str, DataFrame]:
    """The eight catalogue extracts of the metadata snapshot, analysed but not run."""
    catalogue_rows = catalogue.dataset_catalogue(tables.spec_dataset, tables.dataset_theme)
    extracts = {
        "dataset": catalogue_rows,
        "organisation": exports.export_organisation(tables.organisation),
        "typology": exports.export_typology(tables.spec_term),
        "dataset_collection": catalogue.dataset_freshness(
            tables.resource, tables.publisher_source, tables.collection_log, tables.spec_dataset
        ),
        "dataset_publication": catalogue.dataset_publication(tables.publisher_source),
        "lookup": exports.export_lookup(tables.snapshot_lookup),
        "attribution": exports.export_attribution(tables.spec_term),
        "licence": exports.export_licence(tables.spec_term),
    }
    for df in extracts.values():
        df.schema  # analysis raises here if an input is missing
    return extracts


def extract_manifest(extracts: dict[str, DataFrame]) -> DataFrame:
    """(extract_name, rows, has_header) for all eight extracts, as one Spark job."""
    parts = [
        extracts[name].select(F.lit(name).alias("extract_name"), F.lit(1).alias("_one"))
        for name in EXTRACT_ORDER
    ]
    names = parts[0].sparkSession.createDataFrame([(n, 0) for n in EXTRACT_ORDER], "extract_name string, _one int")
    union = names
    for p in parts:
        union = union.unionByName(p)
    counts = union.groupBy("extract_name").agg(F.sum("_one").cast("bigint").alias("rows"))
    return counts.select("extract_name", "rows", (F.col("rows") > 0).alias("has_header"))


def ensure_metadata_tables(store: ServedStore) -> None:
    extracts_schema = {
        "organisation": exports.ORGANISATION_COLUMNS,
        "typology": ["typology"] + exports.TYPOLOGY_COLUMNS,
        "attribution": ["attribution"] + exports.TERM_TEXT_COLUMNS,
        "licence": ["licence"] + exports.TERM_TEXT_COLUMNS,
        "dataset": catalogue.CATALOGUE_COLUMNS,
        "dataset_collection": catalogue.FRESHNESS_COLUMNS,
    }
    for table, cols in extracts_schema.items():
        store.ensure_table(table, ", ".join(f"{c} STRING" for c in cols))
    store.ensure_table(
        "dataset_publication",
        "dataset_publication STRING, expected_publisher_count BIGINT, publisher_count BIGINT",
    )


def publish_metadata_table(store: ServedStore, table: str, extract: DataFrame, has_header: bool | None = None) -> bool:
    """Replace a catalogue table whole; a blank extract keeps the old rows.

    Without an explicit header flag an empty result counts as blank, because an empty
    query result is exported without a header. The extract is computed once: it is staged
    first, and emptiness is read from the staged files. Returns whether it was replaced.
    """
    folder = store.stage_table(table, extract)
    if has_header is None:
        has_header = store.spark.read.parquet(folder).limit(1).count() > 0
    if not has_header:
        return False
    store.swap_in(table, folder)
    return True


def prune_served_entities(store: ServedStore, valid: DataFrame) -> list[str]:
    """Drop the served entity partitions of datasets that are no longer valid.

    Rows without a dataset live in the default partition and are spared; without any valid
    dataset all others go. Only partition
    names (one per dataset) reach the driver. Returns the dropped dataset names.
    """
    if not store.exists("entity"):
        return []
    keep = {r.dataset for r in valid.select("dataset").distinct().collect()}
    rows = store.spark.sql(f"SHOW PARTITIONS {store.name('entity')}").collect()
    names = [r[0].split("=", 1)[1] for r in rows]
    spark_utils = store.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    values = [spark_utils.unescapePathName(escaped) for escaped in names]
    dropped = [v for v in values if v != "__HIVE_DEFAULT_PARTITION__" and v not in keep]
    if dropped:
        specs = ", ".join(f"PARTITION (dataset={_sql_text(v)})" for v in dropped)
        store.spark.sql(f"ALTER TABLE {store.name('entity')} DROP IF EXISTS {specs}")
    store.spark.catalog.refreshTable(store.name("entity"))
    return dropped


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_metadata(store: ServedStore, tables: Tables) -> list[str]:
    """Publish the seven catalogue tables and prune entities; returns the tables replaced.

    All eight extracts are produced before the first table is replaced, so one that fails
    leaves every served table as it was. The lookup extract is produced but not served.
    """
    extracts = metadata_extracts(tables)
    ensure_metadata_tables(store)
    served = {name: table for table, name in SERVED_FROM_EXTRACT.items()}
    staged = {}
    for name in EXTRACT_ORDER:
        if name in served:
            staged[served[name]] = store.stage_table(served[name], extracts[name])
        else:
            materialize(extracts[name], "metadata-extract")
    # A blank extract keeps the old rows.
    filled = [table for table, folder in staged.items() if not store.spark.read.parquet(folder).isEmpty()]
    for table in filled:
        store.swap_in(table, staged[table])
    prune_served_entities(store, valid_datasets(tables.spec_dataset))
    return filled


def load_metadata_snapshot(store: ServedStore, tables: Tables) -> DataFrame:
    """Publish the catalogue tables; returns the row count of each served one."""
    publish_metadata(store, tables)
    return served_table_counts(store)


def served_table_counts(store: ServedStore) -> DataFrame:
    parts = [store.read(t).select(F.lit(t).alias("table_name"), F.lit(1).alias("_one")) for t in SERVED_FROM_EXTRACT]
    names = store.spark.createDataFrame([(t, 0) for t in SERVED_FROM_EXTRACT], "table_name string, _one int")
    union = names
    for p in parts:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.sum("_one").cast("bigint").alias("row_count"))


LOAD_SOURCE_SCHEMA = "source string, action string, outcome string, entity_rows bigint, old_entity_rows bigint"


def load_source(store: ServedStore, tables: Tables, source: str) -> DataFrame:
    """Route one snapshot name to the metadata load, a dataset load or nothing."""
    spark = store.spark
    if source == METADATA_SOURCE:
        load_metadata_snapshot(store, tables)
        row = Row(source, "metadata", "loaded", 0, 0)
    elif valid_datasets(tables.spec_dataset).where(F.col("dataset") == source).limit(1).count() > 0:
        result = dl.load_dataset_snapshots(
            store, tables.snapshot_entity, tables.snapshot_old_entity, tables.spec_dataset, sources=[source]
        )
        if source in result.loaded:
            entity_rows = store.read("entity").where(F.col("dataset") == source).count()
            old_rows = store.read("old_entity").where(F.col("dataset") == source).count()
            row = Row(source, "dataset", "loaded", entity_rows, old_rows)
        elif source in result.failed:
            row = Row(source, "dataset", "failed", 0, 0)
        else:
            row = Row(source, "dataset", "loaded", 0, 0)
    else:
        row = Row(source, "skipped", "none", 0, 0)
    return spark.createDataFrame([tuple(row)], LOAD_SOURCE_SCHEMA)
