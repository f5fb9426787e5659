"""Load dataset snapshots into the served entity, old_entity and subdivided tables.

One call loads any number of dataset sources together: every stage is one Spark job
over all of them, and publishing swaps one partition per dataset. A source whose snapshot
holds unparseable geometry fails as a whole and keeps its earlier served rows. Geometry
is repaired before anything is published, so readers never see unrepaired rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from parcelflow.functions.normalise import conform
from parcelflow.operators import geometry as geo
from parcelflow.operators.catalogue import valid_datasets
from parcelflow.operators.exports import export_old_entity
from parcelflow.operators.snapshots import row_digest
from parcelflow.plans.store import ServedStore

COMPLEX_DATASETS = ("flood-risk-zone",)

ENTITY_DDL = (
    "entity BIGINT, name STRING, entry_date STRING, start_date STRING, end_date STRING, json STRING, "
    "organisation_entity STRING, prefix STRING, reference STRING, typology STRING, geojson STRING, "
    "geometry BINARY, point STRING, quality STRING, geometry_type STRING, geometry_area DOUBLE, "
    "repaired BOOLEAN, row_digest STRING, dataset STRING"
)
OLD_ENTITY_SCHEMA = [
    ("old_entity", "bigint"), ("entry_date", "string"), ("start_date", "string"), ("end_date", "string"),
    ("dataset", "string"), ("notes", "string"), ("status", "string"), ("entity", "string"),
]
OLD_ENTITY_DDL = (
    "old_entity BIGINT, entry_date STRING, start_date STRING, end_date STRING, notes STRING, "
    "status STRING, entity STRING, dataset STRING"
)
SUBDIVIDED_DDL = "entity BIGINT, geometry_subdivided BINARY, vertices BIGINT, area DOUBLE, dataset STRING"

LOADED_OLD_ENTITY_COLUMNS = ["old_entity", "entity", "entry_date", "start_date", "end_date", "status", "notes", "dataset"]


@dataclass
class DatasetLoadResult:
    """What a dataset load did: sources published, sources refused."""

    loaded: list[str] = field(default_factory=list)
    failed: list[str] = field(default_factory=list)
    subdivided: list[str] = field(default_factory=list)


def ensure_dataset_tables(store: ServedStore) -> None:
    store.ensure_table("entity", ENTITY_DDL, "dataset")
    store.ensure_table("old_entity", OLD_ENTITY_DDL, "dataset")
    store.ensure_table("entity_subdivided", SUBDIVIDED_DDL, "dataset")


def snapshot_sources(snapshot_entity: DataFrame, snapshot_old_entity: DataFrame, spec_dataset: DataFrame) -> DataFrame:
    """Valid dataset sources that have a snapshot (rows in either snapshot table)."""
    sources = snapshot_entity.select("source").unionByName(snapshot_old_entity.select("source")).distinct()
    valid = valid_datasets(spec_dataset).distinct().withColumnRenamed("dataset", "source")
    return sources.join(valid, "source", "left_semi")


def conform_old_entities(old_extract: DataFrame) -> DataFrame:
    """Retired-id extract cast into the served schema by column name (key must be digits)."""
    return conform(old_extract, OLD_ENTITY_SCHEMA)


def unchanged_sources(store: ServedStore, snapshot_entity: DataFrame, sources: Sequence[str]) -> list[str]:
    """Sources whose served entities came from the very rows that their snapshot holds now.

    Served rows keep the digest of their snapshot row, so both sides are compared by count and sums
    of digests, one row per source. Rows of other datasets are not served, so their text is parsed:
    it can refuse the load.
    """
    served = sorted(set(store.existing_partitions("entity")) & set(sources))
    if not served:
        return []

    def rows_of(entity: Column, digest: Column, own: Column) -> list[Column]:
        # Two independent 64-bit hashes of a row; decimals hold their sums for any number of rows.
        hashes = [F.xxhash64(entity, digest), F.xxhash64(digest, entity)]
        return [F.count_if(own).alias("n"), *(
            F.sum(F.when(own, h).cast("decimal(20,0)")).alias(f"h{i}") for i, h in enumerate(hashes)
        )]

    kept = store.read("entity").where(F.col("dataset").isin(served)).groupBy(F.col("dataset").alias("source")).agg(
        *rows_of(F.col("entity"), F.col("row_digest"), F.lit(True))
    )
    own = F.coalesce(F.col("dataset") == F.col("source"), F.lit(False))
    refused = F.when(own, False).otherwise(geo.is_unparseable(snapshot_entity))
    offered = snapshot_entity.where(F.col("source").isin(served)).groupBy("source").agg(
        *rows_of(F.col("entity").cast("bigint"), row_digest(), own), F.bool_or(refused).alias("refused")
    )
    same = kept.join(offered.where(~F.col("refused")), ["source", "n", "h0", "h1"])
    return sorted(r.source for r in same.select("source").collect())


def load_dataset_snapshots(
    store: ServedStore,
    snapshot_entity: DataFrame,
    snapshot_old_entity: DataFrame,
    spec_dataset: DataFrame,
    sources: Sequence[str] | None = None,
    complex_datasets: Sequence[str] = COMPLEX_DATASETS,
    max_vertices: int = 256,
    keep_unchanged: bool = False,
) -> DatasetLoadResult:
    """Gate, scope, repair and publish the snapshots of valid dataset sources.

    ``sources`` limits the load to the named snapshots; by default every valid source
    with a snapshot is loaded. Only short lists of source names reach the driver (to
    swap partitions); row data stays in Spark. With ``keep_unchanged``, served entities stay
    where their snapshot still holds the same rows, and only other sources are parsed and repaired.
    """
    ensure_dataset_tables(store)
    entity_rows = snapshot_entity
    old_rows = snapshot_old_entity
    if sources is not None:
        wanted = list(sources)
        entity_rows = entity_rows.where(F.col("source").isin(wanted))
        old_rows = old_rows.where(F.col("source").isin(wanted))

    candidates = sorted(r.source for r in snapshot_sources(entity_rows, old_rows, spec_dataset).collect())
    if not candidates:
        return DatasetLoadResult()
    unchanged = unchanged_sources(store, entity_rows, candidates) if keep_unchanged else []
    return publish_sources(
        store,
        geo.loadable_rows(entity_rows, spec_dataset, [s for s in candidates if s not in set(unchanged)]),
        conform_old_entities(export_old_entity(old_rows)),
        candidates,
        keep_entities=unchanged,
        complex_datasets=complex_datasets,
        max_vertices=max_vertices,
    )


def publish_sources(
    store: ServedStore,
    loadable: DataFrame,
    old_entities: DataFrame,
    sources: Sequence[str],
    keep_entities: Sequence[str] = (),
    keep_old_entities: Sequence[str] = (),
    complex_datasets: Sequence[str] = COMPLEX_DATASETS,
    max_vertices: int = 256,
) -> DatasetLoadResult:
    """Publish ``sources`` from their entity rows and retired ids, both written before any swap.

    A source without rows in a table is cleared there, unless it is named in that table's
    ``keep`` list. Entities are swapped in last: once a source's entities are served, so is all
    else that its snapshot holds, also if the load stops in between.
    """
    # One pass over the snapshot: every candidate row is parsed once; sources with
    # unparseable WKT are collected by an observation on that pass (a set of at most one
    # name per source), and their staged partitions are simply never published.
    observed = Observation("dataset_load")
    checked = geo.with_parse(loadable).observe(
        observed,
        F.collect_set(F.when(F.col("_p.status") == "unparseable", F.col("source"))).alias("failed"),
    )
    repaired = geo.repaired_entities(geo.published_from_parsed(checked), "row_digest")
    folder, written = store.stage_partitions("entity", repaired)
    # Without entity rows nothing is observed; such sources still publish their retired ids.
    failed = [] if not written and loadable.isEmpty() else sorted(observed.get["failed"])
    loaded = [s for s in sources if s not in set(failed)]
    result = DatasetLoadResult(loaded=loaded, failed=failed)
    if not loaded:
        return result
    old_folder, old_written = store.stage_partitions("old_entity", old_entities.where(F.col("dataset").isin(loaded)))
    result.subdivided = [d for d in loaded if d in set(complex_datasets)]
    # Kept entities keep their pieces, too.
    cut = [d for d in result.subdivided if d in set(written) or d not in set(keep_entities)]
    if cut:
        staged = store.read_staged("entity", folder).where(F.col("dataset").isin(cut))
        store.replace_partitions("entity_subdivided", geo.subdivide_geometries(staged, max_vertices), replace=cut)
    store.swap_partitions("old_entity", old_folder, old_written, replace=set(loaded) - set(keep_old_entities))
    store.swap_partitions(
        "entity", folder, [v for v in written if v in set(loaded)], replace=set(loaded) - set(keep_entities)
    )
    return result


def served_entities(store: ServedStore) -> DataFrame:
    """Served entity rows in the published column order (geometry as type and area)."""
    return store.read("entity").select(*geo.LOADED_COLUMNS)


def served_old_entities(store: ServedStore) -> DataFrame:
    return store.read("old_entity").select(*LOADED_OLD_ENTITY_COLUMNS)


def load_audit(snapshot_entity: DataFrame, snapshot_old_entity: DataFrame, spec_dataset: DataFrame) -> DataFrame:
    """Per valid source: rows offered, kept, published, repaired, retired ids, and status.

    One pass over the snapshot parses and repairs each geometry once; the counts of sources that
    turn out to fail are dropped after the aggregation by source.
    """
    sources = snapshot_sources(snapshot_entity, snapshot_old_entity, spec_dataset)
    parsed = geo.with_parse(geo.loadable_rows(snapshot_entity, spec_dataset))
    own = F.col("dataset") == F.col("source")
    repaired = geo.with_repair(
        parsed.select("source", own.alias("own"), "_p.status", F.when(own, F.col("_p.wkb")).alias("geometry"))
    )
    changed = F.when(F.col("own") & F.col("_r.changed"), F.col("_r.outcome"))
    loads = repaired.groupBy("source").agg(
        (F.count_if(F.col("status") == "unparseable") > 0).alias("failed"),
        F.count(F.lit(1)).alias("incoming"),
        F.count_if("own").alias("kept"),
        F.count_if(changed == "multi").alias("repaired_multi"),
        F.count_if(changed == "collection").alias("repaired_collection"),
    )
    old = snapshot_old_entity.groupBy("source").agg(F.count(F.lit(1)).alias("old_entities"))
    out = sources.join(loads, "source", "left").join(old, "source", "left")
    failed = F.coalesce("failed", F.lit(False))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    published = {"published": "kept", **{c: c for c in ("repaired_multi", "repaired_collection", "old_entities")}}
    return out.select(
        "source",
        F.when(failed, "failed").otherwise("loaded").alias("status"),
        count("incoming").alias("incoming"),
        count("kept").alias("kept"),
        *[F.when(failed, 0).otherwise(count(counted)).cast("bigint").alias(name) for name, counted in published.items()],
    )


def load_sqlite_snapshots(
    store: ServedStore, snapshot_paths: Sequence[str], spec_dataset: DataFrame, **options
) -> DatasetLoadResult:
    """Load dataset snapshots straight from their SQLite files (one file per source).

    Each file's ``entity`` and ``old_entity`` tables are read in parallel rowid ranges;
    the file stem is the source name. Then the load runs as for any snapshot tables.
    """
    from parcelflow.sources.sqlite import read_sqlite

    spark = spec_dataset.sparkSession
    entity = read_sqlite(spark, snapshot_paths, "entity").drop("rowid")
    entity = entity.withColumn("entity", F.col("entity").cast("bigint"))
    old_entity = read_sqlite(spark, snapshot_paths, "old_entity").drop("rowid")
    return load_dataset_snapshots(store, entity, old_entity, spec_dataset, **options)
