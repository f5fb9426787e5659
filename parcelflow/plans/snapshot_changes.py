"""Load newer snapshots by changing only the entities that differ from the served ones.

Every served entity row keeps a digest of the snapshot row that it came from. A newer snapshot is
compared with these digests first; only rows of changed entities are parsed, repaired and cut into
pieces. Unchanged rows are carried over as they are served, and datasets without a change keep
their files.

A load can be repeated after a crash at any point: the changes are noted first and the entity rows,
which decide what still differs, are swapped in last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators import geometry as geo
from parcelflow.operators.catalogue import valid_datasets
from parcelflow.operators.snapshots import ENTITY_KEY, entity_changes, row_digest
from parcelflow.plans import dataset_load as dl
from parcelflow.plans.store import ServedStore
from parcelflow.session import materialize

CHANGE_COLUMNS = [*ENTITY_KEY, "change", "rows_before", "rows_after"]
CHANGE_DDL = "load STRING, dataset STRING, entity BIGINT, change STRING, rows_before BIGINT, rows_after BIGINT"


def load_changes(
    store: ServedStore,
    snapshot_entity: DataFrame,
    spec_dataset: DataFrame,
    sources: Sequence[str],
    load: str,
    complex_datasets: Sequence[str] = dl.COMPLEX_DATASETS,
    max_vertices: int = 256,
) -> dl.DatasetLoadResult:
    """Bring the served entities of ``sources`` to the state of their newer snapshots.

    A source without rows loses all its entities. One with unparseable geometry fails and changes
    nothing. Sources that are no valid datasets are left alone. ``load`` names this load in the
    stored list of changes.
    """
    dl.ensure_dataset_tables(store)
    store.ensure_table("entity_change", CHANGE_DDL)
    valid = valid_datasets(spec_dataset).where(F.col("dataset").isin(list(sources))).distinct()
    wanted = sorted(r.dataset for r in valid.collect())

    rows = geo.loadable_rows(snapshot_entity, spec_dataset, wanted)
    own = F.coalesce(F.col("dataset") == F.col("source"), F.lit(False))
    served = store.read("entity").where(F.col("dataset").isin(wanted))
    incoming = rows.where(own).withColumn("row_digest", row_digest())
    found = materialize(entity_changes(served, incoming), "entity-changes")

    # Text that is served already was parsed before; rows of other datasets were not, and can refuse the load.
    marked = rows.join(found.select(*ENTITY_KEY, F.lit(True).alias("_changed")), ENTITY_KEY, "left")
    failed = geo.collect_failed(marked.where(F.col("_changed") | ~own))
    result = dl.DatasetLoadResult(loaded=[s for s in wanted if s not in set(failed)], failed=failed)
    changes = found.where(F.col("dataset").isin(result.loaded))
    touched = [r.dataset for r in changes.select("dataset").distinct().collect()]
    if not touched:
        return result

    noted = store.read("entity_change").where(F.col("load") == load).select(*ENTITY_KEY)
    changes.join(noted, ENTITY_KEY, "left_anti").select(F.lit(load).alias("load"), *CHANGE_COLUMNS).write.insertInto(
        store.name("entity_change")
    )
    parsed = geo.with_parse(marked.where(F.col("_changed") & F.col("source").isin(touched)))
    fresh = materialize(geo.repaired_entities(geo.published_from_parsed(parsed), "row_digest"), "changed-entities")

    def carried(table: str, datasets: list[str]) -> DataFrame:
        return store.read(table).where(F.col("dataset").isin(datasets)).join(changes, ENTITY_KEY, "left_anti")

    result.subdivided = [d for d in touched if d in set(complex_datasets)]
    if result.subdivided:
        pieces = geo.subdivide_geometries(fresh.where(F.col("dataset").isin(result.subdivided)), max_vertices)
        kept = carried("entity_subdivided", result.subdivided)
        store.replace_partitions("entity_subdivided", kept.unionByName(pieces), replace=result.subdivided)
    kept = carried("entity", touched)
    store.replace_partitions("entity", kept.unionByName(fresh.select(*kept.columns)), replace=touched)
    return result


def changes_of(store: ServedStore, load: str) -> DataFrame:
    """The stored changes of one load, one row per dataset and entity."""
    return store.read("entity_change").where(F.col("load") == load).select(*CHANGE_COLUMNS)
