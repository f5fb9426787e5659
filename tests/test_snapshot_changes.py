"""Loads of newer snapshots that change only the entities that differ; the rows are made up for the tests."""

from parcelflow.plans import dataset_load as dl
from parcelflow.plans import load_jobs, snapshot_changes
from parcelflow.plans.store import ServedStore

SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
BOWTIE = "POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0))"


def _snapshot(spark, rows):
    columns = [c for c, _ in load_jobs.SNAPSHOT_ENTITY_TYPES]
    filled = [tuple(dict(zip(("source", "dataset", "entity", "name", "geometry"), r)).get(c) for c in columns) for r in rows]
    return spark.createDataFrame(filled, ", ".join(f"{c} {t}" for c, t in load_jobs.SNAPSHOT_ENTITY_TYPES))


def _load(store, spark, rows, load, sources=("zone", "park", "unknown")):
    spec = spark.createDataFrame([("zone", "c"), ("park", "c"), ("unknown", "")], "dataset string, collection string")
    result = snapshot_changes.load_changes(store, _snapshot(spark, rows), spec, sources, load, complex_datasets=["zone"])
    return result, sorted(tuple(r) for r in snapshot_changes.changes_of(store, load).collect())


def test_only_differing_entities_change(spark):
    store = ServedStore(spark)
    first = [("zone", "zone", 1, "a", SQUARE), ("zone", "zone", 1, "a", SQUARE), ("zone", "zone", 2, "b", BOWTIE),
             ("zone", "zone", 3, "", None), ("park", "park", 9, "p", SQUARE), ("zone", "park", 8, "other", SQUARE),
             ("unknown", "unknown", 7, "u", None)]
    result, changes = _load(store, spark, first, "one")
    assert result.loaded == ["park", "zone"]
    assert changes == [("park", 9, "insert", 0, 1), ("zone", 1, "insert", 0, 2), ("zone", 2, "insert", 0, 1), ("zone", 3, "insert", 0, 1)]
    before = {r[0]: r[1] for r in store.spark.sql(f"SELECT dataset, min(_metadata.file_path) FROM {store.name('entity')} GROUP BY 1").collect()}

    # One copy fewer, repaired geometry as before, a blank that became null, a new entity.
    second = [first[1], first[2], ("zone", "zone", 3, None, ""), ("zone", "zone", 4, "new", BOWTIE), first[4]]
    assert _load(store, spark, second, "two")[1] == [("zone", 1, "update", 2, 1), ("zone", 4, "insert", 0, 1)]
    served = {(r.entity, r.name, r.geometry_type) for r in dl.served_entities(store).where("dataset = 'zone'").collect()}
    assert served == {(1, "a", "Polygon"), (2, "b", "MultiPolygon"), (3, None, None), (4, "new", "MultiPolygon")}
    pieces = store.read("entity_subdivided").groupBy("entity").count().collect()
    assert {(r.entity, r["count"]) for r in pieces} == {(1, 1), (2, 2), (4, 2)}
    after = {r[0]: r[1] for r in store.spark.sql(f"SELECT dataset, min(_metadata.file_path) FROM {store.name('entity')} GROUP BY 1").collect()}
    assert after["park"] == before["park"] and after["zone"] != before["zone"]
    assert _load(store, spark, second, "three")[1] == []

    # Unparseable text refuses its source, also in a row of another dataset; a source without rows is cleared.
    result, changes = _load(store, spark, [*second[:2], ("zone", "park", 5, "x", "POINT (1")], "four")
    assert result.failed == ["zone"] and changes == [("park", 9, "delete", 1, 0)]
    assert {r.entity for r in dl.served_entities(store).collect()} == {1, 2, 3, 4}


def test_a_full_load_leaves_nothing_to_change(spark):
    store = ServedStore(spark)
    rows = [("zone", "zone", 1, "a", SQUARE), ("zone", "zone", 2, "", BOWTIE)]
    spec = spark.createDataFrame([("zone", "c")], "dataset string, collection string")
    columns = "old_entity string, source string, entity string, entry_date string, start_date string, end_date string, status string, notes string"
    dl.load_dataset_snapshots(store, _snapshot(spark, rows), spark.createDataFrame([], columns), spec)
    assert _load(store, spark, rows, "again", ["zone"])[1] == []
