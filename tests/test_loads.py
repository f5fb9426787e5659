import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import dataset_load as dl
from parcelflow.plans import load_jobs, metadata_load as ml
from parcelflow.plans.store import ServedStore
from parcelflow.sources.tables import Tables


@pytest.fixture(scope="module")
def loaded(spark, sf_small):
    t = Tables(spark, sf_small)
    store = ServedStore(spark)
    result = dl.load_dataset_snapshots(store, t.snapshot_entity, t.snapshot_old_entity, t.spec_dataset)
    return store, result, t


def test_load_publishes_scoped_rows_and_refuses_bad_sources(spark, loaded):
    store, result, t = loaded
    assert result.failed and set(result.failed).isdisjoint(result.loaded)
    served = dl.served_entities(store)
    assert served.where(F.col("dataset").isin(result.failed)).count() == 0
    quarantine = {r.source for r in load_jobs.quarantine_unparseable_geometry(spark, t.folder).where("valid_source").collect()}
    assert quarantine == set(result.failed)
    audit = {r.source: r for r in load_jobs.load_audit(spark, t.folder).collect()}
    per = {r.dataset: r[1] for r in served.groupBy("dataset").count().collect()}
    for source, a in audit.items():
        assert a.published == per.get(source, 0)
        assert a.status == ("failed" if source in result.failed else "loaded")


def test_reload_is_idempotent_and_failed_source_keeps_old_rows(spark, loaded):
    store, result, t = loaded
    before = Counter(map(tuple, dl.served_entities(store).collect()))
    old_before = Counter(map(tuple, dl.served_old_entities(store).collect()))
    dl.load_dataset_snapshots(store, t.snapshot_entity, t.snapshot_old_entity, t.spec_dataset)
    assert Counter(map(tuple, dl.served_entities(store).collect())) == before
    assert Counter(map(tuple, dl.served_old_entities(store).collect())) == old_before
    # A source that now fails keeps the rows it published before (truncated WKT made up for the test).
    bad = t.snapshot_entity.limit(1).select(
        *[F.lit("POLYGON((0 0,1 0").alias(c) if c == "geometry" else F.col(c) for c in t.snapshot_entity.columns]
    ).withColumn("source", F.lit(result.loaded[0]))
    dl.load_dataset_snapshots(
        store, t.snapshot_entity.unionByName(bad), t.snapshot_old_entity, t.spec_dataset, sources=[result.loaded[0]]
    )
    assert Counter(map(tuple, dl.served_entities(store).collect())) == before


def test_no_unrepaired_candidate_is_served(spark, loaded):
    store, _, _ = loaded
    from parcelflow.functions import geometry as G

    left = store.read("entity").select(G.repair("geometry").alias("r")).where("r.outcome in ('multi', 'collection')")
    assert left.count() == 0


def test_subdivided_pieces_cover_complex_dataset(spark, loaded):
    store, result, _ = loaded
    pieces = store.read("entity_subdivided")
    assert set(r.dataset for r in pieces.select("dataset").distinct().collect()) <= set(dl.COMPLEX_DATASETS)
    assert pieces.agg(F.max("vertices")).collect()[0][0] <= 256
    areas = dl.served_entities(store).where(F.col("dataset").isin(list(dl.COMPLEX_DATASETS))).groupBy("entity").agg(
        F.sum("geometry_area").alias("a")
    )
    cut = pieces.groupBy("entity").agg(F.sum("area").alias("p"))
    diff = areas.join(cut, "entity").where(F.abs(F.col("a") - F.col("p")) > 1e-9 * F.greatest(F.lit(1.0), F.col("a")))
    assert diff.count() == 0


def test_metadata_load_prunes_partitions(spark, loaded):
    store, result, t = loaded
    spec = t.spec_dataset.where(F.col("dataset") != F.lit(result.loaded[0]))

    class Narrow(Tables):
        def read(self, name):
            return spec if name == "spec_dataset" else super().read(name)

    counts = {r.table_name: r.row_count for r in ml.load_metadata_snapshot(store, Narrow(spark, t.folder)).collect()}
    assert counts["organisation"] == 400
    assert result.loaded[0] not in store.existing_partitions("entity")
    assert store.read("old_entity").where(F.col("dataset") == result.loaded[0]).count() == (
        t.snapshot_old_entity.where(F.col("source") == result.loaded[0]).count()
    )


def test_publish_failure_keeps_old_rows(spark):
    store = ServedStore(spark)
    ml.ensure_metadata_tables(store)
    good = spark.createDataFrame([("a", "x", "t", "e", "s", "d")], "licence string, text string, entry_date string, start_date string, end_date string, extra string").drop("extra")
    store.replace_table("licence", good)
    bad = good.withColumn("text", F.raise_error(F.lit("export failed")).cast("string"))
    with pytest.raises(Exception):
        store.replace_table("licence", bad)
    assert [r.licence for r in store.read("licence").collect()] == ["a"]


def test_metadata_blank_extract_keeps_table(spark):
    store = ServedStore(spark)
    ml.ensure_metadata_tables(store)
    rows = spark.createDataFrame([("a", "x", "t", "e", "s")], "licence string, text string, entry_date string, start_date string, end_date string")
    store.replace_table("licence", rows)
    assert not ml.publish_metadata_table(store, "licence", rows.limit(0))
    assert store.read("licence").count() == 1
    assert ml.publish_metadata_table(store, "licence", rows.limit(0), has_header=True)
    assert store.read("licence").count() == 0


def test_round_trips(spark, sf_small):
    t = Tables(spark, sf_small)
    back = load_jobs.entity_extract_round_trip(spark, sf_small)
    assert back.schema == t.snapshot_entity.schema or back.columns == t.snapshot_entity.columns
    assert Counter(map(tuple, t.snapshot_entity.collect())) == Counter(map(tuple, back.collect()))
    from parcelflow.plans import catalogue_jobs

    c = Counter(map(tuple, catalogue_jobs.export_dataset_catalogue(spark, sf_small).collect()))
    assert c == Counter(map(tuple, load_jobs.catalogue_extract_round_trip(spark, sf_small).collect()))


def test_hot_dataset_is_written_by_several_tasks(spark):
    # Rows made up for the test: one dataset holds most of them.
    store = ServedStore(spark)
    store.ensure_table("pieces", "entity BIGINT, payload STRING, dataset STRING", "dataset")
    rows = spark.range(0, 200000).select(
        F.col("id").alias("entity"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("d"), (F.col("id") % 10).cast("string"))).alias("dataset"),
    ).repartition(8)
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        store.replace_partitions("pieces", rows)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    table = store.read("pieces")
    files = table.where("dataset = 'hot'").inputFiles()
    assert len(files) > 1
    assert table.count() == 200000


def test_loads_of_an_unchanged_snapshot_keep_its_served_entities(spark, sf_tiny, monkeypatch):
    """Only the source with another row is parsed and repaired again; a stopped load is made up for."""
    t, store = Tables(spark, sf_tiny), ServedStore(spark)
    load = lambda rows: dl.load_dataset_snapshots(
        store, rows, t.snapshot_old_entity, t.spec_dataset, keep_unchanged=True
    )
    files = lambda: {tuple(r) for r in store.read("entity").select("dataset", F.input_file_name()).distinct().collect()}
    # The first load stops before its entities are served.
    swap = ServedStore.swap_partitions
    with monkeypatch.context() as stopped:
        stopped.setattr(ServedStore, "swap_partitions", lambda self, table, *a, **k: 1 / 0 if table == "entity" else swap(self, table, *a, **k))
        with pytest.raises(ZeroDivisionError):
            load(t.snapshot_entity)
    loaded = load(t.snapshot_entity)
    before, served = files(), Counter(map(str, dl.served_entities(store).collect()))
    assert load(t.snapshot_entity) == loaded
    assert files() == before and store.read("entity_subdivided").count() > 0
    other = min(d for d, _ in before if d != "flood-risk-zone")
    changed = t.snapshot_entity.withColumn("name", F.when(F.col("source") == other, "renamed").otherwise(F.col("name")))
    load(changed)
    assert {d for d, _ in before ^ files()} == {other}
    load(t.snapshot_entity)
    assert Counter(map(str, dl.served_entities(store).collect())) == served
    # Made-up rows of another dataset, with broken geometry, refuse the load of a served source.
    broken = t.snapshot_entity.where(F.col("source") == other).limit(1).withColumns(
        {"dataset": F.lit("elsewhere"), "geometry": F.lit("POLYGON ((0 0,")}
    )
    assert other in load(t.snapshot_entity.unionByName(broken)).failed
