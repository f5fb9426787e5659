"""Loads either publish a whole result or leave the served tables as they were."""

import pytest
from pyspark.sql import functions as F

from parcelflow.functions.normalise import conform
from parcelflow.operators import facts
from parcelflow.operators import geometry as geo
from parcelflow.plans import dataset_load, metadata_load
from parcelflow.plans.store import ServedStore
from parcelflow.sources.tables import Tables


def test_source_with_retired_ids_only_is_loaded(spark, sf_tiny):
    tables, store = Tables(spark, sf_tiny), ServedStore(spark)
    old = tables.snapshot_old_entity
    source = old.join(
        tables.spec_dataset.where("collection != ''"), F.col("source") == F.col("dataset"), "left_semi"
    ).first().source
    result = dataset_load.load_dataset_snapshots(
        store, tables.snapshot_entity.where("false"), old, tables.spec_dataset, sources=[source]
    )
    assert (result.loaded, result.failed) == ([source], [])
    assert store.read("old_entity").count() == old.where(F.col("source") == source).count()


def test_failing_extract_leaves_all_catalogue_tables(spark, sf_tiny, monkeypatch):
    tables, store = Tables(spark, sf_tiny), ServedStore(spark)
    metadata_load.load_metadata_snapshot(store, tables)
    before = {t: store.read(t).inputFiles() for t in metadata_load.SERVED_FROM_EXTRACT}
    whole = metadata_load.metadata_extracts
    for name in ("licence", "lookup"):

        def broken(t, name=name):
            extracts = whole(t)
            fail = F.raise_error(F.lit("broken extract")).cast("string")
            return extracts | {name: extracts[name].withColumn(extracts[name].columns[0], fail)}

        monkeypatch.setattr(metadata_load, "metadata_extracts", broken)
        with pytest.raises(Exception, match="broken extract"):
            metadata_load.load_metadata_snapshot(store, tables)
        assert {t: store.read(t).inputFiles() for t in before} == before


def test_text_behind_a_geometry_is_refused(spark):
    square = "POLYGON((0 0,1 0,1 1,0 0))"
    texts = {square: "parsed", f" {square} \n": "parsed", f"{square})": "unparseable", f"{square} junk": "unparseable"}
    rows = spark.createDataFrame([(t, "") for t in texts], "geometry string, point string")
    assert {r.geometry: r.status for r in geo.with_parse(rows).select("geometry", "_p.status").collect()} == texts


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("key", ["12\n", "9" * 25, "1.5"])
def test_keys_that_are_no_whole_numbers_fail(spark, ansi, key):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a whole number"):
            conform(spark.createDataFrame([(key,)], "entity string"), [("entity", "bigint")]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_many_chains_into_cycles_stay_small(spark):
    """Made-up pages: every chain enters a cycle of two pages of its own, all enter one shared cycle."""
    links = [(f"h{i}", f"a{i}") for i in range(60)] + [(f"a{i}", f"b{i}") for i in range(60)]
    links += [(f"b{i}", f"a{i}") for i in range(30)] + [(f"b{i}", "x") for i in range(30, 60)] + [("x", "y"), ("y", "x")]
    chains = facts.page_chains(spark.createDataFrame(links, "url string, next_url string")).collect()
    got = {}
    for head, position, url in sorted(chains):
        got.setdefault(head, []).append(url)
    assert got == {f"h{i}": [f"h{i}", f"a{i}", f"b{i}", *(["x", "y"] if i >= 30 else [])] for i in range(60)}
