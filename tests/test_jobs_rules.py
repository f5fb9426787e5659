import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelflow.functions.normalise import ConformError, conform
from parcelflow.plans import catalogue_jobs, dataset_load, fact_jobs, load_jobs
from parcelflow.plans.metadata_load import load_source
from parcelflow.plans.store import ServedStore
from parcelflow.sources.tables import Tables


def test_conform_binds_by_name_and_fails_loudly(spark):
    rows = spark.createDataFrame(
        [("", "12", "n"), (None, "13", "")], "entity string, old_entity string, notes string"
    )
    out = conform(rows, dataset_load.OLD_ENTITY_SCHEMA).collect()
    assert [r.old_entity for r in out] == [12, 13]
    assert out[0].entity is None and out[1].notes is None and out[0].status is None
    with pytest.raises(ConformError):
        conform(rows.withColumn("extra", F.lit("x")), dataset_load.OLD_ENTITY_SCHEMA)
    # A key that is not a whole number, made up for the test.
    bad = spark.createDataFrame([("12a",)], "old_entity string")
    with pytest.raises(Exception):
        conform(bad, dataset_load.OLD_ENTITY_SCHEMA).collect()


def test_conform_old_entity_job_keeps_loaded_sources_only(spark, sf_small):
    out = load_jobs.conform_old_entity(spark, sf_small)
    audit = {r.source: r for r in load_jobs.load_audit(spark, sf_small).collect()}
    per = {r.dataset: r[1] for r in out.groupBy("dataset").count().collect()}
    assert per == {s: a.old_entities for s, a in audit.items() if a.old_entities}


def test_fact_load_counts_brute_force(spark, sf_small):
    rows = pq.read_table(os.path.join(sf_small, "fact_page.parquet")).to_pylist()
    pages = {}
    for r in rows:
        pages.setdefault(r["url"], r)
    body = {u: json.loads(p["body"]) for u, p in pages.items()}
    synced = {r.dataset for r in catalogue_jobs.export_dataset_catalogue(spark, sf_small).collect() if r.collection}
    pointed = {b.get("next_url") for b in body.values()}
    want = {}
    for head in pages:
        if head in pointed or pages[head]["dataset"] not in synced:
            continue
        seen, cur, objs, expected = [], head, [], None
        while cur in pages and cur not in seen:
            seen.append(cur)
            page_rows = body[cur].get("rows") or []
            objs += page_rows
            if page_rows:
                expected = body[cur].get("filtered_table_rows_count")
            cur = body[cur].get("next_url")
        facts = {o.get("fact") for o in objs if o.get("fact")}
        want[head] = (pages[head]["dataset"], len(seen), len(objs), len(facts), expected)
    got = {r.head_url: (r.dataset, r.pages, r.loaded, r.distinct_facts, r.expected)
           for r in fact_jobs.fact_load_counts(spark, sf_small).collect()}
    assert got == want


def test_load_source_routes(spark, sf_small):
    t = Tables(spark, sf_small)
    audit = {r.source: r for r in load_jobs.load_audit(spark, sf_small).collect()}
    loaded = next(s for s, a in audit.items() if a.status == "loaded" and a.published)
    failed = next(s for s, a in audit.items() if a.status == "failed")
    store = ServedStore(spark)
    r = load_source(store, t, loaded).collect()[0]
    assert (r.action, r.outcome, r.entity_rows, r.old_entity_rows) == (
        "dataset", "loaded", audit[loaded].published, audit[loaded].old_entities)
    assert tuple(load_source(store, t, failed).collect()[0])[1:] == ("dataset", "failed", 0, 0)
    assert tuple(load_source(store, t, "entity").collect()[0])[1:] == ("skipped", "none", 0, 0)
    assert tuple(load_source(store, t, "catalogue").collect()[0])[1:] == ("metadata", "loaded", 0, 0)
    assert store.read("entity").select("dataset").distinct().collect()[0][0] == loaded


def test_metadata_manifest_counts_each_extract(spark, sf_small):
    manifest = {r.extract_name: (r.rows, r.has_header) for r in load_jobs.metadata_extract_manifest(spark, sf_small).collect()}
    jobs = {
        "dataset": catalogue_jobs.export_dataset_catalogue, "organisation": catalogue_jobs.export_organisation,
        "typology": catalogue_jobs.export_typology, "dataset_collection": catalogue_jobs.dataset_freshness,
        "dataset_publication": catalogue_jobs.dataset_publication, "lookup": catalogue_jobs.export_lookup,
        "attribution": catalogue_jobs.export_attribution, "licence": catalogue_jobs.export_licence,
    }
    for name, job in jobs.items():
        n = job(spark, sf_small).count()
        assert manifest[name] == (n, n > 0)


def test_audit_counts_are_consistent(spark, sf_small):
    for r in load_jobs.geometry_audit_by_dataset(spark, sf_small).collect():
        assert r.candidates == r.multi + r.collection + r.left_invalid
        assert r.with_geometry <= r.rows
    repaired = load_jobs.repair_geometries(spark, sf_small)
    assert repaired.where("changed and not candidate").count() == 0
    assert repaired.where("changed and area is null").count() == 0
