import pytest

from oracle import assert_same_rows
from parcelflow.operators import catalogue, exports
from parcelflow.plans import catalogue_jobs as jobs

CASES = [
    (jobs.export_entity, exports.EXPORT_ENTITY_SQL),
    (jobs.export_old_entity, exports.EXPORT_OLD_ENTITY_SQL),
    (jobs.export_organisation, exports.EXPORT_ORGANISATION_SQL),
    (jobs.export_typology, exports.EXPORT_TYPOLOGY_SQL),
    (jobs.export_attribution, exports.EXPORT_ATTRIBUTION_SQL),
    (jobs.export_licence, exports.EXPORT_LICENCE_SQL),
    (jobs.export_lookup, exports.EXPORT_LOOKUP_SQL),
    (jobs.export_dataset_catalogue, catalogue.DATASET_CATALOGUE_SQL),
    (jobs.valid_datasets, catalogue.VALID_DATASETS_SQL),
    (jobs.datasets_by_collection, catalogue.DATASETS_BY_COLLECTION_SQL),
    (jobs.dataset_freshness, catalogue.DATASET_FRESHNESS_SQL),
    (jobs.dataset_publication, catalogue.DATASET_PUBLICATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_publication_counts_bounded(spark, sf_small):
    rows = jobs.dataset_publication(spark, sf_small).collect()
    assert rows and all(r.publisher_count <= r.expected_publisher_count for r in rows)


def test_publication_estimate_within_error(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        exact = {r[0]: r for r in jobs.dataset_publication(spark, folder).collect()}
        approx = {r[0]: r for r in jobs.dataset_publication_approx(spark, folder).collect()}
        assert set(exact) == set(approx)
        for key, e in exact.items():
            for i in (1, 2):
                tolerance = 1 if e[i] < 20 else 0.05 * e[i]
                assert abs(approx[key][i] - e[i]) <= tolerance and approx[key][i] >= 0


def test_themes_rules(spark):
    spec = spark.createDataFrame(
        [("a", "col"), ("b", ""), ("c", None)], "dataset string, collection string"
    ).select("dataset", "collection", *[
        __import__("pyspark.sql.functions", fromlist=["lit"]).lit("").alias(c)
        for c in ["name", "entry_date", "start_date", "end_date", "description", "key_field", "paint_options",
                  "plural", "prefix", "text", "typology", "wikidata", "wikipedia", "attribution", "licence",
                  "consideration", "github_discussion", "entity_minimum", "entity_maximum", "phase", "realm",
                  "replacement_dataset"]
    ])
    themes = spark.createDataFrame(
        [("a", "z"), ("a", "B"), ("a", "z"), ("a", None), ("b", None), ("x", "orphan")], "dataset string, theme string"
    )
    rows = {r.dataset: r for r in catalogue.dataset_catalogue(spec, themes).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].themes == "{B,z,z}"
    assert rows["b"].themes is None
    assert rows["a"].name is None and rows["a"].version is None
    assert [r.dataset for r in catalogue.valid_datasets(spec).collect()] == ["a"]


def test_publication_estimate_at_large_cardinality(spark):
    from pyspark.sql import functions as F

    # Sources made up for the test: thousands of organisations in one dataset, a hot one
    # holding a third of all sources, some without endpoints.
    ids = spark.range(0, 30000)
    sources = ids.select(
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("source"),
        F.when(F.col("id") % 3 == 0, F.lit("org-hot")).otherwise(
            F.concat(F.lit("org-"), (F.col("id") % 5000).cast("string"))
        ).alias("organisation"),
        F.when(F.col("id") % 2 == 0, F.lit("ep")).otherwise(F.lit("")).alias("endpoint"),
        F.array(F.lit("big"), F.concat(F.lit("small-"), (F.col("id") % 3).cast("string"))).alias("pipelines"),
    )
    exact = {r[0]: r for r in catalogue.dataset_publication(sources).collect()}
    approx = {r[0]: r for r in catalogue.dataset_publication_approx(sources).collect()}
    assert set(exact) == set(approx) and exact["big"].expected_publisher_count > 3000
    for key, e in exact.items():
        for i in (1, 2):
            tolerance = 1 if e[i] < 20 else 0.05 * e[i]
            assert abs(approx[key][i] - e[i]) <= tolerance


def test_freshness_by_collection(spark, sf_small, odd_dir):
    from parcelflow.plans import catalogue_jobs

    for folder in (sf_small, odd_dir):
        fresh = {r[0]: r for r in catalogue_jobs.dataset_freshness(spark, folder).collect()}
        groups = {}
        for r in spark.read.parquet(f"{folder}/spec_dataset.parquet").collect():
            if r.collection:
                groups.setdefault(r.collection, []).append(fresh.get(r.dataset))
        want = set()
        for name, rows in groups.items():
            known = [r for r in rows if r]
            updated = [r.last_updated for r in known if r.last_updated is not None]
            attempts = [r.last_collection_attempt for r in known if r.last_collection_attempt is not None]
            want.add((name, len(rows), len(known), max(updated, default=None), min(updated, default=None), max(attempts, default=None)))
        assert {tuple(r) for r in catalogue_jobs.dataset_freshness_by_collection(spark, folder).collect()} == want
