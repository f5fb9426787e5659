import pytest
from pyspark.sql import functions as F
from parcelflow.operators import routing
from parcelflow.plans import load_jobs


ENTITY = "source string, entity bigint, dataset string, name string"


def test_old_entity_reload_sequence(spark, sf_small, monkeypatch):
    loaded, load = [], load_jobs.xl.load_source_extracts
    monkeypatch.setattr(load_jobs.xl, "load_source_extracts", lambda *a: loaded.append(a[1].split("/")[-1]) or load(*a))
    rows = load_jobs.old_entity_reload_sequence(spark, sf_small).collect()
    assert rows and loaded[1::2] == list(load_jobs.RELOAD_CASES)
    full = {r.source: r for r in load_jobs.snapshot_manifest(spark, sf_small).collect() if r.table_name == "old_entity"}
    for r in rows:
        expect = {"one_row": 1, "header_only": 0, "blank_empty_snapshot": 0,
                  "blank_with_rows": full[r.source].source_rows}[r.case_name]
        assert r.rows_left == expect


def test_route_arrivals_rules(spark):
    spec = spark.createDataFrame([("ds", "col"), ("gone", "")], "dataset string, collection string")
    # ARNs made up for the test, including malformed ones.
    arns = [
        ("e1", "arn:aws:s3:::bucket-1/dataset/ds.sqlite3"),
        ("e2", "arn:aws:s3:::bucket.dots/dataset/ds.sqlite3"),
        ("e3", "arn:aws:s3:::b/catalogue/catalogue.sqlite3"),
        ("e4", "arn:aws:s3:::b/entity.sqlite3"),
        ("e5", "arn:aws:s3:::b/x/ds.tar.sqlite3"),
        ("e6", "arn:aws:s3:::b/x/ds"),
        ("e7", "arn:aws:s3:::/"),
        ("e8", "ARN:aws:s3:::b/ds.sqlite3"),
        ("e9", "arn:aws:s3:::b/gone.sqlite3"),
    ]
    df = spark.createDataFrame(arns, "event_id string, arn string").select(
        "event_id", "arn", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("event_time"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"),
    )
    got = {r.event_id: (r.bucket, r.source, r.action) for r in routing.route_arrivals(df, spec).collect()}
    assert got["e1"] == ("bucket-1", "ds", "dataset")
    assert got["e2"] == (None, None, "invalid_arn")
    assert got["e3"] == ("b", "catalogue", "metadata")
    assert got["e4"] == ("b", "entity", "skipped")
    assert got["e5"] == ("b", "ds.tar", "skipped")
    assert got["e6"] == ("b", "ds", "dataset")
    assert got["e7"] == ("", "", "skipped")
    assert got["e8"][2] == "invalid_arn"
    assert got["e9"][2] == "skipped"
