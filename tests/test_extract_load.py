"""Loads from extract files, and changes to served tables that must keep or replace rows."""

import datetime as dt

import pytest

from parcelflow.functions import json_values as J
from parcelflow.operators import catalogue
from parcelflow.plans import load_jobs
from parcelflow.plans.store import ServedStore
from pyspark.errors import PySparkException
from pyspark.sql import functions as F


def _write(folder, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part-0.csv").write_text(text, encoding="utf-8")


def test_extract_files_serve_what_the_snapshots_do(spark, sf_tiny):
    loaded = load_jobs.load_extract_files(spark, sf_tiny)
    expected = load_jobs.load_dataset_snapshots(spark, sf_tiny)
    assert loaded.count() > 0
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()


def test_failing_replacement_keeps_the_old_rows(spark):
    store = ServedStore(spark)
    store.ensure_table("kept", "n bigint, dataset string", "dataset")
    old = spark.createDataFrame([(1, "a"), (2, None)], "n bigint, dataset string")
    old.write.insertInto(store.name("kept"))
    failing = old.where("dataset = 'a'").withColumn("n", F.raise_error(F.lit("made to fail")).cast("bigint"))
    with pytest.raises(PySparkException):
        store.replace_partitions("kept", failing, replace=["a"])
    assert {(r.n, r.dataset) for r in store.read("kept").collect()} == {(1, "a"), (2, None)}


def test_fact_values_never_change_silently(spark):
    def value(body, kind):
        row = spark.createDataFrame([(body,)], "body string").select(F.parse_json("body").alias("o"))
        return row.select(J.normalised("o", "k", kind)).first()[0]

    assert value('{"k": 1e10}', "string") == "10000000000"
    assert [value(b, "bigint") for b in ('{"k": 12}', '{"k": "12"}', '{"k": 0}', '{"k": ""}', "{}")] == [12, 12, None, None, None]
    for wrong in ('{"k": "abc"}', '{"k": 2.7}', '{"k": "99999999999999999999"}'):
        with pytest.raises(PySparkException, match="not a whole number"):
            value(wrong, "bigint")


def test_endpoint_health(spark):
    sources = spark.createDataFrame(
        [("e1", ["b", "a"]), ("e1", ["a", None]), ("e2", None), ("", ["z"]), (None, ["z"])],
        "endpoint string, pipelines array<string>",
    )
    log = spark.createDataFrame(
        [
            ("e1", "2024-01-01T00:00:00Z", "200"), ("e1", "2024-01-02 00:00:00", "500"),
            ("e1", "2024-01-02 00:00:00", "500"), ("e1", "2024-01-03T00:00:00", None),
            ("e1", "2024-02-31T00:00:00", "200"), ("e1", "", "200"), ("e3", "2024-01-01T00:00:00Z", "200"),
        ],
        "endpoint string, entry_date string, status string",
    )
    day = lambda n: dt.datetime(2024, 1, n)
    found = {r.endpoint: tuple(r)[1:] for r in catalogue.endpoint_health(sources, log).collect()}
    assert found == {"e1": (3, day(3), day(1), 2, day(2), ["a", "b"]), "e2": (0, None, None, 0, None, [])}
