"""Publisher coverage and the comparison of entities with facts; all rows are made up for the tests."""

import json
import os

import pytest

from parcelflow.operators import catalogue, fact_check
from parcelflow.sources.tables import Tables


def test_states_of_publishers(spark):
    sources = spark.createDataFrame(
        [("s1", "org:a", "e1", ["park", "park", None]), ("s2", "org:a", "e2", ["park"]), ("s3", "org:b", "e2", ["park"]),
         ("s4", "org:c", "", ["park"]), ("s5", "org:d", "e3", ["zone"]), ("s6", None, "e1", ["park"]), ("s7", "", "e1", ["park"])],
        "source string, organisation string, endpoint string, pipelines array<string>",
    )
    log = spark.createDataFrame(
        [("e1", "2025-01-01T00:00:00", "200"), ("e2", "2025-01-02T00:00:00", "200"), ("e2", "2025-01-03T00:00:00", "404")],
        "endpoint string, entry_date string, status string",
    )
    resource = spark.createDataFrame(
        [("r1", "2024-05-01", ["e1", "e2"]), ("r2", "2024-06-01", ["e2"]), ("r3", "", ["e3"]), ("r4", None, ["e3"])],
        "resource string, start_date string, endpoints array<string>",
    )
    organisation = spark.createDataFrame([("org:a", "10"), ("org:b", ""), ("org:c", "12")], "organisation string, entity string")
    entities = spark.createDataFrame(
        [("park", 1, "10"), ("park", 1, "10"), ("park", 2, "10"), ("zone", 3, "10"), ("park", 4, None), ("park", 5, "12")],
        "dataset string, entity bigint, organisation_entity string",
    )
    rows = catalogue.publisher_coverage(sources, log, resource, organisation, entities).collect()
    got = {(r.dataset, r.organisation): (r.state, str(r.last_success)[:10], r.last_updated, r.entities) for r in rows}
    assert got == {
        ("park", "org:a"): ("collected", "2025-01-02", "2024-06-01", 2),
        ("park", "org:b"): ("failing", "2025-01-02", "2024-06-01", 0),
        ("park", "org:c"): ("no_endpoint", "None", None, 1),
        ("zone", "org:d"): ("never_tried", "None", None, 0),
    }


def test_newest_facts_against_rows(spark):
    columns = ["entity", "name", "reference", "prefix", "typology", "quality", "entry_date", "start_date", "end_date", "json"]
    rows = [(1, {"name": "a", "json": '{"height":"3","notes":""}'}), (1, {"name": "b"}), (2, {"entry_date": "2024-01-01"})]
    entities = spark.createDataFrame(
        [tuple({"entity": e, **r}.get(c) for c in columns) for e, r in rows], "entity bigint, " + ", ".join(f"{c} string" for c in columns[1:])
    )
    facts = spark.createDataFrame(
        [(1, "name", "b", "2024"), (1, "name", "z", "2024"), (1, "height", "4", "2024"), (1, "height", "3", None),
         (1, "notes", None, "2024"), (1, "geometry", "x", "2024"), (1, None, "x", "2024"), (None, "name", "x", "2024"),
         (2, "entry-date", "2024-01-02", None), (2, "entry-date", "2024-01-03", None), (9, "name", "x", "2024")],
        "entity bigint, field string, value string, entry_date string",
    )
    got = sorted(map(tuple, fact_check.entity_fact_mismatches(entities, facts).collect()))
    assert got == [(1, "height", ["4"], ["3"]), (2, "entry-date", ["2024-01-02", "2024-01-03"], ["2024-01-01"])]
