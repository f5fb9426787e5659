import json
import os
import sqlite3
from collections import Counter

import pytest

from parcelflow.plans import fact_jobs
from parcelflow.operators import facts
from parcelflow.sources.fact_api import read_fact_pages
from parcelflow.sources.sqlite import read_sqlite


def _snapshot(path, rows):
    conn = sqlite3.connect(path)
    conn.execute("CREATE TABLE old_entity (old_entity TEXT PRIMARY KEY, entity INTEGER, status TEXT, notes TEXT)")
    conn.executemany("INSERT INTO old_entity VALUES (?, ?, ?, ?)", rows)
    conn.commit()
    conn.close()


def test_sqlite_snapshots_read_as_text_in_many_partitions(spark, tmp_path):
    # Small snapshot rows made up for the test, with blanks, NULLs, newlines and non-ASCII text.
    a = [(str(7000 + i), "" if i % 3 == 0 else 100 + i, "410", None if i % 2 else "línea\nzwei") for i in range(25)]
    b = [("9001", None, "301", ""), ("9002", 5, "", " padded ")]
    _snapshot(tmp_path / "alpha-zone.sqlite3", a)
    _snapshot(tmp_path / "beta-zone.sqlite3", b)
    df = read_sqlite(spark, [str(tmp_path / "alpha-zone.sqlite3"), str(tmp_path / "beta-zone.sqlite3")],
                     "old_entity", rows_per_partition=4)
    assert df.columns == ["source", "rowid", "old_entity", "entity", "status", "notes"]
    assert df.rdd.getNumPartitions() >= 8
    want = Counter(
        [("alpha-zone", i + 1, r[0], None if r[1] is None else str(r[1]), r[2], r[3]) for i, r in enumerate(a)]
        + [("beta-zone", i + 1, r[0], None if r[1] is None else str(r[1]), r[2], r[3]) for i, r in enumerate(b)]
    )
    assert Counter(map(tuple, df.collect())) == want


@pytest.mark.parametrize("ids, most", [([1, 10**12], 2), ([-(2**63), 0, 2**63 - 1], 3), (range(0, 10**9, 10**6), 300)])
def test_sparse_rowids_make_few_partitions(spark, tmp_path, ids, most):
    """A snapshot made up for the test, with rows far apart."""
    with sqlite3.connect(tmp_path / "far.sqlite3") as conn:
        conn.execute("CREATE TABLE entity (entity INTEGER PRIMARY KEY, name TEXT)")
        conn.executemany("INSERT INTO entity VALUES (?, 'x')", [(i,) for i in ids])
    df = read_sqlite(spark, [str(tmp_path / "far.sqlite3")], "entity", rows_per_partition=20)
    assert df.rdd.getNumPartitions() <= most
    assert sorted(r.rowid for r in df.collect()) == list(ids)


def test_fact_pages_follow_next_url_over_file_urls(spark, tmp_path, sf_small):
    # Pages written from the test tables' own fact pages, served through file: URLs.
    rows = spark.read.parquet(os.path.join(sf_small, "fact_page.parquet")).dropDuplicates(["url"]).collect()
    name = {r.url: f"p{i}.json" for i, r in enumerate(rows)}
    pages = {}
    for r in rows:
        body = json.loads(r.body)
        if body.get("next_url") in name:
            body["next_url"] = (tmp_path / name[body["next_url"]]).as_uri()
        elif body.get("next_url") is not None:
            body["next_url"] = None
        (tmp_path / name[r.url]).write_text(json.dumps(body))
        pages[r.url] = r
    chains = fact_jobs.fact_page_chains(spark, sf_small).where("position = 0").collect()
    head = chains[0]
    first = {head.dataset: (tmp_path / name[head.head_url]).as_uri()}
    (tmp_path / "start").mkdir()
    for d, uri in first.items():
        os.symlink(uri[len("file://"):], tmp_path / "start" / f"{d}.json")
    fetched = read_fact_pages(spark, list(first), (tmp_path / "start").as_uri() + "/{dataset}.json")
    expected = fact_jobs.fact_page_chains(spark, sf_small).where(f"head_url = '{head.head_url}'").count()
    assert fetched.count() == expected
    assert fetched.select("dataset").distinct().collect()[0][0] == head.dataset
    got_rows = facts.fact_page_chains(facts.distinct_pages(fetched)).groupBy().sum("rows").collect()[0][0]
    want_rows = fact_jobs.fact_page_chains(spark, sf_small).where(f"head_url = '{head.head_url}'").groupBy().sum("rows").collect()[0][0]
    assert got_rows == want_rows


def test_sync_from_api_equals_sync_of_the_same_chains(spark, tmp_path, sf_small):
    from pyspark.sql import functions as F

    from parcelflow.plans.store import ServedStore
    from parcelflow.sources.tables import Tables

    # The test tables' own pages, re-served as files; one chain (the earliest) per dataset.
    t = Tables(spark, sf_small)
    rows = spark.read.parquet(os.path.join(sf_small, "fact_page.parquet")).dropDuplicates(["url"]).collect()
    name = {r.url: f"p{i}.json" for i, r in enumerate(rows)}
    for r in rows:
        body = json.loads(r.body)
        nxt = body.get("next_url")
        body["next_url"] = (tmp_path / name[nxt]).as_uri() if nxt in name else None
        (tmp_path / name[r.url]).write_text(json.dumps(body))
    synced = fact_jobs.synced_pages(t)
    chained = facts.chain_pages(synced)
    heads = chained.where("position = 0").groupBy("dataset").agg(
        F.min_by("head_url", F.struct("head_fetched_at", "head_url")).alias("head_url")
    ).collect()
    (tmp_path / "start").mkdir()
    for h in heads:
        os.symlink(tmp_path / name[h.head_url], tmp_path / "start" / f"{h.dataset}.json")
    from parcelflow.plans import catalogue_jobs

    for r in catalogue_jobs.datasets_by_collection(spark, sf_small).collect():
        for d in r.datasets:
            start = tmp_path / "start" / f"{d}.json"
            if not start.exists():
                start.write_text(json.dumps({"rows": [], "filtered_table_rows_count": 0, "next_url": None}))
    store = ServedStore(spark)
    got = fact_jobs.sync_facts_from_api(store, t, (tmp_path / "start").as_uri() + "/{dataset}.json")
    chosen = [h.head_url for h in heads]
    want = facts.upsert_facts(None, facts.fact_objects(chained.where(F.col("head_url").isin(chosen))))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_load_dataset_from_sqlite_snapshots(spark, tmp_path):
    from pyspark.sql import functions as F

    from parcelflow.plans import dataset_load as dl
    from parcelflow.plans.store import ServedStore

    # Two tiny snapshots made up for the test: one clean, one with truncated WKT.
    def snapshot(name, entities, olds):
        conn = sqlite3.connect(tmp_path / f"{name}.sqlite3")
        cols = ["entity", "name", "entry_date", "start_date", "end_date", "dataset", "json", "organisation_entity",
                "prefix", "reference", "typology", "geojson", "geometry", "point", "quality"]
        conn.execute("CREATE TABLE entity (" + ", ".join(f"{c} {'INTEGER' if c == 'entity' else 'TEXT'}" for c in cols) + ")")
        conn.executemany(f"INSERT INTO entity VALUES ({','.join('?' * len(cols))})", entities)
        conn.execute("CREATE TABLE old_entity (old_entity TEXT PRIMARY KEY, entity INTEGER, entry_date TEXT, "
                     "start_date TEXT, end_date TEXT, status TEXT, notes TEXT)")
        conn.executemany("INSERT INTO old_entity VALUES (?,?,?,?,?,?,?)", olds)
        conn.commit()
        conn.close()

    def row(i, ds, wkt):
        return (i, f"n{i}", "2024-01-01", "", "", ds, "", "", ds, f"R{i}", "geography", "", wkt, "", "")

    snapshot("good-zone", [row(1, "good-zone", "POLYGON((0 0,4 4,4 0,0 4,0 0))"), row(2, "other", ""),
                           row(3, "good-zone", "")], [("501", "", "2024-01-01", "", "", "410", "")])
    snapshot("bad-zone", [row(10, "bad-zone", "POLYGON((0 0,1 0")], [("601", 10, "", "", "", "301", "")])
    spec = spark.createDataFrame([("good-zone", "c"), ("bad-zone", "c")], "dataset string, collection string")
    store = ServedStore(spark)
    result = dl.load_sqlite_snapshots(
        store, [str(tmp_path / "good-zone.sqlite3"), str(tmp_path / "bad-zone.sqlite3")], spec
    )
    assert result.loaded == ["good-zone"] and result.failed == ["bad-zone"]
    served = {r.entity: r for r in dl.served_entities(store).collect()}
    assert set(served) == {1, 3}
    assert served[1].geometry_type == "MultiPolygon" and served[1].geometry_area == 8.0
    assert served[3].geometry_type is None and served[3].start_date is None
    old = dl.served_old_entities(store).collect()
    assert [(r.old_entity, r.entity, r.dataset) for r in old] == [(501, None, "good-zone")]
    assert store.read("entity").where(F.col("dataset") == "bad-zone").count() == 0


def test_metadata_load_from_sqlite_catalogue(spark, tmp_path):
    from parcelflow.operators.catalogue import CATALOGUE_COLUMNS
    from parcelflow.plans import metadata_load as ml
    from parcelflow.plans.store import ServedStore
    from parcelflow.sources.sqlite import SqliteMetadataTables

    # A tiny catalogue snapshot made up for the test.
    path = tmp_path / "catalogue.sqlite3"
    conn = sqlite3.connect(path)
    spec_cols = [c for c in CATALOGUE_COLUMNS if c not in ("themes", "version", "attribution_id", "licence_id")]
    spec_cols += ["attribution", "licence"]
    conn.execute(f"CREATE TABLE dataset ({', '.join(c + ' TEXT' for c in spec_cols)})")
    def ds(name, collection):
        return tuple(name if c == "dataset" else collection if c == "collection" else "" for c in spec_cols)
    conn.executemany(f"INSERT INTO dataset VALUES ({','.join('?' * len(spec_cols))})",
                     [ds("a-zone", "a"), ds("b-zone", ""), ds("c-zone", "c")])
    conn.execute("CREATE TABLE dataset_theme (dataset TEXT, theme TEXT)")
    conn.executemany("INSERT INTO dataset_theme VALUES (?, ?)", [("a-zone", "z"), ("a-zone", "b"), ("b-zone", None)])
    conn.execute("CREATE TABLE organisation (organisation TEXT, name TEXT, combined_authority TEXT, entry_date TEXT, "
                 "start_date TEXT, end_date TEXT, entity INTEGER, local_authority_type TEXT, official_name TEXT, "
                 "region TEXT, statistical_geography TEXT, website TEXT)")
    conn.execute("INSERT INTO organisation VALUES ('org:1', 'One', '', '', '', '', 5, '', '', '', '', '')")
    for kind, cols in [("typology", ["typology", "name", "description", "entry_date", "start_date", "end_date",
                                     "plural", "text", "wikidata", "wikipedia"]),
                       ("attribution", ["attribution", "text", "entry_date", "start_date", "end_date"]),
                       ("licence", ["licence", "text", "entry_date", "start_date", "end_date"])]:
        conn.execute(f"CREATE TABLE {kind} ({', '.join(c + ' TEXT' for c in cols)})")
        conn.execute(f"INSERT INTO {kind} VALUES ({','.join('?' * len(cols))})", (f"{kind}-1",) + ("",) * (len(cols) - 1))
    conn.execute("CREATE TABLE source (source TEXT, endpoint TEXT, organisation TEXT)")
    conn.executemany("INSERT INTO source VALUES (?, ?, ?)", [("s1", "e1", "org:1"), ("s2", "", "org:2")])
    conn.execute("CREATE TABLE source_pipeline (source TEXT, pipeline TEXT)")
    conn.executemany("INSERT INTO source_pipeline VALUES (?, ?)", [("s1", "a-zone"), ("s2", "a-zone"), ("s2", "c-zone")])
    conn.execute("CREATE TABLE resource (resource TEXT, start_date TEXT, end_date TEXT, entry_date TEXT)")
    conn.execute("INSERT INTO resource VALUES ('r1', '2024-01-02', '', '2024-01-03')")
    conn.execute("CREATE TABLE resource_endpoint (resource TEXT, endpoint TEXT)")
    conn.execute("INSERT INTO resource_endpoint VALUES ('r1', 'e1')")
    conn.execute("CREATE TABLE log (endpoint TEXT, entry_date TEXT, status TEXT)")
    conn.executemany("INSERT INTO log VALUES (?, ?, ?)", [("e1", "2024-02-01T00:00:00Z", "200"), ("e1", "", "")])
    conn.execute("CREATE TABLE lookup (entity INTEGER, prefix TEXT, reference TEXT, entry_date TEXT, start_date TEXT, "
                 "end_date TEXT, endpoint TEXT, organisation TEXT, resource TEXT, entry_number TEXT)")
    conn.execute("INSERT INTO lookup VALUES (7, 'a-zone', 'A1', '', '', '', '', '', '', '1')")
    conn.commit()
    conn.close()

    store = ServedStore(spark)
    counts = {r.table_name: r.row_count for r in ml.load_metadata_snapshot(store, SqliteMetadataTables(spark, str(path))).collect()}
    assert counts == {"dataset": 2, "typology": 1, "organisation": 1, "dataset_collection": 1,
                      "dataset_publication": 2, "attribution": 1, "licence": 1}
    cat = {r.dataset: r for r in store.read("dataset").collect()}
    assert cat["a-zone"].themes == "{b,z}" and cat["b-zone"].themes is None and cat["b-zone"].collection is None
    pub = {r.dataset_publication: (r.expected_publisher_count, r.publisher_count) for r in store.read("dataset_publication").collect()}
    assert pub == {"a-zone": (2, 1), "c-zone": (1, 0)}
    fresh = store.read("dataset_collection").collect()[0]
    assert (fresh.dataset_collection, fresh.resource, fresh.last_updated, fresh.last_collection_attempt) == (
        "a-zone", "r1", "2024-01-02", "2024-02-01T00:00:00Z")
