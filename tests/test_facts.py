import datetime as dt
import json
import os

import pyarrow.parquet as pq
from collections import Counter

import pytest

from parcelflow.plans import catalogue_jobs, fact_jobs
from parcelflow.streaming import jobs as stream_jobs

COLUMNS = ["fact", "entity", "field", "value", "entry_date", "start_date", "end_date", "reference_entity", "priority"]
INTS = {"entity", "reference_entity", "priority"}


def falsy(v):
    return not v and v is not True and not (isinstance(v, str) and v != "")


def text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def brute_chains(folder):
    rows = pq.read_table(os.path.join(folder, "fact_page.parquet")).to_pylist()
    pages = {}
    for r in rows:
        pages.setdefault(r["url"], r)
    body = {u: json.loads(p["body"]) for u, p in pages.items()}
    nxt = {u: b.get("next_url") for u, b in body.items()}
    pointed = {n for n in nxt.values() if n is not None}
    chains = {}
    for head in pages:
        if head in pointed:
            continue
        seen, order, cur = set(), [], head
        while cur is not None and cur in pages and cur not in seen:
            seen.add(cur)
            order.append(cur)
            cur = nxt[cur]
        chains[head] = order
    return pages, body, chains


def brute_sync(folder, synced, cutoff=None):
    pages, body, chains = brute_chains(folder)
    heads = sorted(chains, key=lambda h: (pages[h]["fetched_at"], h))
    table = {}
    for head in heads:
        if pages[head]["dataset"] not in synced:
            continue
        if cutoff is not None and not (pages[head]["fetched_at"] < cutoff):
            continue
        for url in chains[head]:
            objs = body[url].get("rows") or []
            if not objs:
                continue
            keys = [k for k in objs[0] if k in COLUMNS]
            for o in objs:
                row = table.setdefault(o["fact"], dict.fromkeys(COLUMNS))
                for k in keys:
                    v = o[k]
                    row[k] = None if falsy(v) else (int(v) if k in INTS else text(v))
    return {f: tuple(r[c] for c in COLUMNS) for f, r in table.items()}


@pytest.fixture(scope="module")
def synced(spark, sf_small):
    cat = catalogue_jobs.export_dataset_catalogue(spark, sf_small)
    return {r.dataset for r in cat.where("collection is not null").collect()}


def test_chains_match_brute_force(spark, sf_small):
    _, body, chains = brute_chains(sf_small)
    want = {(h, i, u) for h, urls in chains.items() for i, u in enumerate(urls)}
    got = {(r.head_url, r.position, r.url) for r in fact_jobs.fact_page_chains(spark, sf_small).collect()}
    assert got == want


def test_sync_matches_sequential_application(spark, sf_small, synced):
    want = brute_sync(sf_small, synced)
    got = {r.fact: tuple(r) for r in fact_jobs.sync_facts(spark, sf_small).collect()}
    assert got == want


@pytest.mark.parametrize("cutoff", [dt.datetime(2000, 1, 1), dt.datetime(2026, 4, 15), dt.datetime(2100, 1, 1)])
def test_upsert_equals_full_sync_for_any_cutoff(spark, sf_small, synced, cutoff):
    want = brute_sync(sf_small, synced)
    got = {r.fact: tuple(r) for r in fact_jobs.upsert_facts(spark, sf_small, cutoff).collect()}
    assert got == want


def test_page_rows_apply_order_is_dense_and_ordered(spark, sf_small):
    rows = fact_jobs.fact_page_rows(spark, sf_small).collect()
    orders = sorted(r.apply_order for r in rows)
    assert orders == list(range(1, len(rows) + 1))


def test_falsy_rules(spark, sf_small):
    pages, body, _ = brute_chains(sf_small)
    want = set()
    for url, b in body.items():
        for i, o in enumerate(b.get("rows") or []):
            for k, v in o.items():
                want.add((url, i, k, falsy(v), None if falsy(v) else text(v)))
    got = {tuple(r) for r in fact_jobs.falsy_to_null_facts(spark, sf_small).collect()}
    assert got == want


def test_sync_stream_equals_batch(spark, sf_small):
    batch = sorted(tuple(r) for r in fact_jobs.sync_facts(spark, sf_small).collect())
    stream = sorted(tuple(r) for r in stream_jobs.sync_facts_stream(spark, sf_small).collect())
    assert stream == batch


def test_freshness_stream_equals_batch(spark, sf_small):
    batch = sorted(tuple(r) for r in catalogue_jobs.dataset_freshness(spark, sf_small).collect())
    stream = sorted(tuple(r) for r in stream_jobs.dataset_freshness_stream(spark, sf_small).collect())
    assert stream == batch


def test_route_stream_equals_batch(spark, sf_small):
    batch = sorted(map(tuple, fact_jobs.route_arrivals(spark, sf_small).collect()), key=str)
    stream = sorted(map(tuple, stream_jobs.route_arrivals_stream(spark, sf_small).collect()), key=str)
    assert stream == batch


def test_sync_stream_over_many_batches_equals_batch(spark, sf_small, tmp_path):
    from parcelflow.plans.store import ServedStore
    from parcelflow.sources.tables import Tables
    from parcelflow.streaming.ingest import FactPageStream

    # Spread the pages (and one repeated copy of each) over several files, out of order.
    raw = spark.read.parquet(os.path.join(sf_small, "fact_page.parquet"))
    staged = str(tmp_path / "pages")
    raw.unionByName(raw).repartition(5).write.parquet(staged)
    job = FactPageStream(spark, Tables(spark, sf_small), ServedStore(spark), str(tmp_path / "held"))
    got = job.run(staged, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    batch = Counter(map(tuple, fact_jobs.sync_facts(spark, sf_small).collect()))
    assert Counter(map(tuple, got.collect())) == batch


def test_inapplicable_object_fails_sync_and_keeps_table(spark, sf_small):
    from pyspark.sql import functions as F

    from parcelflow.operators import facts
    from parcelflow.plans.store import ServedStore
    from parcelflow.sources.tables import Tables

    objects = facts.fact_objects(fact_jobs.synced_chains(Tables(spark, sf_small)))
    store = ServedStore(spark)
    before = Counter(map(tuple, fact_jobs.merge_facts(store, objects).collect()))
    # One object made up for the test: its page's first object carries a key it lacks.
    broken = objects.limit(1).withColumn("page_keys", F.array_union("page_keys", F.array(F.lit("extra_key"))))
    with pytest.raises(facts.FactSyncError):
        fact_jobs.merge_facts(store, objects.unionByName(broken))
    assert Counter(map(tuple, fact_jobs.served_facts(store).collect())) == before


def test_chain_edge_cases_match_brute_force(spark):
    import datetime as dt

    from parcelflow.operators import facts

    # Page links made up for the test.
    links = {
        "h": "a", "a": "b", "b": "c", "c": "a",        # head running into a cycle
        "h1": "x", "h2": "x", "x": "y", "y": None,     # two heads merging
        "d": "missing",                                 # successor never fetched
        "p": "q", "q": "p",                             # cycle with no head: never output
    }
    links.update({f"L{i}": f"L{i + 1}" for i in range(40)})  # long chain, several jump rounds
    links["L40"] = None
    rows = [(u, "ds", dt.datetime(2024, 1, 1), json.dumps({"rows": [], "next_url": n})) for u, n in links.items()]
    pages = facts.distinct_pages(spark.createDataFrame(rows, "url string, dataset string, fetched_at timestamp_ntz, body string"))
    got = {(r.head_url, r.position, r.url) for r in facts.page_chains(pages).collect()}
    pointed = {n for n in links.values() if n}
    want = set()
    for head in links:
        if head in pointed:
            continue
        seen, cur = [], head
        while cur in links and cur not in seen:
            seen.append(cur)
            cur = links[cur]
        want |= {(head, i, u) for i, u in enumerate(seen)}
    assert got == want


def _page(url, next_url, facts, minute):
    """A fact page made up for the test."""
    import datetime as dt

    rows = [{"fact": f, "entity": 1, "field": "name", "value": v} for f, v in facts]
    return url, "", dt.datetime(2026, 1, 1, 0, minute), json.dumps({"rows": rows, "next_url": next_url})


def test_a_tail_waits_for_its_head(spark, sf_tiny, tmp_path):
    from parcelflow.operators import catalogue, facts
    from parcelflow.plans.store import ServedStore
    from parcelflow.sources.tables import Tables
    from parcelflow.streaming.ingest import FactPageStream

    t = Tables(spark, sf_tiny)
    dataset = facts.synced_datasets(catalogue.dataset_catalogue(t.spec_dataset, t.dataset_theme)).first().dataset
    first, second, third = "http://x/f?_start=1", "http://x/f?_next=2", "http://x/f?_next=3"
    batches = [
        [_page(third, None, [("a", "late"), ("c", "3")], 3)],
        [_page(first, second, [("a", "early"), ("b", "1")], 1)],
        [_page(second, third, [("b", "2")], 2)],
    ]
    job, served = FactPageStream(spark, t, ServedStore(spark), str(tmp_path / "held")), []
    for epoch, rows in enumerate(batches):
        pages = spark.createDataFrame(
            [(u, dataset, at, body) for u, _, at, body in rows], "url string, dataset string, fetched_at timestamp_ntz, body string"
        )
        for _ in range(2 if epoch == 1 else 1):  # one batch is replayed
            job.process_batch(pages, epoch)
        served.append({r.fact: r.value for r in fact_jobs.served_facts(job.store).collect()})
    assert served == [{}, {"a": "early", "b": "1"}, {"a": "late", "b": "2", "c": "3"}]


def test_a_small_batch_leaves_other_partitions_alone(spark):
    from pyspark.sql import functions as F

    from parcelflow.plans.store import ServedStore

    def objects(names, value):
        rows = [(name, value, ["fact", "value"], i) for i, name in enumerate(names)]
        made = spark.createDataFrame(rows, "fact string, value string, page_keys array<string>, _order int")
        others = [F.lit(None).cast(t).alias(c) for c, t in fact_jobs.facts.FACT_COLUMNS if c not in ("fact", "value")]
        return made.select("*", F.col("page_keys").alias("supplied"), *others)

    store = ServedStore(spark)
    fact_jobs.merge_facts(store, objects([f"f{i}" for i in range(500)], "old"))
    before = set(store.read("fact").inputFiles())
    merged = {r.fact: r.value for r in fact_jobs.merge_facts(store, objects(["f1", "new"], "new")).collect()}
    after = set(store.read("fact").inputFiles())
    assert len(before - after) <= 2 and len(before & after) >= fact_jobs.FACT_BUCKETS - 2
    assert merged == {**{f"f{i}": "old" for i in range(500)}, "f1": "new", "new": "new"}
