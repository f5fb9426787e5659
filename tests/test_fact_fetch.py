import datetime as dt
import json

import pytest

from parcelflow.plans import fact_fetch, fact_jobs
from parcelflow.plans.store import ServedStore

# Pages of an API made up for the test: the links, and one fact on each page.
LINKS = {"a0": "a1", "a1": "a2", "a2": None, "b0": "b1", "b1": "b0", "c0": "gone", "d0": None}


def test_fetch_resumes_at_the_page_that_failed(spark):
    store, asked, broken = ServedStore(spark), [], {"a1"}

    def request(wanted):
        urls = [r.url for r in wanted.collect()]
        asked.extend(urls)
        rows = []
        for url in urls:
            fact = {"fact": url[0], "entity": 1, "value": url}
            body = json.dumps({"rows": [fact], "next_url": LINKS[url]}) if url in LINKS else None
            if url not in broken:
                rows.append((url, dt.datetime(2026, 1, 1), body))
        return spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, body string")

    starts = spark.createDataFrame([(u[0], u) for u in ("a0", "b0", "c0", "d0")], "dataset string, url string")
    with pytest.raises(ConnectionError, match="a1"):
        fact_fetch.fetch_facts(store, starts, request, attempts=2)
    assert sorted(asked) == ["a0", "a1", "a1", "b0", "b1", "c0", "d0", "gone"]
    broken.clear()
    asked.clear()
    rows = fact_fetch.fetch_facts(store, starts, request).collect()
    assert asked == ["a1", "a2"]
    assert sorted(map(tuple, rows)) == [("a", "a0", 3, 5, 3), ("b", "b0", 2, 2, 2), ("c", "c0", 1, 1, 1), ("d", "d0", 1, 1, 1)]
    assert {r.fact: r.value for r in fact_jobs.served_facts(store).collect()} == {"a": "a2", "b": "b1", "c": "c0", "d": "d0"}


def test_a_round_does_not_shuffle_the_stored_pages(spark):
    store = ServedStore(spark)
    fact_fetch.start_chains(store, spark.createDataFrame([], "dataset string, url string"))
    store.spark.createDataFrame(
        [("a0", 0, "a0", "a", dt.datetime(2026, 1, 1), "{}"), ("a0", 1, "a1", "a", dt.datetime(2026, 1, 1), "{}")], fact_fetch.PAGE_DDL
    ).write.insertInto(store.name("fetched_page"))
    asked = spark.createDataFrame([("a0", "a1"), ("a0", "a2"), ("b0", "a0")], "head_url string, url string")
    found = fact_fetch.stored_among(store, asked)
    assert [tuple(r) for r in found.collect()] == [("a0", "a1")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
