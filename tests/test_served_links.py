import random
from collections import Counter

import pytest

from parcelflow.functions import geometry as G
from parcelflow.operators import links
from parcelflow.plans import fact_jobs


def follow(old, served, start):
    at, hops, seen = old[start], 1, set()
    if at is None:
        return "gone", None, 0
    while at not in served:
        if at not in {str(k) for k in old}:
            return "unknown", at, hops
        if at in seen:
            return "cycle", None, None
        seen.add(at)
        onward = old[int(at)]
        if onward is None:
            return "gone", None, hops
        at, hops = onward, hops + 1
    return "served", at, hops


def test_retired_ids_lead_to_their_entity(spark):
    rng = random.Random(3)
    old = {i: str(i + 1) for i in range(100)}  # one long way
    old |= {100: "900", 200: "201", 201: "202", 202: "200", 203: "201", 210: "210", 220: None, 221: "220", 222: " 900", 223: "0900"}
    old |= {i: str(rng.randrange(300, 420)) for i in range(300, 400)}
    served = {"900", "410", "411", "350"}
    got = links.resolve_retired(
        spark.createDataFrame(list(old.items()), "old_entity long, entity string"),
        spark.createDataFrame([(int(s),) for s in served] * 2, "entity long"),
    )
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {k: follow(old, served, k) for k in old}
    assert got.count() == len(old)


def test_missing_references(spark):
    tables = {
        "a": spark.createDataFrame([("x",), ("x",), ("X",), (None,), ("y",)], "k string"),
        "b": spark.createDataFrame([("y",), (None,)], "k string"),
        "c": spark.createDataFrame([(7,), (8,), (8,)], "n long"),
        "d": spark.createDataFrame([("7",), ("08",)], "k string"),
    }
    got = links.missing_references(tables, {"a.k": "b.k", "c.n": "d.k"})
    assert sorted(map(tuple, got.collect())) == [("a.k", "X", 1), ("a.k", "x", 2), ("c.n", "8", 2)]


@pytest.fixture(scope="module")
def shapes(spark):
    """Boxes, rings with a hole and many-cornered shapes of very different sizes."""
    G.register_geometry_functions(spark)
    rng, rows = random.Random(5), []
    for i in range(60):
        x, y, w = rng.randrange(-40, 40), rng.randrange(-40, 40), rng.choice([1, 2, 8, 60])
        if i % 3 == 2:
            corners = [(x + k * w / 400, y) for k in range(400)] + [(x + k * w / 400, y + w - k % 2 * w / 4) for k in range(400, -1, -1)]
            text = ", ".join(f"{a} {b}" for a, b in [*corners, corners[0]])
            rows.append((i, "zone" if i % 2 else "site", f"POLYGON (({text}))"))
        else:
            ring = "({0} {1}, {2} {1}, {2} {3}, {0} {3}, {0} {1})"
            hole = ", " + ring.format(x + w / 4, y + w / 4, x + w / 2, y + w / 2) if i % 3 else ""
            rows.append((i, "zone" if i % 2 else "site", f"POLYGON ({ring.format(x, y, x + w, y + w)}{hole})"))
    rows += [(0, "site", rows[4][2]), rows[1], (99, "zone", None)]
    made = spark.createDataFrame(rows, "entity long, dataset string, wkt string")
    wkb = made.select("entity", "dataset", G.parse_wkt("wkt").wkb.alias("geometry"))
    return wkb.withColumn("geometry_area", G.measure("geometry").area).cache()


def test_change_feed_ends_in_the_synced_table(spark, sf_small):
    feed = fact_jobs.fact_change_feed(spark, sf_small).toPandas()
    assert not feed.duplicated(["head_url", "fact"]).any()
    ordered = feed.sort_values(["fetched_at", "head_url"])
    first = ~ordered.duplicated("fact")
    assert ((ordered.change == "insert") == first).all() and (~first).any()
    columns = fact_jobs.facts.FACT_NAMES
    latest = ordered.drop_duplicates("fact", keep="last")[columns].astype(object)
    served = fact_jobs.sync_facts(spark, sf_small).toPandas()[columns].astype(object)

    def rows(frame):
        return Counter(map(tuple, frame.where(frame.notna(), None).values.tolist()))

    assert rows(latest) == rows(served)
