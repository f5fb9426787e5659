"""Covered land against unit squares counted one by one; the shapes are made up for the tests."""

import random

import pytest

from parcelflow.functions import geometry as G
from parcelflow.operators import land_cover


def _box(x, y, w, h):
    return f"POLYGON (({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))"


def test_shared_land_counts_once(spark):
    rng = random.Random(5)
    boxes = {"two": [(0, 0, 4, 4), (2, 2, 4, 4)], "copies": [(1, 1, 3, 2)] * 50}
    boxes["many"] = [(rng.randrange(60), rng.randrange(60), rng.randint(1, 9), rng.randint(1, 9)) for _ in range(300)]
    rows = [(d, i, _box(*b)) for d, own in boxes.items() for i, b in enumerate(own)]
    rows += [("two", 0, _box(0, 0, 4, 4)), ("two", 7, None), ("spot", 1, "POINT (1 1)"), ("none", 1, None)]
    rows.append(("ring", 1, "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (1 1, 8 1, 8 8, 1 8, 1 1))"))
    G.register_geometry_functions(spark)
    entities = spark.createDataFrame(rows, "dataset string, entity bigint, wkt string").select(
        "dataset", "entity", G.parse_wkt("wkt").wkb.alias("geometry")
    ).withColumn("geometry_area", G.measure("geometry").area)
    want = {"two": (2, 48.0, 28.0), "copies": (50, 300.0, 6.0), "spot": (1, 0.0, 0.0), "ring": (1, 32.0, 32.0)}
    squares = {(x + i, y + j) for x, y, w, h in boxes["many"] for i in range(w) for j in range(h)}
    want["many"] = (300, float(sum(w * h for *_, w, h in boxes["many"])), float(len(squares)))
    # Small groups need several rounds.
    for size in (1000, land_cover.GROUP_BYTES):
        got = {r.dataset: tuple(r)[1:] for r in land_cover.dataset_land_cover(entities, size).collect()}
        assert got.keys() == want.keys()
        assert all(got[d] == pytest.approx(want[d]) for d in want)


def test_land_without_overlaps_is_united_once(spark, monkeypatch):
    written = []
    keep = land_cover.materialize
    monkeypatch.setattr(land_cover, "materialize", lambda df, label: written.append(label) or keep(df, label))
    G.register_geometry_functions(spark)
    rows = [("d", _box(3 * x, 3 * y, 2, 2)) for x in range(20) for y in range(20)]
    shapes = spark.createDataFrame(rows, "dataset string, wkt string").select("dataset", G.parse_wkt("wkt").wkb.alias("geometry"))
    assert land_cover.covered_area(shapes, 2000).first().covered_area == pytest.approx(1600)
    assert len(written) == 2
