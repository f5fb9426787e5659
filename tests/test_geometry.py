import pytest
from pyspark.sql import functions as F

from parcelflow.functions import geometry as G
from parcelflow.functions.parallel import spread_for_row_work
from parcelflow.operators import geometry as geo
from parcelflow.plans import load_jobs

# Shapes with closed-form repaired areas (planar): id, WKT, valid, simple, outcome, area, parts.
SHAPES = [
    (0, "POLYGON((0 0,4 0,4 4,0 4,0 0))", True, True, "none", 16.0, 1),
    (1, "POLYGON((0 0,4 0,4 4,0 4,0 0),(1 1,2 1,2 2,1 2,1 1))", True, True, "none", 15.0, 1),
    (2, "POLYGON((0 0,4 4,4 0,0 4,0 0))", False, False, "multi", 8.0, 2),
    (3, "MULTIPOLYGON(((0 0,4 0,4 4,0 4,0 0)),((2 2,6 2,6 6,2 6,2 2)))", False, True, "multi", 24.0, 2),
    (4, "POLYGON((0 0,4 0,4 4,0 4,0 0),(5 5,6 5,6 6,5 6,5 5))", False, True, "multi", 17.0, 2),
    (5, "POLYGON((0 0,4 0,4 4,6 4,4 4,0 4,0 0))", False, False, "collection", 16.0, 1),
    (6, "MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((2 0,4 0,4 2,2 2,2 0)))", False, True, "collection", 8.0, 1),
    (7, "POLYGON((0 0,2 0,1 2,3 2,2 0,4 0,4 4,0 4,0 0))", False, False, "left_invalid", None, 1),
    (8, "POLYGON((0 0,2 0,4 0,0 0))", False, False, "left_invalid", None, 1),
]


def staircase(n):
    pts = [(0, 0), (n, 0)]
    x, y = n, 0
    for _ in range(n):
        y += 1
        pts.append((x, y))
        x -= 1
        pts.append((x, y))
    pts.append((0, 0))
    return "POLYGON((" + ",".join(f"{a} {b}" for a, b in pts) + "))"


@pytest.fixture(scope="module")
def shapes(spark):
    G.register_geometry_functions(spark)
    # Blank, missing and truncated WKT made up for the test, plus a large staircase polygon.
    rows = [(i, w) for i, w, *_ in SHAPES] + [(9, ""), (10, None), (11, "POLYGON((0 0,1 0"), (12, staircase(300))]
    return spark.createDataFrame(rows, "entity long, wkt string").withColumn("dataset", F.lit("d"))


def test_parse(shapes):
    got = {r.entity: (r.p.status, r.p.geometry_type) for r in shapes.select("entity", G.parse_wkt("wkt").alias("p")).collect()}
    assert got[9] == ("missing", None) and got[10] == ("missing", None)
    assert got[11] == ("unparseable", None)
    assert got[3] == ("parsed", "MultiPolygon") and got[12] == ("parsed", "Polygon")


def test_repair_outcomes_and_areas(shapes):
    parsed = shapes.select("entity", "dataset", G.parse_wkt("wkt").wkb.alias("geometry"))
    got = {r.entity: r.r for r in parsed.select("entity", G.repair("geometry").alias("r")).collect()}
    for i, _, valid, simple, outcome, area, parts in SHAPES:
        r = got[i]
        assert (r.is_valid, r.is_simple, r.outcome) == (valid, simple, outcome), i
        assert r.parts == parts, i
        assert (r.area is None) if area is None else r.area == pytest.approx(area), i
    again = parsed.select("entity", G.repair(G.repair("geometry").wkb).alias("r")).collect()
    assert all(not r.r.changed for r in again)


def test_branches_compose(shapes):
    parsed = shapes.select("entity", G.parse_wkt("wkt").wkb.alias("g"))
    both = {r.entity: r.a for r in parsed.select("entity", G.repair("g").area.alias("a")).collect()}
    ordered = parsed.select("entity", G.repair(G.repair("g", "multi").wkb, "collection").area.alias("a"))
    other = parsed.select("entity", G.repair(G.repair("g", "collection").wkb, "multi").area.alias("a"))
    assert {r.entity: r.a for r in ordered.collect()} == both
    assert {r.entity: r.a for r in other.collect()} == both


def test_subdivide_preserves_area_and_limit(shapes):
    parsed = shapes.select("entity", "dataset", G.parse_wkt("wkt").wkb.alias("g"))
    repaired = parsed.select("entity", "dataset", G.repair("g").wkb.alias("geometry"))
    pieces = geo.subdivide_geometries(repaired, 32)
    stats = {r.entity: r for r in geo.piece_summary(pieces).collect()}
    assert stats[12].area == pytest.approx(300 * 301 / 2)
    assert stats[12].max_vertices <= 32 and stats[12].pieces > 1
    assert 7 not in stats and 8 not in stats and 9 not in stats
    assert stats[3].area == pytest.approx(24.0)
    valid = pieces.select(G.measure("geometry_subdivided").alias("m")).where("not m.is_valid or m.parts != 1")
    assert valid.count() == 0


def test_load_geometry_fails_on_unparseable(spark):
    ok = spark.createDataFrame([(1, "POINT (1 2)"), (2, ""), (3, None)], "entity long, geometry string")
    rows = {r.entity: r.geometry for r in geo.load_geometry(ok).collect()}
    assert rows[1] is not None and rows[2] is None and rows[3] is None
    # Truncated WKT made up for the test.
    bad = spark.createDataFrame([(4, "POLYGON((0 0,1 0")], "entity long, geometry string")
    with pytest.raises(Exception):
        geo.load_geometry(bad).collect()


def test_rows_of_one_row_group_are_dealt_out(spark, tmp_path):
    """One large row group is read by a single task; the geometry work must not stay in it."""
    rows = spark.range(4000).select(F.col("id").alias("entity"), F.lit("d").alias("dataset"), F.repeat(F.uuid(), 20).alias("pad"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        scan = spark.read.parquet(str(tmp_path / "one"))
        assert scan.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        spread = spread_for_row_work(scan).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sum(r["count"] for r in spread) == 4000
    assert max(r["count"] for r in spread) < 2 * 4000 / spark.sparkContext.defaultParallelism


def test_repair_runs_once_and_after_rows_are_dealt_out(spark, sf_tiny):
    plan = load_jobs.subdivide_geometries(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("pf_geom_repair") == 1
    assert plan.index("pf_geom_repair") < plan.index("Repartition")


def test_cuts_through_holes_corners_and_edges(spark):
    """Combs with a hole whose corners and edges lie on the first cuts; made up for the test."""
    teeth = [(x + dx, 8 + dy) for x in range(16, 0, -1) for dx, dy in ((0, 0), (-0.5, 4))]
    shell = [(0, 0), (16, 0), *teeth, (0, 8), (0, 0)]
    holes = {1: [(6, 2), (10, 2), (10, 6), (6, 6)], 2: [(8, 2), (10, 4), (8, 6), (6, 4)], 3: [(8, 2), (12, 2), (12, 6), (8, 6)]}
    text = lambda ring: "(" + ",".join(f"{x} {y}" for x, y in ring) + ")"
    rows = [(i, f"POLYGON({text(shell)},{text([*h, h[0]])})") for i, h in holes.items()]
    G.register_geometry_functions(spark)
    shapes = spark.createDataFrame(rows, "entity long, wkt string").select(
        "entity", F.lit("d").alias("dataset"), G.parse_wkt("wkt").wkb.alias("geometry")
    )
    whole = {r.entity: r.m for r in shapes.select("entity", G.measure("geometry").alias("m")).collect()}
    pieces = geo.subdivide_geometries(shapes, 8)
    assert pieces.where(~G.measure("geometry_subdivided").is_valid | (F.col("vertices") > 8)).isEmpty()
    got = {r.entity: r.area for r in geo.piece_summary(pieces).collect()}
    assert all(m.is_valid and got[i] == pytest.approx(m.area) for i, m in whole.items()) and len(got) == 3
