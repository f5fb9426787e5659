"""Area that the geometries of a dataset cover together.

No task ever unites a whole dataset. Geometries are first dealt to the cells of a grid that is finer
the more a dataset holds, so most cells are done with one union. Each round unites the geometries of a
fuller cell in groups of bounded size and cuts the results into the quarters of the cell. Geometries
that overlap melt together, others soon lie in different cells, so a few rounds leave one group in each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import geometry as G
from parcelflow.functions.parallel import spread_for_row_work
from parcelflow.session import materialize

# About how much stored geometry one call unites.
GROUP_BYTES = 100_000


def _gridded(bounded: DataFrame, group_bytes: int) -> DataFrame:
    """(dataset, wkb, cell): the geometries' parts in the cells of their dataset's grid.

    A grid has one to four cells for each group's worth of geometry, but stays so coarse that the
    geometries lie in four cells each on average, at most.
    """
    box, all_ = F.col("box"), F.col("all")
    edges = [F.min("box.min_x").alias("min_x"), F.min("box.min_y").alias("min_y"),
             F.max("box.max_x").alias("max_x"), F.max("box.max_y").alias("max_y")]
    width, height = box["max_x"] - box["min_x"], box["max_y"] - box["min_y"]
    sums = bounded.groupBy("dataset").agg(
        F.struct(*edges).alias("all"), F.count(F.lit(1)).alias("n"), F.sum(F.length("wkb")).alias("bytes"),
        F.sum(width).alias("widths"), F.sum(height).alias("heights"), F.sum(width * height).alias("areas"),
    )
    across, up = all_["max_x"] - all_["min_x"], all_["max_y"] - all_["min_y"]

    def fits(level):
        side = F.pow(F.lit(2.0), level)
        further = side * (F.col("widths") / across + F.col("heights") / up) + side * side * F.col("areas") / (across * up)
        return (side * side <= 4 * F.col("bytes") / group_bytes) & (further <= 3 * F.col("n"))

    side = F.pow(F.lit(2.0), F.coalesce(F.array_max(F.filter(F.sequence(F.lit(0), F.lit(25)), fits)), F.lit(0)))
    grids = sums.where((across > 0) & (up > 0)).select("dataset", "all", side.alias("side"))
    side = F.col("side")

    def place(value, low, extent):
        return F.least(F.floor((value - low) / extent * side), side - 1).cast("bigint")

    columns = F.sequence(place(box["min_x"], all_["min_x"], across), place(box["max_x"], all_["min_x"], across))
    lines = F.sequence(place(box["min_y"], all_["min_y"], up), place(box["max_y"], all_["min_y"], up))
    cells = F.flatten(F.transform(columns, lambda i: F.transform(lines, lambda j: F.struct(
        (all_["min_x"] + across * (i / side)).alias("min_x"), (all_["min_y"] + up * (j / side)).alias("min_y"),
        (all_["min_x"] + across * ((i + 1) / side)).alias("max_x"), (all_["min_y"] + up * ((j + 1) / side)).alias("max_y"),
    ))))
    # One row for each dataset is sent to all tasks, so the rows of a large dataset stay dealt out.
    return bounded.join(F.broadcast(grids), "dataset").select("dataset", "wkb", F.explode(cells).alias("cell")).select(
        "dataset", G.clip("wkb", "cell").alias("wkb"), "cell"
    )


def covered_area(shapes: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(dataset, covered_area): planar area of all places in at least one of a dataset's valid geometries.

    ``shapes`` has dataset and geometry (WKB). Datasets without any area have no row.
    """
    G.register_geometry_functions(shapes.sparkSession)
    bounded = spread_for_row_work(shapes).select("dataset", F.col("geometry").alias("wkb"), G.bounds("geometry").alias("box")).where("box IS NOT NULL")
    waiting = materialize(_gridded(bounded, group_bytes), "land-cover").where("wkb IS NOT NULL")
    done = [waiting.select("dataset", F.lit(0.0).alias("area")).limit(0)]
    while not waiting.isEmpty():
        sizes = waiting.groupBy("dataset", "cell").agg(F.ceil(F.sum(F.length("wkb")) / group_bytes).alias("groups"))
        # Equal geometries fall into the same group, where a set keeps one of them.
        part = F.pmod(F.xxhash64("wkb"), F.col("groups")).alias("part")
        groups = waiting.join(sizes, ["dataset", "cell"]).groupBy("dataset", "cell", "groups", part).agg(F.collect_set("wkb").alias("wkbs"))
        quarters = materialize(groups.select("dataset", "groups", F.inline(G.unite_quarters("wkbs", "cell", F.col("groups") > 1))), "land-cover")
        done.append(quarters.where("groups = 1").select("dataset", "area"))
        waiting = quarters.where("groups > 1").select("dataset", "wkb", "cell")
    return reduce(DataFrame.unionByName, done).groupBy("dataset").agg(F.sum("area").alias("covered_area"))


def dataset_land_cover(entities: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Per dataset: entities with a valid geometry, the sum of their rows' areas, and the area they cover together.

    ``entities`` has dataset, entity, geometry and geometry_area (null if missing or invalid).
    """
    valid = entities.where(F.col("geometry_area").isNotNull())
    totals = valid.groupBy("dataset").agg(
        F.count_distinct("entity").alias("entities"), F.sum("geometry_area").alias("total_area")
    )
    covered = covered_area(valid.where("geometry_area > 0").select("dataset", "geometry"), group_bytes)
    return totals.join(covered, "dataset", "left").select(
        "dataset", "entities", "total_area", F.coalesce("covered_area", F.lit(0.0)).alias("covered_area")
    )
