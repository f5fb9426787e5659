"""Table-wide geometry jobs: parse, audit, repair and subdivide entity geometry.

Per-row geometry work runs in JVM UDFs (``parcelflow.functions.geometry``); everything
around it (scoping, failure detection, counting, exploding pieces) is plain Spark.

Rows are dealt out evenly before the UDFs, since snapshots keep the rows of a source together
and a task that reads the source with the largest polygons would do most of the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import geometry as G
from parcelflow.functions.normalise import blank_to_null_col
from parcelflow.functions.parallel import spread_for_row_work
from parcelflow.operators.catalogue import valid_datasets
from parcelflow.operators.snapshots import row_digest

PUBLISHED_TEXT_COLUMNS = [
    "name", "entry_date", "start_date", "end_date", "json", "organisation_entity", "prefix",
    "reference", "typology", "geojson", "point", "quality",
]

LOADED_COLUMNS = ["entity", "dataset"] + PUBLISHED_TEXT_COLUMNS + ["geometry_type", "geometry_area"]

REPAIR_COLUMNS = ["entity", "dataset", "candidate", "before_type", "after_type", "changed", "parts", "area"]


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def parse_entity_geometry(snapshot_entity: DataFrame) -> DataFrame:
    """One row per entity row: parse status, geometry type and vertex count of its WKT."""
    G.register_geometry_functions(_session(snapshot_entity))
    rows = spread_for_row_work(snapshot_entity.select("source", "entity", "geometry"))
    parsed = rows.select("source", "entity", G.parse_wkt("geometry").alias("p"))
    return parsed.select("source", "entity", "p.status", "p.geometry_type", "p.vertices")


def load_geometry(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Replace a WKT text column with stored geometry (WKB). NULL and '' become NULL.

    Text that is not well-formed WKT fails the job, as a bulk load into a geometry column
    would; loads that should refuse only the offending source use ``failed_sources`` first.
    """
    G.register_geometry_functions(_session(df))
    parsed = G.parse_wkt(column)
    checked = F.when(
        parsed.status == "unparseable",
        F.raise_error(F.concat(F.lit(f"{column} is not well-formed WKT: "), F.substring(F.col(column), 1, 80))),
    ).otherwise(parsed.wkb)
    return df.withColumn(column, checked.cast("binary"))


def unparseable_geometry(snapshot_entity: DataFrame, spec_dataset: DataFrame) -> DataFrame:
    """Rows whose geometry text is not well-formed WKT, flagged by the source's validity."""
    G.register_geometry_functions(_session(snapshot_entity))
    rows = spread_for_row_work(snapshot_entity.select("source", "entity", "geometry"))
    bad = rows.select("source", "entity", "geometry", G.parse_wkt("geometry").status.alias("status")).where(
        F.col("status") == "unparseable"
    )
    valid = valid_datasets(spec_dataset).distinct().select(F.col("dataset").alias("source"), F.lit(True).alias("v"))
    return bad.join(valid, "source", "left").select(
        "source", "entity", "geometry", F.coalesce("v", F.lit(False)).alias("valid_source")
    )


def loadable_rows(snapshot_entity: DataFrame, spec_dataset: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Snapshot rows of sources that are valid datasets (optionally only ``sources``)."""
    rows = snapshot_entity
    if sources is not None:
        rows = rows.where(F.col("source").isin(list(sources)))
    valid = valid_datasets(spec_dataset).distinct().withColumnRenamed("dataset", "source")
    return spread_for_row_work(rows.join(valid, "source", "left_semi"), probe=snapshot_entity)


def is_unparseable(rows: DataFrame) -> Column:
    """Whether the ``geometry`` text of ``rows`` is not well-formed WKT."""
    G.register_geometry_functions(_session(rows))
    return G.parse_wkt("geometry").status == "unparseable"


def failed_sources(loadable: DataFrame) -> DataFrame:
    """Sources with at least one unparseable geometry: their whole load is refused.

    The text is judged in the aggregation: as a filter it would run in the tasks that scan the
    input, before ``loadable`` has dealt out its rows.
    """
    refused = loadable.groupBy("source").agg(F.bool_or(is_unparseable(loadable)).alias("_refused"))
    return refused.where("_refused").select("source")


def with_parse(loadable: DataFrame) -> DataFrame:
    """Adds ``_p``, the parse struct (status, geometry_type, vertices, wkb) of ``geometry``."""
    G.register_geometry_functions(_session(loadable))
    return loadable.withColumn("_p", G.parse_wkt("geometry"))


def published_from_parsed(parsed: DataFrame) -> DataFrame:
    """Published rows (own dataset, blanks as NULL, WKB geometry, digest of the text) from ``with_parse`` rows."""
    own = parsed.where(F.col("dataset") == F.col("source"))
    return own.select(
        "source", "entity", "dataset", *[blank_to_null_col(c).alias(c) for c in PUBLISHED_TEXT_COLUMNS],
        F.col("_p.wkb").alias("geometry"), F.col("_p.geometry_type").alias("before_type"),
        row_digest().alias("row_digest"),
    )


def published_before_repair(loadable: DataFrame, failed: DataFrame | Sequence[str]) -> DataFrame:
    """Rows a load publishes, before repair: the source's own dataset, blanks as NULL.

    ``geometry`` becomes WKB; ``before_type`` is the parsed type. ``failed`` is the
    failed-source list, either already collected (one name per failed source, so WKT is
    not parsed a second time) or as a DataFrame, which the adaptive planner broadcasts.
    """
    G.register_geometry_functions(_session(loadable))
    own = loadable.where(F.col("dataset") == F.col("source"))
    if isinstance(failed, DataFrame):
        own = own.join(failed, "source", "left_anti")
    elif failed:
        own = own.where(~F.col("source").isin(list(failed)))
    parsed = own.select(
        "source",
        "entity",
        F.col("dataset"),
        *[blank_to_null_col(c).alias(c) for c in PUBLISHED_TEXT_COLUMNS],
        G.parse_wkt("geometry").alias("_p"),
    )
    return parsed.select(
        "source", "entity", "dataset", *PUBLISHED_TEXT_COLUMNS,
        F.col("_p.wkb").alias("geometry"), F.col("_p.geometry_type").alias("before_type"),
    )


def collect_failed(loadable: DataFrame) -> list[str]:
    """Names of failed sources (a short list: at most one per source)."""
    return sorted(r.source for r in failed_sources(loadable).collect())


def with_repair(published: DataFrame, mode: str = "all") -> DataFrame:
    """Adds ``_r``, the repair struct of each row's geometry (see ``GeometryUdfs.Repair``)."""
    G.register_geometry_functions(_session(published))
    return published.withColumn("_r", G.repair("geometry", mode))


def repair_report(repaired: DataFrame) -> DataFrame:
    """Per row: candidate flag, types before and after, whether it changed, parts and area."""
    return repaired.select(
        "entity",
        "dataset",
        F.col("_r.candidate").alias("candidate"),
        "before_type",
        F.col("_r.geometry_type").alias("after_type"),
        F.col("_r.changed").alias("changed"),
        F.col("_r.parts").alias("parts"),
        F.col("_r.area").alias("area"),
    )


def geometry_audit(published: DataFrame) -> DataFrame:
    """Validity, simplicity and repair outcome of each published, non-NULL geometry."""
    audited = with_repair(published.where(F.col("geometry").isNotNull()))
    return audited.select(
        "entity",
        "dataset",
        F.col("_r.is_valid").alias("is_valid"),
        F.col("_r.is_simple").alias("is_simple"),
        F.col("_r.candidate").alias("candidate"),
        F.col("_r.repair_type").alias("repair_type"),
        F.col("_r.outcome").alias("outcome"),
    )


def geometry_audit_by_dataset(published: DataFrame) -> DataFrame:
    """Counts per dataset of missing, defective and repaired geometries (one aggregation)."""
    r = with_repair(published)
    outcome = F.col("_r.outcome")
    counts = r.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("geometry").alias("with_geometry"),
        F.count_if(~F.col("_r.is_valid")).alias("invalid"),
        F.count_if(~F.col("_r.is_simple")).alias("not_simple"),
        F.count_if(F.col("_r.candidate")).alias("candidates"),
        F.count_if(outcome == "multi").alias("multi"),
        F.count_if(outcome == "collection").alias("collection"),
        F.count_if(outcome == "left_invalid").alias("left_invalid"),
    )
    return counts.select("dataset", *[F.col(c).cast("bigint").alias(c) for c in counts.columns[1:]])


def repaired_entities(published: DataFrame, *kept: str) -> DataFrame:
    """Published rows after repair, with stored WKB, its type and planar area, and the ``kept`` columns."""
    r = with_repair(published)
    return r.select(
        "source", "entity", "dataset", *PUBLISHED_TEXT_COLUMNS,
        F.col("_r.wkb").alias("geometry"),
        F.col("_r.geometry_type").alias("geometry_type"),
        F.col("_r.area").alias("geometry_area"),
        F.col("_r.outcome").alias("repair_outcome"),
        F.col("_r.changed").alias("repaired"),
        *kept,
    )


def subdivide_geometries(entities: DataFrame, max_vertices: int = 256, spread: bool = True) -> DataFrame:
    """One row per piece of each valid geometry: (entity, dataset, geometry_subdivided, vertices, area).

    ``explode`` of the piece array is the lateral join; NULL and invalid geometries yield
    no pieces. They are not filtered out before, as such a filter on a repaired geometry would run
    the repair once more, in the tasks that scan the input. Rows are dealt out first (set
    ``spread=False`` when the input is already spread, as the repaired rows of a load are).
    """
    G.register_geometry_functions(_session(entities))
    rows = entities.select("entity", "dataset", "geometry")
    if spread:
        # ``entities`` is expected to be a table scan here (e.g. the served entity table).
        rows = spread_for_row_work(rows, probe=entities)
    pieces = rows.select(
        "entity", "dataset", F.explode(G.subdivide("geometry", max_vertices)).alias("_piece")
    )
    return pieces.select(
        "entity",
        "dataset",
        F.col("_piece.wkb").alias("geometry_subdivided"),
        F.col("_piece.vertices").alias("vertices"),
        F.col("_piece.area").alias("area"),
    )


def piece_summary(pieces: DataFrame) -> DataFrame:
    """Per (entity, dataset): number of pieces, total area and largest piece's vertex count."""
    return pieces.groupBy("entity", "dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("pieces"),
        F.sum("area").alias("area"),
        F.max("vertices").cast("bigint").alias("max_vertices"),
    )

