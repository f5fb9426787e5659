"""Compare successive snapshots of the same source entity by entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.normalise import blank_to_null_col
from parcelflow.operators.exports import ENTITY_COLUMNS

ENTITY_KEY = ["dataset", "entity"]


def row_digest() -> Column:
    """SHA-256 of an entity row's extract columns: geometry as text before repair, '' as NULL.

    JSON leaves NULL fields out and names the others, so no two different rows are written alike.
    """
    text = [blank_to_null_col(F.col(c).cast("string")).alias(c) for c in ENTITY_COLUMNS]
    return F.sha2(F.to_json(F.struct(*text)), 256)


def entity_changes(served: DataFrame, incoming: DataFrame) -> DataFrame:
    """Entities whose rows differ: dataset, entity, change, rows_before and rows_after.

    Both sides have dataset, entity and row_digest. Rows are compared as a multiset: each digest is
    counted on both sides, so an entity with any number of rows needs no list of them.
    """
    rows = served.select(*ENTITY_KEY, "row_digest", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        incoming.select(*ENTITY_KEY, "row_digest", F.lit(0).alias("before"), F.lit(1).alias("after"))
    )
    counted = rows.groupBy(*ENTITY_KEY, "row_digest").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    entities = counted.groupBy(*ENTITY_KEY).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
    )
    change = F.when(F.col("rows_before") == 0, "insert").when(F.col("rows_after") == 0, "delete").otherwise("update")
    return entities.where("differs").select(*ENTITY_KEY, change.alias("change"), "rows_before", "rows_after")
