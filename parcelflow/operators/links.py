"""References between served tables: retired ids and their replacements, and values without a match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import materialize

# Referring column -> the column that must hold its values.
REFERENCES = {
    "entity.dataset": "dataset.dataset",
    "dataset_collection.dataset_collection": "dataset.dataset",
    "dataset_publication.dataset_publication": "dataset.dataset",
    "dataset.replacement_dataset": "dataset.dataset",
    "entity.typology": "typology.typology",
    "dataset.typology": "typology.typology",
    "dataset.attribution_id": "attribution.attribution",
    "dataset.licence_id": "licence.licence",
    "entity.organisation_entity": "organisation.entity",
    "old_entity.entity": "entity.entity",
    "fact.entity": "entity.entity",
    "fact.reference_entity": "entity.entity",
}


def resolve_retired(old_entities: DataFrame, entities: DataFrame) -> DataFrame:
    """Where each retired id leads today: (old_entity, outcome, entity, hops).

    Replacements are followed until a served id, a retired id without a replacement (``gone``) or
    an id that is neither (``unknown``); a way that never ends is a ``cycle``. Each round
    doubles the number of replacements that are already followed, so a way of any length needs
    about log2 of its length in joins. An id that is retired twice follows its smallest replacement.
    """
    retired = old_entities.groupBy("old_entity").agg(F.min("entity").alias("at"))
    served = entities.select(F.col("entity").cast("string").alias("at"), F.lit(True).alias("_served")).distinct()
    known = retired.select(F.col("old_entity").cast("string").alias("at"), F.lit(True).alias("_retired"))
    first = retired.join(served, "at", "left").join(known, "at", "left")
    outcome = (
        F.when(F.col("at").isNull(), "gone")
        .when(F.col("_served"), "served")
        .when(F.col("_retired").isNull(), "unknown")
    )
    ways = materialize(
        first.select("old_entity", "at", outcome.alias("outcome"), F.col("at").isNotNull().cast("bigint").alias("hops")),
        "retired-ways",
    )
    left = ways.where("outcome IS NULL").count()
    while left:
        onward = ways.select(
            F.col("old_entity").cast("string").alias("at"), F.col("at").alias("_at"),
            F.col("outcome").alias("_outcome"), F.col("hops").alias("_hops"),
        )
        moved = ways.where("outcome IS NULL").join(onward, "at").select(
            "old_entity", F.col("_at").alias("at"), F.col("_outcome").alias("outcome"),
            (F.col("hops") + F.col("_hops")).alias("hops"),
        )
        ways = materialize(ways.where("outcome IS NOT NULL").unionByName(moved), "retired-ways")
        before, left = left, ways.where("outcome IS NULL").count()
        # Every way that ends gets shorter ones resolved in each round; what is left goes in circles.
        if left == before:
            break
    return ways.select(
        "old_entity",
        F.coalesce("outcome", F.lit("cycle")).alias("outcome"),
        F.when(F.col("outcome").isin("served", "unknown"), F.col("at")).alias("entity"),
        F.when(F.col("outcome").isNotNull(), F.col("hops")).alias("hops"),
    )


def missing_references(tables: Mapping[str, DataFrame], references: Mapping[str, str] = REFERENCES) -> DataFrame:
    """(reference, missing, rows): values of referring columns that their target column does not hold.

    Both are named ``table.column``. Values are compared as exact text; nulls refer to nothing.
    """

    def values(column: str) -> DataFrame:
        table, name = column.split(".")
        return tables[table].select(F.col(name).cast("string").alias("missing")).where(F.col("missing").isNotNull())

    used, held = None, None
    for reference, target in references.items():
        own = values(reference).select(F.lit(reference).alias("reference"), F.lit(target).alias("_target"), "missing")
        used = own if used is None else used.unionByName(own)
    for target in sorted(set(references.values())):
        own = values(target).select(F.lit(target).alias("_target"), "missing")
        held = own if held is None else held.unionByName(own)
    # One row per value before the join, so a value that many rows hold is no hot key.
    counted = used.groupBy("reference", "_target", "missing").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(held.distinct(), ["_target", "missing"], "left_anti").select("reference", "missing", "rows")
