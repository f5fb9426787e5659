"""Compare served entity values with the facts that were synced for the same entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.normalise import blank_to_null_col

# Fields that entities store in a column of their own; every other field is in their json object.
COLUMN_FIELDS = ("name", "reference", "prefix", "typology", "quality", "entry-date", "start-date", "end-date")
# Fields that entities store in another form than their facts.
OTHER_FORM = ("geometry", "point", "organisation")


def newest_facts(facts: DataFrame) -> DataFrame:
    """Distinct (entity, field, value) of the facts with the greatest entry_date; several facts may share it."""
    usable = facts.where(F.col("entity").isNotNull() & F.col("field").isNotNull() & ~F.col("field").isin(*OTHER_FORM))
    dated = usable.select("entity", "field", blank_to_null_col("value").alias("value"), F.coalesce("entry_date", F.lit("")).alias("date"))
    newest = dated.groupBy("entity", "field").agg(F.max("date").alias("date"))
    return dated.join(newest, ["entity", "field", "date"], "left_semi").select("entity", "field", "value").distinct()


def entity_fact_mismatches(entities: DataFrame, facts: DataFrame) -> DataFrame:
    """Fields of served entities where no newest fact has the value of any of the entity's rows.

    '' counts as NULL, and NULL equals NULL. A field that the json object lacks is NULL. Facts of
    entities that are not served are left out. Both lists of values are distinct and sorted.
    """
    newest = newest_facts(facts)
    columns = {field: field.replace("-", "_") for field in COLUMN_FIELDS}
    rows = entities.select("entity", *columns.values(), F.from_json("json", "map<string,string>").alias("_json"))
    stored = F.try_element_at("_json", F.col("field"))
    for field, column in columns.items():
        stored = F.when(F.col("field") == field, F.col(column)).otherwise(stored)
    served = newest.select("entity", "field").distinct().join(rows, "entity").select(
        "entity", "field", blank_to_null_col(stored).alias("value")
    )
    sides = newest.withColumn("served", F.lit(False)).unionByName(served.distinct().withColumn("served", F.lit(True)))
    values = sides.groupBy("entity", "field", "value").agg(
        F.bool_or(~F.col("served")).alias("in_facts"), F.bool_or("served").alias("in_rows")
    )
    listed = lambda side: F.sort_array(F.collect_set(F.when(F.col(side), F.col("value"))))
    compared = values.groupBy("entity", "field").agg(
        F.bool_or("in_rows").alias("_served"),
        F.bool_or(F.col("in_facts") & F.col("in_rows")).alias("_agree"),
        listed("in_facts").alias("fact_values"),
        listed("in_rows").alias("served_values"),
    )
    return compared.where(F.col("_served") & ~F.col("_agree")).select("entity", "field", "fact_values", "served_values")
