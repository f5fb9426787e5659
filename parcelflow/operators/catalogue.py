"""Catalogue roll-ups of the metadata snapshot: validity, themes, freshness, coverage.

All joins are equi-joins on small keys; Spark's adaptive planner broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a sort-merge join otherwise, so no side is broadcast on trust. Aggregates that feed a
join are computed before it (per endpoint), so the join sees one row per key instead of
the product of resources and collection attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.normalise import blank_to_null_col

CATALOGUE_COLUMNS = [
    "dataset", "name", "entry_date", "start_date", "end_date", "collection", "description", "key_field",
    "paint_options", "plural", "prefix", "text", "typology", "wikidata", "wikipedia", "themes",
    "attribution_id", "licence_id", "consideration", "github_discussion", "entity_minimum",
    "entity_maximum", "phase", "realm", "version", "replacement_dataset",
]

FRESHNESS_COLUMNS = [
    "dataset_collection", "resource", "resource_end_date", "resource_entry_date",
    "last_updated", "last_collection_attempt",
]

_CATALOGUE_SOURCES = {"attribution_id": "attribution", "licence_id": "licence"}


def valid_datasets(spec_dataset: DataFrame) -> DataFrame:
    """Datasets that name a collection (neither NULL nor ''); end dates are not consulted."""
    return spec_dataset.where(F.col("collection").isNotNull() & (F.col("collection") != "")).select("dataset")


def dataset_catalogue(spec_dataset: DataFrame, dataset_theme: DataFrame) -> DataFrame:
    """Served dataset catalogue with themes folded into ``{a,b}``.

    The join to the themes is inner, so a dataset without theme rows is not served.
    Themes keep repeats, skip NULLs and are sorted by code point; all-NULL gives NULL.
    """
    themes = dataset_theme.groupBy("dataset").agg(F.sort_array(F.collect_list("theme")).alias("_themes"))
    joined = spec_dataset.join(themes, "dataset", "inner")
    out = []
    for c in CATALOGUE_COLUMNS:
        if c == "dataset":
            out.append(F.col("dataset"))
        elif c == "themes":
            out.append(
                F.when(F.size("_themes") > 0, F.concat(F.lit("{"), F.array_join("_themes", ","), F.lit("}"))).alias(c)
            )
        elif c == "version":
            out.append(F.lit(None).cast("string").alias(c))
        else:
            out.append(blank_to_null_col(_CATALOGUE_SOURCES.get(c, c)).alias(c))
    return joined.select(*out)


def datasets_by_collection(catalogue: DataFrame) -> DataFrame:
    """Catalogue datasets grouped by collection, which is how facts are fetched."""
    grouped = catalogue.where(F.col("collection").isNotNull()).groupBy("collection").agg(
        F.sort_array(F.collect_set("dataset")).alias("datasets")
    )
    return grouped.select("collection", "datasets", F.size("datasets").cast("bigint").alias("dataset_count"))


def _source_pipelines(publisher_source: DataFrame, *cols: str) -> DataFrame:
    """One row per publishing source and distinct dataset named in its pipelines."""
    return publisher_source.select(
        *cols, F.explode(F.array_distinct("pipelines")).alias("pipeline")
    ).where(F.col("pipeline").isNotNull())


def dataset_freshness(
    resource: DataFrame, publisher_source: DataFrame, collection_log: DataFrame, spec_dataset: DataFrame
) -> DataFrame:
    """Per known dataset: latest resource start, latest collection attempt, newest resource.

    A dataset is linked to an endpoint through a publishing source; the endpoint counts
    only if it has at least one resource and one collection attempt. Each side is reduced
    to one row per endpoint first, so the joins never multiply resources by attempts.
    """
    attempts = collection_log_attempts(collection_log)
    return freshness_from_attempts(resource, publisher_source, spec_dataset, attempts)


def freshness_by_collection(freshness: DataFrame, spec_dataset: DataFrame) -> DataFrame:
    """Freshness of each collection, the unit in which snapshots and facts are fetched.

    Every named collection has a row, also when none of its datasets was ever collected.
    Dates are compared as text.
    """
    key = freshness.columns[0]
    known = freshness.select(F.col(key).alias("dataset"), "last_updated", "last_collection_attempt", F.lit(1).alias("_hit"))
    named = spec_dataset.where(F.col("collection") != "").select("dataset", "collection")
    return named.join(known, "dataset", "left").groupBy("collection").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.count("_hit").alias("collected_datasets"),
        F.max("last_updated").alias("last_updated"),
        F.min("last_updated").alias("oldest_update"),
        F.max("last_collection_attempt").alias("last_collection_attempt"),
    )


def collection_log_attempts(collection_log: DataFrame) -> DataFrame:
    """Latest collection attempt per endpoint (one row per endpoint with any attempt)."""
    return collection_log.groupBy("endpoint").agg(F.max("entry_date").alias("last_attempt"))


def endpoint_resources(resource: DataFrame) -> DataFrame:
    """Per endpoint: latest resource start and the newest resource by (start_date, resource)."""
    per_endpoint = resource.select(
        "resource", "start_date", "end_date", "entry_date", F.explode(F.array_distinct("endpoints")).alias("endpoint")
    ).where(F.col("endpoint").isNotNull())
    newest = F.when(
        F.col("start_date").isNotNull(),
        F.struct("start_date", "resource", "end_date", "entry_date"),
    )
    return per_endpoint.groupBy("endpoint").agg(
        F.max("start_date").alias("last_updated"), F.max(newest).alias("newest")
    )


def dataset_endpoints(publisher_source: DataFrame, spec_dataset: DataFrame) -> DataFrame:
    """Distinct (endpoint, dataset) links of publishing sources to known datasets."""
    known = spec_dataset.select("dataset").distinct()
    pairs = _source_pipelines(publisher_source, "endpoint").where(F.col("endpoint").isNotNull())
    pairs = pairs.select("endpoint", F.col("pipeline").alias("dataset")).distinct()
    return pairs.join(known, "dataset", "left_semi")


def freshness_from_attempts(
    resource: DataFrame, publisher_source: DataFrame, spec_dataset: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Freshness rows given per-endpoint latest attempts (batch or streaming state)."""
    links = (
        dataset_endpoints(publisher_source, spec_dataset)
        .join(endpoint_resources(resource), "endpoint")
        .join(attempts, "endpoint")
    )
    per_dataset = links.groupBy("dataset").agg(
        F.max("last_updated").alias("last_updated"),
        F.max("newest").alias("newest"),
        F.max("last_attempt").alias("last_attempt"),
    )
    return per_dataset.select(
        F.col("dataset").alias("dataset_collection"),
        blank_to_null_col("newest.resource").alias("resource"),
        blank_to_null_col("newest.end_date").alias("resource_end_date"),
        blank_to_null_col("newest.entry_date").alias("resource_entry_date"),
        blank_to_null_col("last_updated").alias("last_updated"),
        blank_to_null_col("last_attempt").alias("last_collection_attempt"),
    )


def endpoint_health(publisher_source: DataFrame, collection_log: DataFrame) -> DataFrame:
    """Per publishing endpoint: attempts, last success, failures since then, and the datasets that depend on it.

    Repeated log rows are one attempt; rows without a valid time are ignored. An endpoint that
    was never tried has no times.
    """
    endpoints = (
        publisher_source.where(F.col("endpoint") != "")
        .select("endpoint", F.explode_outer("pipelines").alias("dataset"))
        .groupBy("endpoint")
        .agg(F.sort_array(F.collect_set("dataset")).alias("datasets"))
    )
    text = F.when(
        F.col("entry_date").rlike(r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?\z"), F.substring("entry_date", 1, 19)
    )
    timed = collection_log.distinct().select(
        "endpoint", text.try_cast("timestamp_ntz").alias("time"), F.col("status").eqNullSafe("200").alias("ok")
    )
    # Attempts at the same time are counted before the join, so a busy endpoint moves few rows.
    attempts = (
        timed.where(F.col("time").isNotNull())
        .groupBy("endpoint", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("ok")).alias("failures"))
    )
    succeeded = attempts.where("failures < n").groupBy("endpoint").agg(F.max("time").alias("last_success"))
    later = (F.col("failures") > 0) & (F.col("last_success").isNull() | (F.col("time") > F.col("last_success")))
    tried = (
        attempts.join(succeeded, "endpoint", "left")
        .groupBy("endpoint")
        .agg(
            F.sum("n").alias("attempts"),
            F.max("time").alias("last_attempt"),
            F.max("last_success").alias("last_success"),
            F.sum(F.when(later, F.col("failures"))).alias("failures_since_success"),
            F.min(F.when(later, F.col("time"))).alias("failing_since"),
        )
    )
    return endpoints.join(tried, "endpoint", "left").select(
        "endpoint",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_attempt",
        "last_success",
        F.coalesce("failures_since_success", F.lit(0)).cast("bigint").alias("failures_since_success"),
        "failing_since",
        "datasets",
    )


def publisher_coverage(
    publisher_source: DataFrame, collection_log: DataFrame, resource: DataFrame, organisation: DataFrame, entities: DataFrame
) -> DataFrame:
    """Per dataset and organisation that should publish it: state of collection, freshness and served entities.

    ``entities`` are the served rows. The state is no_endpoint, collected (an endpoint whose last
    attempt succeeded), failing (attempts, but no such endpoint) or never_tried.
    """
    expected = _source_pipelines(publisher_source.where(F.col("organisation") != ""), "organisation", "endpoint")
    expected = expected.select(F.col("pipeline").alias("dataset"), "organisation", blank_to_null_col("endpoint").alias("endpoint"))
    health = endpoint_health(publisher_source, collection_log).select(
        "endpoint", "attempts", "last_success",
        (F.col("last_success").isNotNull() & (F.col("failures_since_success") == 0)).alias("working"),
    )
    updated = (
        resource.where(F.col("start_date") != "")
        .select("start_date", F.explode("endpoints").alias("endpoint"))
        .groupBy("endpoint")
        .agg(F.max("start_date").alias("last_updated"))
    )
    collected = (
        expected.distinct()
        .join(health, "endpoint", "left")
        .join(updated, "endpoint", "left")
        .groupBy("dataset", "organisation")
        .agg(
            F.when(F.count("endpoint") == 0, "no_endpoint")
            .when(F.bool_or("working"), "collected")
            .when(F.max("attempts") > 0, "failing")
            .otherwise("never_tried")
            .alias("state"),
            F.max("last_success").alias("last_success"),
            F.max("last_updated").alias("last_updated"),
        )
    )
    publishers = organisation.select("organisation", F.col("entity").cast("string").alias("organisation_entity")).distinct()
    owned = entities.select("dataset", "organisation_entity", "entity").distinct().join(publishers, "organisation_entity")
    counts = owned.groupBy("dataset", "organisation").agg(F.count_distinct("entity").alias("entities"))
    return collected.join(counts, ["dataset", "organisation"], "left").select(
        "dataset", "organisation", "state", "last_success", "last_updated",
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"),
    )


def dataset_publication(publisher_source: DataFrame) -> DataFrame:
    """Per dataset name: organisations expected to publish it, and those with an endpoint.

    Organisation text is exact ('' is an organisation, NULL is none). The distinct counts
    are done as two plain aggregations, (dataset, organisation) first, which keeps the
    partial aggregation map-side and avoids the row expansion of two COUNT DISTINCTs.
    """
    has_endpoint = F.col("endpoint").isNotNull() & (F.col("endpoint") != "")
    pairs = _source_pipelines(publisher_source.withColumn("_ep", has_endpoint), "organisation", "_ep")
    per_org = pairs.groupBy("pipeline", "organisation").agg(F.max("_ep").alias("_ep"))
    per_dataset = per_org.groupBy("pipeline").agg(
        F.count("organisation").alias("expected_publisher_count"),
        F.count_if(F.col("organisation").isNotNull() & F.col("_ep")).alias("publisher_count"),
    )
    return per_dataset.select(
        F.col("pipeline").alias("dataset_publication"),
        F.col("expected_publisher_count").cast("bigint"),
        F.col("publisher_count").cast("bigint"),
    )


def dataset_publication_approx(publisher_source: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of ``dataset_publication``: one shuffle on the dataset name.

    ``relative_sd`` is the sketch's relative standard error; at 0.01 an estimate is within
    5% of the exact count with overwhelming probability, and small counts are exact
    because the sketch counts sparse registers directly.
    """
    has_endpoint = F.col("endpoint").isNotNull() & (F.col("endpoint") != "")
    pairs = _source_pipelines(publisher_source.withColumn("_ep", has_endpoint), "organisation", "_ep")
    per_dataset = pairs.groupBy("pipeline").agg(
        F.approx_count_distinct("organisation", relative_sd).alias("expected_publisher_count"),
        F.approx_count_distinct(F.when(F.col("_ep"), F.col("organisation")), relative_sd).alias("publisher_count"),
    )
    return per_dataset.select(
        F.col("pipeline").alias("dataset_publication"),
        F.col("expected_publisher_count").cast("bigint"),
        F.col("publisher_count").cast("bigint"),
    )


# Reference SQL (DuckDB, raw tables as views). Freshness is written as the plain join of
# links, without the per-endpoint pre-aggregation, so it checks the rewrite independently.
VALID_DATASETS_SQL = "SELECT dataset FROM spec_dataset WHERE collection IS NOT NULL AND collection <> ''"

DATASET_CATALOGUE_SQL = """
WITH t AS (
  SELECT dataset, list_sort(list(theme) FILTER (WHERE theme IS NOT NULL)) AS l
  FROM dataset_theme GROUP BY dataset
)
SELECT d.dataset, nullif(d.name, '') AS name, nullif(d.entry_date, '') AS entry_date,
  nullif(d.start_date, '') AS start_date, nullif(d.end_date, '') AS end_date,
  nullif(d.collection, '') AS collection, nullif(d.description, '') AS description,
  nullif(d.key_field, '') AS key_field, nullif(d.paint_options, '') AS paint_options,
  nullif(d.plural, '') AS plural, nullif(d.prefix, '') AS prefix, nullif(d.text, '') AS text,
  nullif(d.typology, '') AS typology, nullif(d.wikidata, '') AS wikidata,
  nullif(d.wikipedia, '') AS wikipedia,
  CASE WHEN coalesce(len(t.l), 0) = 0 THEN NULL ELSE '{' || array_to_string(t.l, ',') || '}' END AS themes,
  nullif(d.attribution, '') AS attribution_id, nullif(d.licence, '') AS licence_id,
  nullif(d.consideration, '') AS consideration, nullif(d.github_discussion, '') AS github_discussion,
  nullif(d.entity_minimum, '') AS entity_minimum, nullif(d.entity_maximum, '') AS entity_maximum,
  nullif(d.phase, '') AS phase, nullif(d.realm, '') AS realm, CAST(NULL AS VARCHAR) AS version,
  nullif(d.replacement_dataset, '') AS replacement_dataset
FROM spec_dataset d JOIN t ON d.dataset = t.dataset
"""

DATASETS_BY_COLLECTION_SQL = (
    "WITH c AS (" + DATASET_CATALOGUE_SQL + ") "
    "SELECT collection, list_sort(list(DISTINCT dataset)) AS datasets, count(DISTINCT dataset) AS dataset_count "
    "FROM c WHERE collection IS NOT NULL GROUP BY collection"
)

DATASET_FRESHNESS_SQL = """
WITH re AS (
  SELECT DISTINCT resource, start_date, end_date, entry_date, endpoint
  FROM (SELECT resource, start_date, end_date, entry_date, unnest(endpoints) AS endpoint FROM resource)
  WHERE endpoint IS NOT NULL
),
sp AS (
  SELECT DISTINCT endpoint, pipeline
  FROM (SELECT endpoint, unnest(pipelines) AS pipeline FROM publisher_source)
  WHERE endpoint IS NOT NULL AND pipeline IS NOT NULL
),
links AS (
  SELECT re.*, sp.pipeline FROM re JOIN sp ON re.endpoint = sp.endpoint
  WHERE sp.pipeline IN (SELECT dataset FROM spec_dataset)
    AND re.endpoint IN (SELECT endpoint FROM collection_log)
),
newest AS (
  SELECT pipeline, resource, end_date, entry_date FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline ORDER BY start_date DESC, resource DESC) AS rn
    FROM links WHERE start_date IS NOT NULL) WHERE rn = 1
),
attempts AS (
  SELECT l.pipeline, max(c.entry_date) AS last_attempt
  FROM (SELECT DISTINCT pipeline, endpoint FROM links) l JOIN collection_log c ON c.endpoint = l.endpoint
  GROUP BY l.pipeline
),
starts AS (SELECT pipeline, max(start_date) AS last_updated FROM links GROUP BY pipeline)
SELECT s.pipeline AS dataset_collection, nullif(n.resource, '') AS resource,
  nullif(n.end_date, '') AS resource_end_date, nullif(n.entry_date, '') AS resource_entry_date,
  nullif(s.last_updated, '') AS last_updated, nullif(a.last_attempt, '') AS last_collection_attempt
FROM starts s LEFT JOIN newest n ON n.pipeline = s.pipeline LEFT JOIN attempts a ON a.pipeline = s.pipeline
"""

DATASET_PUBLICATION_SQL = """
WITH pairs AS (
  SELECT DISTINCT source, organisation, endpoint, pipeline
  FROM (SELECT source, organisation, endpoint, unnest(pipelines) AS pipeline FROM publisher_source)
  WHERE pipeline IS NOT NULL
)
SELECT pipeline AS dataset_publication,
  CAST(count(DISTINCT organisation) AS BIGINT) AS expected_publisher_count,
  CAST(count(DISTINCT CASE WHEN endpoint IS NOT NULL AND endpoint <> '' THEN organisation END) AS BIGINT)
    AS publisher_count
FROM pairs GROUP BY pipeline
"""
