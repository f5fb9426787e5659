"""Routing of snapshot-arrival events to the load they start.

An arrival names an object by ARN. The snapshot's source name is the object key's last
path segment without its last extension; the metadata source starts the catalogue load,
a valid dataset starts a dataset load, anything else is skipped but still reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.catalogue import valid_datasets

# Object-created ARN: bucket of ASCII letters, digits and hyphens, then "/" and the key.
ARN_PATTERN = r"^arn:aws:s3:::([0-9A-Za-z-]*)/(.*)$"
METADATA_SOURCE = "catalogue"

ROUTE_COLUMNS = ["event_id", "event_time", "received_at", "arn", "bucket", "object_key", "source", "action"]


def parse_arn(arrivals: DataFrame) -> DataFrame:
    """Adds bucket, object_key and source (NULL for a malformed ARN)."""
    pattern = "(?s)" + ARN_PATTERN
    ok = F.col("arn").rlike(pattern)
    key = F.when(ok, F.regexp_extract("arn", pattern, 2))
    name = F.regexp_extract(key, r"(?s)([^/]*)$", 1)
    return arrivals.select(
        "*",
        F.when(ok, F.regexp_extract("arn", pattern, 1)).alias("bucket"),
        key.alias("object_key"),
        F.when(ok, F.regexp_replace(name, r"(?s)\.[^.]*$", "")).alias("source"),
    )


def route_arrivals(arrivals: DataFrame, spec_dataset: DataFrame, metadata_source: str = METADATA_SOURCE) -> DataFrame:
    """One row per arrival with bucket, key, source and action.

    The join to the valid datasets is a left join on a fixed, small table; the adaptive
    planner broadcasts it after measuring it. Works unchanged on a streaming DataFrame.
    """
    valid = valid_datasets(spec_dataset).distinct().select(F.col("dataset").alias("source"), F.lit(True).alias("_v"))
    parsed = parse_arn(arrivals)
    routed = parsed.join(valid, "source", "left")
    action = (
        F.when(F.col("bucket").isNull(), "invalid_arn")
        .when(F.col("source") == metadata_source, "metadata")
        .when(F.col("_v"), "dataset")
        .otherwise("skipped")
    )
    return routed.select(
        "event_id",
        F.col("event_time").cast("timestamp_ntz").alias("event_time"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        "arn", "bucket", "object_key", "source", action.alias("action"),
    )


def latest_arrival_per_source(routed: DataFrame) -> DataFrame:
    """Newest routable event per source (by event_time, then event_id) and its event count."""
    loads = routed.where(F.col("action").isin("dataset", "metadata"))
    newest = F.max_by(F.struct("event_id", "event_time", "action"), F.struct("event_time", "event_id"))
    per_source = loads.groupBy("source").agg(
        newest.alias("_n"), F.count_distinct("event_id").cast("bigint").alias("arrivals")
    )
    return per_source.select(
        "source", F.col("_n.action").alias("action"), F.col("_n.event_id").alias("event_id"),
        F.col("_n.event_time").alias("event_time"), "arrivals",
    )


def first_delivery(routed: DataFrame) -> DataFrame:
    """One row per event_id: its first received delivery (then smallest arn)."""
    first = F.min_by(F.struct(*routed.columns), F.struct("received_at", "arn"))
    return routed.groupBy("event_id").agg(first.alias("_r")).select("_r.*")


ROUTE_ARRIVALS_SQL = r"""
WITH p AS (
  SELECT *, regexp_matches(arn, '^arn:aws:s3:::([0-9A-Za-z-]*)/(.*)$', 's') AS ok FROM snapshot_arrival
),
k AS (
  SELECT event_id, event_time, received_at, arn,
    CASE WHEN ok THEN regexp_extract(arn, '^arn:aws:s3:::([0-9A-Za-z-]*)/(.*)$', 1, 's') END AS bucket,
    CASE WHEN ok THEN regexp_extract(arn, '^arn:aws:s3:::([0-9A-Za-z-]*)/(.*)$', 2, 's') END AS object_key
  FROM p
),
s AS (
  SELECT *, regexp_replace(regexp_extract(object_key, '([^/]*)$', 1, 's'), '\.[^.]*$', '', 's') AS source FROM k
)
SELECT event_id, event_time, received_at, arn, bucket, object_key, source,
  CASE WHEN bucket IS NULL THEN 'invalid_arn'
       WHEN source = 'catalogue' THEN 'metadata'
       WHEN source IN (SELECT dataset FROM spec_dataset WHERE collection IS NOT NULL AND collection <> '')
         THEN 'dataset'
       ELSE 'skipped' END AS action
FROM s
"""

LATEST_ARRIVAL_PER_SOURCE_SQL = (
    "WITH r AS (" + ROUTE_ARRIVALS_SQL + ") SELECT source, arg_max(action, (event_time, event_id)) AS action, "
    "arg_max(event_id, (event_time, event_id)) AS event_id, max(event_time) AS event_time, "
    "CAST(count(DISTINCT event_id) AS BIGINT) AS arrivals "
    "FROM r WHERE action IN ('dataset', 'metadata') GROUP BY source"
)
