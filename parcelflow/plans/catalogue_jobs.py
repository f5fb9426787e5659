"""Runnable extract and catalogue jobs: each takes ``(spark, folder)`` of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import catalogue, exports
from parcelflow.sources.tables import Tables


def export_entity(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_entity(Tables(spark, folder).snapshot_entity)


def export_old_entity(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_old_entity(Tables(spark, folder).snapshot_old_entity)


def export_organisation(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_organisation(Tables(spark, folder).organisation)


def export_typology(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_typology(Tables(spark, folder).spec_term)


def export_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_attribution(Tables(spark, folder).spec_term)


def export_licence(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_licence(Tables(spark, folder).spec_term)


def export_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_lookup(Tables(spark, folder).snapshot_lookup)


def export_dataset_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalogue.dataset_catalogue(t.spec_dataset, t.dataset_theme)


def valid_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.valid_datasets(Tables(spark, folder).spec_dataset)


def datasets_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.datasets_by_collection(export_dataset_catalogue(spark, folder))


def dataset_freshness(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalogue.dataset_freshness(t.resource, t.publisher_source, t.collection_log, t.spec_dataset)


def dataset_publication(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dataset_publication(Tables(spark, folder).publisher_source)


def dataset_publication_approx(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dataset_publication_approx(Tables(spark, folder).publisher_source)


def dataset_freshness_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """How fresh each collection is: its latest and oldest dataset update and its last attempt."""
    return catalogue.freshness_by_collection(dataset_freshness(spark, folder), Tables(spark, folder).spec_dataset)


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalogue.endpoint_health(t.publisher_source, t.collection_log)
