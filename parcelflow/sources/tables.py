"""Access to the raw snapshot tables of one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "spec_dataset",
    "dataset_theme",
    "organisation",
    "spec_term",
    "snapshot_entity",
    "snapshot_old_entity",
    "snapshot_lookup",
    "publisher_source",
    "resource",
    "collection_log",
    "fact_page",
    "snapshot_arrival",
)


class Tables:
    """Lazily opened raw tables: ``Tables(spark, folder).snapshot_entity`` is a DataFrame.

    Nothing is read until a plan runs, so Catalyst prunes columns and pushes filters
    into each Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
