"""Served tables: external Parquet tables in Spark's catalog, replaced by location swap.

Plain Parquet has no DELETE, UPDATE or MERGE, and an ``INSERT OVERWRITE`` that fails
half-way has already removed the old rows. So every publish writes the new rows to a
fresh folder first, and only after that write succeeded repoints the table (or one
dataset partition of it) with ``ALTER TABLE ... SET LOCATION``. A failed job leaves the
old rows in place, and a reader sees either all old or all new rows of a partition.

Tables partitioned by ``dataset`` let a dataset load replace, add or drop one partition
without touching any other dataset. Superseded folders are left where they are; removing
them is a retention decision for the operator of the warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parcelflow.session import fresh_path


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class ServedStore:
    """The served tables of one warehouse: a catalog database plus a root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or fresh_path(spark, "served")).rstrip("/")
        self.database = database or f"served_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def ensure_table(self, table: str, schema_ddl: str, partition_by: str | None = None) -> None:
        """Create the table's definition once; later publishes keep it."""
        if self.exists(table):
            return
        parts = f" PARTITIONED BY ({partition_by})" if partition_by else ""
        location = f"{self.root}/{table}/base-{uuid.uuid4().hex[:8]}"
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({schema_ddl}) USING parquet{parts} LOCATION {_quote(location)}"
        )

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex}"

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        columns = self.spark.table(self.name(table)).columns
        return df.select(*columns)

    def stage_table(self, table: str, df: DataFrame) -> str:
        """Write ``df`` in the table's columns to a fresh folder; returns the folder."""
        folder = self._new_folder(table)
        self._conform(table, df).write.parquet(folder)
        return folder

    def swap_in(self, table: str, folder: str) -> None:
        """Point the table at a staged folder (one catalog operation)."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_quote(folder)}")
        self.spark.catalog.refreshTable(self.name(table))

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Swap in ``df`` as the table's whole content, keeping its definition."""
        self.swap_in(table, self.stage_table(table, df))

    @staticmethod
    def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
        """Partition values present under ``folder``, from the folder listing (no data read)."""
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        prefix = column + "="
        values = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                values.append(jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(
                    name[len(prefix):]
                ))
        return values

    def replace_partitions(
        self, table: str, df: DataFrame, replace: Iterable[str] | None = None, column: str = "dataset"
    ) -> list[str]:
        """Publish ``df``'s rows partition by partition.

        Every partition value present in ``df`` is swapped in. Values listed in
        ``replace`` but absent from ``df`` are dropped (the dataset was cleared). Other
        partitions are untouched. Returns the partition values that now hold new rows.
        """
        folder, written = self.stage_partitions(table, df, column)
        return self.swap_partitions(table, folder, written, replace, column)

    def stage_partitions(self, table: str, df: DataFrame, column: str = "dataset") -> tuple[str, list[str]]:
        """Write ``df`` partitioned by ``column`` to a fresh folder; nothing is published yet."""
        folder = self._new_folder(table)
        self._conform(table, df).hint("rebalance", column).write.partitionBy(column).parquet(folder)
        written = self.partition_values(self.spark, folder, column)
        if "__HIVE_DEFAULT_PARTITION__" in written:
            raise ValueError(f"{table}: rows without a {column} cannot be published by partition")
        return folder, written

    def read_staged(self, table: str, folder: str) -> DataFrame:
        """Rows of a staged folder, in the table's columns."""
        return self.spark.read.schema(self.spark.table(self.name(table)).schema).parquet(folder)

    def swap_partitions(
        self, table: str, folder: str, written: Iterable[str], replace: Iterable[str] | None = None,
        column: str = "dataset",
    ) -> list[str]:
        """Point the ``written`` partitions at their staged folders; drop ``replace`` values
        that have no staged rows. Staged partitions not listed in ``written`` stay unpublished."""
        written = list(written)
        name = self.name(table)
        present = set(self.existing_partitions(table, column))
        specs = {v: (f"PARTITION ({column}={_quote(v)})", f"{folder}/{column}={jvm_escape(self.spark, v)}")
                 for v in written}
        new = [f"{spec} LOCATION {_quote(loc)}" for v, (spec, loc) in specs.items() if v not in present]
        if new:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(new))
        for value, (spec, loc) in specs.items():
            if value in present:
                self.spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {_quote(loc)}")
        cleared = [v for v in set(replace or ()) - set(written) if v in present]
        if cleared:
            drops = ", ".join(f"PARTITION ({column}={_quote(v)})" for v in cleared)
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {drops}")
        self.spark.catalog.refreshTable(name)
        return written

    def existing_partitions(self, table: str, column: str = "dataset") -> list[str]:
        """Partition values the table currently has (catalog metadata only)."""
        utils = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [utils.unescapePathName(r[0].split("=", 1)[1]) for r in rows]


def jvm_escape(spark: SparkSession, value: str) -> str:
    """Folder-name escaping Spark uses for a partition value."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(value)
