"""Read tables of SQLite snapshot files as a Spark data source.

A snapshot is one SQLite file holding the full current state of one source; the file stem
is the source name. The source reads one table from any number of snapshot files. Work is
split into ranges of rowids that begin at a stored row, of ``rows_per_partition`` ids or more
where ids are sparse. They are read in parallel by executors and returned as Arrow batches. Every value is returned as text
(snapshots write '' for missing values even in INTEGER columns), plus the stored
``rowid`` and the ``source`` name. Files must be on a path every executor can read.
"""

from __future__ import annotations

import json
import os
import sqlite3
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelflow.sources.shipping import ship_package

# A stored row takes at least so many bytes of its file.
_LEAST_ROW_BYTES = 4


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _columns(path: str, table: str) -> list[str]:
    with _connect(path) as conn:
        rows = conn.execute(f"PRAGMA table_info({_quote_ident(table)})").fetchall()
    if not rows:
        raise ValueError(f"{path} has no table {table}")
    return [r[1] for r in rows]


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bytes):
        return value.decode("utf-8")
    return str(value)


class RowidRange(InputPartition):
    def __init__(self, path: str, low: int, high: int):
        super().__init__((path, low, high))
        self.path = path
        self.low = low
        self.high = high


class SnapshotTableReader(DataSourceReader):
    def __init__(self, paths: list[str], table: str, columns: list[str], rows_per_partition: int, batch: int,
                 stem_column: str = "source"):
        self.stem_column = stem_column
        self.paths = paths
        self.table = table
        self.columns = columns
        self.rows_per_partition = rows_per_partition
        self.batch = batch

    def partitions(self) -> Sequence[InputPartition]:
        parts: list[InputPartition] = []
        for path in self.paths:
            with _connect(path) as conn:
                low, high = conn.execute(f"SELECT min(rowid), max(rowid) FROM {_quote_ident(self.table)}").fetchone()
                if low is None:
                    continue
                # Sparse ids get wider ranges, so that there are no more of them than the file's rows can fill.
                most = -(-os.path.getsize(path) // _LEAST_ROW_BYTES // self.rows_per_partition)
                width = max(self.rows_per_partition, -(-(high - low + 1) // most))
                after = f"SELECT min(rowid) FROM {_quote_ident(self.table)} WHERE rowid > ?"
                while low is not None:
                    end = min(high, low + width - 1)
                    parts.append(RowidRange(path, low, end))
                    (low,) = conn.execute(after, (end,)).fetchone()
        return parts or [RowidRange("", 1, 0)]

    def read(self, partition: RowidRange) -> Iterator:
        import pyarrow as pa

        if not partition.path:
            return
        source = os.path.splitext(os.path.basename(partition.path))[0]
        names = [self.stem_column, "rowid"] + self.columns
        select = ", ".join(["rowid"] + [_quote_ident(c) for c in self.columns])
        sql = f"SELECT {select} FROM {_quote_ident(self.table)} WHERE rowid BETWEEN ? AND ? ORDER BY rowid"
        with _connect(partition.path) as conn:
            cursor = conn.execute(sql, (partition.low, partition.high))
            while True:
                rows = cursor.fetchmany(self.batch)
                if not rows:
                    break
                arrays = [pa.array([source] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int64())]
                for i in range(len(self.columns)):
                    arrays.append(pa.array([_text(r[i + 1]) for r in rows], pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=names)


class SnapshotTableSource(DataSource):
    """``spark.read.format("sqlite_snapshot").option("table", t).option("paths", json).load()``"""

    @classmethod
    def name(cls) -> str:
        return "sqlite_snapshot"

    def _paths(self) -> list[str]:
        return json.loads(self.options["paths"])

    def schema(self) -> StructType:
        stem = self.options.get("stem_column", "source")
        columns = _columns(self._paths()[0], self.options["table"])
        if stem in columns:
            raise ValueError(f"table {self.options['table']} has a column {stem}; choose another stem_column")
        fields = [StructField(stem, StringType(), False), StructField("rowid", LongType(), False)]
        return StructType(fields + [StructField(c, StringType(), True) for c in columns if c != "rowid"])

    def reader(self, schema: StructType) -> DataSourceReader:
        columns = [f.name for f in schema.fields[2:]]
        return SnapshotTableReader(
            self._paths(),
            self.options["table"],
            columns,
            int(self.options.get("rows_per_partition", "100000")),
            int(self.options.get("batch_rows", "10000")),
            self.options.get("stem_column", "source"),
        )


def read_sqlite(
    spark: SparkSession, paths: Sequence[str], table: str, rows_per_partition: int = 100000,
    stem_column: str = "source",
) -> DataFrame:
    """One table of many snapshot files: the file stem (as ``stem_column``), ``rowid`` and
    every column as text."""
    ship_package(spark)
    spark.dataSource.register(SnapshotTableSource)
    return (
        spark.read.format("sqlite_snapshot")
        .option("table", table)
        .option("paths", json.dumps([os.path.abspath(p) for p in paths]))
        .option("rows_per_partition", str(rows_per_partition))
        .option("stem_column", stem_column)
        .load()
    )


class SqliteMetadataTables:
    """The metadata (catalogue) snapshot file, under the table names the catalogue jobs read.

    Typologies, attributions and licences become one term table; a source's pipelines and a
    resource's endpoints are folded from their link tables into lists (a source names a few
    datasets and a resource a few endpoints, so these lists stay short).
    """

    TERM_COLUMNS = ["name", "description", "text", "entry_date", "start_date", "end_date", "plural",
                    "wikidata", "wikipedia"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _table(self, name: str) -> DataFrame:
        return read_sqlite(self.spark, [self.path], name, stem_column="_snapshot").drop("_snapshot")

    def __getattr__(self, name: str) -> DataFrame:
        from pyspark.sql import functions as F

        if name == "spec_dataset":
            return self._table("dataset").drop("rowid")
        if name in ("dataset_theme", "organisation"):
            return self._table(name).drop("rowid")
        if name == "snapshot_lookup":
            df = self._table("lookup")
            return df.select(F.col("rowid"), *[c for c in df.columns if c != "rowid"])
        if name == "collection_log":
            return self._table("log").drop("rowid")
        if name == "spec_term":
            parts = []
            for kind in ("typology", "attribution", "licence"):
                df = self._table(kind)
                cols = [F.col(kind).alias("term"), F.lit(kind).alias("kind")]
                cols += [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in self.TERM_COLUMNS]
                parts.append(df.select(*cols))
            return parts[0].unionByName(parts[1]).unionByName(parts[2])
        if name == "publisher_source":
            pipelines = self._table("source_pipeline").groupBy("source").agg(
                F.collect_list("pipeline").alias("pipelines")
            )
            return self._table("source").drop("rowid").join(pipelines, "source", "left")
        if name == "resource":
            endpoints = self._table("resource_endpoint").groupBy("resource").agg(
                F.collect_list("endpoint").alias("endpoints")
            )
            return self._table("resource").drop("rowid").join(endpoints, "resource", "left")
        raise AttributeError(name)
