"""Fetch paginated fact pages from the fact API as a Spark data source.

Each dataset is one input partition: its pages must be fetched in sequence because every
page names the next one (``next_url``). Different datasets are fetched in parallel by
different tasks. An empty page does not end a chain; a missing ``next_url`` does, and so
does a url seen before in the same chain (a cursor loop). Pages are written to a table
once, so retries of later stages never fetch again.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from parcelflow.session import materialize
from parcelflow.sources.shipping import ship_package

PAGE_SCHEMA = StructType(
    [
        StructField("url", StringType(), False),
        StructField("dataset", StringType(), False),
        StructField("fetched_at", TimestampNTZType(), False),
        StructField("body", StringType(), False),
    ]
)


class DatasetPages(InputPartition):
    def __init__(self, dataset: str):
        super().__init__(dataset)
        self.dataset = dataset


class FactPageReader(DataSourceReader):
    def __init__(self, datasets: list[str], url_template: str, timeout: float):
        self.datasets = datasets
        self.url_template = url_template
        self.timeout = timeout

    def partitions(self) -> Sequence[InputPartition]:
        return [DatasetPages(d) for d in self.datasets]

    def read(self, partition: DatasetPages) -> Iterator[tuple]:
        url = self.url_template.format(dataset=partition.dataset)
        seen: set[str] = set()
        while url and url not in seen:
            seen.add(url)
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                body = response.read().decode("utf-8")
            yield (url, partition.dataset, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
            url = json.loads(body).get("next_url")


class FactPageSource(DataSource):
    """``spark.read.format("fact_pages").option("datasets", json).option("url_template", t).load()``"""

    @classmethod
    def name(cls) -> str:
        return "fact_pages"

    def schema(self) -> StructType:
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return FactPageReader(
            json.loads(self.options["datasets"]),
            self.options["url_template"],
            float(self.options.get("timeout", "60")),
        )


def read_fact_pages(spark: SparkSession, datasets: Sequence[str], url_template: str) -> DataFrame:
    """Fetch every page of each dataset's chain and keep them in a written table.

    ``url_template`` names the first page with ``{dataset}``. The result has the columns of
    a fetched page table (url, dataset, fetched_at, body), ready for chain ordering and sync.
    """
    ship_package(spark)
    spark.dataSource.register(FactPageSource)
    pages = (
        spark.read.format("fact_pages")
        .option("datasets", json.dumps(sorted(set(datasets))))
        .option("url_template", url_template)
        .load()
    )
    return materialize(pages, "fetched-fact-pages")
