"""Bulk append into an existing table of an external relational database over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Append the named columns of ``df`` to ``table``; the table must already exist.

    Each Spark task opens one connection and inserts in batches of ``batch_size``;
    ``num_partitions`` caps concurrent connections (Spark coalesces to it). Each partition
    commits on its own, so point this at a staging table when readers need all-or-nothing.
    """
    out = df.select(*columns) if columns else df
    writer = out.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
