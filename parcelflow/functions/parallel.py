"""Deal rows out evenly for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Tasks for each split of the input.
TASKS_PER_SPLIT = 8


def spread_for_row_work(df: DataFrame, probe: DataFrame | None = None, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks (default: all cores).

    Geometry UDFs cost far more per row than a scan, so the rows are always dealt out: a Parquet
    row group is read by one task however many splits its file has, and rows with large polygons
    often stand together in one of them. The number of tasks grows with the number of splits of
    ``probe``, the plain scan behind ``df`` (planning a scan runs nothing; planning a join under
    adaptive execution would run its stages early).
    """
    splits = (probe if probe is not None else df).rdd.getNumPartitions()
    return df.repartition(max(min_partitions or df.sparkSession.sparkContext.defaultParallelism, TASKS_PER_SPLIT * splits))
