"""Dense 1..N numbering of a whole table in a given order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import materialize


def sequence_number(
    df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None, weight: str | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... over all rows ordered by ``order`` (which must be unique).

    With ``weight``, a column of whole numbers, a row's number is the sum of the weights up to and with it.

    Rows are range-partitioned on the order columns, each partition is numbered locally,
    and per-partition counts (one small row per partition) give each partition's offset.
    The range-partitioned table is written once so both passes see the same partition ids.
    """
    spark = df.sparkSession
    step = F.lit(1) if weight is None else F.col(weight)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "ranged")
    counts = ranged.groupBy("_pid").agg(F.sum(step).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = F.sum(step).over(within)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + local).cast("bigint"))
    return numbered.drop("_pid", "_offset")
