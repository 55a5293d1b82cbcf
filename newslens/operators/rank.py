"""Exact global positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window sorts everything in one task.
Here rows are range-partitioned on the sort key (a hot value of the leading
column is still split, because the full key differs), counted per partition,
and each row's position is its rank within its partition plus the number of
rows in earlier partitions. The per-partition count table has at most one row
per (partition, group), so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import reliable_checkpoint


def ordered_index(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``groups``.

    ``order`` must be a total order (end it with a unique key). ``groups``
    should be few (such as data splits); use a partitioned window for many.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    group_cols = [F.col(g) for g in groups]
    ranged = df.repartitionByRange(n, *group_cols, *order_cols).withColumn("_part", F.spark_partition_id())
    # Fix each row's partition before counting: re-running the range shuffle
    # could sample different bounds.
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *groups, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", *groups).orderBy(*order_cols)
    return (
        ranged.join(F.broadcast(offsets), ["_part", *groups])
        .withColumn(name, F.row_number().over(within) + F.col("_offset"))
        .drop("_part", "_offset")
    )


def small_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_no") -> DataFrame:
    """Positions for a table already cut to a bounded size (a top-k or a dictionary of fixed size)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
