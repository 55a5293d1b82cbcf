"""Running sums over any number of rows without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import reliable_checkpoint


def running_sum(df: DataFrame, value: str, order: Sequence[Column], groups: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, in ``order`` within ``groups``.

    Rows are range-partitioned by group and order, so a group of any size is
    spread over many tasks. Each partition's sums per group, a table of at most
    partitions + groups rows, give the amount that lies before a partition.
    Null is a group like any other. End ``order`` with enough columns to tell
    different rows apart: rows equal in all of it may swap places.
    """
    keys = [f"_g{i}" for i in range(len(groups))]
    ranged = df.withColumns({k: F.struct(F.col(g).alias("v")) for k, g in zip(keys, groups, strict=True)})
    ranged = ranged.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_part", F.spark_partition_id())
    # Written out, so that a lost executor can't lead to other bounds for some of the rows.
    ranged = reliable_checkpoint(ranged)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy("_part", *keys)
        .agg(F.sum(value).alias("_sum"))
        .select("_part", *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(before, ["_part", *keys])
        .withColumn(name, F.sum(value).over(within) + F.col("_before"))
        .drop("_part", "_before", *keys)
    )
