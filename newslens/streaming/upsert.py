"""Partition-wise upserts into a Parquet table.

A merge reads only the partitions that new rows touch, resolves each key with
a deterministic, order-free rule, materialises the result in the checkpoint
folder and overwrites just those partitions. Replaying a batch, or splitting
the input differently, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import reliable_checkpoint


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def upsert_partitions(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    partition_col: str,
) -> None:
    """Merge ``rows`` into the table at ``table``, rewriting only touched partitions."""
    columns = rows.columns
    combined = rows
    if path_exists(spark, table):
        touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
        current = spark.read.parquet(table).where(F.col(partition_col).isin(touched)).select(*columns)
        combined = current.unionByName(rows)
    merged = reliable_checkpoint(merge(combined).select(*columns))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table)
    )
