"""Runnable jobs write their tables, and re-running an upsert changes nothing."""

import os

from pyspark.sql import functions as F

from newslens import cli
from newslens.plans import pages, pageviews


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_page_upsert_job_is_idempotent(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "pages")
    for _ in range(2):
        cli.main(["page-upsert", "--input", root, "--output", out], spark=spark)
    written = spark.read.parquet(f"{out}/current").drop("bucket")
    expected = pages.page_revision_upsert(spark, root)
    assert _rows(written.select(*expected.columns)) == _rows(expected)


def test_pageview_upsert_job_merges_and_rejects(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "views")
    for _ in range(2):
        cli.main(["pageview-upsert", "--input", root, "--output", out], spark=spark)
    expected = pageviews.pageview_log_upsert(spark, root)
    written = spark.read.parquet(f"{out}/current").select(*expected.columns)
    assert _rows(written) == _rows(expected)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.where(F.col("reason").isNull()).count() == 0
