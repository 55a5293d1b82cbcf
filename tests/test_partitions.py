"""Work on long texts is dealt out, and TextRank runs without writing or joining its graphs."""

import pytest
from pyspark.sql import functions as F
from newslens.operators.corpus import TEXT_BYTES, unique_texts


def test_unique_texts_bound_the_text_of_a_task(spark):
    parts = 3 * spark.sparkContext.defaultParallelism
    rows = spark.range(parts * 16).select("id", F.repeat(F.lit("word "), TEXT_BYTES // 80).alias("body"))
    texts = unique_texts(rows.unionByName(rows).unionByName(spark.createDataFrame([(-1, None)], "id long, body string")), "id", "body")
    assert texts.count() == parts * 16
    assert texts.rdd.getNumPartitions() >= parts
