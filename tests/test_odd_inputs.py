"""Readers, scorers and streams on malformed, late and one-sided input made up for these tests."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from newslens.operators import naive_bayes
from newslens.operators.corpus import chronological_split
from newslens.operators.pageviews import delivery_day
from newslens.plans.corpus import frequent_categories
from newslens.sources.tables import SCHEMA_DDL
from newslens.streaming import jobs


def _write(folder, name, text):
    (folder / name).write_text(text, encoding="utf-8")
    return f"file://{folder}"


def test_only_whole_days_are_read_from_timestamps(spark):
    rows = spark.createDataFrame([("2020010100",), ("2020010199",), ("2020010112",), ("2020010000",)], "timestamp string")
    assert [r.day for r in delivery_day(rows).collect()] == [dt.date(2020, 1, 1), None, None, None]


def test_naive_bayes_with_one_class_or_none(spark):
    one = spark.createDataFrame([(1, ["a"]), (1, ["b"])], "label int, terms array<string>")
    for train in (one, one.limit(0)):
        terms, prior = naive_bayes.fit(train)
        assert np.isfinite(prior) and all(np.isfinite(r.ratio) for r in terms.collect())


def test_split_sorts_keys_only(spark):
    rows = spark.createDataFrame([(i, i // 3, "long text") for i in range(20)], "id long, day long, body string")
    split = chronological_split(rows, ["day", "id"])
    assert {r.split: r.n for r in split.groupBy("split").agg(F.count("body").alias("n")).collect()} == {"valid": 3, "test": 3, "train": 14}
    ranked = split._jdf.queryExecution().optimizedPlan().toString()
    assert sum("LogicalRDD" in line and "body" in line for line in ranked.splitlines()) <= 1


def test_frequent_categories_above_a_small_threshold(spark, tmp_path):
    urls = ["https://a.cl/news/1", "https://a.cl/news/2", "https://a.cl/sport/3"]
    rows = [(i, "o", None, u, None, None, None, None, dt.datetime(2020, 1, 1)) for i, u in enumerate(urls)]
    spark.createDataFrame(rows, SCHEMA_DDL["news_articles"]).write.parquet(f"{tmp_path}/news_articles.parquet")
    assert {r.article_id for r in frequent_categories(spark, str(tmp_path), 1).collect()} == {0, 1}


def test_an_article_a_month_late_is_kept(spark, tmp_path):
    feed, table, checkpoint = (f"{tmp_path}/{x}" for x in ("feed", "table", "checkpoint"))
    for part, (article, day) in enumerate([(1, dt.datetime(2020, 3, 1)), (2, dt.datetime(2020, 5, 1)), (3, dt.datetime(2020, 4, 1)), (1, dt.datetime(2020, 3, 1))]):
        row = (article, "o", None, "u", None, None, None, None, day)
        spark.createDataFrame([row], SCHEMA_DDL["news_articles"]).write.parquet(f"{feed}/part={part}")
        jobs.ingest_articles(spark, f"{feed}/part=*", table, checkpoint).awaitTermination()
    assert sorted(r.article_id for r in jobs.read_article_table(spark, table).collect()) == [1, 2, 3]
