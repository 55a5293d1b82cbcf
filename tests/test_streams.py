"""Streams stopped and restarted on the same checkpoint end with the one-shot result."""

import datetime as dt
import os

from newslens.operators.corpus import outlet_slug
from newslens.functions import parse_published
from newslens.plans import pageviews
from newslens.sources import read_table
from newslens.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _two_arrivals(df, time_col):
    """The earlier half of the rows by ``time_col`` (ties by all columns), and the rest."""
    n = df.count()
    first = df.orderBy(time_col, *df.columns).limit(n // 2)
    return first, df.exceptAll(first)


def test_pageview_stream_restart_matches_batch_merge(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    log = read_table(spark, root, "pageview_log")
    feed, table, rejected, ckpt = (str(tmp_path / x) for x in ("feed", "table", "rejected", "ckpt"))
    first, rest = _two_arrivals(log, "fetched_at")
    first.write.parquet(f"{feed}/part=0")
    jobs.merge_pageview_stream(spark, f"{feed}/part=*", table, rejected, ckpt).awaitTermination()
    rest.write.parquet(f"{feed}/part=1")
    jobs.merge_pageview_stream(spark, f"{feed}/part=*", table, rejected, ckpt).awaitTermination()
    expected = pageviews.pageview_log_upsert(spark, root)
    assert _rows(jobs.read_pageview_table(spark, table)) == _rows(expected)


def test_article_ingest_restart_matches_unique_articles(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    articles = read_table(spark, root, "news_articles")
    feed, table, ckpt = (str(tmp_path / x) for x in ("feed", "table", "ckpt"))
    first, rest = _two_arrivals(articles, "crawled_at")
    first.write.parquet(f"{feed}/part=0")
    jobs.ingest_articles(spark, f"{feed}/part=*", table, ckpt).awaitTermination()
    rest.write.parquet(f"{feed}/part=1")
    jobs.ingest_articles(spark, f"{feed}/part=*", table, ckpt).awaitTermination()
    expected = articles.dropDuplicates(["article_id"]).select(
        "article_id", outlet_slug("outlet").alias("outlet"), "url", "title", "body",
        parse_published("published").alias("published_ts"), "crawled_at",
    )
    got = jobs.read_article_table(spark, table)
    assert got.count() == got.select("article_id").distinct().count()
    assert _rows(got) == _rows(expected)


def test_an_article_crawled_on_time_and_again_late_counts_once(spark, tmp_path):
    # One row of each kind, made up for this test.
    crawls = [(1, dt.datetime(2020, 1, 3)), (1, dt.datetime(2020, 6, 1)), (2, dt.datetime(2020, 6, 1))]
    columns = "article_id bigint, outlet string, published string, crawled_at timestamp_ntz"
    rows = spark.createDataFrame([(i, "diario", "2020-01-02 10:00:00", at) for i, at in crawls], columns).coalesce(1)
    for number, ordered in enumerate((rows.orderBy("crawled_at"), rows.orderBy("crawled_at", ascending=False))):
        feed, out, ckpt = (str(tmp_path / f"{x}{number}") for x in ("feed", "out", "ckpt"))
        ordered.write.parquet(feed)
        jobs.count_outlet_days(spark, feed, out, ckpt).awaitTermination()
        assert [tuple(r) for r in jobs.read_outlet_day_counts(spark, out).collect()] == [("diario", dt.date(2020, 1, 2), 1)]
        assert sorted(r.article_id for r in spark.read.parquet(f"{out}/late").collect()) == [1, 2]
