"""Runnable jobs: ``python -m newslens.cli JOB --input IN --output OUT``.

``IN`` is a folder of the data set's Parquet tables (or, for the streaming
jobs, the folder that new Parquet files arrive in) and ``OUT`` the folder the
job writes. Upserts and streams keep their state under ``OUT`` and may be run
again with new input: only the partitions that new rows touch are rewritten.

Jobs:
  category-dataset   split CSV folders per split plus rejected rows
  token-corpus       one line of normalised tokens per article (UTF-8 text)
  pageview-upsert    merged page-view table partitioned by day plus rejected rows
  page-upsert        current revision per page, merged into hashed buckets
  visibility         mentions of the most named people against their page views
  word-vectors       cleaned vectors plus rejected rows with a reason
  ingest-stream      articles streamed into a de-duplicated table
  outlet-day-stream  on-time (outlet, day, article) keys and late rows
  pageview-stream    page-view deliveries streamed into the merged table
  topic-cnn          topic classifier training: checkpoints, history, test results
  toxicity-cnn       toxicity classifier training: checkpoints, history, report
  category-model     article classifier trained and saved under OUT/models
  categorise         a category for every article, by the model in --model
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import build_session

# Buckets of the current-page table: a merge rewrites only the buckets its
# page ids hash to.
PAGE_BUCKETS = 64


def _job_category_dataset(spark, args):
    from newslens.plans.exports import category_dataset_job

    category_dataset_job(spark, args.input, args.output)


def _job_token_corpus(spark, args):
    from newslens.plans.exports import write_token_corpus_job

    write_token_corpus_job(spark, args.input, f"{args.output}/corpus")


def _job_pageview_upsert(spark, args):
    from newslens.operators import pageviews as V
    from newslens.sources import read_table
    from newslens.streaming.jobs import upsert_pageviews

    log = read_table(spark, args.input, "pageview_log")
    tagged = V.delivery_day(log.dropDuplicates(["fetch_id"]))
    tagged.where(F.col("reason").isNotNull()).drop("day").write.mode("append").parquet(f"{args.output}/rejected")
    upsert_pageviews(spark, f"{args.output}/current", tagged.where(F.col("reason").isNull()).drop("reason"))


def _job_page_upsert(spark, args):
    from newslens.operators.pages import current_revisions
    from newslens.sources import read_table
    from newslens.streaming.upsert import upsert_partitions

    feed = read_table(spark, args.input, "encyclopedia_pages")
    bucket = F.pmod(F.xxhash64("page_id"), F.lit(PAGE_BUCKETS)).cast("int")
    rows = feed.withColumn("bucket", bucket)
    upsert_partitions(
        spark, f"{args.output}/current", rows,
        lambda df: current_revisions(df.drop("bucket")).withColumn("bucket", bucket), "bucket",
    )


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _job_visibility(spark, args):
    from newslens.plans.pageviews import entity_visibility_popularity

    _write(entity_visibility_popularity(spark, args.input), f"{args.output}/visibility_popularity")


def _job_word_vectors(spark, args):
    from newslens.operators.embeddings import load_vectors
    from newslens.sources import read_table

    clean, rejected = load_vectors(read_table(spark, args.input, "word_vectors"))
    _write(clean, f"{args.output}/vectors")
    _write(rejected, f"{args.output}/rejected")


def _job_ingest_stream(spark, args):
    from newslens.streaming.jobs import ingest_articles

    ingest_articles(spark, args.input, f"{args.output}/articles", f"{args.output}/_checkpoint").awaitTermination()


def _job_outlet_day_stream(spark, args):
    from newslens.streaming.jobs import count_outlet_days

    count_outlet_days(spark, args.input, args.output, f"{args.output}/_checkpoint").awaitTermination()


def _job_pageview_stream(spark, args):
    from newslens.streaming.jobs import merge_pageview_stream

    merge_pageview_stream(
        spark, args.input, f"{args.output}/current", f"{args.output}/rejected", f"{args.output}/_checkpoint"
    ).awaitTermination()


def _job_topic_cnn(spark, args):
    from newslens.plans.cnn import topic_cnn_training

    topic_cnn_training(spark, args.input, args.output)


def _job_toxicity_cnn(spark, args):
    from newslens.plans.cnn import toxicity_cnn_training

    _write(toxicity_cnn_training(spark, args.input, args.output), f"{args.output}/test_predictions")


def _job_category_model(spark, args):
    from newslens.plans.categories import train_categories

    train_categories(spark, args.input, f"{args.output}/models")


def _job_categorise(spark, args):
    from newslens.plans.categories import predict_categories
    from newslens.sources import read_table

    if not args.model:
        raise SystemExit("categorise needs --model, the models folder that category-model wrote")
    _write(predict_categories(spark, read_table(spark, args.input, "news_articles"), args.model), f"{args.output}/categories")


JOBS = {
    "category-dataset": _job_category_dataset,
    "token-corpus": _job_token_corpus,
    "pageview-upsert": _job_pageview_upsert,
    "page-upsert": _job_page_upsert,
    "visibility": _job_visibility,
    "word-vectors": _job_word_vectors,
    "ingest-stream": _job_ingest_stream,
    "outlet-day-stream": _job_outlet_day_stream,
    "pageview-stream": _job_pageview_stream,
    "topic-cnn": _job_topic_cnn,
    "toxicity-cnn": _job_toxicity_cnn,
    "category-model": _job_category_model,
    "categorise": _job_categorise,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="newslens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder of input tables or arriving files")
    parser.add_argument("--output", required=True, help="folder the job writes")
    parser.add_argument("--model", default=None, help="folder of a saved model, for jobs that apply one")
    parser.add_argument("--master", default=None, help="Spark master; the launcher's setting when omitted")
    args = parser.parse_args(argv)
    session = spark or build_session(args.master, app=f"newslens-{args.job}")
    JOBS[args.job](session, args)


if __name__ == "__main__":
    main(sys.argv[1:])
