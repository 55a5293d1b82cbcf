"""Streaming jobs over crawled articles and page-view deliveries.

Each job reads a folder of Parquet files as a stream with a declared schema,
keeps its progress in a checkpoint folder and writes exactly once, so it can
be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions import parse_published
from newslens.operators import pageviews as V
from newslens.operators.corpus import outlet_slug
from newslens.sources.tables import SCHEMA_DDL
from newslens.streaming.upsert import upsert_partitions

ARTICLE_OUT = ["article_id", "outlet", "url", "title", "body", "published_ts", "crawled_at"]


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def ingest_articles(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream crawled articles into a clean table, one row per article_id.

    Every row is written, however late it comes: no watermark drops any and no state
    grows with the stream. ``read_article_table`` folds the copies of an article.
    """
    reader = spark.readStream.schema(SCHEMA_DDL["news_articles"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    clean = reader.parquet(source).select(
        "article_id", outlet_slug("outlet").alias("outlet"), "url", "title", "body",
        parse_published("published").alias("published_ts"), "crawled_at",
    )
    writer = clean.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger or {"availableNow": True})


def read_article_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table with one row per article, that of its earliest crawl."""
    rows = spark.read.parquet(table)
    best = F.min_by(F.struct(*ARTICLE_OUT), F.col("crawled_at"))
    return rows.groupBy("article_id").agg(best.alias("r")).select("r.*")


def count_outlet_days(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    late_after_days: int = 8,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream (outlet, day, article_id) keys of on-time rows to ``out/keys`` and late rows
    to ``out/late``. A row is on time when crawled before midnight of day + 8."""
    reader = spark.readStream.schema(SCHEMA_DDL["news_articles"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source)
    keyed = rows.select(
        "article_id", outlet_slug("outlet").alias("outlet"), F.to_date(parse_published("published")).alias("day"), "crawled_at"
    ).where(F.col("day").isNotNull())
    deadline = F.date_add("day", late_after_days).cast("timestamp_ntz")
    tagged = keyed.withColumn("on_time", F.col("crawled_at") < deadline)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch owns one folder, so a replayed batch overwrites itself.
        # An article crawled on time and again late counts as on time, whatever the order of its rows.
        batch = batch.dropDuplicates(["article_id", "on_time"])
        batch.where("on_time").select("outlet", "day", "article_id").write.mode("overwrite").parquet(f"{out}/keys/batch={batch_id}")
        batch.where(~F.col("on_time")).drop("on_time").write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")

    writer = tagged.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger or {"availableNow": True})


def read_outlet_day_counts(spark: SparkSession, out: str) -> DataFrame:
    """(outlet, day, articles): distinct on-time article ids per outlet and day."""
    keys = spark.read.parquet(f"{out}/keys")
    return keys.groupBy("outlet", "day").agg(F.count_distinct("article_id").alias("articles"))


def merge_pageview_stream(
    spark: SparkSession,
    source: str,
    table: str,
    rejected: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of deliveries into the current page-view table (partitioned
    by day); rows with an unparsable timestamp go to ``rejected``."""
    reader = spark.readStream.schema(SCHEMA_DDL["pageview_log"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = V.delivery_day(batch.dropDuplicates(["fetch_id"]))
        tagged.where(F.col("reason").isNotNull()).drop("day").write.mode("overwrite").parquet(f"{rejected}/batch={batch_id}")
        good = tagged.where(F.col("reason").isNull()).drop("reason")
        upsert_pageviews(spark, table, good)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger or {"availableNow": True})


def upsert_pageviews(spark: SparkSession, table: str, deliveries: DataFrame) -> None:
    """Merge parsed deliveries (with ``day``) into the current table, touching only their days."""
    cols = [*V.VIEW_KEY, "views", "fetched_at", "fetch_id"]
    upsert_partitions(spark, table, deliveries.select(*cols), lambda df: V.latest_deliveries(df).select(*cols), "day")


def read_pageview_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*V.VIEW_KEY, "views", "fetched_at")
