"""Page-view deliveries: merge to current counts, series, daily rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.dates import compact_day

VIEW_KEY = ["project", "article", "access", "agent", "day"]


def delivery_day(df: DataFrame) -> DataFrame:
    """Add ``day`` from 'yyyyMMdd00' timestamps and ``reason`` for rows to reject, other hours included."""
    day = F.when(F.col("timestamp").rlike(r"^\d{8}00$"), compact_day("timestamp"))
    return df.withColumn("day", day).withColumn("reason", F.when(F.col("day").isNull(), F.lit("invalid_timestamp")))


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per view key: the latest ``fetched_at``, then larger ``fetch_id``, then larger views.

    ``max_by`` aggregates partially on the map side, so a page holding a large
    share of deliveries is reduced before the shuffle.
    """
    best = F.max_by(
        F.struct("views", "fetched_at", "fetch_id"),
        F.struct("fetched_at", "fetch_id", "views"),
    )
    return rows.groupBy(*VIEW_KEY).agg(best.alias("_w")).select(
        *VIEW_KEY, F.col("_w.views").alias("views"), F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.fetch_id").alias("fetch_id")
    )


def merge_pageviews(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current, rejected): current views per key and rows whose timestamp does not parse."""
    # Copies of a delivery share its fetch_id and every value, so they cannot
    # change the latest-delivery winner: the merge groups the raw rows, and
    # filters on the view key reach the Parquet scan.
    rows = delivery_day(log)
    current = latest_deliveries(rows.where(F.col("reason").isNull()).drop("reason"))
    rejected = rows.where(F.col("reason").isNotNull()).drop("day").dropDuplicates(["fetch_id"])
    return current, rejected


def current_views(log: DataFrame) -> DataFrame:
    current, _ = merge_pageviews(log)
    return current.select(*VIEW_KEY, "views", "fetched_at")


def pageview_series(
    current: DataFrame,
    project: str = "es.encyclo",
    articles: Sequence[str] | None = None,
    lo: str | None = "2020-01-01",
    hi: str | None = "2020-10-30",
    granularity: str = "monthly",
    access: str = "all-access",
    agent: str = "all-agents",
) -> DataFrame:
    """Views per (article, period) summed over days in [lo, hi]; None leaves a side open."""
    rows = current.where(
        (F.col("project") == project)
        & (F.col("access") == access)
        & (F.col("agent") == agent)
    )
    if lo is not None:
        rows = rows.where(F.col("day") >= F.lit(lo).cast("date"))
    if hi is not None:
        rows = rows.where(F.col("day") <= F.lit(hi).cast("date"))
    if articles is not None:
        rows = rows.where(F.col("article").isin(list(articles)))
    period = F.col("day") if granularity == "daily" else F.trunc("day", "month")
    return rows.groupBy("article", period.alias("period")).agg(F.sum("views").cast("bigint").alias("views"))


def top_pages(current: DataFrame, k: int = 1000, access: str = "all-access", agent: str = "all-agents") -> DataFrame:
    """Rank 1..k of articles per (project, day) by summed views, ties by article."""
    sums = (
        current.where((F.col("access") == access) & (F.col("agent") == agent))
        .groupBy("project", "day", "article")
        .agg(F.sum("views").cast("bigint").alias("views"))
    )
    order = Window.partitionBy("project", "day").orderBy(F.desc("views"), F.asc("article"))
    ranked = sums.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("project", "day", "rank", "article", "views")


def rank_range(ranked: DataFrame, start: int = 2, stop: int = 12) -> DataFrame:
    """Keep zero-based rank positions in [start, stop)."""
    return ranked.where((F.col("rank") - 1 >= start) & (F.col("rank") - 1 < stop))


def stack_series(series: DataFrame, a: str, b: str, key: str = "period") -> DataFrame:
    """Two articles' series side by side over the union of their periods."""
    left = series.where(F.col("article") == a).select(F.col(key).alias("day"), F.col("views").alias("views_a"))
    right = series.where(F.col("article") == b).select(F.col(key).alias("day"), F.col("views").alias("views_b"))
    return left.join(right, "day", "full_outer").select("day", "views_a", "views_b")


def entity_popularity(
    names: DataFrame,
    current: DataFrame,
    lo: str = "2020-01-01",
    hi: str = "2020-10-30",
    project: str = "es.encyclo",
) -> DataFrame:
    """Summed views of each name's page (spaces as underscores); 1 when it has none."""
    views = pageview_series(current, project=project, lo=lo, hi=hi).groupBy("article").agg(
        F.sum("views").alias("total")
    )
    asked = names.select(F.col("entity"), F.regexp_replace("entity", " ", "_").alias("article"))
    return asked.join(views, "article", "left").select(
        "entity", F.coalesce("total", F.lit(1)).cast("bigint").alias("popularity")
    )
