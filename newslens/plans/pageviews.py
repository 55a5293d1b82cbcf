"""Page-view queries: merged counts, series, rankings and popularity of names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions import log_scale, pageview_day as view_day
from newslens.operators import entities as E
from newslens.operators import pageviews as V
from newslens.operators.corpus import unique_rows, with_published
from newslens.plans import sql_parts as sql
from newslens.sources import read_table


def views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pageview_log")


def pageview_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current views per (project, article, access, agent, day)."""
    return V.current_views(views(spark, root))


def pageview_day(spark: SparkSession, root: str) -> DataFrame:
    """Day of every delivery's 'yyyyMMddHH' timestamp."""
    return views(spark, root).select("fetch_id", "timestamp", view_day("timestamp").alias("day"))


def pageview_series(
    spark: SparkSession,
    root: str,
    project: str = "es.encyclo",
    articles: Sequence[str] | None = None,
    lo: str = "2020-01-01",
    hi: str = "2020-10-30",
    granularity: str = "monthly",
) -> DataFrame:
    """Daily or monthly views of articles of one project over [lo, hi]."""
    return V.pageview_series(pageview_log_upsert(spark, root), project, articles, lo, hi, granularity)


def top_pages(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """Most viewed articles per project and day."""
    return V.top_pages(pageview_log_upsert(spark, root), k)


def rank_range_pages(spark: SparkSession, root: str, start: int = 2, stop: int = 12) -> DataFrame:
    """Ranks start+1 .. stop of each day's most viewed pages."""
    return V.rank_range(V.top_pages(pageview_log_upsert(spark, root), stop), start, stop)


def stack_series(spark: SparkSession, root: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Daily series of two articles side by side (default: the two most viewed)."""
    daily = pageview_series(spark, root, granularity="daily")
    if a is None or b is None:
        top = (
            daily.groupBy("article").agg(F.sum("views").alias("t")).orderBy(F.desc("t"), F.asc("article")).limit(2).collect()
        )
        names = [r["article"] for r in top]
        a, b = (names + [None, None])[:2]
    return V.stack_series(daily, a, b)


def person_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    g = read_table(spark, root, "entity_gazetteer")
    return g.where(F.col("label") == "PER").select(F.col("name").alias("entity")).distinct()


def entity_popularity(spark: SparkSession, root: str, lo: str = "2020-01-01", hi: str = "2020-10-30") -> DataFrame:
    """Summed 'es.encyclo' views of each person's page, 1 when it has none."""
    return V.entity_popularity(person_gazetteer(spark, root), pageview_log_upsert(spark, root), lo, hi)


def entity_visibility_popularity(
    spark: SparkSession, root: str, excluded: Sequence[str] = (), k: int = 50, year: int = 2020
) -> DataFrame:
    """Mentions of the ``k`` most named people in ``year`` against their page views."""
    a = with_published(unique_rows(read_table(spark, root, "news_articles"), "article_id"))
    a = a.where(F.year("published_ts") == year)
    mentions = E.person_names(E.entity_mentions(a, read_table(spark, root, "entity_gazetteer")))
    counts = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("visibility"))
    top = counts.orderBy(F.desc("visibility"), F.asc("entity")).limit(k)
    if excluded:
        drop = spark.createDataFrame([(x,) for x in excluded], "entity string")
        top = top.join(F.broadcast(drop), "entity", "left_anti")
    pop = V.entity_popularity(top.select("entity"), pageview_log_upsert(spark, root), f"{year}-01-01", f"{year}-10-30")
    return top.join(pop, "entity").select(
        "entity",
        "visibility",
        "popularity",
        log_scale("visibility").alias("log_visibility"),
        log_scale("popularity").alias("log_popularity"),
    )


def entity_attention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each person's mentions in the press and views of their page, month by month."""
    people = person_gazetteer(spark, root).where(F.size(F.split("entity", " ")).between(2, 4))
    dated = with_published(unique_rows(read_table(spark, root, "news_articles").where(F.col("body").isNotNull()), "article_id"))
    dated = dated.where(F.col("published_ts").isNotNull())
    spans = E.person_names(E.entity_mentions(dated, read_table(spark, root, "entity_gazetteer")))
    months = dated.select("article_id", F.trunc("published_ts", "month").alias("month"))
    mentions = spans.join(months, "article_id").groupBy("entity", "month").agg(F.count(F.lit(1)).alias("mentions"))
    read = V.pageview_series(pageview_log_upsert(spark, root), lo=None, hi=None).withColumnRenamed("period", "month")
    read = people.withColumn("article", F.translate("entity", " ", "_")).join(read, "article").select("entity", "month", "views")
    return mentions.join(read, ["entity", "month"], "full_outer").select(
        "entity", "month", F.coalesce("mentions", F.lit(0)).alias("mentions"), F.coalesce("views", F.lit(0)).alias("views")
    )


# DuckDB SQL stating the results of the page-view queries, over the tables as views.

PAGEVIEW_DAY_SQL = f"""
SELECT fetch_id, timestamp, {sql.compact_day('timestamp')} AS day FROM pageview_log
"""

PAGEVIEW_LOG_UPSERT_SQL = f"""
WITH {sql.CURRENT_VIEWS}
SELECT * FROM current_views
"""

_IN_RANGE = """project = 'es.encyclo' AND access = 'all-access' AND agent = 'all-agents'
      AND day BETWEEN DATE '2020-01-01' AND DATE '2020-10-30'"""

PAGEVIEW_SERIES_SQL = f"""
WITH {sql.CURRENT_VIEWS}
SELECT article, CAST(date_trunc('month', day) AS DATE) AS period, sum(views)::BIGINT AS views
FROM current_views WHERE {_IN_RANGE}
GROUP BY article, period
"""

_RANKED = f"""WITH {sql.CURRENT_VIEWS},
sums AS (SELECT project, day, article, sum(views)::BIGINT AS views FROM current_views
         WHERE access = 'all-access' AND agent = 'all-agents' GROUP BY project, day, article),
ranked AS (SELECT project, day, CAST(row_number() OVER (PARTITION BY project, day
                  ORDER BY views DESC, article COLLATE "binary") AS INT) AS rank, article, views FROM sums)"""

TOP_PAGES_SQL = f"""
{_RANKED}
SELECT * FROM ranked WHERE rank <= 1000
"""

RANK_RANGE_PAGES_SQL = f"""
{_RANKED}
SELECT * FROM ranked WHERE rank - 1 >= 2 AND rank - 1 < 12
"""

STACK_SERIES_SQL = f"""
WITH {sql.CURRENT_VIEWS},
daily AS (SELECT article, day, sum(views)::BIGINT AS views FROM current_views WHERE {_IN_RANGE} GROUP BY article, day),
top2 AS (SELECT article, row_number() OVER (ORDER BY sum(views) DESC, article) AS r FROM daily GROUP BY article),
a AS (SELECT day, views FROM daily WHERE article = (SELECT article FROM top2 WHERE r = 1)),
b AS (SELECT day, views FROM daily WHERE article = (SELECT article FROM top2 WHERE r = 2))
SELECT coalesce(a.day, b.day) AS day, a.views AS views_a, b.views AS views_b
FROM a FULL OUTER JOIN b ON a.day = b.day
"""

ENTITY_POPULARITY_SQL = f"""
WITH {sql.CURRENT_VIEWS},
names AS (SELECT DISTINCT name AS entity FROM entity_gazetteer WHERE label = 'PER'),
totals AS (SELECT article, sum(views) AS total FROM current_views WHERE {_IN_RANGE} GROUP BY article)
SELECT entity, CAST(coalesce(total, 1) AS BIGINT) AS popularity
FROM names LEFT JOIN totals ON replace(names.entity, ' ', '_') = totals.article
"""

ENTITY_VISIBILITY_POPULARITY_SQL = f"""
WITH {sql.DATED_ARTICLES},
docs AS (SELECT article_id, {sql.tokens('body')} AS t FROM dated
         WHERE body IS NOT NULL AND published_ts >= TIMESTAMP '2020-01-01' AND published_ts < TIMESTAMP '2021-01-01'),
{sql.entity_mentions('docs')},
{sql.CURRENT_VIEWS},
top AS (
    SELECT entity, count(*) AS visibility FROM mentions
    WHERE label = 'PER' AND len(string_split(entity, ' ')) BETWEEN 2 AND 4
    GROUP BY entity ORDER BY visibility DESC, entity COLLATE "binary" LIMIT 50
),
totals AS (SELECT article, sum(views) AS total FROM current_views WHERE {_IN_RANGE} GROUP BY article)
SELECT entity, visibility, CAST(coalesce(total, 1) AS BIGINT) AS popularity,
       ln(visibility) AS log_visibility, ln(coalesce(total, 1)) AS log_popularity
FROM top LEFT JOIN totals ON replace(top.entity, ' ', '_') = totals.article
"""

ENTITY_ATTENTION_BY_MONTH_SQL = f"""
WITH {sql.DATED_ARTICLES},
docs AS (SELECT article_id, {sql.tokens('body')} AS t FROM dated WHERE body IS NOT NULL AND published_ts IS NOT NULL),
{sql.entity_mentions('docs')},
{sql.CURRENT_VIEWS},
people AS (SELECT DISTINCT name AS entity FROM entity_gazetteer WHERE label = 'PER' AND len(string_split(name, ' ')) BETWEEN 2 AND 4),
press AS (SELECT m.entity, CAST(date_trunc('month', d.published_ts) AS DATE) AS month, count(*) AS mentions
          FROM mentions m JOIN dated d ON d.article_id = m.article_id
          WHERE m.label = 'PER' AND len(string_split(m.entity, ' ')) BETWEEN 2 AND 4 GROUP BY ALL),
reads AS (SELECT p.entity, CAST(date_trunc('month', v.day) AS DATE) AS month, CAST(sum(v.views) AS BIGINT) AS views
          FROM people p JOIN current_views v ON v.article = replace(p.entity, ' ', '_')
          WHERE project = 'es.encyclo' AND access = 'all-access' AND agent = 'all-agents' GROUP BY ALL)
SELECT coalesce(a.entity, b.entity) AS entity, coalesce(a.month, b.month) AS month,
       coalesce(a.mentions, 0) AS mentions, coalesce(b.views, 0) AS views
FROM press a FULL OUTER JOIN reads b ON a.entity = b.entity AND a.month = b.month
"""
