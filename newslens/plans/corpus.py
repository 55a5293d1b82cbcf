"""Article corpus queries: categories, dates, filters, counts and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions import parse_published, parse_spanish_date, url_category as url_segment
from newslens.operators import corpus as C
from newslens.operators.rank import ordered_index
from newslens.plans import sql_parts as sql
from newslens.sources import read_table


def articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_articles")


def news_category_dataset(spark: SparkSession, root: str, categories=None) -> DataFrame:
    """Dated, categorised articles split by time into valid, test and train."""
    kept, _ = C.category_dataset(articles(spark, root), categories)
    return kept.select("article_id", "category", "published_ts", "split")


def url_category(spark: SparkSession, root: str) -> DataFrame:
    """First URL path segment of every article row."""
    return articles(spark, root).select("article_id", "url", url_segment("url").alias("category"))


def parse_published_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw publication text of every row parsed to a timestamp."""
    return articles(spark, root).select("article_id", "published", parse_published("published").alias("published_ts"))


def parse_spanish_date_query(spark: SparkSession, root: str) -> DataFrame:
    """Printed Spanish date labels of every row parsed to dates."""
    return articles(spark, root).select("article_id", "date_label", parse_spanish_date("date_label").alias("day"))


def articles_in_year(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Rows published in ``year`` (half-open timestamp range), repeats kept."""
    rows = C.with_published(articles(spark, root))
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return rows.where((F.col("published_ts") >= lo) & (F.col("published_ts") < hi)).select(
        "article_id", "outlet", "url", "title", "body", "published_ts"
    )


def articles_between_dates(spark: SparkSession, root: str, lo: str = "2019-10-04", hi: str = "2019-12-13") -> DataFrame:
    """Rows whose publication date lies in [lo, hi], repeats kept."""
    rows = C.with_published(articles(spark, root))
    day = F.to_date("published_ts")
    return rows.where(day.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).select("article_id", "published_ts")


def valid_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of articles and comments whose text is not null; empty texts stay."""
    a = articles(spark, root).where(F.col("body").isNotNull()).select(
        F.lit("news_articles").alias("source"), F.col("article_id").alias("id"), F.col("body").alias("text")
    )
    c = read_table(spark, root, "article_comments").where(F.col("comment_text").isNotNull()).select(
        F.lit("article_comments").alias("source"), F.col("comment_id").alias("id"), F.col("comment_text").alias("text")
    )
    return a.unionByName(c)


def frequent_categories(spark: SparkSession, root: str, more_than: int = 1000) -> DataFrame:
    """Articles of categories holding more than ``more_than`` unique articles."""
    rows = C.with_category(C.unique_rows(articles(spark, root), "article_id")).where(F.col("category").isNotNull())
    big = rows.groupBy("category").count().where(F.col("count") > more_than).select("category")
    return rows.join(big, "category", "left_semi").select("article_id", "category")


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per URL category (null its own group), largest first, with a rank."""
    counts = C.with_category(articles(spark, root)).groupBy("category").agg(F.count(F.lit(1)).alias("articles"))
    ranked = ordered_index(counts, [F.desc("articles"), F.asc_nulls_last("category")], name="rank")
    return ranked.select("category", "articles", F.col("rank").cast("int").alias("rank"))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unique articles per publication day."""
    rows = C.dated_articles(articles(spark, root)).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("articles"))


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null texts and distinct ids per table and per comment split."""
    def sizes(df, source, part, text, key):
        return df.groupBy(part).agg(
            F.count(F.lit(1)).alias("rows"), F.count(text).alias("texts"), F.count_distinct(key).alias("ids")
        ).select(F.lit(source).alias("source"), F.col(part).alias("part") if part != "_all" else F.lit("all").alias("part"), "rows", "texts", "ids")

    a = articles(spark, root).withColumn("_all", F.lit("all"))
    c = read_table(spark, root, "article_comments")
    c_all = c.withColumn("_all", F.lit("all"))
    return (
        sizes(a, "news_articles", "_all", "body", "article_id")
        .unionByName(sizes(c_all, "article_comments", "_all", "comment_text", "comment_id"))
        .unionByName(sizes(c, "article_comments", "split", "comment_text", "comment_id"))
    )


def first_articles(spark: SparkSession, root: str, n: int = 1000, order=("article_id",)) -> DataFrame:
    """The first ``n`` unique articles in ``order``, numbered from 1."""
    rows = C.unique_rows(articles(spark, root), "article_id")
    return C.first_rows(rows, n, list(order)).select("position", "article_id", "outlet", "title", "body")


def assign_slices(spark: SparkSession, root: str) -> DataFrame:
    """(article_id, slice_id, day) for every article inside a slice."""
    rows = C.dated_articles(articles(spark, root)).where(F.col("day").isNotNull()).select("article_id", "day")
    return C.assign_slices(rows, read_table(spark, root, "time_slices")).select("article_id", "slice_id", "day")


def slice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Articles per time slice, 0 when none."""
    return C.slice_counts(articles(spark, root), read_table(spark, root, "time_slices"))


def chronological_split(spark: SparkSession, root: str, cuts=(0.15, 0.30)) -> DataFrame:
    """Oldest 15% valid, next 15% test, newest 70% train, by parsed date then id."""
    rows = C.dated_articles(articles(spark, root)).where(F.col("published_ts").isNotNull())
    return C.chronological_split(rows, ["published_ts", "article_id"], cuts).select("article_id", "split")


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Training categories numbered by falling frequency, ties by label."""
    kept, _ = C.category_dataset(articles(spark, root))
    counts = kept.where(F.col("split") == "train").groupBy(F.col("category").alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = ordered_index(counts, [F.desc("count"), F.asc("label")], name="_pos")
    return ranked.select("label", (F.col("_pos") - 1).cast("int").alias("id"), "count")


# DuckDB SQL stating the results of the corpus queries, over the tables as views.

URL_CATEGORY_SQL = f"""
SELECT article_id, url, {sql.url_category('url')} AS category FROM news_articles
"""

PARSE_PUBLISHED_SQL = f"""
SELECT article_id, published, {sql.published_ts('s')} AS published_ts
FROM (SELECT *, {sql.trim_ws('published')} AS s FROM news_articles)
"""

PARSE_SPANISH_DATE_SQL = rf"""
WITH p AS (
    SELECT article_id, date_label,
           regexp_extract(s, '^(\d{{1,2}}) +de +(\p{{L}}+) +de +(\d{{4}})$', ['d', 'm', 'y']) AS g,
           regexp_full_match(s, '(\d{{1,2}}) +de +(\p{{L}}+) +de +(\d{{4}})') AS ok
    FROM (SELECT *, lower({sql.trim_ws('date_label')}) AS s FROM news_articles)
)
SELECT article_id, date_label,
       CASE WHEN ok THEN try(make_date(CAST(g.y AS INT), CASE g.m
            WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4
            WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8
            WHEN 'septiembre' THEN 9 WHEN 'setiembre' THEN 9 WHEN 'octubre' THEN 10
            WHEN 'noviembre' THEN 11 WHEN 'diciembre' THEN 12 END, CAST(g.d AS INT))) END AS day
FROM p
"""

ARTICLES_IN_YEAR_SQL = f"""
SELECT article_id, outlet, url, title, body, published_ts
FROM (SELECT *, {sql.published_ts('s')} AS published_ts
      FROM (SELECT *, {sql.trim_ws('published')} AS s FROM news_articles))
WHERE published_ts >= TIMESTAMP '2020-01-01' AND published_ts < TIMESTAMP '2021-01-01'
"""

ARTICLES_BETWEEN_DATES_SQL = f"""
SELECT article_id, published_ts
FROM (SELECT *, {sql.published_ts('s')} AS published_ts
      FROM (SELECT *, {sql.trim_ws('published')} AS s FROM news_articles))
WHERE CAST(published_ts AS DATE) BETWEEN DATE '2019-10-04' AND DATE '2019-12-13'
"""

VALID_TEXT_ROWS_SQL = """
SELECT 'news_articles' AS source, article_id AS id, body AS text FROM news_articles WHERE body IS NOT NULL
UNION ALL
SELECT 'article_comments', comment_id, comment_text FROM article_comments WHERE comment_text IS NOT NULL
"""

FREQUENT_CATEGORIES_SQL = f"""
WITH c AS (SELECT DISTINCT article_id, {sql.url_category('url')} AS category FROM news_articles)
SELECT article_id, category FROM c
WHERE category IN (SELECT category FROM c WHERE category IS NOT NULL GROUP BY category HAVING count(*) > 1000)
"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS articles,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC NULLS LAST) AS INT) AS rank
FROM (SELECT {sql.url_category('url')} AS category FROM news_articles)
GROUP BY category
"""

DAILY_COUNTS_SQL = f"""
WITH {sql.DATED_ARTICLES}
SELECT day, count(*) AS articles FROM dated WHERE day IS NOT NULL GROUP BY day
"""

CORPUS_SIZE_SQL = """
SELECT 'news_articles' AS source, 'all' AS part, count(*) AS rows, count(body) AS texts,
       count(DISTINCT article_id) AS ids FROM news_articles
UNION ALL
SELECT 'article_comments', 'all', count(*), count(comment_text), count(DISTINCT comment_id) FROM article_comments
UNION ALL
SELECT 'article_comments', split, count(*), count(comment_text), count(DISTINCT comment_id)
FROM article_comments GROUP BY split
"""

FIRST_ARTICLES_SQL = """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY article_id) AS INT) AS position, article_id, outlet, title, body
    FROM (SELECT DISTINCT * FROM news_articles)
) WHERE position <= 1000
"""

ASSIGN_SLICES_SQL = f"""
WITH {sql.DATED_ARTICLES}
SELECT d.article_id, t.slice_id, d.day
FROM dated d JOIN time_slices t ON d.day BETWEEN t.start_date AND t.end_date
"""

SLICE_COUNTS_SQL = f"""
WITH {sql.DATED_ARTICLES}
SELECT t.slice_id, t.label, count(DISTINCT d.article_id) AS articles
FROM time_slices t LEFT JOIN dated d ON d.day BETWEEN t.start_date AND t.end_date
GROUP BY t.slice_id, t.label
"""

# The split cut points: n kept rows in (date, id) order, the first
# floor(0.15 n) 'valid', up to floor(0.30 n) 'test', the rest 'train'.
_SPLIT_BY_POSITION = """
CASE WHEN pos <= floor(0.15 * n) THEN 'valid' WHEN pos <= floor(0.30 * n) THEN 'test' ELSE 'train' END
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {sql.DATED_ARTICLES},
kept AS (SELECT article_id, published_ts FROM dated WHERE published_ts IS NOT NULL),
pos AS (SELECT article_id, row_number() OVER (ORDER BY published_ts, article_id) AS pos,
               count(*) OVER () AS n FROM kept)
SELECT article_id, {_SPLIT_BY_POSITION} AS split FROM pos
"""

NEWS_CATEGORY_DATASET_SQL = f"""
WITH {sql.DATED_ARTICLES},
cat AS (SELECT *, {sql.url_category('url')} AS category FROM dated),
top7 AS (SELECT category FROM cat WHERE category IS NOT NULL GROUP BY category
         ORDER BY count(*) DESC, category LIMIT 7),
kept AS (SELECT article_id, category, published_ts FROM cat
         WHERE category IN (SELECT category FROM top7) AND length(body) > 5 AND published_ts IS NOT NULL),
pos AS (SELECT *, row_number() OVER (ORDER BY published_ts, article_id) AS pos, count(*) OVER () AS n FROM kept)
SELECT article_id, category, published_ts, {_SPLIT_BY_POSITION} AS split FROM pos
"""

LABEL_INDEX_SQL = f"""
WITH {sql.DATED_ARTICLES},
cat AS (SELECT *, {sql.url_category('url')} AS category FROM dated),
top7 AS (SELECT category FROM cat WHERE category IS NOT NULL GROUP BY category
         ORDER BY count(*) DESC, category LIMIT 7),
kept AS (SELECT article_id, category, published_ts FROM cat
         WHERE category IN (SELECT category FROM top7) AND length(body) > 5 AND published_ts IS NOT NULL),
pos AS (SELECT *, row_number() OVER (ORDER BY published_ts, article_id) AS pos, count(*) OVER () AS n FROM kept),
train AS (SELECT category AS label, count(*) AS count FROM pos WHERE pos > floor(0.30 * n) GROUP BY category)
SELECT label, CAST(row_number() OVER (ORDER BY count DESC, label) - 1 AS INT) AS id, count FROM train
"""
