"""Encyclopedia page queries: current revisions, fields, summaries, search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import pages as W
from newslens.operators.corpus import unique_rows
from newslens.plans import sql_parts as sql
from newslens.sources import read_table


def page_revision_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current revision of every page."""
    return W.current_revisions(read_table(spark, root, "encyclopedia_pages"))


def page_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, plain content and link and image counts of each current page."""
    return W.page_fields(page_revision_upsert(spark, root))


def page_summary(spark: SparkSession, root: str, sentences: int = 2) -> DataFrame:
    """Leading sentences of each page's content."""
    return W.page_summary(page_fields(spark, root), sentences)


def search_pages(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """BM25 top pages of the same language for each reader question."""
    q = unique_rows(read_table(spark, root, "reader_questions"), "question_id")
    return W.bm25_search(q.select("question_id", "lang", "question"), page_fields(spark, root), k)


def pages_by_title(
    spark: SparkSession, root: str, titles: Sequence[str] | None = None, langs: Sequence[str] = ("es", "en")
) -> DataFrame:
    """The stored pages of the asked titles in each language; a title without a page has one row of nulls.

    By default the titles are the names of the gazetteer.
    """
    if titles is None:
        asked = read_table(spark, root, "entity_gazetteer").select(F.col("name").alias("title"))
    else:
        asked = spark.createDataFrame([(t,) for t in titles], "title string")
    asked = asked.distinct().select(F.explode(F.array(*[F.lit(x) for x in dict.fromkeys(langs)])).alias("lang"), "title")
    found = page_revision_upsert(spark, root).select(
        "lang", "title", "page_id", "url", W.plain_content().alias("content"), "links",
        F.coalesce("images", F.array().cast("array<string>")).alias("images"),
    )
    return asked.join(found, ["lang", "title"], "left")


# DuckDB SQL stating the results of the page queries, over the tables as views.

PAGE_REVISION_UPSERT_SQL = f"""
WITH {sql.CURRENT_PAGES}
SELECT page_id, revision_id, lang, title, url, html, links, images, revised_at FROM current_pages
"""

PAGE_FIELDS_CTE = rf"""fields AS (
    SELECT page_id, lang,
           CASE WHEN regexp_matches(html, '(?is)<title[^>]*>.*?</title>')
                THEN trim({sql.trim_ws("regexp_extract(html, '(?is)<title[^>]*>(.*?)</title>', 1)")}) END AS title,
           {sql.plain_content('html')} AS content,
           CAST(len(coalesce(links, [])) AS INT) AS n_links,
           CAST(len(coalesce(images, [])) AS INT) AS n_images
    FROM current_pages
)"""

PAGE_FIELDS_SQL = f"""
WITH {sql.CURRENT_PAGES}, {PAGE_FIELDS_CTE}
SELECT * FROM fields
"""

PAGE_SUMMARY_SQL = f"""
WITH {sql.CURRENT_PAGES}, {PAGE_FIELDS_CTE}
SELECT page_id, {sql.leading_sentences("coalesce(content, '')", 2)} AS summary FROM fields
"""

PAGES_BY_TITLE_SQL = f"""
WITH {sql.CURRENT_PAGES},
asked AS (SELECT lang, title FROM (SELECT DISTINCT name AS title FROM entity_gazetteer), (VALUES ('es'), ('en')) l(lang))
SELECT a.lang, a.title, p.page_id, p.url, {sql.plain_content('p.html')} AS content, p.links,
       CASE WHEN p.page_id IS NOT NULL THEN coalesce(p.images, []) END AS images
FROM asked a LEFT JOIN current_pages p ON p.lang = a.lang AND p.title = a.title
"""

SEARCH_PAGES_SQL = f"""
WITH {sql.CURRENT_PAGES}, {PAGE_FIELDS_CTE},
docs AS (SELECT page_id, lang, {sql.word_terms('content')} AS terms FROM fields),
tf AS (SELECT page_id, lang, term, count(*) AS tf FROM (SELECT page_id, lang, unnest(terms) AS term FROM docs) GROUP BY ALL),
lens AS (SELECT page_id, lang, len(terms) AS dl FROM docs),
corpus AS (SELECT lang, count(*) AS n, avg(dl) AS avgdl FROM lens GROUP BY lang),
df AS (SELECT lang, term, count(*) AS df FROM tf GROUP BY lang, term),
q AS (SELECT DISTINCT question_id, lang, unnest(list_distinct({sql.word_terms('question')})) AS term
      FROM (SELECT DISTINCT question_id, lang, question FROM reader_questions)),
scored AS (
    SELECT q.question_id, tf.page_id,
           sum(ln(1 + (c.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
               / (tf.tf + 1.2 * (1 - 0.75 + 0.75 * l.dl / c.avgdl))) AS score
    FROM q JOIN tf ON tf.lang = q.lang AND tf.term = q.term
    JOIN df ON df.lang = q.lang AND df.term = q.term
    JOIN corpus c ON c.lang = q.lang JOIN lens l ON l.page_id = tf.page_id
    GROUP BY q.question_id, tf.page_id
)
SELECT question_id, rank, page_id, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, page_id) AS INT) AS rank
    FROM scored WHERE score > 0
) WHERE rank <= 5
"""
