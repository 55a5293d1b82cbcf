"""Annotation queries: tokens, sentences, normalised lists, nouns, stop words, entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions import terms
from newslens.operators import entities as E
from newslens.operators import text as T
from newslens.operators.corpus import outlet_slug, unique_rows, unique_texts
from newslens.operators.vocabulary import vocabulary_overlap
from newslens.plans import sql_parts as sql
from newslens.sources import read_table


def unique_articles(spark: SparkSession, root: str) -> DataFrame:
    """One row per article with a body."""
    return unique_texts(read_table(spark, root, "news_articles"), "article_id", "body")


def tokenize_articles(spark: SparkSession, root: str) -> DataFrame:
    """(article_id, pos, token) for every token of every unique article."""
    return T.token_rows(unique_articles(spark, root), "article_id", "body")


def sentence_split(spark: SparkSession, root: str) -> DataFrame:
    """(article_id, sent_id, sentence) at closing punctuation or blank lines."""
    return T.sentence_rows(unique_articles(spark, root), "article_id", "body")


def normalized_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lowercased word tokens of each article, stop words kept."""
    return T.token_lists(unique_articles(spark, root), "article_id", "body")


def nouns_by_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Each article's nouns in order, by the part-of-speech lexicon."""
    return T.nouns_by_lexicon(
        unique_articles(spark, root), read_table(spark, root, "word_tags"), read_table(spark, root, "news_outlets")
    )


def stopword_set(spark: SparkSession, root: str, lang: str = "es", extra: Sequence[str] = ()) -> DataFrame:
    """Function words of ``lang`` united with ``extra``."""
    return T.stopword_set(read_table(spark, root, "word_tags"), lang, extra)


def entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer spans in article bodies, longest match first, non-overlapping."""
    return E.entity_mentions(unique_articles(spark, root), read_table(spark, root, "entity_gazetteer"))


def person_names(spark: SparkSession, root: str, lo: int = 2, hi: int = 4) -> DataFrame:
    """Person spans whose name has ``lo`` to ``hi`` parts."""
    return E.person_names(entity_mentions(spark, root), lo, hi).select("article_id", "start", "end", "entity")


def entity_visibility(spark: SparkSession, root: str) -> DataFrame:
    """Mention spans per (entity, label)."""
    return entity_mentions(spark, root).groupBy("entity", "label").agg(F.count(F.lit(1)).alias("mentions"))


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names per label, and overall under label 'ALL'."""
    m = entity_mentions(spark, root)
    per = m.groupBy("label").agg(F.count_distinct("entity").alias("names"))
    overall = m.agg(F.count_distinct("entity").alias("names")).select(F.lit("ALL").alias("label"), "names")
    return per.unionByName(overall)


def top_entities(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most mentioned person names (2 to 4 parts), ties by name."""
    counts = E.person_names(entity_mentions(spark, root)).groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"))
    top = counts.orderBy(F.desc("mentions"), F.asc("entity")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mentions"), F.asc("entity"))).cast("int"))
    return ranked.select("rank", "entity", "mentions")


def entity_token_tags(spark: SparkSession, root: str) -> DataFrame:
    """B-/I- entity tags of the tokens inside gazetteer spans."""
    docs = unique_articles(spark, root)
    return E.token_tags(docs, E.entity_mentions(docs, read_table(spark, root, "entity_gazetteer")))


def outlet_vocabulary_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much vocabulary each pair of outlets shares, by distinct terms and by use."""
    a = unique_articles(spark, root)
    return vocabulary_overlap(a.select(outlet_slug("outlet").alias("outlet"), terms("body").alias("tokens")))


# DuckDB SQL stating the results of the annotation queries, over the tables as views.

TOKENIZE_ARTICLES_SQL = f"""
SELECT article_id, CAST(generate_subscripts(t, 1) - 1 AS INT) AS pos, unnest(t) AS token
FROM (SELECT article_id, {sql.tokens('body')} AS t
      FROM (SELECT DISTINCT article_id, body FROM news_articles WHERE body IS NOT NULL))
"""

_NORMALIZED = rf"""list_transform(list_filter({sql.tokens('body')}, lambda t: regexp_matches(t, '[\p{{L}}\p{{M}}\p{{N}}]')),
                              lambda t: lower(t))"""

NORMALIZED_TOKENS_SQL = f"""
SELECT article_id, {_NORMALIZED} AS tokens
FROM (SELECT DISTINCT article_id, body FROM news_articles WHERE body IS NOT NULL)
"""

STOPWORD_SET_SQL = f"""
SELECT DISTINCT w AS word FROM (
    SELECT lower({sql.trim_ws('word')}) AS w FROM word_tags
    WHERE lang = 'es' AND tag IN ('ADP', 'DET', 'PRON', 'CCONJ', 'SCONJ', 'AUX')
) WHERE w <> ''
"""

NOUNS_BY_LEXICON_SQL = f"""
WITH a AS (
    SELECT a.article_id, coalesce(o.lang, 'es') AS lang, {_NORMALIZED} AS tokens
    FROM (SELECT DISTINCT article_id, outlet, body FROM news_articles WHERE body IS NOT NULL) a
    LEFT JOIN news_outlets o ON lower(trim(a.outlet)) = o.outlet
),
t AS (SELECT article_id, lang, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token FROM a),
nouns AS (SELECT DISTINCT lang, word FROM word_tags WHERE tag = 'NOUN')
SELECT a.article_id, coalesce(n.nouns, '') AS nouns
FROM a LEFT JOIN (
    SELECT t.article_id, string_agg(t.token, ' ' ORDER BY t.pos) AS nouns
    FROM t JOIN nouns ON t.lang = nouns.lang AND t.token = nouns.word
    GROUP BY t.article_id
) n ON a.article_id = n.article_id
"""

OUTLET_VOCABULARY_OVERLAP_SQL = f"""
WITH uses AS (
    SELECT outlet, term, count(*) AS n FROM (
        SELECT lower(trim(outlet)) AS outlet, unnest({sql.word_terms('body')}) AS term
        FROM (SELECT DISTINCT article_id, outlet, body FROM news_articles WHERE body IS NOT NULL))
    GROUP BY outlet, term
),
totals AS (SELECT outlet, sum(n) AS total, count(*) AS terms FROM uses GROUP BY outlet),
common AS (
    SELECT x.outlet AS a, y.outlet AS b, count(*) AS shared, sum(least(x.n / tx.total, y.n / ty.total)) AS usage
    FROM uses x JOIN uses y ON x.term = y.term AND x.outlet < y.outlet
    JOIN totals tx ON tx.outlet = x.outlet JOIN totals ty ON ty.outlet = y.outlet
    GROUP BY x.outlet, y.outlet
)
SELECT x.outlet AS outlet_a, y.outlet AS outlet_b, coalesce(c.shared, 0) AS shared,
       coalesce(c.shared, 0) / (x.terms + y.terms - coalesce(c.shared, 0)) AS term_overlap, coalesce(c.usage, 0) AS usage_overlap
FROM totals x JOIN totals y ON x.outlet < y.outlet LEFT JOIN common c ON c.a = x.outlet AND c.b = y.outlet
"""

_TOKEN_DOCS = f"(SELECT article_id, {sql.tokens('body')} AS t FROM (SELECT DISTINCT article_id, body FROM news_articles WHERE body IS NOT NULL))"

ENTITY_MENTIONS_SQL = f"""
WITH {sql.entity_mentions(_TOKEN_DOCS)}
SELECT * FROM mentions
"""

PERSON_NAMES_SQL = f"""
WITH {sql.entity_mentions(_TOKEN_DOCS)}
SELECT article_id, start, "end", entity FROM mentions
WHERE label = 'PER' AND len(string_split(entity, ' ')) BETWEEN 2 AND 4
"""

ENTITY_VISIBILITY_SQL = f"""
WITH {sql.entity_mentions(_TOKEN_DOCS)}
SELECT entity, label, count(*) AS mentions FROM mentions GROUP BY entity, label
"""

DISTINCT_ENTITIES_SQL = f"""
WITH {sql.entity_mentions(_TOKEN_DOCS)}
SELECT label, count(DISTINCT entity) AS names FROM mentions GROUP BY label
UNION ALL
SELECT 'ALL', count(DISTINCT entity) FROM mentions
"""

TOP_ENTITIES_SQL = f"""
WITH {sql.entity_mentions(_TOKEN_DOCS)}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, entity COLLATE "binary") AS INT) AS rank,
           entity, count(*) AS mentions
    FROM mentions WHERE label = 'PER' AND len(string_split(entity, ' ')) BETWEEN 2 AND 4
    GROUP BY entity
) WHERE rank <= 50
"""

ENTITY_TOKEN_TAGS_SQL = f"""
WITH {sql.entity_mentions(_TOKEN_DOCS)},
spans1 AS (SELECT article_id, start, "end", min(label) AS label FROM mentions GROUP BY article_id, start, "end"),
toks AS (SELECT article_id, CAST(generate_subscripts(t, 1) - 1 AS INT) AS pos, unnest(t) AS token FROM {_TOKEN_DOCS})
SELECT t.article_id, t.pos, t.token, CASE WHEN t.pos = s.start THEN 'B-' ELSE 'I-' END || s.label AS tag
FROM toks t JOIN spans1 s ON s.article_id = t.article_id AND t.pos >= s.start AND t.pos < s."end"
"""

SENTENCE_SPLIT_SQL = rf"""
WITH s AS (
    SELECT article_id,
           list_filter(list_transform(string_split(
               regexp_replace(regexp_replace(body, '([.?!])([\s\p{{Z}}])', '\1' || chr(1) || '\2', 'g'),
                              '\n[^\S\n]*\n', chr(1), 'g'), chr(1)),
               lambda x: {sql.trim_ws('x')}), lambda x: x <> '') AS parts
    FROM (SELECT DISTINCT article_id, body FROM news_articles WHERE body IS NOT NULL)
)
SELECT article_id, CAST(generate_subscripts(parts, 1) - 1 AS INT) AS sent_id, unnest(parts) AS sentence FROM s
"""
