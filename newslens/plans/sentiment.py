"""Sentiment of comments and of the sentences that name people, learned from rated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions import terms, url_category
from newslens.operators import class_bayes as B
from newslens.operators import entities as E
from newslens.operators.corpus import outlet_slug, unique_rows
from newslens.operators.text import sentence_rows
from newslens.plans import sql_parts as sql
from newslens.plans.text import unique_articles
from newslens.session import reliable_checkpoint
from newslens.sources import read_table

STARS = [1, 2, 3, 4, 5]
TONES = ["NEGATIVE", "POSITIVE"]


def rated_texts(spark: SparkSession, root: str) -> DataFrame:
    """(stars, tone, terms) of each review with a text; three stars have no tone."""
    r = unique_rows(read_table(spark, root, "rated_reviews").where(F.col("review_text").isNotNull()), "review_id")
    tone = F.when(F.col("stars").isin(1, 2), TONES[0]).when(F.col("stars").isin(4, 5), TONES[1])
    return r.select("stars", tone.alias("tone"), terms("review_text").alias("terms"))


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each comment as negative or positive and as one to five stars, with the probability of both."""
    reviews = rated_texts(spark, root)
    c = unique_rows(read_table(spark, root, "article_comments").where(F.col("comment_text").isNotNull()), "comment_id")
    docs = c.select("comment_id", terms("comment_text").alias("terms"))
    tone, stars = B.fit(reviews, TONES, "tone"), B.fit(reviews, STARS, "stars")
    by_tone = B.probabilities(docs, tone, "comment_id").select(
        "comment_id", B.best(F.col("p"), tone.classes).cast("string").alias("label"), F.array_max("p").alias("label_score")
    )
    by_stars = B.probabilities(docs, stars, "comment_id").select(
        "comment_id", B.best(F.col("p"), stars.classes).cast("int").alias("stars"), F.array_max("p").alias("stars_score")
    )
    return by_tone.join(by_stars, "comment_id")


def entity_tone_by_outlet(spark: SparkSession, root: str) -> DataFrame:
    """How favourably each outlet writes about each person: the mean probability of a
    positive tone over the sentences naming the person, there and in all outlets."""
    articles = unique_articles(spark, root).select("article_id", outlet_slug("outlet").alias("outlet"), "body")
    rows = sentence_rows(articles, "article_id", "body").join(articles.select("article_id", "outlet"), "article_id")
    sentences = reliable_checkpoint(rows.select(F.struct("article_id", "sent_id").alias("at"), "outlet", "sentence"))
    spans = E.entity_mentions(sentences, read_table(spark, root, "entity_gazetteer"), "at", "sentence")
    named = reliable_checkpoint(E.person_names(spans).select("at", "entity").distinct())
    model = B.fit(rated_texts(spark, root), TONES, "tone")
    docs = sentences.join(named, "at", "left_semi").select("at", "outlet", terms("sentence").alias("terms"))
    positive = F.get("p", F.lit(model.classes.index(TONES[1]))) if TONES[1] in model.classes else F.lit(0.0)
    tones = B.probabilities(docs, model, "at").select("at", positive.alias("tone"))
    per_outlet = (
        named.join(docs.select("at", "outlet"), "at").join(tones, "at")
        .groupBy("outlet", "entity").agg(F.count(F.lit(1)).alias("sentences"), F.sum("tone").alias("total"))
    )
    everywhere = Window.partitionBy("entity")
    return per_outlet.select(
        "outlet", "entity", "sentences", (F.col("total") / F.col("sentences")).alias("tone"),
        (F.sum("total").over(everywhere) / F.sum("sentences").over(everywhere)).alias("overall_tone"),
    )


def comment_climate(spark: SparkSession, root: str) -> DataFrame:
    """How many comments the articles of each outlet and category draw, and the shares of toxic and of negative ones.

    Comments are counted per article first, so an article with very many is one row when outlets are looked up.
    """
    comments = unique_rows(read_table(spark, root, "article_comments"), "comment_id").select("comment_id", "article_id", "toxicity")
    rated = comments.join(sentiment_scores(spark, root).select("comment_id", "label"), "comment_id", "left")
    counts = rated.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("toxicity") == 1).alias("toxic"),
        F.count("label").alias("labelled"), F.count_if(F.col("label") == TONES[0]).alias("negative"),
    )
    articles = unique_rows(read_table(spark, root, "news_articles"), "article_id")
    places = articles.select("article_id", outlet_slug("outlet").alias("outlet"), url_category("url").alias("category"))
    groups = counts.join(places, "article_id", "left").groupBy("outlet", "category")
    totals = groups.agg(*[F.sum(c).alias(c) for c in ("comments", "toxic", "labelled", "negative")])
    return totals.select(
        "outlet", "category", "comments", (F.col("toxic") / F.col("comments")).alias("toxic_share"),
        F.try_divide("negative", "labelled").alias("negative_share"),
    )


# DuckDB SQL stating the results of the sentiment queries, over the tables as views.


def _model(name: str, label: str) -> str:
    """CTEs of a naive Bayes model over the reviews whose ``label`` isn't null."""
    return f"""{name}_docs AS (SELECT {label} AS c, {sql.word_terms('review_text')} AS t
    FROM (SELECT DISTINCT * FROM rated_reviews WHERE review_text IS NOT NULL AND stars BETWEEN 1 AND 5) WHERE {label} IS NOT NULL),
{name}_terms AS (SELECT c, unnest(t) AS term FROM {name}_docs),
{name}_vocab AS (SELECT DISTINCT term FROM {name}_terms),
{name}_class AS (SELECT d.c, ln(count(*) / (SELECT count(*) FROM {name}_docs)) AS prior,
    (SELECT count(*) FROM {name}_terms x WHERE x.c = d.c) + (SELECT count(*) FROM {name}_vocab) AS total
    FROM {name}_docs d GROUP BY d.c),
{name}_counts AS (SELECT c, term, count(*) AS n FROM {name}_terms GROUP BY c, term),
{name}_weights AS (SELECT k.c, v.term, ln((coalesce(n.n, 0) + 1) / k.total) AS w
    FROM {name}_class k CROSS JOIN {name}_vocab v LEFT JOIN {name}_counts n ON n.c = k.c AND n.term = v.term)"""


def _probabilities(name: str, docs: str, key: str) -> str:
    """CTE ``<name>_p(key, c, p)`` of the classes' probabilities for ``docs(key, t)``."""
    return f"""{name}_sums AS (SELECT x.{key}, w.c, sum(w.w) AS s FROM (SELECT {key}, unnest(t) AS term FROM {docs}) x
    JOIN {name}_weights w ON w.term = x.term GROUP BY x.{key}, w.c),
{name}_l AS (SELECT d.{key}, k.c, k.prior + coalesce(s.s, 0) AS l FROM {docs} d CROSS JOIN {name}_class k
    LEFT JOIN {name}_sums s ON s.{key} = d.{key} AND s.c = k.c),
{name}_p AS (SELECT {key}, c, exp(l - max(l) OVER (PARTITION BY {key})) / sum(exp(l - m)) OVER (PARTITION BY {key}) AS p
    FROM (SELECT *, max(l) OVER (PARTITION BY {key}) AS m FROM {name}_l))"""


_TONE = "CASE WHEN stars IN (1, 2) THEN 'NEGATIVE' WHEN stars IN (4, 5) THEN 'POSITIVE' END"

SENTIMENT_SCORES_SQL = f"""
WITH {_model('tone', _TONE)}, {_model('star', 'stars')},
docs AS (SELECT comment_id, {sql.word_terms('comment_text')} AS t
         FROM (SELECT DISTINCT comment_id, comment_text FROM article_comments WHERE comment_text IS NOT NULL)),
{_probabilities('tone', 'docs', 'comment_id')}, {_probabilities('star', 'docs', 'comment_id')},
a AS (SELECT comment_id, c, p, row_number() OVER (PARTITION BY comment_id ORDER BY round(p, 9) DESC, c) AS r FROM tone_p),
b AS (SELECT comment_id, c, p, row_number() OVER (PARTITION BY comment_id ORDER BY round(p, 9) DESC, c) AS r FROM star_p)
SELECT a.comment_id, a.c AS label, a.p AS label_score, b.c AS stars, b.p AS stars_score
FROM a JOIN b ON a.comment_id = b.comment_id WHERE a.r = 1 AND b.r = 1
"""

ENTITY_TONE_BY_OUTLET_SQL = f"""
WITH {_model('tone', _TONE)},
parts AS (SELECT article_id, lower(trim(outlet)) AS outlet, {sql.sentence_list('body')} AS s
          FROM (SELECT DISTINCT article_id, outlet, body FROM news_articles WHERE body IS NOT NULL)),
sents AS (SELECT row_number() OVER () AS article_id, outlet, sentence FROM (SELECT outlet, unnest(s) AS sentence FROM parts)),
toks AS MATERIALIZED (SELECT article_id, {sql.tokens('sentence')} AS t FROM sents),
{sql.entity_mentions('toks')},
named AS (SELECT DISTINCT article_id, entity FROM mentions WHERE label = 'PER' AND len(string_split(entity, ' ')) BETWEEN 2 AND 4),
docs AS (SELECT article_id, {sql.word_terms('sentence')} AS t FROM sents WHERE article_id IN (SELECT article_id FROM named)),
{_probabilities('tone', 'docs', 'article_id')},
rated AS (SELECT s.outlet, n.entity, p.p FROM named n JOIN sents s ON s.article_id = n.article_id
          JOIN tone_p p ON p.article_id = n.article_id AND p.c = 'POSITIVE'),
overall AS (SELECT entity, avg(p) AS tone FROM rated GROUP BY entity)
SELECT r.outlet, r.entity, count(*) AS sentences, avg(r.p) AS tone, any_value(o.tone) AS overall_tone
FROM rated r JOIN overall o ON o.entity = r.entity GROUP BY r.outlet, r.entity
"""

COMMENT_CLIMATE_SQL = f"""
SELECT a.outlet, a.category, count(*) AS comments, avg(CASE WHEN c.toxicity = 1 THEN 1.0 ELSE 0 END) AS toxic_share,
    avg(CASE s.label WHEN 'NEGATIVE' THEN 1.0 WHEN 'POSITIVE' THEN 0 END) AS negative_share
FROM (SELECT DISTINCT comment_id, article_id, toxicity FROM article_comments) c
LEFT JOIN (SELECT DISTINCT article_id, lower(trim(outlet)) AS outlet, {sql.url_category('url')} AS category FROM news_articles) a
    ON a.article_id = c.article_id
LEFT JOIN ({SENTIMENT_SCORES_SQL}) s ON s.comment_id = c.comment_id
GROUP BY a.outlet, a.category
"""
