"""Keyword and term-weight queries over the article corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import keywords as K
from newslens.operators import vectorize as B
from newslens.operators.corpus import assign_slices, dated_articles
from newslens.operators.period_graph import merged_graphs, settled_textrank
from newslens.operators.rank import ordered_index
from newslens.operators.text import article_lang, token_lists
from newslens.plans import sql_parts as sql
from newslens.plans.text import unique_articles
from newslens.session import reliable_checkpoint, scratch_path, written
from newslens.sources import read_table


def candidates(spark: SparkSession, root: str) -> DataFrame:
    return K.keyword_candidates(
        unique_articles(spark, root), read_table(spark, root, "word_tags"), read_table(spark, root, "news_outlets")
    )


def keyword_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Non-stop noun tokens of each sentence, renumbered, case kept."""
    return candidates(spark, root)


def cooccurrence_pairs(spark: SparkSession, root: str, window: int = 4) -> DataFrame:
    """Distinct ordered candidate pairs close together in a sentence."""
    return K.cooccurrence_pairs(candidates(spark, root), window)


def word_graph(spark: SparkSession, root: str, window: int = 4) -> DataFrame:
    """Weighted, column-normalised candidate graph of each article."""
    return K.word_graph(K.cooccurrence_pairs(candidates(spark, root), window))


def textrank_scores(spark: SparkSession, root: str, window: int = 4, steps: int = 2) -> DataFrame:
    """TextRank score of every candidate word of every article."""
    scores, _ = K.article_scores(candidates(spark, root), window, steps)
    return scores.select("article_id", "word", "score")


def top_keywords(spark: SparkSession, root: str, k: int = 20, window: int = 4) -> DataFrame:
    """The ``k`` best TextRank keywords of each article."""
    return K.article_keywords(candidates(spark, root), window, k)


def keyword_corpus(
    spark: SparkSession, root: str, no_below: int = 5, no_above: float = 0.99, top_n: int = 0, out: str | None = None
) -> DataFrame:
    """Weighted keyword vectors of the articles, as input to topic models.

    The dictionary leaves out terms of fewer than ``no_below`` articles, of more than the
    share ``no_above`` of them, and then the ``top_n`` commonest. It is written to ``out/dictionary``.
    """
    words = written(top_keywords(spark, root).select("article_id", F.col("word").alias("term"), F.lit(1).alias("count")))
    n_docs = words.select("article_id").distinct().count()
    path = f"{out or scratch_path(spark, 'keyword-corpus')}/dictionary"
    B.term_dictionary(words, top_n, counts=words, no_below=no_below, no_above=no_above * n_docs).write.parquet(path)
    dictionary = spark.read.parquet(path)
    weights = B.tfidf(words, dictionary, counts=words, n_docs=n_docs)
    return weights.join(dictionary, "term_id").select("article_id", "term_id", "term", "doc_freq", "weight")


def topic_keyword_candidates_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """Every keyword of each time slice, ranked by the number of articles that have it."""
    dated = dated_articles(read_table(spark, root, "news_articles")).where(F.col("day").isNotNull()).select("article_id", "day")
    slices = assign_slices(dated, read_table(spark, root, "time_slices")).select("slice_id", "article_id")
    found = written(top_keywords(spark, root).select("article_id", "word").join(slices, "article_id"))
    counts = found.groupBy("slice_id", "word").agg(F.count(F.lit(1)).alias("articles"))
    sizes = found.select("slice_id", "article_id").distinct().groupBy("slice_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_index(counts, [F.desc("articles"), F.asc("word")], groups=["slice_id"], name="rank")
    return ranked.join(sizes, "slice_id").select(
        "slice_id", F.col("rank").cast("int").alias("rank"), "word", "articles", (F.col("articles") / F.col("n")).alias("share")
    )


def period_keyword_graph(spark: SparkSession, root: str, window: int = 4) -> DataFrame:
    """TextRank score of every noun of a time slice, over one word graph of all its articles in a language."""
    dated = dated_articles(read_table(spark, root, "news_articles")).where(F.col("day").isNotNull())
    placed = article_lang(assign_slices(dated, read_table(spark, root, "time_slices")), read_table(spark, root, "news_outlets"))
    by = ["slice_id", "lang"]
    edges, nodes = merged_graphs(candidates(spark, root), placed, by, window)
    return settled_textrank(edges, nodes, by).select(*by, "word", "articles", "score")


def article_tokens(spark: SparkSession, root: str) -> DataFrame:
    return token_lists(unique_articles(spark, root), "article_id", "body")


def term_dictionary(spark: SparkSession, root: str, top_n: int = 0) -> DataFrame:
    """Corpus terms with document and total frequencies, optionally pruned."""
    return B.term_dictionary(article_tokens(spark, root), top_n)


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """L2-normalised TF-IDF weights per article and term.

    The per-article term counts feed both the dictionary and the weights, so
    they are written out once; every article with a body has a token list, so
    N is the number of articles with a body.
    """
    docs = article_tokens(spark, root)
    counts = reliable_checkpoint(B.term_counts(docs))
    n_docs = unique_articles(spark, root).count()
    return B.tfidf(docs, B.term_dictionary(docs, 0, counts=counts), counts=counts, n_docs=n_docs)


def bag_of_words(spark: SparkSession, root: str, top_n: int = 1) -> DataFrame:
    """Term counts per article over the dictionary pruned of its ``top_n`` most common terms."""
    docs = article_tokens(spark, root)
    counts = reliable_checkpoint(B.term_counts(docs))
    return B.bag_of_words(docs, B.term_dictionary(docs, top_n, counts=counts), counts=counts)


# DuckDB SQL stating the results of the keyword and term-weight queries, over the tables as views.

KEYWORD_CANDIDATES_SQL = f"""
WITH {sql.KEYWORD_CANDIDATES}
SELECT * FROM candidates
"""

COOCCURRENCE_PAIRS_SQL = f"""
WITH {sql.KEYWORD_CANDIDATES}
SELECT * FROM pairs
"""

WORD_GRAPH_SQL = f"""
WITH {sql.KEYWORD_CANDIDATES}
SELECT * FROM graph
"""

TEXTRANK_SCORES_SQL = f"""
WITH {sql.KEYWORD_CANDIDATES}
SELECT * FROM scores
"""

TOP_KEYWORDS_SQL = f"""
WITH {sql.KEYWORD_CANDIDATES}
SELECT article_id, rank, word, score FROM (
    SELECT s.article_id, s.word, s.score,
           CAST(row_number() OVER (PARTITION BY s.article_id ORDER BY round(round(s.score, 12), 6) DESC, n.first) AS INT) AS rank
    FROM scores s JOIN nodes n ON n.article_id = s.article_id AND n.word = s.word
) WHERE rank <= 20
"""

_KEYWORDS = f"""{sql.KEYWORD_CANDIDATES},
keywords AS (SELECT article_id, word FROM (
    SELECT s.article_id, s.word,
           row_number() OVER (PARTITION BY s.article_id ORDER BY round(round(s.score, 12), 6) DESC, n.first) AS rank
    FROM scores s JOIN nodes n ON n.article_id = s.article_id AND n.word = s.word
) WHERE rank <= 20)"""

KEYWORD_CORPUS_SQL = f"""
WITH {_KEYWORDS},
size AS (SELECT count(DISTINCT article_id) AS n FROM keywords),
dictionary AS (SELECT word AS term, count(*) AS doc_freq, CAST(row_number() OVER (ORDER BY word) - 1 AS INT) AS term_id
               FROM keywords GROUP BY word HAVING count(*) >= 5 AND count(*) <= 0.99 * (SELECT n FROM size)),
raw AS (SELECT k.article_id, d.term_id, d.term, d.doc_freq, log2((SELECT n FROM size) / d.doc_freq) AS w
        FROM keywords k JOIN dictionary d ON d.term = k.word)
SELECT article_id, term_id, term, doc_freq, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS weight FROM raw WHERE w <> 0
"""

TOPIC_KEYWORD_CANDIDATES_BY_SLICE_SQL = f"""
WITH {_KEYWORDS}, {sql.DATED_ARTICLES},
found AS (SELECT DISTINCT s.slice_id, k.article_id, k.word FROM keywords k JOIN dated d ON d.article_id = k.article_id
          JOIN time_slices s ON d.day BETWEEN s.start_date AND s.end_date)
SELECT f.slice_id, CAST(row_number() OVER (PARTITION BY f.slice_id ORDER BY count(*) DESC, f.word COLLATE "binary") AS INT) AS rank,
       f.word, count(*) AS articles, count(*) / any_value(n.n) AS share
FROM found f JOIN (SELECT slice_id, count(DISTINCT article_id) AS n FROM found GROUP BY slice_id) n ON n.slice_id = f.slice_id
GROUP BY f.slice_id, f.word
"""

TERM_DICTIONARY_SQL = f"""
WITH {sql.NORMALIZED_DOCS}, {sql.dictionary(0)}
SELECT * FROM dictionary
"""

TFIDF_WEIGHTS_SQL = f"""
WITH {sql.NORMALIZED_DOCS}, {sql.dictionary(0)},
raw AS (
    SELECT c.article_id, d.term_id, c.count * log2((SELECT count(*) FROM docs) / d.doc_freq) AS w
    FROM term_counts c JOIN dictionary d ON d.term = c.term
),
kept AS (SELECT * FROM raw WHERE w <> 0),
norms AS (SELECT article_id, sqrt(sum(w * w)) AS norm FROM kept GROUP BY article_id HAVING sqrt(sum(w * w)) > 0)
SELECT k.article_id, k.term_id, k.w / n.norm AS weight FROM kept k JOIN norms n ON n.article_id = k.article_id
"""

BAG_OF_WORDS_SQL = f"""
WITH {sql.NORMALIZED_DOCS}, {sql.dictionary(1)}
SELECT c.article_id, d.term_id, c.count FROM term_counts c JOIN dictionary d ON d.term = c.term
"""
