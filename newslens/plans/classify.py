"""Classifier queries on reader comments: vocabulary, encoding, batches, naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions import terms, tokens
from newslens.operators import classify as L
from newslens.operators import embeddings as M
from newslens.operators import naive_bayes as NB
from newslens.operators.corpus import unique_rows
from newslens.plans import sql_parts as sql
from newslens.sources import read_table


def comments(spark: SparkSession, root: str) -> DataFrame:
    """Unique comments with text, with their tokens (case kept)."""
    c = unique_rows(read_table(spark, root, "article_comments").where(F.col("comment_text").isNotNull()), "comment_id")
    return c.withColumn("tokens", tokens("comment_text"))


def vocab(spark: SparkSession, root: str, max_size: int = 25000) -> DataFrame:
    return L.build_vocab(comments(spark, root).where(F.col("split") == "train"), max_size)


def build_vocab(spark: SparkSession, root: str, max_size: int = 25000) -> DataFrame:
    """The ``max_size`` most frequent training tokens plus '<unk>' and '<pad>'."""
    return vocab(spark, root, max_size)


def encode_tokens(spark: SparkSession, root: str, min_len: int = 5) -> DataFrame:
    """Vocabulary ids of every comment, padded to ``min_len``."""
    return L.encode(comments(spark, root), vocab(spark, root), "comment_id", min_len)


def length_batches(spark: SparkSession, root: str, size: int = 32) -> DataFrame:
    """Mini-batches of similar token length per split."""
    c = comments(spark, root)
    enc = L.encode(c, vocab(spark, root), "comment_id").join(c.select("comment_id", "split"), "comment_id")
    return L.length_batches(enc, "comment_id", size)


def attach_vectors(spark: SparkSession, root: str, max_size: int = 25000) -> DataFrame:
    """Embedding matrix rows of the comment vocabulary from the fixed vectors."""
    loaded, _ = M.load_vectors(read_table(spark, root, "word_vectors"))
    return M.attach_vectors(vocab(spark, root, max_size), loaded)


def comment_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes toxicity labels and scores of the test comments."""
    c = unique_rows(read_table(spark, root, "article_comments").where(F.col("comment_text").isNotNull()), "comment_id")
    c = c.select("comment_id", "split", F.col("toxicity").alias("label"), terms("comment_text").alias("terms"))
    model, prior = NB.fit(c.where(F.col("split") == "train"))
    return NB.score(c.where(F.col("split") == "test"), model, prior, "comment_id")


# DuckDB SQL stating the results of the classifier-input queries, over the tables as views.

_TRAIN_VOCAB = f"""comments AS (
    SELECT comment_id, split, {sql.tokens('comment_text')} AS t
    FROM (SELECT DISTINCT comment_id, split, comment_text FROM article_comments WHERE comment_text IS NOT NULL)
),
counts AS (SELECT token, count(*) AS freq FROM (SELECT unnest(t) AS token FROM comments WHERE split = 'train') GROUP BY token),
vocab AS (
    SELECT 0 AS id, '<unk>' AS token, 0::BIGINT AS freq
    UNION ALL SELECT 1, '<pad>', 0
    UNION ALL SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY freq DESC, token) + 1 AS INT), token, freq
        FROM counts ORDER BY freq DESC, token LIMIT 25000)
)"""

BUILD_VOCAB_SQL = f"""
WITH {_TRAIN_VOCAB}
SELECT CAST(id AS INT) AS id, token, freq FROM vocab
"""

ENCODE_TOKENS_SQL = f"""
WITH {_TRAIN_VOCAB},
toks AS (SELECT comment_id, generate_subscripts(t, 1) AS pos, unnest(t) AS token FROM comments),
ids AS (
    SELECT t.comment_id, list(coalesce(v.id, 0) ORDER BY t.pos) AS ids
    FROM toks t LEFT JOIN (SELECT id, token FROM vocab WHERE id >= 2) v ON v.token = t.token
    GROUP BY t.comment_id
)
SELECT c.comment_id,
       CAST(list_concat(coalesce(i.ids, []), list_transform(range(greatest(5 - len(c.t), 0)), lambda x: 1)) AS INT[]) AS ids,
       CAST(len(c.t) AS INT) AS length
FROM comments c LEFT JOIN ids i ON i.comment_id = c.comment_id
"""

ATTACH_VECTORS_SQL = f"""
WITH {_TRAIN_VOCAB}, {sql.LOADED_VECTORS}
SELECT CAST(v.id AS INT) AS id, v.token,
       CASE WHEN v.id >= 2 AND l.word IS NOT NULL THEN l.vector
            ELSE CAST(list_transform(range((SELECT n FROM width)), lambda x: 0.0) AS FLOAT[]) END AS vector,
       v.id >= 2 AND l.word IS NOT NULL AS found
FROM vocab v LEFT JOIN loaded l ON l.word = v.token
"""

LENGTH_BATCHES_SQL = f"""
WITH {_TRAIN_VOCAB},
toks AS (SELECT comment_id, generate_subscripts(t, 1) AS pos, unnest(t) AS token FROM comments),
ids AS (
    SELECT t.comment_id, list(coalesce(v.id, 0) ORDER BY t.pos) AS ids
    FROM toks t LEFT JOIN (SELECT id, token FROM vocab WHERE id >= 2) v ON v.token = t.token
    GROUP BY t.comment_id
),
enc AS (
    SELECT c.comment_id, c.split, len(c.t) AS length,
           list_concat(coalesce(i.ids, []), list_transform(range(greatest(5 - len(c.t), 0)), lambda x: 1)) AS ids
    FROM comments c LEFT JOIN ids i ON i.comment_id = c.comment_id
),
batched AS (
    SELECT *, CAST((row_number() OVER (PARTITION BY split ORDER BY length, comment_id) - 1) // 32 AS INT) AS batch FROM enc
)
SELECT comment_id, split, batch,
       CAST(list_concat(ids, list_transform(range(max(len(ids)) OVER (PARTITION BY split, batch) - len(ids)), lambda x: 1)) AS INT[]) AS ids
FROM batched
"""

COMMENT_NAIVE_BAYES_SQL = f"""
WITH c AS (
    SELECT comment_id, split, toxicity AS label, {sql.word_terms('comment_text')} AS terms
    FROM (SELECT DISTINCT comment_id, split, toxicity, comment_text FROM article_comments WHERE comment_text IS NOT NULL)
),
train_terms AS (SELECT label, unnest(terms) AS term FROM c WHERE split = 'train'),
vocab AS (SELECT DISTINCT term FROM train_terms),
v AS (SELECT count(*) AS v FROM vocab),
totals AS (SELECT sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS t1, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS t0 FROM train_terms),
prior AS (
    SELECT ln(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*)) - ln(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) / count(*)) AS p
    FROM c WHERE split = 'train'
),
weights AS (
    SELECT term, ln((sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) + 1) / ((SELECT t1 FROM totals) + (SELECT v FROM v)))
               - ln((sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) + 1) / ((SELECT t0 FROM totals) + (SELECT v FROM v))) AS w
    FROM train_terms GROUP BY term
),
test AS (SELECT comment_id, terms FROM c WHERE split = 'test'),
sums AS (
    SELECT t.comment_id, sum(w.w) AS s
    FROM (SELECT comment_id, unnest(terms) AS term FROM test) t JOIN weights w ON w.term = t.term
    GROUP BY t.comment_id
),
odds AS (SELECT t.comment_id, (SELECT p FROM prior) + coalesce(s.s, 0) AS log_odds FROM test t LEFT JOIN sums s ON s.comment_id = t.comment_id)
SELECT comment_id, CAST(log_odds > 0 AS INT) AS label,
       CASE WHEN log_odds > 0 THEN 1 / (1 + exp(-log_odds)) ELSE 1 - 1 / (1 + exp(-log_odds)) END AS score, log_odds
FROM odds
"""
