"""Corpus annotation: tokens, sentences, normalised token lists, lexicon tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions import normalize, sentences, strip_ws, tokens
from newslens.operators.corpus import outlet_slug

# Part-of-speech tags of function words, which make up a language's stop words.
FUNCTION_TAGS = ("ADP", "DET", "PRON", "CCONJ", "SCONJ", "AUX")


def token_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per (key, pos, token); null texts give no rows."""
    return df.where(F.col(text).isNotNull()).select(
        key, F.posexplode(tokens(text)).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def sentence_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per (key, sent_id, sentence); null or blank texts give no rows."""
    return df.where(F.col(text).isNotNull()).select(
        key, F.posexplode(sentences(text)).alias("sent_id", "sentence")
    ).withColumn("sent_id", F.col("sent_id").cast("int"))


def token_lists(df: DataFrame, key: str, text: str, lower: bool = True) -> DataFrame:
    """One row per key with its word tokens in order (lowercased by default)."""
    toks = tokens(text)
    kept = normalize(toks) if lower else F.filter(toks, lambda t: t.rlike(r"[\p{L}\p{M}\p{N}]"))
    return df.where(F.col(text).isNotNull()).select(key, kept.alias("tokens"))


def stopword_set(word_tags: DataFrame, lang: str = "es", extra: Sequence[str] = ()) -> DataFrame:
    """Function words of ``lang`` plus the caller's ``extra``, lowercased and trimmed."""
    words = word_tags.where((F.col("lang") == lang) & F.col("tag").isin(list(FUNCTION_TAGS))).select(
        F.lower(strip_ws("word")).alias("word")
    )
    if extra:
        spark = word_tags.sparkSession
        words = words.unionByName(
            spark.createDataFrame([(w,) for w in extra], "word string").select(F.lower(strip_ws("word")).alias("word"))
        )
    return words.where(F.col("word") != "").distinct()


def stopwords_all(word_tags: DataFrame) -> DataFrame:
    """(lang, word) stop words for every language of the lexicon."""
    return (
        word_tags.where(F.col("tag").isin(list(FUNCTION_TAGS)))
        .select("lang", F.lower(strip_ws("word")).alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def article_lang(articles: DataFrame, outlets: DataFrame, default: str = "es") -> DataFrame:
    """Add ``lang``: the language of the article's outlet, ``default`` when unknown."""
    langs = outlets.select(F.col("outlet").alias("_slug"), F.col("lang").alias("_lang")).distinct()
    return (
        articles.withColumn("_slug", outlet_slug("outlet"))
        .join(F.broadcast(langs), "_slug", "left")
        .withColumn("lang", F.coalesce("_lang", F.lit(default)))
        .drop("_slug", "_lang")
    )


def tagged_words(word_tags: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Distinct (lang, word) carrying any of ``tags``."""
    return word_tags.where(F.col("tag").isin(list(tags))).select("lang", "word").distinct()


def nouns_by_lexicon(articles: DataFrame, word_tags: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each article's lexicon nouns in text order, lowercased, joined by spaces."""
    docs = article_lang(articles.where(F.col("body").isNotNull()), outlets).select("article_id", "lang", "body")
    toks = docs.select("article_id", "lang", F.posexplode(normalize(tokens("body"))).alias("pos", "word"))
    nouns = toks.join(tagged_words(word_tags, ["NOUN"]), ["lang", "word"])
    listed = nouns.groupBy("article_id").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_n"))
    return (
        docs.select("article_id")
        .join(listed, "article_id", "left")
        .select("article_id", F.coalesce(F.array_join(F.col("_n.word"), " "), F.lit("")).alias("nouns"))
    )
