"""Queries that apply the training-text operators to whole tables.

Each takes a session and a folder of ``<table>.parquet`` and returns one row per
row of its table, with ids, counts and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import (
    decontaminate,
    merkle,
    mixing,
    near_duplicates,
    nearest_vectors,
    packing,
    phrases,
    quality,
    repeats,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from newslens.session import reliable_checkpoint, scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, when the sources' weights are 3, 1 and 2 in turn."""
    taken = mixing.mix_documents(_table(spark, sf_dir, "documents"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source"
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition per document, and which documents the quality rules keep."""
    measured = quality.measure(_table(spark, sf_dir, "documents"), ["doc_id", "source"])
    measured = reliable_checkpoint(measured.withColumn("failed", quality.fails()))
    verdicts = quality.host_verdicts(measured, "source", "failed")
    return quality.judge(measured.drop("failed"), "source", verdicts)


#: Verdict, host and path of the rules that every page's address is held against.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that decides."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and which items they come from."""
    found = decontaminate.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), ["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def token_counts_by_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token counts of whole texts, and which texts go beyond 2048 tokens."""
    counted = token_counts.count_tokens(_table(spark, sf_dir, "documents"), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2048."""
    return packing.pack(_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out from the fit."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(documents, toxicity.fit(documents, labels), ["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("passages").alias("n_passages"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"), width=3, percent=85)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes or more that the corpus holds more than once."""
    cut = repeats.cut_repeats(_table(spark, sf_dir, "documents"), ["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and say what each record holds."""
    folder = scratch_path(spark, "warc")
    archives = warc.write_archives(warc.with_revisits(_table(spark, sf_dir, "pages")), f"{folder}/streams")
    return warc.read_pages(warc.normalise(archives, f"{folder}/members"))


def nearest_vectors_of_queries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_vectors.top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best, by language."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))


#: The columns of a document that its digest covers, in order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest and proof of every document, and whether a copy with a fifth of the texts altered still agrees with the root."""
    documents = _table(spark, sf_dir, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", phrases.UPPER, phrases.LOWER)).otherwise(F.col("text"))
    received = [altered if c == "text" else F.col(c) for c in MANIFEST_FIELDS]
    leaves = documents.select("doc_id", "source", merkle.leaf([F.col(c) for c in MANIFEST_FIELDS]).alias("leaf"), merkle.leaf(received).alias("received"))
    proved = merkle.prove(leaves, "source", ["doc_id"]).withColumn("folded_root", merkle.fold(F.col("received"), F.col("steps")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
