"""Declared schemas of the news data set and a reader that applies them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMA_DDL: dict[str, str] = {
    "news_articles": (
        "article_id bigint, outlet string, country string, url string, title string, body string, "
        "published string, date_label string, crawled_at timestamp_ntz"
    ),
    "article_comments": (
        "comment_id bigint, article_id bigint, split string, comment_text string, created_at timestamp_ntz, "
        "toxic int, severe_toxic int, obscene int, threat int, insult int, identity_hate int, toxicity int"
    ),
    "encyclopedia_pages": (
        "revision_id bigint, page_id bigint, lang string, title string, url string, html string, "
        "links array<string>, images array<string>, revised_at timestamp_ntz"
    ),
    "pageview_log": (
        "fetch_id bigint, project string, article string, access string, agent string, timestamp string, "
        "views bigint, fetched_at timestamp_ntz"
    ),
    "reader_questions": (
        "question_id bigint, lang string, question string, context string, page_id bigint"
    ),
    "rated_reviews": "review_id bigint, lang string, review_text string, stars int",
    "news_outlets": (
        "outlet string, name string, country string, lang string, host string, founded int"
    ),
    "word_vectors": "word string, vector array<float>",
    "tagged_sentences": "sentence_id bigint, lang string, split string, tokens array<string>, tags array<string>, entities array<string>",
    "translation_pairs": "pair_id bigint, es string, en string",
    "word_tags": "lang string, word string, tag string",
    "entity_gazetteer": "name string, label string, lang string",
    "time_slices": "slice_id int, label string, start_date date, end_date date",
}


class _Schemas(Mapping):
    """Declared schemas as ``StructType``, parsed on first use (parsing needs a session)."""

    def __init__(self, ddl: dict[str, str]):
        self._ddl = ddl
        self._parsed: dict[str, StructType] = {}

    def __getitem__(self, name: str) -> StructType:
        if name not in self._parsed:
            self._parsed[name] = StructType.fromDDL(self._ddl[name])
        return self._parsed[name]

    def __iter__(self):
        return iter(self._ddl)

    def __len__(self) -> int:
        return len(self._ddl)


SCHEMAS = _Schemas(SCHEMA_DDL)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMA_DDL:
        reader = reader.schema(SCHEMA_DDL[name])
    return reader.parquet(table_path(root, name))
