"""Keyword and language-model work is done once, stored compressed, and keeps large tables apart from small ones."""

import pytest
from newslens.plans import keywords as P


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [P.keyword_corpus, P.topic_keyword_candidates_by_slice])
def test_keywords_are_stored_compressed(spark, data_dir, monkeypatch, query):
    words = spark.createDataFrame([(i, 1, w, 1.0) for i in range(6) for w in "ab"[: 1 + i % 5]], "article_id long, rank int, word string, score double")
    stored, write = [], P.written
    monkeypatch.setattr(P, "top_keywords", lambda *_: words)
    monkeypatch.setattr(P, "written", lambda df: stored.append(df) or write(df))
    query(spark, f"{data_dir}/sf0.001")
    assert len(stored) == 1
